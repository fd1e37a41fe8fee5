"""Shared Spark session and DataFrame fixtures for the corpus tests."""

import pytest

from beamledger.session import BROADCAST_BYTES, TASK_ROWS, clone_session

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tight(compiled):
    """Return a session that disables broadcasts, splits groups of over 300 rows and uses small Arrow batches."""
    limits = {
        BROADCAST_BYTES: 0,
        TASK_ROWS: 300,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return clone_session(
        compiled, {**limits, "spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    )


@pytest.fixture
def documents(spark):
    """Return a factory for document DataFrames that pads missing trailing columns with nulls."""

    def create_documents_df(rows, session=spark):
        return session.createDataFrame(
            [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENT_SCHEMA
        )

    return create_documents_df
