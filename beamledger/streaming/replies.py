"""Streaming upserts of the latest answers from the resolver and writer services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from beamledger.operators.ranking import first_row_per_group
from beamledger.plans.replies import latest_replies
from beamledger.sources.workspace import Workspace
from beamledger.streaming.inbox import Inbox
from beamledger.streaming.sinks import open_aggregate_store

_ANSWER_SCHEMA = (
    "service string, request string, reply_id bigint, body string, replied_at timestamp"
)


def keep_latest_answers(workspace: Workspace, inbox: Inbox) -> DataFrame:
    """Upsert the latest valid reply per request. Failures and late-arriving older replies never overwrite it."""
    store = open_aggregate_store(
        workspace, "latest_answers", _ANSWER_SCHEMA, _get_latest_answers
    )
    replies_df = inbox.rows(workspace.spark, "service_replies")
    inbox.run(
        workspace,
        "latest_answers",
        replies_df,
        lambda batch_df, batch_id: store.append(latest_replies(batch_df), batch_id),
    )
    return store.rows()


def _get_latest_answers(answers: DataFrame) -> DataFrame:
    return first_row_per_group(
        answers, ["service", "request"], [desc("replied_at"), desc("reply_id")]
    )
