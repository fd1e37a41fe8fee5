"""Turn raw documents into token IDs: filter by language, drop near-duplicates, redact secrets, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last return only the columns of ``documents``. Texts are never truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when, xxhash64

from beamledger.llm.byte_bpe import ByteBpe, read_ranks
from beamledger.llm.frames import read_table
from beamledger.llm.jaccard_join import drop_near_duplicates
from beamledger.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from beamledger.llm.mixing import (
    assign_cyclic_weights,
    get_ordered_documents,
    mix_sources,
)
from beamledger.llm.queries import WEIGHT_CYCLE
from beamledger.llm.secret_scan import redact_secrets
from beamledger.operators.lineage import write_through
from beamledger.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE`` for every language.

    The model is trained on the documents' own ``lang`` labels, and a null ``lang`` is filled with the prediction. If no
    document is labelled, only texts without letters are dropped. Duplicate rows and rows with a null ID get no special
    treatment. Ties between languages resolve to the first in code-point order.
    """
    documents_df = docs.select(*COLUMNS)
    model = train_language_model(documents_df)
    if not model.languages:
        return documents_df.where(col("text").rlike(r"\p{L}"))
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    identified_df = identify_languages(documents_df, model).where(is_known_language)
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of exact or near-duplicates.

    Null texts and texts without words never count as duplicates. Rows with a null ID are dropped, and among rows that
    share an ID, the one that sorts first is kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for modified texts. All rows and other values are preserved."""
    redacted_df = redact_secrets(
        docs.select(*COLUMNS, xxhash64("text").alias("text_hash"))
    )
    is_modified = xxhash64("text") != col("text_hash")
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight to 1.5 times the input word count, using each at most twice.

    Rows are returned in mixture order, so every file contains the sources in proportion and repeats are spread apart.
    A null source is treated like any other, and ties are broken with a fixed seed. Texts without words and rows with a
    null ID are dropped; rows that share an ID count once.
    """
    documents_df = docs.select(*COLUMNS)
    mixture = mix_sources(
        documents_df,
        assign_cyclic_weights(documents_df, WEIGHT_CYCLE),
        block_tokens=None,
    )
    return get_ordered_documents(documents_df, mixture).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids``, treating null as empty. ``round_trip`` flags whether they decode to it."""
    tokenizer = ByteBpe(spark, read_ranks())
    return docs.select(
        "doc_id", "lang", "source", "text", tokenizer.round_trip("text")
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "decoded = coalesce(text, '') AS round_trip",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``. Each result is written to the shared folder and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the token ids, as Parquet"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
