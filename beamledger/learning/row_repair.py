"""Repair scraped rows that lost one blank cell by predicting which field is missing.

A naive Bayes model scores every token against each of the six fields. A null is inserted at the position that
maximizes the score of the five tokens, in their original order, against the remaining fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    right,
    size,
    substring_index,
    xxhash64,
)

from beamledger.functions import cells
from beamledger.functions.text import collapse_whitespace
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import prevent_inlining, materialize
from beamledger.schemas import FIELDS
from beamledger.session import run_concurrently
from beamledger.sources.workspace import Workspace

# Split by fingerprint so that duplicates of a test row cannot leak into the training set.
HOLDOUT_FINGERPRINT_PATTERN = "^[012]"

_NUM_FIELDS = len(FIELDS)
_SMOOTHING = 0.1


def train(df: DataFrame) -> DataFrame:
    """Compute the per-field ``weights`` of each ``feature`` from complete rows of six ``tokens``.

    Weights are log probabilities scaled by 1000 and cast to integers, so their sums do not depend on row order.
    """
    token_counts = (
        df.select(posexplode("tokens").alias("field", "token"))
        .groupBy("field", "token")
        .count()
    )
    total = f"(sum(count) + {_NUM_FIELDS} * {_SMOOTHING}D)"
    probs = [
        f"(sum(if(field = {field}, count, 0)) + {_SMOOTHING}D) / {total}"
        for field in range(_NUM_FIELDS)
    ]
    weights = ", ".join(f"bigint(1000 * ln({prob}))" for prob in probs)
    return (
        _explode_features(token_counts)
        .groupBy("feature")
        .agg(expr(f"array({weights}) AS weights"))
    )


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the predicted ``missing_field`` (1 to 6) to distinct rows of five ``tokens``.

    Each distinct token is scored once. Tokens are joined to their scores individually and then regrouped into rows,
    which avoids shuffling duplicate text when the model is too large to broadcast.
    """
    other_cols = [name for name in df.columns if name != "tokens"]
    exploded = df.select(
        *other_cols,
        xxhash64("tokens").alias("row"),
        posexplode("tokens").alias("place", "token"),
    )
    features = _explode_features(exploded.select("token").distinct()).select(
        "token", "feature"
    )
    sums = ", ".join(f"sum(weights[{field}])" for field in range(_NUM_FIELDS))
    token_scores = (
        lookup_join(features, model, "feature")
        .groupBy("token")
        .agg(expr(f"array({sums}) AS weights"))
    )
    # Tokens before the missing field keep their position; tokens after it shift right by one.
    scores = ", ".join(
        f"sum(coalesce(get(weights, place + int(place >= {pos})), 0))"
        for pos in range(_NUM_FIELDS)
    )
    tokens = ", ".join(
        f"max(if(place = {pos}, token, NULL))" for pos in range(_NUM_FIELDS - 1)
    )
    return (
        lookup_join(exploded, token_scores, "token")
        .groupBy(*other_cols, "row")
        .agg(expr(f"array({scores}) AS fits"), expr(f"array({tokens}) AS tokens"))
        .selectExpr(
            *df.columns, "int(array_position(fits, array_max(fits))) AS missing_field"
        )
    )


def repair_short_rows(workspace: Workspace) -> DataFrame:
    """Predict the missing field for five-token rows ('repair') and holdout rows with one field removed ('test')."""
    scraped_df = (
        workspace.tables["scraped_rows"].select("page_id", "row_no", "cells").distinct()
    )
    tokenized_df = materialize(
        scraped_df.select(
            "page_id",
            "row_no",
            prevent_inlining(cells.tokenize_cells("cells")).alias("tokens"),
        )
        .where(f"size(tokens) IN ({_NUM_FIELDS - 1}, {_NUM_FIELDS})")
        .withColumn("complete", size("tokens") == _NUM_FIELDS)
        .withColumn(
            "for_training",
            col("complete")
            & ~cells.fingerprint("tokens").rlike(HOLDOUT_FINGERPRINT_PATTERN),
        )
    )
    model = workspace.save(
        "row_repair_model", train(tokenized_df.where("for_training"))
    )
    incomplete_df = (
        tokenized_df.where("NOT for_training")
        .withColumn(
            "removed_field",
            expr(f"if(complete, 1 + pmod(row_no, {_NUM_FIELDS}), NULL)"),
        )
        .selectExpr(
            "page_id",
            "row_no",
            "if(complete, 'test', 'repair') AS role",
            "removed_field",
            "filter(tokens, (token, i) -> NOT removed_field <=> i + 1) AS tokens",
        )
    )
    predictions = materialize(predict(incomplete_df, model))
    accuracy = predictions.where("role = 'test'").selectExpr(
        "count(*) AS test_rows", "avg(int(missing_field = removed_field)) AS accuracy"
    )
    repaired_df = (
        predictions.where("role = 'repair'")
        .withColumn("fields", expr("array_insert(tokens, missing_field, string(NULL))"))
        .selectExpr(
            "page_id",
            "row_no",
            *[f"fields[{pos}] AS {field}" for pos, field in enumerate(FIELDS)],
        )
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.save("row_repair_accuracy", accuracy),
        lambda: workspace.save("repaired_rows", repaired_df),
    )
    return predictions.drop("tokens")


def _explode_features(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``feature`` of its ``token``."""
    features = {
        "text": col("text"),
        "first word": substring_index("text", " ", 1),
        "last word": substring_index("text", " ", -1),
        "ending": right("text", lit(3)),
        "shape": regexp_replace(regexp_replace("text", r"\p{L}+", "a"), "[0-9]+", "9"),
    }
    exprs = [concat(lit(f"{name}="), value) for name, value in features.items()]
    return df.withColumn("text", lower(collapse_whitespace("token"))).withColumn(
        "feature", explode(array(*exprs))
    )
