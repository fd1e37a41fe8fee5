"""DataFrame and Column helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    min_by,
    struct,
    transform,
)

from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, measure, write_through
from beamledger.sources.tables import repartition_if_small


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning small tables to parallelize expensive per-row work."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    return repartition_if_small(spark.read.parquet(path), path)


def stage_dataframe(df: DataFrame) -> Measured:
    """Materialize a DataFrame to shared storage, where it survives executor loss, and measure its size."""
    return measure(df, write_through)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and deduplicate the rest, keeping the row that sorts first for each id.

    Only the id column and any rows with duplicate ids are shuffled.
    """
    non_null_df = df.where(col(id_column).isNotNull())
    duplicate_ids = (
        non_null_df.groupBy(id_column)
        .agg(count("*").alias("_rows"))
        .where("_rows > 1")
        .select(id_column)
    )
    if not duplicate_ids.count():
        return non_null_df
    duplicate_ids = stage_dataframe(duplicate_ids)
    unique_df, duplicates_df = (
        lookup_join(non_null_df, duplicate_ids, id_column, how)
        for how in ("anti", "semi")
    )
    orderable_columns = [
        quoted(name)
        for name, dtype in df.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    min_row = min_by(struct(*map(quoted, df.columns)), struct(*orderable_columns))
    return (
        duplicates_df.groupBy(id_column)
        .agg(min_row.alias("_row"))
        .select("_row.*")
        .unionByName(unique_df)
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def is_sample_candidate(
    row_hash: Column, sample_size: int, row_count: Column
) -> Column:
    """Return whether a 64-bit hash could plausibly be among the ``sample_size`` smallest of ``row_count`` hashes.

    Use this as a pre-filter to bound the input to a top-k, regardless of the number of partitions.
    """
    return (row_hash / 2.0**64 + 0.5) * row_count <= 2 * sample_size + 50


def is_valid_vector(vector_column: str) -> Column:
    """Return whether an array is a non-null, non-zero vector whose components are all finite numbers."""
    all_finite = forall(
        vector_column,
        lambda component: coalesce(F.abs(component) < float("inf"), lit(False)),
    )
    return coalesce(
        all_finite & exists(vector_column, lambda component: component != 0), lit(False)
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is referenced repeatedly or in a loop."""
    return transform(array(value), func)[0]
