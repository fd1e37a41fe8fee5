"""Input tables: one Parquet file or folder per table, read with its declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from beamledger.functions.numbers import order_independent_digest
from beamledger.schemas import OPTIONAL_TABLES, TABLES
from beamledger.sources.files import exists, get_size_bytes

# Spark's minimum file split is 4 MB, which takes seconds to process if the file holds compressed text.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_CORE = 128 * 1024


class Tables:
    """Access to ``<folder>/<name>.parquet`` as ``tables["name"]``. Missing optional tables read as empty."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if exists(self.spark, path):
            return self.spark.read.schema(TABLES[name]).parquet(path)
        if name in OPTIONAL_TABLES:
            return empty_table(self.spark, TABLES[name])
        raise FileNotFoundError(f"There is no table '{name}' at {path}.")

    def spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning it if its files are too small to split."""
        return repartition_if_small(self[name], f"{self.folder}/{name}.parquet")

    def digest(self, *names: str) -> str:
        """Return a content digest of the given tables that is independent of row order and file layout."""
        hashes_df = reduce(
            DataFrame.union,
            (self[name].selectExpr(f"xxhash64('{name}', *) AS hash") for name in names),
        )
        return hashes_df.agg(order_independent_digest(col("hash"))).first()[0]


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame read from ``path`` across the cores if its files are too small for Spark to split."""
    spark = df.sparkSession
    size_bytes = get_size_bytes(spark, path) if exists(spark, path) else 0
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_CORE
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * max(1, size_bytes // _MIN_SPLIT_BYTES)
        else df
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>))").limit(0)


def create_numbered_table(
    spark: SparkSession, values: Sequence[str], index_col: str, name: str
) -> DataFrame:
    """Create a DataFrame with ``values`` in column ``name`` and their 1-based positions in ``index_col``."""
    exploded_df = spark.range(0, 1, 1, 1).select(
        posexplode(lit(list(values)).cast("array<string>"))
    )
    return exploded_df.select((col("pos") + 1).alias(index_col), col("col").alias(name))
