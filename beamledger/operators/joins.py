"""Equi-joins that broadcast a lookup table measured to be small and otherwise salt hot keys to handle skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from beamledger.functions.text import quoted_name
from beamledger.operators.lineage import Measured, measure
from beamledger.session import (
    broadcast_bytes,
    get_shuffle_partitions,
    get_max_task_rows,
)

# Rows per key and task in a fan-out join, where each row may match many lookup rows.
_FAN_OUT_ROWS = 1_000

# Output pairs allowed per row of a task's input limit. Pairs are streamed, and only some survive later filters.
_PAIRS_PER_ROW = 20

# Replication factor for a hot key table that is too large to broadcast, so that the join against it is salted too.
_HOT_KEY_REPLICAS = 64


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "left",
    fans_out: bool = False,
    count_in: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup`` with a left, inner, semi or anti join.

    The lookup is measured first. If it is small, it is broadcast and ``df`` is not shuffled.
    Otherwise both sides are shuffled and every hot key, including null, is salted: its rows are split across
    tasks and its lookup rows are replicated to each. Detecting hot keys takes a second pass over ``df``, or over
    ``count_in``, a cheaper table that has the same key frequencies or stores them in its ``weight`` column.

    The salt hashes the input partition id and the ``spread_by`` columns, by default all string and integral
    columns. Passing an id column instead lets Spark prune the others.

    Set ``fans_out`` if a key can match many lookup rows. Keys are then salted at a much lower threshold, and ``df``
    is repartitioned even for a broadcast join. A shuffle join is partitioned by its input rows and output pairs,
    since Spark would consider input bytes alone. The join keys must have the same types on both sides.
    """
    spark = df.sparkSession
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup = measure(lookup)
    if lookup.broadcastable:
        probe_df = (
            df.repartition(
                get_shuffle_partitions(spark), _deterministic_salt(df, spread_by)
            )
            if fans_out
            else df
        )
        return probe_df.join(broadcast(lookup.frame), join_keys, how)
    rows_per_bucket = (
        min(get_max_task_rows(spark), _FAN_OUT_ROWS)
        if fans_out
        else get_max_task_rows(spark)
    )
    row_weight = col(weight) if weight else lit(1)
    key_weights = (df if count_in is None else count_in).select(
        *join_keys, row_weight.alias("_rows"), lit(0).alias("_partners")
    )
    if fans_out:
        key_weights = key_weights.union(lookup.frame.select(*join_keys, lit(0), lit(1)))
    join_stats = Observation()
    hot_keys = measure(
        key_weights.groupBy(xxhash64(*join_keys).alias("_key_hash"))
        .agg(F.sum("_rows").alias("_rows"), F.sum("_partners").alias("_partners"))
        .observe(
            join_stats,
            expr("sum(_rows + _partners) AS rows"),
            expr("sum(double(_rows) * _partners) AS pairs"),
        )
        .select("_key_hash", ceil(col("_rows") / rows_per_bucket).alias("_slices"))
        .where("_slices > 1")
    )

    def sort_merge_join(
        left: DataFrame, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        if fans_out:
            effective_rows = max(
                join_stats.get["rows"] or 0,
                int(join_stats.get["pairs"] or 0) // _PAIRS_PER_ROW,
            )
            num_partitions = max(
                effective_rows // max(get_max_task_rows(spark), _FAN_OUT_ROWS) + 1,
                spark.sparkContext.defaultParallelism,
            )
            left = left.repartition(num_partitions, *keys)
            right = right.repartition(num_partitions, *keys)
        return left.join(right.hint("merge"), keys, how)

    if not hot_keys.rows:
        return sort_merge_join(df, lookup.frame, join_keys)
    num_buckets = coalesce("_slices", lit(1))
    salted_df = _with_salt_buckets(
        df, join_keys, hot_keys, _deterministic_salt(df, spread_by)
    ).select(*map(quoted_name, df.columns), pmod("_lot", num_buckets).alias("_salt"))
    replicated_lookup = _with_salt_buckets(
        lookup.frame, join_keys, hot_keys, _deterministic_salt(lookup.frame, join_keys)
    ).select(
        *lookup.frame.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_salt")
    )
    return sort_merge_join(salted_df, replicated_lookup, [*join_keys, "_salt"]).drop(
        "_salt"
    )


def counted_lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    on: str,
    key_counts: DataFrame,
    weight: str,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run a left ``lookup_join`` that shuffles only the rows with infrequent keys.

    ``key_counts`` has one row per key of ``df``, including null, with its row count in ``weight``. If the lookup is
    too large to broadcast in full, its rows for the most frequent keys are still broadcast. ``df`` is then scanned
    twice, once for those keys and once for the rest.
    """
    lookup = measure(lookup)
    if lookup.broadcastable:
        return lookup_join(df, lookup, on)
    # Reserve half of the broadcast limit for keys whose lookup rows are wider than average.
    threshold = _find_hot_key_threshold(
        key_counts,
        weight,
        broadcast_bytes(df.sparkSession) * lookup.rows // (2 * lookup.size),
    )
    if threshold is None:
        return lookup_join(
            df, lookup, on, count_in=key_counts, spread_by=spread_by, weight=weight
        )
    hot_key_hashes = measure(
        key_counts.where(col(weight) >= threshold).select(
            xxhash64(on).alias("_frequent")
        )
    ).frame

    def filter_by_hot_keys(table: DataFrame, how: str) -> DataFrame:
        return table.join(
            broadcast(hot_key_hashes), xxhash64(on) == col("_frequent"), how
        )

    def join_subset(how: str, lookup_table: DataFrame | Measured) -> DataFrame:
        subset_counts = filter_by_hot_keys(key_counts, how)
        return lookup_join(
            filter_by_hot_keys(df, how),
            lookup_table,
            on,
            count_in=subset_counts,
            spread_by=spread_by,
            weight=weight,
        )

    return join_subset("semi", filter_by_hot_keys(lookup.frame, "semi")).unionByName(
        join_subset("anti", lookup)
    )


def _find_hot_key_threshold(
    key_counts: DataFrame, weight: str, max_keys: int
) -> int | None:
    """Return the power-of-two ``weight`` threshold that selects the most keys up to ``max_keys``, or None if none fits."""
    threshold, total_keys = None, 0
    for bit_length, num_keys in sorted(
        key_counts.groupBy(length(F.bin(weight))).count().collect(), reverse=True
    ):
        total_keys += num_keys
        if total_keys <= max_keys:
            threshold = 1 << (bit_length - 1)
    return threshold


def _deterministic_salt(df: DataFrame, columns: Sequence[str] | None) -> Column:
    """Return a salt that is stable across task retries, regardless of row order."""
    if columns is None:
        columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, (StringType, IntegralType))
        ]
    return xxhash64(spark_partition_id(), *map(quoted_name, columns))


def _with_salt_buckets(
    df: DataFrame, join_keys: list[str], hot_keys: Measured, salt: Column
) -> DataFrame:
    df = df.withColumns({"_key_hash": xxhash64(*join_keys), "_lot": salt})
    if hot_keys.broadcastable:
        return df.join(broadcast(hot_keys.frame), "_key_hash", "left")
    replicated_hot_keys = hot_keys.frame.withColumn(
        "_copy", expr(f"explode(sequence(0L, {_HOT_KEY_REPLICAS - 1}L))")
    )
    df = df.withColumn("_copy", pmod("_lot", lit(_HOT_KEY_REPLICAS)))
    return df.join(replicated_hot_keys.hint("merge"), ["_key_hash", "_copy"], "left")
