"""Ranks, running totals and exact quantiles within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, spark_partition_id, struct

from beamledger.operators.lineage import Measured, materialize, measure

Order = Sequence[Column | str]


def top_k(
    df: DataFrame, by: Sequence[str], order: Order, k: int, output_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``output_col``.

    Spark limits each input task to ``k`` rows per group before the shuffle, so no task receives a large group
    in full. If ``k`` exceeds the threshold for that optimization, rows are ranked across range partitions.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return (
            with_row_number(df, by, order, output_col)
            .where(col(output_col) <= k)
            .withColumn(output_col, col(output_col).cast("int"))
        )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    if not by:
        return df.orderBy(*order).limit(k).withColumn(output_col, row_number)
    return df.withColumn(output_col, row_number).where(col(output_col) <= k)


def first_row_per_group(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, by, order, 1, "_position").drop("_position")


def with_row_number(
    df: DataFrame | Measured, by: Sequence[str], order: Order, output_col: str = "rank"
) -> DataFrame:
    """Add the 1-based row number within each group as the bigint column ``output_col``."""
    return (
        with_running_totals(df, by, order, lit(1))
        .drop("total")
        .withColumnRenamed("running", output_col)
    )


def with_lag(
    df: DataFrame, by: Sequence[str], order: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's ``value_col`` in each group as ``output_col``, without needing a group to fit in one task."""
    numbered_df = with_row_number(df, by, order, "_position")

    def build_join_key(offset: int) -> Column:
        return struct(*by, (col("_position") + offset).alias("_position")).alias(
            "_place"
        )

    lagged_df = numbered_df.select(build_join_key(1), col(value_col).alias(output_col))
    return (
        numbered_df.select(*df.columns, build_join_key(0))
        .join(lagged_df, "_place", "left")
        .drop("_place")
    )


def with_running_totals(
    df: DataFrame | Measured,
    by: Sequence[str],
    order: Order,
    weight: Column | str,
    min_partitions: int = 1,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight`` within each group, and ``total``, the group's sum.

    A table too large for one task is split into at least ``min_partitions`` range partitions, each summed locally.
    Groups that cross a boundary, at most two per partition, then add their subtotals from the other partitions.
    """
    table = measure(df)
    num_partitions = max(table.tasks, min_partitions)
    if num_partitions == 1:
        return table.frame.select("*", *_window_sums(weight, by, order))
    partitioned_df = materialize(
        table.frame.repartitionByRange(num_partitions, *by, *order).withColumn(
            "_slice", spark_partition_id()
        )
    ).withColumn("_part", struct("_slice", *by))
    boundary_offsets = (
        partitioned_df.groupBy("_part", "_slice", *by)
        .agg(F.sum(weight).alias("_own"))
        .select("_part", "_own", *_window_sums("_own", by, ["_slice"]))
        .where("total != _own")
        .selectExpr("_part", "running - _own AS _before", "total - _own AS _elsewhere")
    )
    return (
        partitioned_df.select("*", *_window_sums(weight, ["_slice", *by], order))
        .join(broadcast(boundary_offsets), "_part", "left")
        .select(
            *table.frame.columns,
            expr("running + coalesce(_before, 0) AS running"),
            expr("total + coalesce(_elsewhere, 0) AS total"),
        )
    )


def exact_quantiles(
    histogram: DataFrame | Measured,
    by: Sequence[str],
    value_col: str,
    weight: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with its ``total`` weight and a linearly interpolated quantile per named probability.

    ``histogram`` holds the frequency of each value, so repeated values are shuffled and sorted only once.
    """
    cumulative_df = with_running_totals(histogram, by, [value_col], weight)
    bound_exprs, quantile_exprs = [], []
    for name, probability in probabilities.items():
        position = f"({float(probability)!r}D * (total - 1))"
        lower = f"`{name}_below`"
        upper = f"`{name}_above`"
        fraction = f"({position} - floor({position}))"
        bound_exprs += [
            expr(
                f"double(min(`{value_col}`) FILTER (WHERE running > floor({position}))) AS {lower}"
            ),
            expr(
                f"double(min(`{value_col}`) FILTER (WHERE running > ceil({position}))) AS {upper}"
            ),
        ]
        quantile_exprs.append(
            expr(
                f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction}) AS `{name}`"
            )
        )
    return (
        cumulative_df.groupBy(*by, "total")
        .agg(*bound_exprs)
        .select(*by, "total", *quantile_exprs)
    )


def _window_sums(weight: Column | str, by: Sequence[str], order: Order) -> list[Column]:
    running_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return [
        F.sum(weight).over(running_window).alias("running"),
        F.sum(weight).over(full_window).alias("total"),
    ]
