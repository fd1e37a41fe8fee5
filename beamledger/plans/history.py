"""Track changes to the registry across crawls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    bool_or,
    col,
    collect_set,
    count,
    date_from_unix_date,
    dense_rank,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    unix_micros,
    when,
)

from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, measure
from beamledger.operators.ranking import first_row_per_group, with_lag
from beamledger.plans.scrape import (
    align_cells,
    build_raw_registries,
    rows_digest,
    sightings,
)
from beamledger.schemas import FIELDS
from beamledger.session import get_max_task_rows

_TEXT_FIELDS_SCHEMA = ", ".join(f"{field} string" for field in FIELDS)
HISTORY_SCHEMA = f"fingerprint string, first_crawl int, last_crawl int, crawls int, {_TEXT_FIELDS_SCHEMA}"
CHANGE_SCHEMA = (
    "load_day date, fingerprint string, first_crawl int, change string, last_crawl int, crawls int, "
    f"is_current boolean, {_TEXT_FIELDS_SCHEMA}"
)

_LISTING_KEY = ("load_day", "crawl_no", "fingerprint")
_STATE_COLUMNS = ("last_crawl", "crawls", "is_current", *FIELDS)
_MICROSECONDS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class RecomputeWindow:
    """The range of history to recompute: the load ``days``, which affect no crawl before ``first_crawl``.

    ``first_days`` maps each crawl to the day it was first seen. Before that day it is ignored and cannot split a run.
    """

    first_days: Mapping[int, date]
    days: Sequence[date]
    first_crawl: int
    compared: bool = True

    @property
    def start(self) -> date:
        """The first day to compute: the day before the first load if ``compared``, otherwise the last load day."""
        return self.days[0] - timedelta(days=1) if self.compared else self.days[-1]

    @property
    def crawl_days(self) -> list[date]:
        """The days after ``start`` on which a new crawl appears, which can change the runs of any entry."""
        return sorted({day for day in self.first_days.values() if day > self.start})

    @property
    def settled(self) -> list[int]:
        """The crawls before ``first_crawl``, which are not recomputed."""
        return sorted(crawl for crawl in self.first_days if crawl < self.first_crawl)

    def last_day_only(self) -> RecomputeWindow:
        """Return a copy that treats all loads as a single batch."""
        return replace(self, compared=False)

    def calendar(self, spark: SparkSession) -> DataFrame:
        """List the crawls known on each ``day`` from the last settled one on, with ``position`` and ``is_current``."""
        crawls = sorted(self.first_days)[max(len(self.settled) - 1, 0) :]
        rows = []
        for day in {self.start, *(day for day in self.days if day > self.start)}:
            known_crawls = [crawl for crawl in crawls if self.first_days[crawl] <= day]
            rows += [
                (day, crawl, position, crawl == known_crawls[-1])
                for position, crawl in enumerate(known_crawls)
            ]
        column_types = {
            "day": pa.date32(),
            "crawl_no": pa.int32(),
            "position": pa.int32(),
            "is_current": pa.bool_(),
        }
        return spark.createDataFrame(
            pa.table(list(zip(*rows)), pa.schema(column_types))
        )


def crawl_changes(scraped: DataFrame) -> DataFrame:
    """Return the entries 'added' or 'removed' between consecutive crawls."""
    comparisons = (
        _crawl_sequence(scraped)
        .frame.where("previous_crawl IS NOT NULL")
        .selectExpr(
            "crawl_no",
            "previous_crawl",
            "stack(2, crawl_no, 'added', previous_crawl, 'removed') AS (holder, change)",
        )
    )
    entries = build_raw_registries(scraped).selectExpr(
        "crawl_no AS holder", "fingerprint", *FIELDS
    )
    occurrence_count = count("*").over(Window.partitionBy("crawl_no", "fingerprint"))
    return (
        lookup_join(entries, comparisons, "holder", "inner")
        .withColumn("holders", occurrence_count)
        .where("holders = 1")
        .select("crawl_no", "fingerprint", "previous_crawl", "change", *FIELDS)
    )


def load_day() -> Column:
    """Return the UTC date on which a scraped row was received, regardless of the session time zone."""
    micros = unix_micros("received_at")
    midnight = micros - pmod(micros, lit(_MICROSECONDS_PER_DAY))
    return date_from_unix_date(F.round(midnight / _MICROSECONDS_PER_DAY).cast("int"))


def compute_load_digests(scraped: DataFrame) -> DataFrame:
    """Compute a ``digest`` of the rows per ``load_day`` and ``crawl_no`` without reading cell contents."""
    return scraped.groupBy("load_day", "crawl_no").agg(rows_digest())


def build_daily_listings(
    scraped: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Deduplicate scraped and ``stored`` listings, keeping each entry's first row per ``load_day`` and crawl."""
    listings = sightings(align_cells(scraped)).select(
        *_LISTING_KEY, "page_id", "row_no", *FIELDS
    )
    return first_row_per_group(
        listings if stored is None else listings.unionByName(stored),
        _LISTING_KEY,
        ["page_id", "row_no"],
    )


def find_affected_runs(
    history: DataFrame, recompute_window: RecomputeWindow
) -> DataFrame:
    """Return the stored runs that the loads may extend, merge, split or delete."""
    return history.where(
        col("last_crawl")
        >= max(recompute_window.settled, default=recompute_window.first_crawl)
    )


def build_daily_runs(
    affected_runs: DataFrame, listings: DataFrame, recompute_window: RecomputeWindow
) -> DataFrame:
    """Build each entry's history rows as of every ``day`` on which they may change, with the entry's ``next_day``.

    ``listings`` must contain all listings of the crawls being recomputed. The settled part of each affected run is
    represented by one listing in the last settled crawl. An entry has a few rows per day and crawl, shuffled once.
    The rows are exploded only after that shuffle, so the partition count is set explicitly: Spark would size the
    partitions by shuffle bytes alone.
    """
    settled_crawls = recompute_window.settled
    carryover_listings = affected_runs.where(
        col("first_crawl") < recompute_window.first_crawl
    ).select(
        "fingerprint",
        lit(max(settled_crawls, default=0)).alias("crawl_no"),
        "first_crawl",
        (
            len(settled_crawls)
            - array_position(lit(settled_crawls or [0]), col("first_crawl"))
        ).alias("earlier_crawls"),
        *FIELDS,
    )
    spark = listings.sparkSession
    fan_out = len(recompute_window.crawl_days) + 2
    min_partitions = (
        listings.count() + carryover_listings.count()
    ) * fan_out // get_max_task_rows(spark) + 1
    entry_days = collect_set("known_from").over(Window.partitionBy("fingerprint"))
    daily_snapshots = (
        listings.withColumns({"first_crawl": col("crawl_no"), "earlier_crawls": lit(0)})
        .unionByName(carryover_listings, allowMissingColumns=True)
        .repartition(
            max(min_partitions, spark.sparkContext.defaultParallelism), "fingerprint"
        )
        .withColumn("known_from", greatest("load_day", lit(recompute_window.start)))
        .withColumn(
            "days",
            sort_array(
                array_union(
                    entry_days,
                    lit([recompute_window.start, *recompute_window.crawl_days]),
                )
            ),
        )
        .select("*", posexplode("days").alias("turn", "day"))
        .where("day >= known_from")
        .withColumn("next_day", get("days", col("turn") + 1))
    )
    # Gaps and islands: a crawl's overall position minus its rank among the entry's crawls is constant within a run.
    crawl_rank = dense_rank().over(
        Window.partitionBy("fingerprint", "turn").orderBy("crawl_no")
    )
    return (
        lookup_join(
            daily_snapshots,
            recompute_window.calendar(spark),
            ["day", "crawl_no"],
            "inner",
        )
        .withColumn("run", col("position") - crawl_rank)
        .groupBy("fingerprint", "turn", "day", "next_day", "run")
        .agg(
            F.min(struct("first_crawl", "page_id", "row_no", *FIELDS)).alias("first"),
            F.max("crawl_no").alias("last_crawl"),
            expr(
                "int(max(position) - min(position) + 1 + max(earlier_crawls)) AS crawls"
            ),
            bool_or("is_current").alias("is_current"),
        )
        .select(
            "fingerprint",
            "turn",
            "day",
            "next_day",
            "first.*",
            "last_crawl",
            "crawls",
            "is_current",
        )
        .drop("page_id", "row_no")
    )


def with_changes(runs: DataFrame, recompute_window: RecomputeWindow) -> DataFrame:
    """Flag and keep the ``build_daily_runs`` rows that have a ``change``, are ``gone`` next, or are the latest."""
    run_window = Window.partitionBy("fingerprint", "first_crawl").orderBy("turn")
    in_previous_snapshot = lag("turn").over(run_window).eqNullSafe(col("turn") - 1)
    in_next_snapshot = lead("turn").over(run_window).eqNullSafe(col("turn") + 1)
    change = when(~in_previous_snapshot, "inserted").when(
        lag(struct(*_STATE_COLUMNS)).over(run_window) != struct(*_STATE_COLUMNS),
        "updated",
    )
    flags = {
        "change": when(col("day") > recompute_window.start, change),
        "gone": col("next_day").isNotNull() & ~in_next_snapshot,
    }
    return runs.withColumns(flags).where(
        "change IS NOT NULL OR gone OR next_day IS NULL"
    )


def build_change_log(flagged_runs: DataFrame) -> DataFrame:
    """Convert the output of ``with_changes`` to ``CHANGE_SCHEMA``. Deleted rows keep their last known values."""
    events = flagged_runs.selectExpr(
        "*",
        "stack(2, day, change, next_day, if(gone, 'deleted', NULL)) AS (load_day, event)",
    )
    return events.where("event IS NOT NULL").selectExpr(
        "load_day", "fingerprint", "first_crawl", "event AS change", *_STATE_COLUMNS
    )


def _crawl_sequence(scraped: DataFrame) -> Measured:
    """Return each distinct ``crawl_no`` with its predecessor, ``previous_crawl``."""
    return measure(
        with_lag(
            scraped.select("crawl_no").distinct(),
            [],
            ["crawl_no"],
            "crawl_no",
            "previous_crawl",
        )
    )
