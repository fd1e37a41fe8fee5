"""Incremental updates to the history of registry entries, with support for late and out-of-order pages.

A *load* is the rows of one crawl that arrived on one UTC day. The workspace stores a digest of each load, so a merge
aligns only new or changed loads. It rolls the history back to the earliest affected crawl, replays the stored
listings from there, and publishes a daily change log.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import collect_bounded, materialize, measure
from beamledger.plans import history
from beamledger.schemas import FIELDS
from beamledger.sources.bucketed import BucketedStore
from beamledger.sources.partitioned import PartitionedFolder
from beamledger.sources.tables import empty_table
from beamledger.sources.workspace import Workspace

# The cost of a pass scales with days times crawls, so a long backlog is processed a month at a time.
DAYS_PER_PASS = 31

_MAX_DELIVERIES = 1_000_000

# Load digests keyed by day, then by crawl number. Both keys are strings.
Deliveries = Mapping[str, Mapping[str, str]]


class History:
    """A workspace's runs of consecutive crawls in which each entry was listed, and their daily change log.

    A merge writes the listings, then the runs, and finally the changes together with the digests. Each step is
    idempotent, so an interrupted merge can safely be rerun.
    """

    def __init__(self, workspace: Workspace) -> None:
        empty_df = empty_table(workspace.spark, history.HISTORY_SCHEMA)
        self.workspace = workspace
        self.listings = PartitionedFolder(
            workspace.spark, workspace.store_path("listings")
        )
        self.runs = BucketedStore(
            workspace.store_path("history"), empty_df, ["fingerprint", "first_crawl"]
        )
        self.feed = workspace.output("history_changes")

    def merge(
        self,
        up_to_crawl: int | None = None,
        through_day: date | None = None,
        publish: bool = True,
    ) -> History:
        """Merge new loads from ``scraped_rows``, optionally only up to a given crawl and load day.

        The table may hold all rows to date or only the latest. ``publish=False`` skips computing the daily changes,
        which is faster; the next merge that publishes backfills them.
        """
        scraped_df = self.workspace.tables.spread("scraped_rows").withColumn(
            "load_day", history.load_day()
        )
        if up_to_crawl is not None:
            scraped_df = scraped_df.where(col("crawl_no") <= up_to_crawl)
        if through_day is not None:
            scraped_df = scraped_df.where(col("load_day") <= through_day)
        new_loads = self._new_deliveries(scraped_df, publish)
        days = sorted(new_loads)
        for offset in range(0, len(days), DAYS_PER_PASS):
            self._merge(
                scraped_df,
                {day: new_loads[day] for day in days[offset : offset + DAYS_PER_PASS]},
                publish,
            )
        return self

    def rows(self) -> DataFrame:
        """Return one row per entry and run of consecutive crawls, with field values from the run's first crawl."""
        latest_crawl = max(_get_first_seen_dates(self._merged()), default=None)
        is_current = (col("last_crawl") == lit(latest_crawl)).alias("is_current")
        return self.runs.rows().select(
            "fingerprint", "first_crawl", "last_crawl", "crawls", is_current, *FIELDS
        )

    def changes(self) -> DataFrame:
        """Return the history rows 'inserted', 'updated' or 'deleted' on each ``load_day``."""
        return (
            self.feed.read()
            if self.feed.latest()
            else empty_table(self.workspace.spark, history.CHANGE_SCHEMA)
        )

    def _merged(self) -> Deliveries:
        return {
            day: metadata["digests"]
            for day, metadata in self.feed.manifest().notes.items()
        }

    def _new_deliveries(self, scraped_df: DataFrame, publish: bool) -> Deliveries:
        metadata_by_day = self.feed.manifest().notes
        new_loads = {
            day: {}
            for day, metadata in metadata_by_day.items()
            if publish and not metadata["published"]
        }
        digests_df = history.compute_load_digests(scraped_df).selectExpr(
            "string(load_day)", "string(crawl_no)", "digest"
        )
        for day, crawl, digest in collect_bounded(
            digests_df, _MAX_DELIVERIES, "pairs of day and crawl"
        ):
            if (
                day not in metadata_by_day
                or metadata_by_day[day]["digests"].get(crawl) != digest
            ):
                new_loads.setdefault(day, {})[crawl] = digest
        return new_loads

    def _merge(
        self, scraped_df: DataFrame, new_loads: Deliveries, publish: bool
    ) -> None:
        self._store_listings(scraped_df, new_loads)
        previous_loads = self._merged()
        all_loads = {
            day: {**previous_loads.get(day, {}), **new_loads.get(day, {})}
            for day in {*previous_loads, *new_loads}
        }
        replay_loads = {
            day: digests for day, digests in all_loads.items() if day >= min(new_loads)
        }
        window = history.RecomputeWindow(
            _get_first_seen_dates(all_loads),
            sorted(map(date.fromisoformat, replay_loads)),
            first_crawl=min(_get_first_seen_dates(replay_loads)),
        )
        required_days = [
            day
            for day, digests in all_loads.items()
            if max(map(int, digests)) >= window.first_crawl
        ]
        listings_df = self.listings.read(required_days).where(
            col("crawl_no") >= window.first_crawl
        )
        affected_runs_df = history.find_affected_runs(self.runs.rows(), window)
        if not window.crawl_days:
            # Only a new crawl can affect entries it does not list, so recompute just the entries in these loads.
            loaded_fingerprints = measure(
                self.listings.read(replay_loads).select("fingerprint").distinct()
            )
            listings_df, affected_runs_df = (
                lookup_join(df, loaded_fingerprints, "fingerprint", "semi")
                for df in (listings_df, affected_runs_df)
            )

        runs_df = history.build_daily_runs(
            affected_runs_df, listings_df, window if publish else window.last_day_only()
        )
        changes_df = empty_table(self.workspace.spark, history.CHANGE_SCHEMA)
        if publish:
            runs_df = materialize(history.with_changes(runs_df, window))
            changes_df = history.build_change_log(runs_df)
        self.runs.append(runs_df.where("next_day IS NULL"), removed=affected_runs_df)
        metadata_by_day = {
            day: {"digests": digests, "published": publish}
            for day, digests in replay_loads.items()
        }
        self.feed.save(
            metadata_by_day, changes_df.hint("rebalance", "load_day"), ["load_day"]
        )

    def _store_listings(self, scraped_df: DataFrame, new_loads: Deliveries) -> None:
        crawls = {int(crawl) for digests in new_loads.values() for crawl in digests}
        incoming_df = scraped_df.where(
            col("crawl_no").isin(crawls)
            & col("load_day").cast("string").isin(set(new_loads))
        )
        stored_df = self.listings.read(new_loads) if self.listings.latest() else None
        listings_df = history.build_daily_listings(incoming_df, stored_df)
        self.listings.save(
            dict.fromkeys(new_loads),
            listings_df.hint("rebalance", "load_day"),
            ["load_day"],
        )


def _get_first_seen_dates(loads: Deliveries) -> dict[int, date]:
    """Return the earliest load day of each crawl."""
    days_descending = sorted(loads, reverse=True)
    return {
        int(crawl): date.fromisoformat(day)
        for day in days_descending
        for crawl in loads[day]
    }
