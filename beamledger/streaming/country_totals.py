"""Incrementally update country totals from a stream of raw registry rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from beamledger.jobs.cleaning import build_cleaner
from beamledger.operators.lineage import measure, write_through
from beamledger.plans import profiles
from beamledger.session import run_concurrently
from beamledger.sources.workspace import Workspace
from beamledger.streaming.inbox import Inbox
from beamledger.streaming.repeats import exclude_stored_rows
from beamledger.streaming.sinks import open_append_store, open_aggregate_store

# Each country has one machine counter per energy value, plus one counter each for distinct cities and facilities.
_COUNTER_SCHEMA = "country string, dimension string, energy_num double, machines bigint"
_COUNTER_KEY = ["country", "dimension", "energy_num"]
_NAME_KEY = ["country", "dimension", "item"]


def keep_country_totals(workspace: Workspace, inbox: Inbox) -> DataFrame:
    """Overwrite the ``country_totals`` output after each micro-batch and return its final state.

    The streaming query itself is stateless. Each batch is counted by country and value, and only cities and facilities
    not yet in the name store increment their counters. Machines are counted per energy value, so the median is exact.
    """
    cleaner = replace(
        build_cleaner(workspace), decisions=write_through(workspace.decisions.rows())
    )
    name_store = open_append_store(
        workspace,
        "counted_names",
        "country string, dimension string, item string, batch_no bigint",
    )
    counter_store = open_aggregate_store(
        workspace, "country_counters", _COUNTER_SCHEMA, _sum_counters
    )
    output = workspace.output("country_totals", sole_writer=True)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        cleaned_df = cleaner.clean(batch_df, resolve_vendors=False).rows.where(
            "country IS NOT NULL"
        )
        counts = profiles.count_by_dimension(cleaned_df, profiles.TOTALS_DIMENSIONS)
        seen_names_df = name_store.rows().where(col("batch_no") < batch_no)
        new_df = exclude_stored_rows(
            counts.view(lambda df: df.where("dimension != 'energy'")),
            seen_names_df,
            _NAME_KEY,
        )
        increments_df = counts.frame.where("dimension = 'energy'").unionByName(
            new_df.withColumn("machines", lit(1))
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: counter_store.append(_sum_counters(increments_df), batch_no),
            lambda: name_store.append(
                new_df.withColumn("batch_no", lit(batch_no).cast("long")), batch_no
            ),
        )
        output.publish(_compute_totals(counter_store.rows()).write.parquet)

    inbox.run(
        workspace,
        "country_totals",
        inbox.rows(workspace.spark, "registry_raw"),
        process_batch,
    )
    return (
        workspace.load("country_totals")
        if output.latest()
        else _compute_totals(counter_store.rows())
    )


def _sum_counters(counters: DataFrame) -> DataFrame:
    return counters.groupBy(*_COUNTER_KEY).agg(F.sum("machines").alias("machines"))


def _compute_totals(counters: DataFrame) -> DataFrame:
    measured_counters = measure(counters)
    totals_df = measured_counters.frame.groupBy("country").agg(
        *[
            expr(f"sum(if(dimension = '{dimension}', machines, 0)) AS {name}")
            for name, dimension in (
                ("machines", "energy"),
                ("cities", "city"),
                ("facilities", "facility"),
            )
        ]
    )
    return profiles.with_energy_figures(totals_df, measured_counters)
