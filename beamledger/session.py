"""Spark session setup, the library's size limits and the shared folder for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.beamledger.broadcastBytes"
TASK_ROWS = "spark.beamledger.taskRows"
TASK_BYTES = "spark.beamledger.taskBytes"
RANGE_BYTES = "spark.beamledger.rangeBytes"
PLAIN_CSV_ROWS = "spark.beamledger.plainCsvRows"

# Settings that can be changed at runtime even though Spark does not report them as modifiable.
_UNDECLARED_SETTING_PREFIXES = (
    "spark.beamledger.",
    "spark.sql.streaming.stateStore.rocksdb.",
)

_MAX_CONCURRENT_STEPS = 8

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("beamledger").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, Any]) -> SparkSession:
    """Create a new session with the settings of ``spark`` plus ``overrides``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if (
            name in overrides
            or name.startswith(_UNDECLARED_SETTING_PREFIXES)
            or spark.conf.isModifiable(name)
        ):
            session.conf.set(name, value)
    return session


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key or group that a single task may process."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def get_max_task_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of the rows of one key or group that a single task may process."""
    return int(spark.conf.get(TASK_BYTES, str(128 * 1024 * 1024)))


def get_range_bytes(spark: SparkSession) -> int:
    """Return how many bytes of a CSV or JSON file are parsed as a single string. Larger files are split."""
    return int(spark.conf.get(RANGE_BYTES, str(16 * 1024 * 1024)))


def get_max_plain_csv_rows(spark: SparkSession) -> int:
    """Return the row limit for saving a registry as plain CSV. The default is about what a spreadsheet can open."""
    return int(spark.conf.get(PLAIN_CSV_ROWS, "1000000"))


def get_output_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to zstd, which compresses names well."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="beamledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/beamledger/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that the short stages of one can use cores the others leave idle."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
