"""Multiple registry snapshots in one table: each ``crawl_no`` is an *edition* that plans process separately."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_CRAWLS = 100_000


def crawl_scoped_key(df: DataFrame, *key_columns: str) -> list[str]:
    """Return the key columns, prefixed with ``crawl_no`` if the DataFrame has that column."""
    return ["crawl_no", *key_columns] if "crawl_no" in df.columns else list(key_columns)
