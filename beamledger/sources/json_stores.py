"""Store caches as JSON objects and canonical vendor names as sorted JSON arrays, for exchange and manual editing.

Each store is split across enough files that no task holds more than a few megabytes. External files can be any size;
large ones are read in parallel byte ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    from_json,
    lit,
    map_from_entries,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    url_decode,
    url_encode,
)

from beamledger.operators.ranking import with_running_totals
from beamledger.sources.files import exists
from beamledger.sources.json_blocks import read_json_blocks
from beamledger.sources.tables import empty_table

FILE_BYTES = 8 * 1024 * 1024


def write_caches(
    entries_df: DataFrame, folder: str, file_bytes: int = FILE_BYTES
) -> None:
    """Write entries, unique by ``cache_name`` and ``cache_key``, as JSON objects partitioned by cache."""
    size = octet_length("cache_key") + octet_length("cache_value") + 1
    sorted_entries = sort_array(collect_list(struct("cache_key", "cache_value")))
    key = ["cache_name", "cache_key"]
    files_df = (
        entries_df.join(
            with_running_totals(
                entries_df.select(*key, size.alias("size")), key[:1], key[1:], "size"
            ),
            key,
        )
        .groupBy(
            url_encode("cache_name").alias("cache"), floor(col("running") / file_bytes)
        )
        .agg(to_json(map_from_entries(sorted_entries)).alias("value"))
    )
    files_df.select("cache", "value").write.option("maxRecordsPerFile", 1).partitionBy(
        "cache"
    ).text(folder)


def read_caches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries written by ``write_caches``. The result is empty if the folder does not exist."""
    # The name is encoded three times: by ``write_caches``, by Spark for the partition folder, and as part of a URI.
    encoded_name = regexp_extract(
        "path", r"/cache=(?!__HIVE_DEFAULT_PARTITION__/)([^/]*)/[^/]+$", 1
    )
    cache_name = url_decode(regexp_replace(encoded_name, "%25(?:25)?", "%"))
    return _explode_cache_entries(
        _read_json_texts(spark, folder, "{}").withColumn("cache_name", cache_name)
    )


def read_cache(spark: SparkSession, path: str, cache_name: str) -> DataFrame:
    """Read one cache's entries from a JSON file or folder. The result is empty if the path does not exist."""
    return _explode_cache_entries(
        _read_json_texts(spark, path, "{}").withColumn("cache_name", lit(cache_name))
    )


def write_canon(names_df: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the distinct ``canon`` values as JSON arrays, globally sorted by code point in file name order."""
    files_df = (
        with_running_totals(
            names_df.select("canon").distinct(),
            [],
            ["canon"],
            octet_length("canon") + 1,
        )
        .groupBy(floor(col("running") / file_bytes).alias("file_no"))
        .agg(to_json(sort_array(collect_list("canon"))).alias("value"))
    )
    files_df.orderBy("file_no").select("value").write.option(
        "maxRecordsPerFile", 1
    ).text(folder)


def read_canon(spark: SparkSession, path: str) -> DataFrame:
    """Read canonical names from a JSON array file or folder. The result is empty if the path does not exist."""
    names = from_json("text", "array<string>", {"mode": "FAILFAST"})
    return _read_json_texts(spark, path, "[]").select(explode(names).alias("canon"))


def _explode_cache_entries(json_df: DataFrame) -> DataFrame:
    entries = from_json("text", "map<string, string>", {"mode": "FAILFAST"})
    return json_df.select(
        "cache_name", explode(entries).alias("cache_key", "cache_value")
    )


def _read_json_texts(spark: SparkSession, path: str, brackets: str) -> DataFrame:
    if exists(spark, path):
        return read_json_blocks(spark, [path], brackets)
    return empty_table(spark, "path string, text string")
