"""Access to a job's input tables, outputs and persistent stores."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by
from pyspark.sql.types import StructType

from beamledger.functions.text import quoted_name
from beamledger.session import new_scratch_path, get_output_codec
from beamledger.sources.bucketed import BucketedStore
from beamledger.sources.partitioned import PartitionedFolder
from beamledger.sources.stores import AppendStore, CsvStore
from beamledger.sources.tables import Tables, empty_table


def get_latest_cache_entries(entries_df: DataFrame, *cache_names: str) -> DataFrame:
    """Return the latest value for each key in the named caches (all caches by default)."""
    filtered_df = (
        entries_df.where(col("cache_name").isin(*cache_names))
        if cache_names
        else entries_df
    )
    return filtered_df.groupBy("cache_name", "cache_key").agg(
        max_by("cache_value", "entry_seq").alias("cache_value")
    )


class Workspace:
    """Read-only input tables and a folder for everything that jobs produce from them.

    An *output* is replaced on every run: the run writes a new version, which becomes current once committed.
    A *store* persists state between runs and is seeded from the corresponding input table. In both cases an
    interrupted job can safely be rerun.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> None:
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "workspace")
        )
        self.crawls: Mapping[int, str | None] | None = None

    def for_crawls(self, digests: Mapping[int, str | None]) -> Workspace:
        """Return a copy that reads and overwrites only the given crawls in outputs partitioned by ``crawl_no``.

        ``digests`` maps each crawl to a digest of its inputs, which is recorded in each output's manifest.
        """
        scoped = copy(self)
        scoped.crawls = digests
        return scoped

    def for_crawl(self, crawl_no: int) -> Workspace:
        """Return a copy scoped to one crawl, so that ``location`` returns its partition folder. See ``for_crawls``."""
        return self.for_crawls({crawl_no: None})

    def output(self, name: str, sole_writer: bool = False) -> PartitionedFolder:
        """Return the versioned folder of an output."""
        return PartitionedFolder(self.spark, f"{self.folder}/{name}", sole_writer)

    def publish(
        self,
        name: str,
        write: Callable[[str], None],
        partition_by: Sequence[str],
        schema: StructType | None = None,
    ) -> str:
        """Overwrite an output, or only its in-scope crawl partitions, using ``write``. Return the path written."""
        if self.crawls is not None and "crawl_no" in partition_by:
            return self.output(name).replace(self.crawls, write, partition_by, schema)
        return self.output(name).publish(write)

    def save(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet output and read back the written rows."""
        writer = frame.write.option(
            "compression", get_output_codec(self.spark)
        ).partitionBy(*partition_by)
        path = self.publish(name, writer.parquet, partition_by, frame.schema)
        return (
            self.spark.read.schema(frame.schema)
            .parquet(path)
            .select(*map(quoted_name, frame.columns))
        )

    def load(self, name: str) -> DataFrame:
        """Read the current state of a Parquet output."""
        partition_by = self.output(name).manifest().partition_by
        if partition_by:
            return self.output(name).read(
                self.crawls if "crawl_no" in partition_by else None
            )
        return self.spark.read.parquet(self.location(name))

    def location(self, name: str) -> str:
        """Return the folder of an output's latest version, or the crawl's partition folder if scoped to one crawl."""
        output = self.output(name)
        path = output.latest()
        if len(self.crawls or ()) == 1 and "crawl_no" in output.manifest().partition_by:
            path = next(iter(output.folders(self.crawls).values()), None)
        if path is None:
            raise FileNotFoundError(
                f"The output '{name}' has not been written to {self.folder} yet."
            )
        return path

    def store_path(self, name: str) -> str:
        """Return the folder of a store."""
        return f"{self.folder}/stores/{name}"

    @cached_property
    def decisions(self) -> BucketedStore:
        """The resolved name for each country spelling and vendor label."""
        return self._cache("decisions", "country", "vendor")

    @cached_property
    def evidence(self) -> BucketedStore:
        """Search results and page text by site key, as JSON."""
        return self._cache("evidence", "evidence")

    @cached_property
    def blurbs(self) -> BucketedStore:
        """Site descriptions by blurb key."""
        return self._cache("blurbs", "blurb")

    @property
    def caches(self) -> dict[str, BucketedStore]:
        """The backing store for each cache name."""
        return {
            "country": self.decisions,
            "vendor": self.decisions,
            "evidence": self.evidence,
            "blurb": self.blurbs,
        }

    @cached_property
    def geocodes(self) -> CsvStore:
        """Cached geocoder results, including lookups with no match."""
        return CsvStore(self.store_path("geocodes"), self.tables["geocode_cache"])

    @cached_property
    def asked_cities(self) -> AppendStore:
        """The cities submitted to the geocoder for each crawl."""
        empty_df = empty_table(self.spark, "crawl_no int, country string, city string")
        return AppendStore(self.store_path("asked_cities"), empty_df)

    @cached_property
    def accepted_names(self) -> AppendStore:
        """Every vendor name ever accepted. Merged variants are kept so that reruns group them consistently."""
        return AppendStore(
            self.store_path("accepted_names"), self.tables["vendor_canon"]
        )

    def _cache(self, store_name: str, *cache_names: str) -> BucketedStore:
        initial_df = get_latest_cache_entries(
            self.tables["cache_entries"], *cache_names
        )
        return BucketedStore(
            self.store_path(store_name), initial_df, ["cache_name", "cache_key"]
        )
