"""A hash-bucketed, keyed table for read-heavy workloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, measure
from beamledger.operators.ranking import first_row_per_group
from beamledger.session import get_max_task_bytes
from beamledger.sources.files import list_folder, get_size_bytes
from beamledger.sources.partitioned import PartitionedFolder

# Each merge can add a file to a bucket. Buckets with more files than this are compacted into a single file.
_FILES_PER_BUCKET = 16


class BucketedStore:
    """A copy-on-write table with one row per key, bucketed by key hash. Keys must not be null.

    Changes are merged on write, so a read is a plain scan. A merge rewrites only the buckets in which a row actually
    changes, and avoids shuffling them if the changes are small enough to broadcast. The store returns ``initial``
    until its first merge, and increases the bucket count whenever buckets exceed the task size limit.
    """

    def __init__(self, path: str, initial: DataFrame, keys: Sequence[str]) -> None:
        self.folder = PartitionedFolder(initial.sparkSession, path)
        self.initial = initial
        self.keys = list(keys)

    def rows(self) -> DataFrame:
        """Return a snapshot of the table. Later merges do not affect the returned DataFrame."""
        return (
            self.folder.read().drop("bucket") if self.folder.latest() else self.initial
        )

    def lookup(self, keys_df: DataFrame | Measured) -> DataFrame:
        """Return the stored rows matching the keys in ``keys_df``, reading only their buckets."""
        keys = measure(keys_df).view(lambda df: df.select(*self.keys))
        stored = (
            self.folder.read(self._buckets_of(keys.frame)).drop("bucket")
            if self.folder.latest()
            else self.initial
        )
        return lookup_join(stored, keys, self.keys, "semi").select(
            *self.initial.columns
        )

    def covering(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``: a ``lookup``, or the whole table if it is one bucket."""
        return self.lookup(keys_df) if self._count() > 1 else self.rows()

    def append(self, upserts: DataFrame, removed: DataFrame | None = None) -> None:
        """Atomically delete the keys in ``removed`` and then apply ``upserts``.

        Rows that share a key are deduplicated by keeping the one with the lowest hash.
        """
        changes = upserts.select(*self.initial.columns, lit(False).alias("_gone"))
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias("_gone"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = first_row_per_group(
            changes, self.keys, ["_gone", xxhash64(*self.initial.columns)]
        )
        if not self.folder.latest():
            self._rebuild(changes)
        elif (effective_changes := self._effective(measure(changes))).rows:
            self._merge(effective_changes)

    def _effective(self, changes: Measured) -> Measured:
        """Filter out no-op changes that already match the stored state."""
        row = struct(*self.initial.columns)
        stored = self.lookup(changes).select(*self.keys, row.alias("_stored"))
        is_changed = ~col("_stored").eqNullSafe(when(~col("_gone"), row))
        return measure(
            changes.frame.join(stored, self.keys, "left")
            .where(is_changed)
            .drop("_stored")
        )

    def _merge(self, changes: Measured) -> None:
        spark = self.folder.spark
        affected_buckets = self._buckets_of(changes.frame)
        num_buckets = self._count()
        # Hashing distributes rows evenly, so one bucket is a representative sample.
        sample_path = next(iter(self.folder.folders(affected_buckets).values()), None)
        if changes.tasks > num_buckets or (
            sample_path
            and get_size_bytes(spark, sample_path) > get_max_task_bytes(spark)
        ):
            self._rebuild(changes.frame)
            return
        changed_keys = changes.view(lambda df: df.select(*self.keys))
        unchanged = lookup_join(
            self.folder.read(affected_buckets), changed_keys, self.keys, "anti"
        )
        upserts = changes.frame.where("NOT _gone").select(
            *self.initial.columns, self._bucket(num_buckets)
        )
        if changed_keys.broadcastable and not (
            sample_path and len(list_folder(spark, sample_path)) > _FILES_PER_BUCKET
        ):
            merged = upserts.repartition("bucket").unionByName(unchanged)
        else:
            merged = upserts.unionByName(unchanged).repartition("bucket")
        self.folder.save(dict.fromkeys(affected_buckets), merged, ["bucket"])

    def _rebuild(self, changes: DataFrame) -> None:
        """Rewrite the whole table with ``changes`` applied, choosing the bucket count from its size."""
        unchanged = self.rows().join(changes, self.keys, "anti")
        table = measure(
            changes.where("NOT _gone")
            .select(*self.initial.columns)
            .unionByName(unchanged)
        )
        num_buckets = 1 << (table.tasks - 1).bit_length()
        bucketed = table.frame.select("*", self._bucket(num_buckets))
        partitioned = (
            bucketed.repartition("bucket") if num_buckets > 1 else bucketed.coalesce(1)
        )
        self.folder.save(
            dict.fromkeys(range(num_buckets)),
            partitioned,
            ["bucket"],
            keep_others=False,
        )

    def _count(self) -> int:
        return len(self.folder.manifest().notes)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(num_buckets)).alias("bucket")

    def _buckets_of(self, df: DataFrame) -> list[int]:
        if (num_buckets := self._count()) == 1:
            return [0]
        return [
            row.bucket
            for row in df.select(self._bucket(num_buckets)).distinct().collect()
        ]
