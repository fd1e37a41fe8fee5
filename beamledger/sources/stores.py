"""Append-only tables that persist across runs. Write cost depends only on the new rows, not on the table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from beamledger.sources.csv_files import read_csv_with_schema, write_csv
from beamledger.sources.files import VersionedFolder, get_size_bytes

_VERSIONS_BEFORE_COMPACTION = 100


class AppendStore:
    """An append-only table where each append creates one version in its folder.

    Reads return ``initial_df`` until the first append, which also persists those rows. An append with a version
    number the store has already reached is a replay and changes nothing. Versions are compacted periodically,
    so a read never spans more than 100. See ``VersionedFolder`` for ``sole_writer``.
    """

    def __init__(
        self, path: str, initial_df: DataFrame, sole_writer: bool = False
    ) -> None:
        self.folder = VersionedFolder(initial_df.sparkSession, path, sole_writer)
        self.initial = initial_df

    def rows(self) -> DataFrame:
        """Return a snapshot of the table. Later appends do not affect the returned DataFrame."""
        paths = list(self.folder.versions().values())
        return self._read(paths) if paths else self.initial

    def append(self, df: DataFrame, version_no: int | None = None) -> None:
        """Append rows atomically."""
        versions = self.folder.versions()
        if versions and version_no is not None and version_no <= max(versions):
            # Force evaluation: a streaming query commits its state only if the replayed batch is computed.
            df.write.format("noop").mode("append").save()
            return
        version_no = max(versions, default=0) + 1 if version_no is None else version_no
        output_df = df.select(*self.initial.columns)
        if not versions:
            output_df = output_df.unionByName(self.initial)
        self.folder.publish(lambda path: self._write(output_df, path), version_no)
        if len(versions) + 1 >= _VERSIONS_BEFORE_COMPACTION:
            self._merge_recent()

    def compact(self, retained_df: DataFrame | None = None) -> None:
        """Rewrite the table, or only ``retained_df`` if given, as a single version that supersedes earlier ones."""
        versions = self.folder.versions()
        if retained_df is not None or len(versions) > 1:
            # Plain compaction reuses the latest version number, because a stream's next batch will use the next one.
            version_no = max(versions, default=0) + (retained_df is not None)
            output_df = (
                self.rows()
                if retained_df is None
                else retained_df.select(*self.initial.columns)
            )
            self.folder.publish(
                lambda path: self._write(output_df, path), version_no, merged=True
            )

    def _merge_recent(self) -> None:
        """Compact recent versions into one.

        To limit write amplification, the oldest versions are skipped while over twice the size of all later ones.
        """
        versions = self.folder.versions()
        numbers = list(versions)
        sizes = [get_size_bytes(self.folder.spark, path) for path in versions.values()]
        while len(sizes) > 2 and sizes[0] > 2 * sum(sizes[1:]):
            del numbers[0], sizes[0]
        output_df = self._read([versions[number] for number in numbers])
        self.folder.publish(
            lambda path: self._write(output_df, path),
            numbers[-1],
            merged=True,
            first=numbers[0],
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.folder.spark.read.schema(self.initial.schema).parquet(*paths)


class CsvStore(AppendStore):
    """A CSV-backed ``AppendStore`` for tables that are inspected and corrected manually."""

    def _write(self, df: DataFrame, path: str) -> None:
        write_csv(df, path)

    def _read(self, paths: list[str]) -> DataFrame:
        return read_csv_with_schema(self.folder.spark, paths, self.initial.schema)


class AggregateStore(AppendStore):
    """A table that merges appended partial aggregates with the stored ones using an associative ``combine`` function.

    Aggregates are merged on read and during compaction, which suits a streaming sink. See ``BucketedStore`` for
    read-heavy tables.
    """

    def __init__(
        self,
        path: str,
        initial_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        sole_writer: bool = False,
    ) -> None:
        super().__init__(path, initial_df, sole_writer)
        self.fold = combine

    def _read(self, paths: list[str]) -> DataFrame:
        return self.fold(super()._read(paths))
