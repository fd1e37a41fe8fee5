"""Tables partitioned by crawl, day or bucket, where a run overwrites only selected partitions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from beamledger.sources.files import (
    VersionedFolder,
    exists,
    list_folder,
    read_text,
    write_text,
)
from beamledger.sources.tables import empty_table

_MANIFEST = "_PARTS.json"


@dataclass(frozen=True)
class Manifest:
    """Metadata for the whole table as of one version. Partitions are keyed by the first ``partition_by`` column.

    ``homes`` maps each non-empty partition to the version that stores it. ``notes`` holds writer-defined metadata for
    each partition, such as a digest of its inputs, and is committed together with the data.
    """

    partition_by: Sequence[str] = ()
    schema: dict | None = None
    homes: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class PartitionedFolder(VersionedFolder):
    """A versioned folder where a version can store only some partitions, leaving the rest in earlier versions."""

    def manifest(self) -> Manifest:
        """Return the latest version's manifest, or an empty one if there is no version or it was written as a whole."""
        latest_path = self.latest()
        if latest_path is None or not exists(self.spark, f"{latest_path}/{_MANIFEST}"):
            return Manifest()
        return Manifest(
            **json.loads(read_text(self.spark, f"{latest_path}/{_MANIFEST}"))
        )

    def folders(self, partitions: Iterable[Any] | None = None) -> dict[str, str]:
        """Return the current folder of each non-empty partition, optionally limited to ``partitions``."""
        manifest = self.manifest()
        selected = (
            manifest.homes
            if partitions is None
            else filter(manifest.homes.get, map(str, partitions))
        )
        return {
            key: f"{self.path}/{manifest.homes[key]}/{manifest.partition_by[0]}={key}"
            for key in selected
        }

    def replace(
        self,
        metadata: Mapping[Any, Any],
        write: Callable[[str], None],
        partition_by: Sequence[str],
        schema: StructType | None = None,
        keep_others: bool = True,
    ) -> str:
        """Atomically overwrite the partitions listed in ``metadata`` and return the new version's path.

        A partition becomes empty if ``write`` creates no subfolder for it.
        """
        previous, metadata = self.manifest() if keep_others else Manifest(), {
            str(key): metadata[key] for key in metadata
        }

        def write_with_manifest(path: str) -> None:
            write(path)
            written_names = set(list_folder(self.spark, path))
            version = path.rpartition("/")[2]
            partition_versions = {
                key: stored_in
                for key, stored_in in previous.homes.items()
                if key not in metadata
            }
            partition_versions |= {
                key: version
                for key in metadata
                if f"{partition_by[0]}={key}" in written_names
            }
            manifest = Manifest(
                partition_by,
                schema and schema.jsonValue(),
                partition_versions,
                previous.notes | metadata,
            )
            write_text(self.spark, f"{path}/{_MANIFEST}", json.dumps(asdict(manifest)))

        return self.publish(write_with_manifest)

    def save(
        self,
        metadata: Mapping[Any, Any],
        rows: DataFrame,
        partition_by: Sequence[str],
        keep_others: bool = True,
    ) -> str:
        """Overwrite partitions with ``rows``, written as Parquet. See ``replace``."""
        write = rows.write.partitionBy(*partition_by).parquet
        return self.replace(metadata, write, partition_by, rows.schema, keep_others)

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the given partitions (all by default) in a single scan, however many versions they span."""
        manifest = self.manifest()
        folders = self.folders(partitions).values()
        schema = StructType.fromJson(manifest.schema).toNullable()
        if not folders:
            return empty_table(self.spark, schema.toDDL())
        data_schema = StructType(
            [column for column in schema if column.name not in manifest.partition_by]
        )
        # Partition values are parsed for every row, so a regex would cost several times as much as the scan.
        suffixes = {
            name: substring_index("_metadata.file_path", f"/{name}=", -1)
            for name in manifest.partition_by
        }
        partition_cols = {
            name: substring_index(s, "/", 1).cast(schema[name].dataType)
            for name, s in suffixes.items()
        }
        df = self.spark.read.schema(data_schema).parquet(
            *folders, recursiveFileLookup=True
        )
        return df.withColumns(partition_cols).to(schema)
