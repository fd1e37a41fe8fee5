"""File utilities and crash-safe versioned folders for any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_COMMIT_MARKER = "_COMPLETE"

# A version name encodes its number, whether it is a compaction and, for a partial one, the first version it replaces.
_VERSION_PATTERN = re.compile(
    r"v(?P<number>-?\d+)_[0-9a-f]+(?P<merged>_merged(?:_from(?P<first>-?\d+))?)?"
)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and folders directly inside a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_input_files(source_df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a DataFrame, including empty files. The list stays in the JVM."""
    spark = source_df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source_df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by this library."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as file:
        file.write(text.encode())


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, including the file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


class VersionedFolder:
    """A folder of numbered versions, each visible only once committed.

    Nothing is overwritten or deleted. An interrupted write leaves earlier versions intact, and a job can
    read one version while writing the next. Only one job may write to a folder at a time. If all writes
    go through this instance, set ``sole_writer`` to cache the folder listing.
    """

    def __init__(
        self, spark: SparkSession, path: str, sole_writer: bool = False
    ) -> None:
        self.spark = spark
        self.path = path
        self._sole_writer = sole_writer
        self._current: dict[int, str] | None = None

    def versions(self) -> dict[int, str]:
        """Return committed version paths by ascending version number, excluding those replaced by a compaction."""
        if self._current is None or not self._sole_writer:
            file_system, marker_glob = _get_filesystem_and_path(
                self.spark, f"{self.path}/v*/{_COMMIT_MARKER}"
            )
            markers = file_system.globStatus(marker_glob) or []
            self._current = _get_active_versions(
                marker.getPath().getParent().getName() for marker in markers
            )
        return {
            version_no: f"{self.path}/{name}"
            for version_no, name in self._current.items()
        }

    def latest(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        return next(reversed(self.versions().values()), None)

    def publish(
        self,
        write: Callable[[str], None],
        number: int | None = None,
        merged: bool = False,
        first: int | None = None,
    ) -> str:
        """Create a version with ``write``, commit it and return its path. ``number`` defaults to the next version.

        A ``merged`` version replaces all versions up to and including its number, starting at ``first`` if given.
        """
        if number is None:
            number = max(self.versions(), default=0) + 1
        name = (
            f"v{number:06d}_{uuid.uuid4().hex[:8]}"
            + "_merged" * merged
            + ("" if first is None else f"_from{first}")
        )
        write(f"{self.path}/{name}")
        write_text(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}", "")
        if self._current is not None:
            self._current = _get_active_versions([*self._current.values(), name])
        return f"{self.path}/{name}"


def _get_active_versions(names: Iterable[str]) -> dict[int, str]:
    def get_merge_start(version: re.Match) -> float:
        return float(version["first"] or "-inf") if version["merged"] else float("inf")

    active: dict[int, str] = {}
    for version in sorted(
        map(_VERSION_PATTERN.fullmatch, names),
        key=lambda v: (int(v["number"]), -get_merge_start(v)),
    ):
        if version["merged"]:
            active = {
                number: name
                for number, name in active.items()
                if number < get_merge_start(version)
            }
        active[int(version["number"])] = version[0]
    return active


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
