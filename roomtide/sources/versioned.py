"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place loses the table if the job fails midway. Instead, each commit writes
new files alongside the old ones and then adds a numbered manifest listing each partition's current
segments, which are folders of Parquet files. Readers use the latest manifest, so they never see a
partial update. Partitions unaffected by an update are neither read nor rewritten.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.session import settings
from roomtide.sources.folders import Folder, OwnFolder
from roomtide.sources.tables import Schema, column_names, empty_dataframe, write_table

_PARTITION = "part"

# Number of versions to retain, so that readers that started on an older version can finish.
VERSIONS_KEPT = 120

# A partition with this many segments is compacted on the next append.
MAX_PIECES = 32

_CACHE_IN_FEW_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# For each table, maps the paths written by this run to the last version that referenced them.
_written_by_this_run: defaultdict[str, dict[str, int]] = defaultdict(dict)


def _read_latest_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    manifest_folder = Folder(spark, f"{path}/versions")
    names = manifest_folder.names()
    return json.loads(manifest_folder.read_note(names[-1])) if names else {}


class VersionedTable:
    """A single-writer table with atomic commits.

    ``partition`` is an integer expression over the table's columns, such as the month. Each
    commit may set properties, which later versions inherit. Jobs store their progress in these
    properties so that it is committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition: Column | None = None,
        versions_kept: int | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._columns = column_names(schema)
        self._is_partitioned = partition is not None
        self._partition = partition if self._is_partitioned else F.lit(0)
        self._data = Folder(spark, f"{path}/data")
        self._notes = Folder(spark, f"{path}/versions")
        self._versions_kept = versions_kept or VERSIONS_KEPT
        self._own = _written_by_this_run[self._notes.uri]

        manifest = _read_latest_manifest(spark, path)
        self.version: int = manifest.get("version", 0)
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self._contents: list[tuple[int, str]] = manifest.get("contents", [])

    @property
    def partitions(self) -> set[int]:
        return {partition for partition, _ in self._contents}

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition values of ``df``. Coarse partitioning keeps these few."""
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def _path_of(self, partition: int, folder: str) -> str:
        return f"{self._data.path}/{folder}/{_PARTITION}={partition}"

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        selected_partitions = self.partitions if partitions is None else set(partitions)
        paths = [
            self._path_of(*entry)
            for entry in self._contents
            if entry[0] in selected_partitions
        ]
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def commit(
        self, df: DataFrame, replacing: Iterable[int] = (), **properties: Any
    ) -> None:
        """Atomically add ``df`` and drop the previous contents of the ``replacing`` partitions."""
        version = self.version + 1
        folder = self._data.new_child(f"v{version}")
        folder_name = folder.path.rpartition("/")[2]
        with_partition = df.select(*self._columns, self._partition.alias(_PARTITION))
        write_table(with_partition, folder.path, _PARTITION)

        replaced = set(replacing)
        contents = [entry for entry in self._contents if entry[0] not in replaced]
        contents += [
            (int(partition_dir.partition("=")[2]), folder_name)
            for partition_dir in folder.names()
        ]
        properties = self.properties | properties
        manifest = {
            "version": version,
            "schema": with_partition.drop(_PARTITION).schema.toDDL(),
            "contents": contents,
            "properties": properties,
        }
        manifest_file = self._notes.write_note(
            f"{version:012d}.json", json.dumps(manifest)
        )
        self.version, self._contents, self.properties = version, contents, properties
        new_segments = [
            self._path_of(*entry) for entry in contents if entry[1] == folder_name
        ]
        self._own.update(
            dict.fromkeys([manifest_file.path, folder.path, *new_segments], version)
        )
        self._remove_old_versions()

    def append(
        self, df: DataFrame, dropping: Iterable[int] = (), **properties: Any
    ) -> None:
        """Append ``df``, drop the ``dropping`` partitions and compact fragmented partitions."""
        segment_counts = Counter(partition for partition, _ in self._contents)
        dropped = set(dropping)
        fragmented = {
            partition
            for partition in segment_counts
            if segment_counts[partition] >= MAX_PIECES
        } - dropped
        combined = df.select(*self._columns).union(self.read(fragmented))
        combined = combined.withColumn(_PARTITION, self._partition).hint(
            "rebalance", _PARTITION
        )
        self.commit(combined, fragmented | dropped, **properties)

    def replace(self, df: DataFrame, **properties: Any) -> None:
        """Overwrite the entire table with ``df``."""
        self.commit(df, self.partitions, **properties)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        **properties: Any,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``combine(existing, changes)``."""
        if not self._is_partitioned:
            self.replace(combine(self.read(), changes), **properties)
            return
        with settings(changes.sparkSession, _CACHE_IN_FEW_PARTITIONS):
            changes.persist()
        try:
            affected_partitions = self.partitions_of(changes)
            self.commit(
                combine(self.read(affected_partitions), changes),
                affected_partitions,
                **properties,
            )
        finally:
            changes.unpersist()

    def upsert(self, changes: DataFrame, keys: list[str], **properties: Any) -> None:
        """Update rows that match ``changes`` on ``keys`` and insert the unmatched changes."""

        def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            combined = existing.withColumn("_age", F.lit(1))
            combined = combined.unionByName(updates.withColumn("_age", F.lit(0)))
            row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_age"))
            return combined.withColumn("_place", row_number).filter(
                F.col("_place") == 1
            )

        self.merge(changes, apply_updates, **properties)

    def _paths_in_use(self) -> set[str]:
        segments = {self._path_of(*entry) for entry in self._contents}
        return segments | {segment.rpartition("/")[0] for segment in segments}

    def _remove_old_versions(self) -> None:
        """Delete manifests and data written by this run that no retained version references."""
        self._own.update(
            dict.fromkeys(self._paths_in_use() & self._own.keys(), self.version)
        )
        for path, last_used_version in list(self._own.items()):
            if last_used_version <= self.version - self._versions_kept:
                OwnFolder(self._spark, path).remove()
                del self._own[path]

    def unused_pieces(self) -> list[str]:
        """Return the paths of segments that the current version does not reference."""
        folders = [self._data / name for name in self._data.names()]
        segments = {
            f"{folder.path}/{name}" for folder in folders for name in folder.names()
        }
        return sorted(segments - self._paths_in_use())


def _open_existing(spark: SparkSession, path: str) -> VersionedTable:
    if not (manifest := _read_latest_manifest(spark, path)):
        raise FileNotFoundError(f"no version of a table has been written to {path}")
    return VersionedTable(spark, path, manifest["schema"])


def read_versioned_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table. Safe to call while a job is writing to it."""
    return _open_existing(spark, path).read()


def list_unused_folders(spark: SparkSession, path: str) -> DataFrame:
    """List the data folders that a table's current version does not reference.

    A run only deletes files that it wrote itself. Files left by earlier runs, including those with
    expired rows, are safe to delete while no job is using the table.
    """
    return spark.createDataFrame(
        _open_existing(spark, path).unused_pieces(), "string"
    ).toDF("path")
