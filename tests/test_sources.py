"""Test scratch storage, versioned tables and text file sources."""

from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roomtide.session import settings
from roomtide.sources import scratch, versioned
from roomtide.sources.folders import Folder
from roomtide.sources.tables import overwrite_table
from roomtide.sources.text_files import read_location_files
from roomtide.sources.versioned import VersionedTable, list_unused_folders
from tests.support.tables import collect_rows, read_output_table


class TestScratch:
    def test_materializes_to_configured_directory(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
        files = scratch.materialize(spark.range(5)).inputFiles()
        assert files and all(str(tmp_path) in file for file in files)

    def test_cluster_requires_shared_checkpoint_directory(self):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        conf = {"spark.checkpoint.dir": "hdfs:///shared"}
        configured_session = SimpleNamespace(conf=conf, sparkContext=spark_context)
        assert scratch.shared_folder(configured_session) == "hdfs:///shared"
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))

    def test_scope_cleans_up_only_its_own_tables(self, spark):
        unscoped_df = scratch.materialize(spark.range(5))
        with scratch.scratch_scope(spark):
            scoped_files = scratch.materialize(spark.range(5)).inputFiles()
        assert not any(Folder(spark, file).exists() for file in scoped_files)
        assert unscoped_df.count() == 5


def test_publish_once_is_atomic_and_idempotent(spark, tmp_path):
    def write_and_fail(path: str) -> None:
        spark.range(1).write.parquet(path)
        raise InterruptedError

    folder = Folder(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        folder.publish_once("table", write_and_fail)
    assert folder.names() == []
    folder.publish_once("table", spark.range(2).write.parquet)
    folder.publish_once("table", spark.range(3).write.parquet)
    assert spark.read.parquet(f"{tmp_path}/table").count() == 2


def test_overwrite_preserves_table_on_failure_and_backs_up_externally_written_table(
    spark, tmp_path
):
    spark.range(1).write.parquet(f"{tmp_path}/table.parquet")
    for row_count in (2, 3):
        overwrite_table(spark.range(row_count), str(tmp_path), "table")
    with pytest.raises(PySparkException):
        overwrite_table(
            spark.range(4).filter("assert_true(id < 3) IS NULL"), str(tmp_path), "table"
        )
    assert read_output_table(spark, tmp_path, "table").count() == 3
    (backup_dir,) = tmp_path.glob("_replaced-*")
    assert read_output_table(spark, backup_dir, "table").count() == 1


class TestVersionedTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: VersionedTable(
            spark, str(tmp_path), "id BIGINT", F.col("id") % 2
        )

    def test_updates_replace_partitions_and_keep_properties(self, spark, open_table):
        open_table().replace(spark.range(4), source="first")
        snapshot_df = open_table().read()
        open_table().commit(spark.range(11, 12), replacing=[1], step=2)
        assert collect_rows(open_table().read()) == [(0,), (2,), (11,)]
        assert open_table().properties == {"source": "first", "step": 2}
        assert snapshot_df.count() == 4

    def test_conflicting_write_fails_to_prevent_lost_update(self, spark, open_table):
        first_writer = open_table()
        second_writer = open_table()
        first_writer.replace(spark.range(1))
        with pytest.raises(OSError, match="could not move"):
            second_writer.replace(spark.range(9))
        assert open_table().read().count() == 1

    def test_cleanup_removes_only_expired_files_from_current_run(
        self, spark, open_table, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(versioned, "VERSIONS_KEPT", 2)
        open_table().replace(spark.range(1))
        monkeypatch.setattr(versioned, "_written_by_this_run", defaultdict(dict))
        for row_count in range(2, 6):
            open_table().replace(spark.range(row_count))
        assert sorted(path.name[:2] for path in (tmp_path / "data").iterdir()) == [
            "v1",
            "v4",
            "v5",
        ]
        assert open_table().read().count() == 5
        unused_folders = collect_rows(list_unused_folders(spark, str(tmp_path)))
        assert [Path(path).parent.name[:2] for (path,) in unused_folders] == [
            "v1",
            "v4",
            "v4",
        ]

    def test_append_compacts_files_and_drops_partitions(
        self, spark, open_table, monkeypatch
    ):
        monkeypatch.setattr(versioned, "MAX_PIECES", 3)
        table = open_table()
        for start in range(0, 8, 2):
            table.append(spark.range(start, start + 2))
        table.append(spark.range(0), dropping=[1])
        assert collect_rows(table.read()) == [(0,), (2,), (4,), (6,)]
        assert len(table.read().inputFiles()) == 1


def test_read_location_files_numbers_lines_and_includes_empty_files(spark, tmp_path):
    Path(tmp_path, "a b.txt").write_bytes(b"1 2 3\r\n\n4 5 6")
    Path(tmp_path, "empty.txt").write_bytes(b"")
    Path(tmp_path, "étage+1.txt").write_bytes(b"7 8 9\n")
    assert collect_rows(read_location_files(spark, str(tmp_path))) == [
        ("a b.txt", 1, "1 2 3"),
        ("a b.txt", 2, ""),
        ("a b.txt", 3, "4 5 6"),
        ("empty.txt", 1, ""),
        ("étage+1.txt", 1, "7 8 9"),
    ]


def test_settings_are_restored_after_exception(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.parquet.outputTimestampType"
    with pytest.raises(InterruptedError), settings(
        spark, {configured_key: "3", unset_key: "TIMESTAMP_MICROS"}
    ):
        raise InterruptedError
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
