"""Folder operations on any file system that Spark supports, via the Hadoop FileSystem API."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Folders swapped in by this run, which it can safely delete when replacing them again.
_replaced_paths: set[str] = set()


class Folder:
    """A Hadoop path with the file system operations that jobs need beyond table I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, normalized URI of the path."""
        return self._files.makeQualified(self._location).toString()

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> "Folder":
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Folder") -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def swap_for(self, target: "Folder") -> None:
        """Replace ``target`` with this fully written folder.

        The old target is deleted only if this run created it. One from an earlier run is kept in a
        backup folder prefixed with ``_replaced``, which is hidden from readers.
        """
        name = target._location.getName()
        backup = OwnFolder(
            self.spark, f"{target.parent.path}/_replaced-{uuid.uuid4().hex}"
        )
        if target.exists():
            target.move_to(backup.create() / name)
        try:
            self.move_to(target)
        except BaseException:
            if backup.exists():
                (backup / name).move_to(target)
            raise
        if target.uri in _replaced_paths:
            backup.remove()
        _replaced_paths.add(target.uri)

    def new_draft(self) -> "OwnFolder":
        """Return a unique staging path in this folder, hidden from readers."""
        return OwnFolder(self.spark, f"{self.create().path}/_draft-{uuid.uuid4().hex}")

    def publish_once(self, name: str, write_fn: Callable[[str], object]) -> bool:
        """Atomically publish ``name`` in this folder. Return False if it already exists.

        ``write_fn`` writes to a hidden staging path, which is then renamed. Readers never see
        partial output after a failure, and retrying after success is a no-op.
        """
        target = self / name
        if target.exists():
            return False
        staging = self.new_draft()
        write_fn(staging.path)
        staging.move_to(target)
        return True

    def read_note(self, name: str) -> str:
        """Read a small text file in this folder."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> "OwnFolder":
        """Atomically write a small text file. Fail if it already exists."""
        staging = self.new_draft()
        stream = self._files.create(staging._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging.move_to(self / name)
        return OwnFolder(self.spark, f"{self.path}/{name}")

    def new_child(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        child = OwnFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")
        child.create()
        return child


class OwnFolder(Folder):
    """A folder or file created by the current run. Only these paths are ever deleted."""

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """Replace ``path`` with a folder staged by ``write_fn``. A failure preserves the old data."""
    target = Folder(spark, path)
    staging = target.parent.new_draft()
    write_fn(staging.path)
    staging.swap_for(target)
