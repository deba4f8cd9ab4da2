"""Files that tasks read and write themselves, in a folder that all executors share."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path as Hadoop spells it, and the path within that."""
    if path.startswith("file:") or "://" not in path:
        local_path = os.path.abspath(re.sub("^file:/+", "/", path))
        return fs.LocalFileSystem(use_mmap=True), local_path
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. One on a mounted disk is mapped into memory."""
    files, inner_path = resolve_filesystem(path)
    return files.open_input_file(inner_path)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears complete or not at all, so that a task can be run again."""
    files, inner_folder = resolve_filesystem(folder)
    draft = f"{inner_folder}/_draft-{uuid.uuid4().hex}"
    with files.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    files.move(draft, f"{inner_folder}/{name}")
