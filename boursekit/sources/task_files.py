"""Direct file I/O from Spark tasks, for formats that have no Spark data source.

Paths must be fully qualified and on a file system that Arrow supports: local, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def open_file(path: str) -> pa.NativeFile:
    """Open a fully qualified path for random-access reads."""
    file_system, location = _locate(path)
    return file_system.open_input_file(location)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task leaves no partial file at `path`."""
    file_system, location = _locate(path)
    folder = location.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, location)


def _locate(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
