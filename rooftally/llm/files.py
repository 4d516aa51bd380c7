"""Direct file I/O from Spark tasks, on a shared mount or any file system that Arrow supports."""

import contextlib
import os
import posixpath
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem, copy_files
from pyspark import SparkFiles


def locate(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style location to an Arrow file system and a path."""
    return FileSystem.from_uri(urllib.parse.quote(location, safe=":/@"))


@contextlib.contextmanager
def published(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or retried tasks never expose partial output."""
    file_system, path = locate(location)
    file_system.create_dir(posixpath.dirname(path))
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        yield stream
    file_system.move(temp_path, path)


def read_bytes(location: str) -> bytes:
    file_system, path = locate(location)
    with file_system.open_input_file(path) as file:
        return file.read()


def memory_map_file(location: str) -> pa.Buffer:
    """Memory-map an immutable file, so that all workers on a machine share its pages.

    Files on a mount are mapped in place. Remote files are first downloaded, once per executor, to
    that executor's `SparkFiles` root directory.
    """
    file_system, path = locate(location)
    if not isinstance(file_system, LocalFileSystem):
        cache_path = os.path.join(
            SparkFiles.getRootDirectory(), xxhash.xxh3_128_hexdigest(location)
        )
        if not os.path.exists(cache_path):
            temp_path = os.path.abspath(f"{cache_path}-{uuid.uuid4().hex}")
            copy_files(path, temp_path, source_filesystem=file_system)
            os.replace(temp_path, cache_path)
        path = cache_path
    with pa.memory_map(path) as mapped:
        return mapped.read_buffer()
