"""File system operations that Spark's readers and writers do not provide."""

import contextlib
import itertools
import urllib.parse
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.location: str = self._path.toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this directory."""
        return [
            self._relative(match)
            for match in self._fs.globStatus(self._child(pattern)) or []
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last match of `glob(pattern)` without fetching the other names from the JVM."""
        matches = self._fs.globStatus(self._child(pattern))
        return self._relative(matches[-1]) if matches else None

    def size_in_bytes(self, name: str) -> int:
        return self._fs.getFileStatus(self._child(name)).getLen()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextlib.contextmanager
    def reading(self, name: str) -> Iterator[Callable[[int], bytes]]:
        """Open a file and yield a function that reads its next n bytes, decompressing by file extension."""
        path = self._child(name)
        with contextlib.closing(self._fs.open(path)) as raw_stream:
            codec = self._codecs.getCodec(path)
            with contextlib.closing(
                codec.createInputStream(raw_stream) if codec else raw_stream
            ) as stream:
                yield stream.readNBytes

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise `FileExistsError` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory; raise `FileExistsError` if the target already exists."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{self.location}/{new_name}")

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @cached_property
    def _codecs(self):
        factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        return factory(self._fs.getConf())

    def _relative(self, status) -> str:
        return status.getPath().toString()[len(self.location) + 1 :]

    def _child(self, name: str):
        return self._new_path(self._path, name)


def files_within_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the input files of `df` total at most `max_bytes`, short-circuiting once exceeded."""
    files = [urllib.parse.unquote(uri) for uri in df.inputFiles()]
    if not files:
        return df.isEmpty()
    sizes = map(Folder(df.sparkSession, files[0]).size_in_bytes, files)
    return all(total <= max_bytes for total in itertools.accumulate(sizes))
