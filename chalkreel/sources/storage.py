"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._locate(name))

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order."""
        if not self._files.exists(self._locate()):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate())
        )

    def fingerprint(self) -> list:
        """Return a fingerprint that changes when any file at or under this path is added, removed or rewritten."""
        if self.has_file(""):
            status = self._files.getFileStatus(self._locate())
            return [self.path, status.getLen(), status.getModificationTime()]
        files_df = self._spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        return [
            self.path,
            *files_df.selectExpr(
                "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
            ).first(),
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._locate(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield a temporary subdirectory path and delete it recursively on exit."""
        name = uuid.uuid4().hex
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._locate(name), True)

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")


def read_first_lines(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Read the first non-blank line of each UTF-8 file. Compressed files are supported."""
    # A JVM class lookup is slower than reading a line, so resolve the classes once for all files.
    hadoop = spark._jvm.org.apache.hadoop
    io = spark._jvm.java.io
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_cls = hadoop.fs.Path
    buffered_reader_cls = io.BufferedReader
    stream_reader_cls = io.InputStreamReader
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def read_first_line(path: str) -> str:
        hadoop_path = path_cls(path)
        stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
        try:
            codec = codec_factory.getCodec(hadoop_path)
            reader = buffered_reader_cls(
                stream_reader_cls(
                    codec.createInputStream(stream) if codec else stream, "UTF-8"
                )
            )
            return next(
                (line for line in iter(reader.readLine, None) if line.strip()), ""
            ).removeprefix("\ufeff")
        finally:
            stream.close()

    with ThreadPoolExecutor() as pool:
        return list(pool.map(read_first_line, paths))
