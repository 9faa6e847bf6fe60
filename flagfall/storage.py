"""Paths on any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path. Handles only metadata and small text files, never table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def resolve(self, path: str) -> Location:
        """Resolve ``path`` against this directory, unless it is absolute or has a URI scheme."""
        return (
            Location(self.spark, path)
            if re.match(r"([\w+.-]+:)?/", path)
            else self / path
        )

    @cached_property
    def hadoop_path(self) -> JavaObject:
        # Dotted attribute access would make one JVM round trip per name component.
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def uri(self) -> str:
        """The URI form of a fully qualified path, matching Spark's ``_metadata.file_path``."""
        return (
            Location(self.spark, self.hadoop_path.toString())
            .hadoop_path.toUri()
            .toString()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def parquet_totals(self) -> tuple[int, int]:
        """Return the row count and uncompressed size in bytes from a Parquet file's footer."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(
            self.spark._jsc.hadoopConfiguration(), self.hadoop_path
        )
        row_groups = footer.getBlocks().toArray()
        return sum(g.getRowCount() for g in row_groups), sum(
            g.getTotalByteSize() for g in row_groups
        )

    def children(self) -> list[Location]:
        """List fully qualified directory entries, sorted by name. For a file, list just itself."""
        if not self.exists():
            return []
        statuses = self.file_system.listStatus(self.hadoop_path)
        paths = sorted(status.getPath().toString() for status in statuses)
        return [Location(self.spark, path) for path in paths]

    def visible_children(self) -> list[Location]:
        """List the entries Spark reads, skipping metadata entries prefixed with ``_`` or ``.``."""
        return [
            child for child in self.children() if not child.name.startswith(("_", "."))
        ]

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")
