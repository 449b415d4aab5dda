"""Lightweight file and metadata operations on the Hadoop file system that Spark uses."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def split(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into its parent folder and base name. The root is its own parent."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    hadoop_path = filesystem.makeQualified(hadoop_path)
    return (
        hadoop_path if hadoop_path.isRoot() else hadoop_path.getParent()
    ).toString(), hadoop_path.getName()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def iter_child_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the names of a folder's direct children, or nothing if it is missing."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if filesystem.exists(hadoop_path):
        children = filesystem.listStatusIterator(hadoop_path)
        while children.hasNext():
            yield children.next().getPath().getName()


def create(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, using Spark's checkpoint file manager."""
    class_name = (
        "org.apache.spark.sql.execution.streaming.checkpointing.CheckpointFileManager"
    )
    _, hadoop_path = _resolve_path(spark, path)
    manager = getattr(spark._jvm, class_name).create(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    manager.mkdirs(hadoop_path.getParent())
    stream = manager.createAtomic(hadoop_path, True)
    stream.write(text.encode())
    stream.close()


class HadoopTree:
    """Thread-safe access to the files under a root folder, by relative path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._filesystem, self._root = _resolve_path(spark, root)
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._rename = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").rename
        rename_options = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        self._replacing = spark.sparkContext._gateway.new_array(rename_options, 1)
        self._replacing[0] = rename_options.OVERWRITE

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._filesystem.exists(self._path_type(self._root, path))

    def names(self, folder: str) -> list[str]:
        """Return the names of a folder's direct children, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        statuses = self._filesystem.listStatus(self._path_type(self._root, folder))
        return [status.getPath().getName() for status in statuses]

    def entries(self, folder: str) -> Iterator[tuple[str, bool, int | None, int]]:
        """Lazily yield metadata for a folder's direct children, or nothing if it is missing.

        Each tuple is (path, is_file, size in bytes or None for a folder, mtime in microseconds).
        """
        hadoop_path = self._path_type(self._root, f"./{folder}")
        if self._filesystem.exists(hadoop_path):
            children = self._filesystem.listStatusIterator(hadoop_path)
            while children.hasNext():
                status = children.next()
                path = posixpath.join(folder, status.getPath().getName())
                is_file = status.isFile()
                n_bytes = status.getLen() if is_file else None
                yield path, is_file, n_bytes, status.getModificationTime() * 1000

    def move(self, source_path: str, target_path: str) -> None:
        """Move a file, overwriting any existing file at the target path."""
        source, target = (
            self._path_type(self._root, path) for path in (source_path, target_path)
        )
        self._filesystem.mkdirs(target.getParent())
        self._rename(self._filesystem, source, target, self._replacing)


class TemporaryFolder:
    """A uniquely named temporary folder, deleted by `discard` or when the application exits."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "studylog"
    ) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._filesystem, self._location = _resolve_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Recursively delete the temporary folder."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
