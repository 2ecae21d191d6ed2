"""Folder listing and small-file I/O for any file system the session can access.

Everything goes through Hadoop's ``FileSystem``, so local, ``hdfs://`` and ``s3a://`` paths behave alike
and use the cluster's own credentials.
"""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, name: str) -> Any:
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, because Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths that match ``pattern``, relative to ``folder`` and sorted by code point."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per path.
    paths = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = (
        get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in joined.split("\0"))


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute, URL-encoded URI in the format of Spark's ``_metadata.file_path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, qualified_path = resolve_hadoop_path(
        spark, fs.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, if they don't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class OutputFile:
    """An output stream wrapper for appending text and the contents of other files."""

    def __init__(self, spark: SparkSession, stream: Any) -> None:
        self._spark = spark
        self._stream = stream

    def write(self, text: str) -> None:
        """Append text, encoded as UTF-8."""
        self._stream.write(text.encode())

    def copy_from(self, path: str, skip_bytes: int = 0) -> int:
        """Append another file without loading it into memory, and return the number of bytes copied."""
        fs, hadoop_path = resolve_hadoop_path(self._spark, path)
        with closing(fs.open(hadoop_path)) as source:
            source.readNBytes(skip_bytes)
            return source.transferTo(self._stream)


@contextmanager
def create(spark: SparkSession, path: str) -> Iterator[OutputFile]:
    """Open ``path`` for writing, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        yield OutputFile(spark, stream)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    with create(spark, path) as output:
        output.write(text)
