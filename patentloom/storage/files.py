"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class UnfinishedWriteError(RuntimeError):
    """Raised when a table is still being rewritten, or its last rewrite was interrupted."""


class FilePart(NamedTuple):
    """The first ``length`` bytes of a file."""

    path: str
    length: int


def _hadoop(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _hadoop(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def parts(spark: SparkSession, folder: str) -> list[FilePart]:
    """List the non-empty part files in a Spark output folder, in partition order."""
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/part-*")
    part_files = [
        FilePart(status.getPath().toString(), status.getLen())
        for status in fs.globStatus(pattern)
    ]
    return sorted(
        (part for part in part_files if part.length),
        key=lambda part: (len(part.path), part.path),
    )


def concatenate(
    spark: SparkSession, pieces: Iterable[str | FilePart], target: str
) -> None:
    """Concatenate strings and file parts into one file, streaming the bytes instead of loading them into memory."""
    fs, target_path = resolve_hadoop_path(spark, target)
    copy = getattr(spark._jvm, "org.apache.commons.io.IOUtils").copyLarge
    with closing(fs.create(target_path)) as output:
        for piece in pieces:
            if isinstance(piece, str):
                output.write(piece.encode())
            else:
                with closing(fs.open(_hadoop(spark, "Path")(piece.path))) as source:
                    copy(source, output, 0, piece.length)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version identifier built from the file's size and modification time."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically on every cluster node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, overwriting any existing file at the target."""
    fs, target_path = resolve_hadoop_path(spark, target)
    _, source_path = resolve_hadoop_path(spark, source)
    if not fs.exists(target_path) and fs.rename(source_path, target_path):
        return
    rename_enum = _hadoop(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _hadoop(spark, "FileContext").getFileContext(fs.getUri(), fs.getConf())
    context.rename(source_path, target_path, options)


@contextmanager
def rewriting(spark: SparkSession, path: str) -> Iterator[None]:
    """Create an in-progress marker file next to the path, and remove it only if the ``with`` block succeeds."""
    fs, marker = resolve_hadoop_path(spark, f"{path}.unfinished")
    fs.create(marker).close()
    yield
    fs.delete(marker, False)


def require_finished(spark: SparkSession, path: str) -> None:
    """Raise :class:`UnfinishedWriteError` if the in-progress marker exists, to avoid reading a partial table."""
    if exists(spark, f"{path}.unfinished"):
        raise UnfinishedWriteError(
            f"{path} has not been written to the end; run the job that writes it again"
        )
