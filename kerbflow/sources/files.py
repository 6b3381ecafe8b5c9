"""File operations built on the Hadoop FileSystem API, so they support every URI scheme that Spark can read."""

import math
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# Spark's default minimum split size, and the approximate default row group size of Parquet writers.
_SMALLEST_SPLIT_BYTES = 4 * 2**20
_LARGEST_ROW_GROUP_BYTES = 128 * 2**20


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the entry names of a directory, or the name of a file. Yield nothing if the path does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if filesystem.exists(path):
        yield from (
            status.getPath().getName() for status in filesystem.listStatus(path)
        )


def ensure_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    filesystem, path = _resolve_hadoop_path(spark, temp_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return temp_dir


def rename(spark: SparkSession, source: str, target: str) -> None:
    filesystem, path = _resolve_hadoop_path(spark, source)
    if not filesystem.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or directory. Use only on paths that the caller wrote in this run."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.delete(path, True)


def size(spark: SparkSession, location: str) -> int:
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    create(spark, location, text.encode())


def create(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    temp_location = f"{location}.{uuid.uuid4().hex}.tmp"
    filesystem, path = _resolve_hadoop_path(spark, temp_location)
    with closing(filesystem.create(path)) as stream:
        stream.write(content)
    rename(spark, temp_location, location)


def estimate_read_parallelism(spark: SparkSession, location: str) -> int:
    """Estimate how many tasks can read a Parquet table in parallel. A row group cannot be split across tasks."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    summary = filesystem.getContentSummary(path)
    if summary.getDirectoryCount():
        return max(
            summary.getFileCount(), summary.getLength() // _LARGEST_ROW_GROUP_BYTES
        )
    with closing(
        spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            filesystem.getConf(), path
        )
    ) as reader:
        return min(
            len(reader.getRowGroups()),
            math.ceil(summary.getLength() / _SMALLEST_SPLIT_BYTES),
        )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
