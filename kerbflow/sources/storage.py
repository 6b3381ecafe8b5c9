"""Storage for intermediate data that survives executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Name prefixes of the data and metadata files that Spark writes.
_TABLE_FILE_PREFIXES = ("part-", "_")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    return files.temporary_folder(spark, shared_folder(spark), f"kerbflow-{label}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame in shared storage and truncate its lineage."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            create_scratch_folder(frame.sparkSession, "checkpoints")
        )
    return frame.checkpoint()


def measured_checkpoint(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return a :func:`checkpoint` of the DataFrame and global aggregates computed in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed, observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def write_table(
    frame: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame as a Parquet table, by default to a scratch directory, and read it back.

    Overwrites an existing table. Raises ``FileExistsError`` if the path contains anything else.
    """
    spark = frame.sparkSession
    if path is None:
        path = f"{create_scratch_folder(spark, 'table')}/rows"
    elif not all(
        name.startswith(_TABLE_FILE_PREFIXES) for name in files.list_names(spark, path)
    ):
        raise FileExistsError(
            f"{path} holds something other than a table that Spark wrote"
        )
    frame.write.mode("overwrite").parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_dataframe(spark, [], schema)
    )


def create_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows. Uses Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
