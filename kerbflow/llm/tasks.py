"""Helpers for running Python functions in Spark tasks on size-limited Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.sources import files
from kerbflow.sources.storage import create_scratch_folder

Columns = Mapping[str, Iterable]

BATCH_BYTES = 4 * 2**20
_PACKAGE = "kerbflow"
# Spark defaults to 64 MB per batch, and the JVM and the Python worker each hold two batches per task.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 7 * 2**20


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition in batches of at most ``batch_bytes``. An oversized row gets its own batch."""
    spark_schema, arrow_schema = _prepare_execution(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused, so release freed memory to keep it from adding to the next task's peak usage.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like :func:`map_partitions`, but apply ``func`` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each whole group. The caller is responsible for limiting group size."""
    spark_schema, arrow_schema = _prepare_execution(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), spark_schema
    )


def _split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > batch_bytes:
        middle = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, middle), batch_bytes)
        yield from _split_batch(batch.slice(middle), batch_bytes)
    elif batch.num_rows:
        yield batch


def _prepare_execution(
    spark: SparkSession, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    _ship_package(spark.sparkContext)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


@cache
def _ship_package(context: SparkContext) -> None:
    """Distribute this package as a zip file so executors can import it without having it installed."""
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source.read_bytes())
    zip_path = (
        f"{create_scratch_folder(spark, 'code')}/{_PACKAGE}-{uuid.uuid4().hex}.zip"
    )
    files.create(spark, zip_path, buffer.getvalue())
    context.addPyFile(zip_path)


def _iter_source_files(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
