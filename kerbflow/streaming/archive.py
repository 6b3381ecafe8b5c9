"""Streaming jobs that build the telemetry history, with one row per vehicle and timestamp.

A correction or the matching record from the other trace can arrive arbitrarily late, which rules out a
watermark. The table holds the state instead: each batch appends its rows, and reads keep the latest per key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.operators import traces
from kerbflow.operators.ranking import latest_rows
from kerbflow.operators.telemetry import decode_telemetry
from kerbflow.operators.traces import READING_KEYS, TRACE_KINDS
from kerbflow.schemas import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    MEASURED_FIELDS,
    MESSAGE_SCHEMA,
    TELEMETRY_FIELDS,
    telemetry_schema,
)
from kerbflow.sources.maintained import BatchTable, MergedTable
from kerbflow.sources.storage import cached
from kerbflow.sources.tables import stream_telemetry, stream_raw_table
from kerbflow.sources.topics import run_id_column
from kerbflow.sources.trace_files import stream_trace_files, extract_timesteps
from kerbflow.streaming.runner import StreamRun, await_all, create_scratch_run


def archive_table(path: str) -> MergedTable:
    schema = f"run_id BIGINT, {telemetry_schema()}, {ARRIVAL_SCHEMA}"
    return MergedTable(
        f"{path}/readings", schema, _deduplicate_by_arrival, READING_KEYS
    )


def unusable_message_table(path: str) -> BatchTable:
    return BatchTable(f"{path}/unusable", MESSAGE_SCHEMA)


def start_archive(messages: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Upsert the last message to arrive per simulation run, vehicle and timestamp into :func:`archive_table`.

    Messages without a vehicle ID or timestamp are quarantined in :func:`unusable_message_table`.
    """
    table = archive_table(path)
    has_key = F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            table.add(batch.filter(has_key).drop("payload"))
            unusable_message_table(path).append(
                batch.filter(~has_key).select(*ARRIVAL_ORDER, "payload"), batch_id
            )

    run_id = F.zeroifnull(run_id_column(messages)).alias("run_id")
    unusable_payload = F.when(~has_key, F.col("payload")).alias("payload")
    decoded = decode_telemetry(messages).select(
        run_id, *TELEMETRY_FIELDS, *ARRIVAL_ORDER, unusable_payload
    )
    return run.for_each_batch(decoded, process_batch)


def telemetry_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the telemetry topic and return it as a typed table, deduplicated and with corrections applied."""
    output_path, run = create_scratch_run(spark)
    await_all(start_archive(stream_telemetry(spark, data_dir), output_path, run))
    return (
        archive_table(output_path)
        .read(spark)
        .select("vehicle_id", "timestamp", *MEASURED_FIELDS)
    )


def start_trace_join(
    position_steps: DataFrame, emission_steps: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Join two timestep streams into a table, allowing unbounded lag. Read it with :func:`joined_readings`."""
    table = _trace_join_table(path)
    return run.for_each_batch(
        _union_trace_elements(position_steps, emission_steps),
        lambda batch, _: table.add(batch),
    )


def start_trace_file_join(
    spark: SparkSession,
    positions_dir: str,
    emissions_dir: str,
    path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Like :func:`start_trace_join`, but read from two directories into which completed XML files are moved."""
    table = _trace_join_table(path)
    position_fragments, emission_fragments = (
        stream_trace_files(spark, location).withColumn("trace", F.lit(kind.name))
        for location, kind in zip((positions_dir, emissions_dir), TRACE_KINDS)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(
            _union_trace_elements(
                *(
                    extract_timesteps(batch.filter(F.col("trace") == kind.name))
                    for kind in TRACE_KINDS
                )
            )
        )

    return run.for_each_batch(
        position_fragments.union(emission_fragments), process_batch
    )


def joined_readings(spark: SparkSession, path: str) -> DataFrame:
    """Return the readings that have both a valid position record and a valid emission record."""
    return (
        _trace_join_table(path).read(spark).select("run_id", *TELEMETRY_FIELDS).dropna()
    )


def trace_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both traces incrementally as they are written, and return the resulting telemetry table."""
    output_path, run = create_scratch_run(spark)
    positions, emissions = (
        stream_raw_table(spark, data_dir, f"{kind.name}_steps") for kind in TRACE_KINDS
    )
    await_all(start_trace_join(positions, emissions, output_path, run))
    return joined_readings(spark, output_path)


def _deduplicate_by_arrival(readings: DataFrame) -> DataFrame:
    return latest_rows(readings, READING_KEYS, ARRIVAL_ORDER)


def _union_trace_elements(
    position_steps: DataFrame, emission_steps: DataFrame
) -> DataFrame:
    """Return one row per vehicle element with its source order and its trace's fields. Invalid values are null."""
    positions, emissions = (
        traces.explode_vehicles(traces.parse_valid_timesteps(steps, kind), kind)
        .withColumns(kind.values())
        .drop(kind.name)
        for steps, kind in zip((position_steps, emission_steps), TRACE_KINDS)
    )
    return positions.unionByName(emissions, allowMissingColumns=True)


def _trace_join_table(path: str) -> MergedTable:
    """Return the join table. It stores each side's source order, so only a later element can overwrite that side."""
    return MergedTable(
        path,
        f"run_id BIGINT, {telemetry_schema()}",
        _merge_latest_elements,
        READING_KEYS,
    )


def _merge_latest_elements(halves: DataFrame) -> DataFrame:
    latest_values = [
        F.max_by(name, kind.place).alias(name)
        for kind in TRACE_KINDS
        for name in (*kind.fields.values(), kind.place)
    ]
    return halves.groupBy(*READING_KEYS).agg(*latest_values)
