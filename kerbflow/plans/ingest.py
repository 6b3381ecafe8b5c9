"""Ingest position and emission traces into a telemetry topic."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators import traces
from kerbflow.operators.telemetry import encode_telemetry
from kerbflow.operators.traces import EMISSIONS, POSITIONS, READING_KEYS, TRACE_KINDS
from kerbflow.plans.publishing import publish_telemetry
from kerbflow.schemas import MEASURED_FIELDS, TELEMETRY_FIELDS
from kerbflow.sources.storage import create_scratch_folder, write_table
from kerbflow.sources.tables import read_traces
from kerbflow.sources.topics import FolderTopic, Topic
from kerbflow.sources.trace_files import read_trace_files


@dataclass(frozen=True)
class IngestOptions:
    """Options for trace ingestion.

    ``limit`` caps the number of readings published per run. ``lockstep`` pairs timesteps by ordinal
    position instead of by time, and never realigns the traces. ``strict`` fails before publishing
    if any joined vehicle has an invalid attribute; otherwise only those records are rejected.
    ``stretch_s`` publishes in batches of that many simulation seconds, for live streaming consumers.
    """

    limit: int | None = None
    lockstep: bool = False
    strict: bool = False
    stretch_s: float | None = None

    def __post_init__(self):
        if self.limit is not None:
            traces.validate_limit(self.limit)


@dataclass(frozen=True)
class IngestReport:
    """Result of an ingestion. ``mismatches`` is None unless it ran in lockstep mode."""

    published: int
    readings: DataFrame
    rejects: DataFrame
    mismatches: DataFrame | None


class InvalidTraceError(ValueError):
    """Raised in strict mode when a joined vehicle has a missing or non-numeric attribute."""


def ingest_files(
    spark: SparkSession,
    positions_path: str,
    emissions_path: str,
    topic: Topic,
    options: IngestOptions = IngestOptions(),
    quarantine: str | None = None,
) -> IngestReport:
    """Read the position and emission XML files and ingest them with :func:`ingest_steps`."""
    position_steps = read_trace_files(spark, positions_path)
    emission_steps = read_trace_files(spark, emissions_path)
    return ingest_steps(position_steps, emission_steps, topic, options, quarantine)


def ingest_steps(
    position_steps: DataFrame,
    emission_steps: DataFrame,
    topic: Topic,
    options: IngestOptions = IngestOptions(),
    quarantine: str | None = None,
) -> IngestReport:
    """Join two traces on run, time and vehicle, and publish one message per reading.

    If a ``quarantine`` directory is given, rejects and mismatches are also written there as tables.
    """
    if options.lockstep or options.limit is not None:
        position_steps = traces.with_step_blocks(position_steps)
        emission_steps = traces.with_step_blocks(emission_steps)
    positions = traces.parse_valid_timesteps(position_steps, POSITIONS)
    emissions = traces.parse_valid_timesteps(emission_steps, EMISSIONS)
    join_keys, mismatches = READING_KEYS, None
    if options.lockstep:
        positions = traces.number_timesteps(positions)
        emissions = traces.number_timesteps(emissions)
        join_keys = (*join_keys, "ordinal")
        mismatches = traces.mismatched_timesteps(positions, emissions)

    vehicles = _materialize_vehicles(
        traces.with_telemetry_fields(
            traces.join_traces(positions, emissions, join_keys)
        ),
        join_keys,
        options,
    )
    rejects = traces.find_attribute_errors(vehicles)
    if quarantine:
        rejects = write_table(rejects, f"{quarantine}/rejects")
    if quarantine and options.lockstep:
        mismatches = write_table(mismatches, f"{quarantine}/mismatches")
    if options.strict and (error := rejects.first()):
        error_context = (
            f"run {error.run_id}, time {error.sim_time}, vehicle {error.vehicle_id!r}"
        )
        raise InvalidTraceError(
            f"{error_context}: {error.attribute} is {error.problem}"
        )

    readings = vehicles.filter("complete")
    if options.limit is not None:
        readings = traces.first_readings(readings, options.limit)
    sequence_columns = [
        name for name in ("ordinal", "reading_no") if name in readings.columns
    ]
    readings = readings.select("run_id", *sequence_columns, *TELEMETRY_FIELDS)
    published_count = publish_telemetry(
        readings.select("run_id", "timestamp", encode_telemetry()),
        topic,
        options.stretch_s,
    )
    return IngestReport(published_count, readings, rejects, mismatches)


def ingest_first_readings(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Publish the first ``limit`` readings of each run as a short, reproducible test stream."""
    topic = FolderTopic(create_scratch_folder(spark, "telemetry"))
    return ingest_steps(
        *read_traces(spark, data_dir), topic, IngestOptions(limit=limit)
    ).readings


def ingest_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all readings from the archived traces and count the topic's messages per run."""
    topic = FolderTopic(create_scratch_folder(spark, "telemetry"))
    ingest_steps(*read_traces(spark, data_dir), topic)
    return topic.read(spark).groupBy("run_id").agg(F.count("*").alias("published"))


def _materialize_vehicles(
    vehicles: DataFrame, join_keys: Sequence[str], options: IngestOptions
) -> DataFrame:
    """Materialize the columns needed for validation and publishing, so the XML is parsed and joined only once."""
    invalid_raw_columns = [
        F.when(~F.col("complete"), F.col(kind.name)).alias(kind.name)
        for kind in TRACE_KINDS
    ]
    sort_columns = [] if options.limit is None else ["position_first_place"]
    return write_table(
        vehicles.select(
            *join_keys,
            *MEASURED_FIELDS,
            "complete",
            *invalid_raw_columns,
            *sort_columns,
        )
    )
