"""Reports on archived traces: ingestion stages, dropped records and comparisons between runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators import traces
from kerbflow.operators.figures import reading_count, vehicle_count
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.operators.traces import (
    EMISSIONS,
    POSITIONS,
    READING_KEYS,
    TRACE_KINDS,
    TraceKind,
)
from kerbflow.schemas import TELEMETRY_FIELDS
from kerbflow.sources.storage import checkpoint, write_table
from kerbflow.sources.tables import read_landmarks, read_raw_table, read_traces


def count_vehicles_per_timestep(steps: DataFrame, kind: TraceKind) -> DataFrame:
    """Return the time and vehicle counts of each timestep in a trace, or nulls if the timestep cannot be parsed."""
    is_readable = F.col("timestamp").isNotNull()
    distinct_ids = F.array_distinct(F.array_compact(F.col("vehicles")["@id"]))
    return traces.parse_timesteps(steps, kind).select(
        F.lit(kind.name).alias("trace"),
        "step_id",
        "run_id",
        is_readable.alias("readable"),
        F.col("timestamp").alias("sim_time"),
        F.when(is_readable, F.size("vehicles"))
        .cast("bigint")
        .alias("vehicle_elements"),
        F.when(is_readable, F.size(distinct_ids)).cast("bigint").alias("distinct_ids"),
    )


def trace_timesteps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and vehicle counts of every timestep in both traces, including empty and malformed ones."""
    positions, emissions = read_traces(spark, data_dir)
    return count_vehicles_per_timestep(positions, POSITIONS).unionByName(
        count_vehicles_per_timestep(emissions, EMISSIONS)
    )


def position_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vehicle element in the position trace that has an ID, with its attributes as strings."""
    elements = traces.explode_vehicles(
        _read_timesteps(spark, data_dir, POSITIONS), POSITIONS
    )
    return elements.select(
        "run_id",
        "position_place.step_id",
        "position_place.element_no",
        "timestamp",
        "vehicle_id",
        "position.*",
    )


def superseded_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles with multiple position records at one timestamp, with the attributes kept by deduplication."""
    duplicates = _read_deduplicated_vehicles(spark, data_dir, POSITIONS).filter(
        F.col("position_elements") > 1
    )
    return duplicates.select(
        *READING_KEYS, F.col("position_elements").alias("elements"), "position.*"
    )


def typed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position trace as a typed table, one row per vehicle and timestamp. Invalid values become null."""
    return _select_typed_columns(
        _read_deduplicated_vehicles(spark, data_dir, POSITIONS), POSITIONS
    )


def typed_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emission trace as a typed table, one row per vehicle and timestamp. Invalid values become null."""
    return _select_typed_columns(
        _read_deduplicated_vehicles(spark, data_dir, EMISSIONS), EMISSIONS
    )


def joined_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the archived traces into a typed readings table, for analysis without publishing to a topic."""
    vehicles = traces.with_telemetry_fields(
        traces.join_traces(*_read_both_trace_timesteps(spark, data_dir))
    )
    return vehicles.filter("complete").select("run_id", *TELEMETRY_FIELDS)


def aligned_timesteps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timesteps kept by lockstep ingestion: those with the same ordinal and time in both traces."""
    pairs = traces.align_timesteps(*_read_numbered_timesteps(spark, data_dir))
    aligned = pairs.filter(F.col("fcd_time") == F.col("emission_time"))
    return aligned.select("run_id", "ordinal", F.col("fcd_time").alias("sim_time"))


def timestep_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timesteps where a run's two traces have different times at the same ordinal."""
    return traces.mismatched_timesteps(*_read_numbered_timesteps(spark, data_dir))


def trace_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a quarantine table of the attribute errors that prevent joined vehicle records from being published."""
    vehicles = traces.with_telemetry_fields(
        traces.join_traces(*_read_both_trace_timesteps(spark, data_dir))
    )
    return write_table(traces.find_attribute_errors(vehicles), output)


def reconcile_traces(position_steps: DataFrame, emission_steps: DataFrame) -> DataFrame:
    """Count the superseded, unmatched, rejected and published vehicle elements per run."""
    positions = traces.parse_valid_timesteps(position_steps, POSITIONS)
    emissions = traces.parse_valid_timesteps(emission_steps, EMISSIONS)
    vehicles = traces.with_telemetry_fields(
        traces.dedupe_vehicles(traces.union_traces(positions, emissions))
    )
    position_count = F.col("position_elements")
    emission_count = F.col("emission_elements")
    run_counts = vehicles.groupBy("run_id").agg(
        F.sum(position_count).alias("position_elements"),
        F.sum(emission_count).alias("emission_elements"),
        (
            F.sum(position_count + emission_count)
            - F.count("position")
            - F.count("emission")
        ).alias("superseded"),
        F.count_if(emission_count == 0).alias("position_only"),
        F.count_if(position_count == 0).alias("emission_only"),
        F.count_if(
            (position_count > 0) & (emission_count > 0) & ~F.col("complete")
        ).alias("rejected"),
        F.count_if("complete").alias("published"),
    )
    runs = (
        position_steps.select("run_id")
        .union(emission_steps.select("run_id"))
        .distinct()
    )
    return runs.join(run_counts, "run_id", "left").fillna(0)


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's vehicle element counts with their ingestion outcomes."""
    return reconcile_traces(*read_traces(spark, data_dir))


def compare_runs(readings: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Compute mean speed and CO2 per run and zone, and their ratios to the means of all other runs in that zone."""
    metrics = ("speed", "co2")
    sums = [F.sum(metric).alias(f"sum_{metric}") for metric in metrics]
    run_totals = checkpoint(
        zones.matches(readings)
        .groupBy("run_id", "zone")
        .agg(reading_count(), vehicle_count(), *sums)
    )
    additive_columns = ["reading_count", *(f"sum_{metric}" for metric in metrics)]
    zone_totals = run_totals.groupBy("zone").agg(
        *(F.sum(name).alias(f"all_{name}") for name in additive_columns)
    )

    def sum_other_runs(name: str) -> Column:
        return F.col(f"all_{name}") - F.col(name)

    run_means = {
        metric: F.col(f"sum_{metric}") / F.col("reading_count") for metric in metrics
    }
    baseline_means = {
        metric: F.try_divide(
            sum_other_runs(f"sum_{metric}"), sum_other_runs("reading_count")
        )
        for metric in metrics
    }
    return run_totals.join(zone_totals, "zone").select(
        "run_id",
        F.col("zone").alias("landmark"),
        "reading_count",
        "vehicle_count",
        *(run_means[metric].alias(f"avg_{metric}") for metric in metrics),
        *(
            F.try_divide(run_means[metric], baseline_means[metric]).alias(
                f"{metric}_ratio"
            )
            for metric in metrics
        ),
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's traffic and emissions at each landmark with all other runs."""
    return compare_runs(
        joined_traces(spark, data_dir), ZoneIndex(read_landmarks(spark, data_dir))
    )


def _read_timesteps(spark: SparkSession, data_dir: str, kind: TraceKind) -> DataFrame:
    return traces.parse_valid_timesteps(
        read_raw_table(spark, data_dir, f"{kind.name}_steps"), kind
    )


def _read_both_trace_timesteps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_timesteps(spark, data_dir, POSITIONS), _read_timesteps(
        spark, data_dir, EMISSIONS
    )


def _read_numbered_timesteps(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        traces.number_timesteps(
            traces.parse_valid_timesteps(traces.with_step_blocks(steps), kind).drop(
                "vehicles"
            )
        )
        for steps, kind in zip(read_traces(spark, data_dir), TRACE_KINDS)
    ]


def _read_deduplicated_vehicles(
    spark: SparkSession, data_dir: str, kind: TraceKind
) -> DataFrame:
    return traces.dedupe_vehicles(
        traces.explode_vehicles(_read_timesteps(spark, data_dir, kind), kind)
    )


def _select_typed_columns(vehicles: DataFrame, kind: TraceKind) -> DataFrame:
    return vehicles.select(
        *READING_KEYS, *(value.alias(name) for name, value in kind.values().items())
    )
