"""Parse the position and emission XML traces of a simulation run and join them into readings.

A trace is a table of steps (``run_id, step_id, step_xml``) with one ``timestep`` element per row,
ordered by ``step_id``. An optional ``block`` column splits a run into contiguous ranges and takes
precedence over ``step_id`` when sorting. Steps read from files always have a ``block``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.markup import prefix_case_conflicts
from kerbflow.functions.numbers import parse_number
from kerbflow.operators.columns import with_computed
from kerbflow.operators.sequences import with_row_number
from kerbflow.operators.skew import with_blocks
from kerbflow.schemas import TEXT_FIELDS
from kerbflow.sources.storage import checkpoint

READING_KEYS = ("run_id", "timestamp", "vehicle_id")

# Up to this threshold, Spark applies the per-run limit within each task before the shuffle.
_SMALL_LIMIT_THRESHOLD = 1000


@dataclass(frozen=True)
class TraceKind:
    """A trace type (position or emission) and its mapping from vehicle attributes to telemetry fields."""

    name: str
    fields: Mapping[str, str]

    @property
    def place(self) -> str:
        return f"{self.name}_place"

    def values(self) -> dict[str, Column]:
        """Parse the raw attributes in column ``name`` into telemetry fields. Missing or invalid values are null."""
        raw_values = {
            field: F.col(self.name)[attribute]
            for attribute, field in self.fields.items()
        }
        return {
            field: value if field in TEXT_FIELDS else parse_number(value)
            for field, value in raw_values.items()
        }


POSITIONS = TraceKind(
    "position", {"x": "longitude", "y": "latitude", "speed": "speed", "lane": "lane"}
)
EMISSIONS = TraceKind(
    "emission",
    {
        "CO2": "co2",
        "CO": "co",
        "HC": "hc",
        "NOx": "nox",
        "PMx": "pmx",
        "noise": "noise",
    },
)
TRACE_KINDS = (POSITIONS, EMISSIONS)


def with_step_blocks(steps: DataFrame) -> DataFrame:
    """Add a ``block`` column if missing, so that a long run can be numbered in parallel."""
    return (
        steps
        if "block" in steps.columns
        else with_blocks(steps, "step_id", steps.count())
    )


def parse_timesteps(steps: DataFrame, kind: TraceKind) -> DataFrame:
    """Parse each step's XML and return ``run_id, block, step_id, timestamp, vehicles``.

    ``timestamp`` is null unless the step is a single well-formed ``timestep`` with a numeric time.
    Attributes are read as strings, so ids like ``007`` are preserved and a bad number affects only its vehicle.
    XML names are case-sensitive regardless of the session configuration.
    """
    if "block" not in steps.columns:
        steps = steps.withColumn("block", F.lit(0))
    attributes = ", ".join(f"`@{name}` STRING" for name in ("id", *kind.fields))
    schema = f"timestep ARRAY<STRUCT<`@time` STRING, vehicle ARRAY<STRUCT<{attributes}>>>>, _VALUE STRING"
    step_xml = prefix_case_conflicts(
        F.col("step_xml"), ("timestep", "vehicle"), ("time", "id", *kind.fields)
    )
    # from_xml ignores the root element's name and any trailing content, so wrap the step in a synthetic root.
    document = F.from_xml(
        F.concat(F.lit("<step>"), step_xml, F.lit("</step>")),
        schema,
        {"attributePrefix": "@", "ignoreSurroundingSpaces": "false"},
    )
    is_single_timestep = (F.size("_document.timestep") == 1) & F.col(
        "_document._VALUE"
    ).isNull()
    timestep = F.get("_document.timestep", 0)
    return with_computed(steps, {"_document": document}).select(
        "run_id",
        "block",
        "step_id",
        F.when(is_single_timestep, parse_number(timestep["@time"])).alias("timestamp"),
        F.coalesce(timestep["vehicle"], F.array()).alias("vehicles"),
    )


def parse_valid_timesteps(steps: DataFrame, kind: TraceKind) -> DataFrame:
    return parse_timesteps(steps, kind).filter(F.col("timestamp").isNotNull())


def explode_vehicles(timesteps: DataFrame, kind: TraceKind) -> DataFrame:
    """Explode timesteps into one row per vehicle element, dropping elements without an id.

    Raw attributes are stored in a struct named after the trace. ``<trace>_place`` is a sort key
    that preserves the original element order within a run.
    """
    passthrough_cols = [
        name
        for name in timesteps.columns
        if name not in ("block", "step_id", "vehicles")
    ]
    element = F.col("element")
    return (
        timesteps.select(
            *passthrough_cols,
            "block",
            "step_id",
            F.posexplode("vehicles").alias("element_no", "element"),
        )
        .filter(element["@id"].isNotNull())
        .select(
            *passthrough_cols,
            element["@id"].alias("vehicle_id"),
            F.struct("block", "step_id", "element_no").alias(kind.place),
            F.struct(*(element[f"@{name}"].alias(name) for name in kind.fields)).alias(
                kind.name
            ),
        )
    )


def union_traces(positions: DataFrame, emissions: DataFrame) -> DataFrame:
    """Union the vehicle elements from both traces' valid timesteps, filling the other trace's columns with null."""
    elements = explode_vehicles(positions, POSITIONS)
    return elements.unionByName(
        explode_vehicles(emissions, EMISSIONS), allowMissingColumns=True
    )


def dedupe_vehicles(
    elements: DataFrame, keys: Sequence[str] = READING_KEYS
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last element of each trace present in ``elements``.

    Adds ``<trace>_first_place`` (the key's first occurrence) and ``<trace>_elements`` (its occurrence count).
    """
    aggregates = [
        aggregate
        for kind in TRACE_KINDS
        if kind.name in elements.columns
        for aggregate in (
            F.max_by(kind.name, kind.place).alias(kind.name),
            F.min(kind.place).alias(f"{kind.name}_first_place"),
            F.count(kind.place).alias(f"{kind.name}_elements"),
        )
    ]
    return elements.groupBy(*keys).agg(*aggregates)


def join_traces(
    positions: DataFrame, emissions: DataFrame, keys: Sequence[str] = READING_KEYS
) -> DataFrame:
    """Inner-join the two traces on ``keys``. One aggregation deduplicates and joins them in a single shuffle."""
    return dedupe_vehicles(union_traces(positions, emissions), keys).dropna(
        subset=[POSITIONS.name, EMISSIONS.name]
    )


def with_telemetry_fields(vehicles: DataFrame) -> DataFrame:
    """Add the ten measured telemetry fields to joined vehicles, plus a ``complete`` flag set when none is null."""
    field_cols = POSITIONS.values() | EMISSIONS.values()
    is_complete = reduce(and_, (F.col(name).isNotNull() for name in field_cols))
    return with_computed(vehicles, field_cols).withColumn("complete", is_complete)


def find_attribute_errors(vehicles: DataFrame) -> DataFrame:
    """Return one row per missing or non-numeric attribute in the output of :func:`with_telemetry_fields`."""
    checks = [
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.col(kind.name)[attribute].alias("raw_text"),
            F.col(field).isNull().alias("faulty"),
        )
        for kind in TRACE_KINDS
        for attribute, field in kind.fields.items()
    ]
    error_type = F.when(F.col("raw_text").isNull(), "missing").otherwise("not_numeric")
    return (
        vehicles.filter(~F.col("complete"))
        .select(
            "run_id",
            F.col("timestamp").alias("sim_time"),
            "vehicle_id",
            F.inline(F.array(*checks)),
        )
        .filter("faulty")
        .select(
            "run_id",
            "sim_time",
            "vehicle_id",
            "attribute",
            error_type.alias("problem"),
            "raw_text",
        )
    )


def number_timesteps(timesteps: DataFrame) -> DataFrame:
    """Add ``ordinal``, a 1-based timestep number within each run. Checkpointing avoids parsing the XML again."""
    return with_row_number(checkpoint(timesteps), ["run_id"], "step_id", "ordinal")


def align_timesteps(positions: DataFrame, emissions: DataFrame) -> DataFrame:
    """Inner-join two numbered traces by run and ordinal, returning ``run_id, ordinal, fcd_time, emission_time``."""
    left = positions.select("run_id", "ordinal", F.col("timestamp").alias("fcd_time"))
    right = emissions.select(
        "run_id", "ordinal", F.col("timestamp").alias("emission_time")
    )
    return left.join(right, ["run_id", "ordinal"])


def mismatched_timesteps(positions: DataFrame, emissions: DataFrame) -> DataFrame:
    """Return the aligned timesteps whose timestamps differ between the two traces."""
    return align_timesteps(positions, emissions).filter(
        F.col("fcd_time") != F.col("emission_time")
    )


def validate_limit(limit: int) -> None:
    if type(limit) is not int or limit < 0:
        raise ValueError(
            f"the limit must be a whole number that is not negative, not {limit!r}"
        )


def first_readings(readings: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` readings of each run in position trace order, numbered by ``reading_no``."""
    validate_limit(limit)
    if limit <= _SMALL_LIMIT_THRESHOLD:
        run_window = Window.partitionBy("run_id").orderBy("position_first_place")
        numbered = readings.withColumn("reading_no", F.row_number().over(run_window))
    else:
        checkpointed = checkpoint(
            readings.withColumn("block", F.col("position_first_place.block"))
        )
        numbered = with_row_number(
            checkpointed, ["run_id"], "position_first_place", "reading_no"
        )
    return numbered.filter(F.col("reading_no") <= limit).select(
        *readings.columns, F.col("reading_no").cast("bigint")
    )
