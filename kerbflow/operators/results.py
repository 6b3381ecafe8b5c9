"""Encoding and decoding of result messages, and the dashboard views built from them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import parse_instant, utc_text
from kerbflow.functions.numbers import finite, two_decimals
from kerbflow.functions.parsing import parse_json_object
from kerbflow.operators.columns import with_computed
from kerbflow.operators.ranking import latest_rows
from kerbflow.schemas import MEAN_COLUMNS, METRICS

RESULT_KEYS = ("processor", "location")
RESULT_VALUES = ("window_start", "window_end", "vehicle_count", *MEAN_COLUMNS)
RESULT_SCHEMA = (
    "processor STRING, location STRING, window_start STRING, window_end STRING, vehicle_count BIGINT, "
    + ", ".join(f"{name} DOUBLE" for name in MEAN_COLUMNS)
)

# Metric labels for map popups, in display order.
POPUP_LABELS = {
    "avg_speed": "Avg speed",
    "avg_co2": "CO2",
    "avg_co": "CO",
    "avg_hc": "HC",
    "avg_nox": "NOx",
    "avg_pmx": "PMx",
    "avg_noise": "Noise",
}

# Window bound formatters. Each takes a bound in whole seconds.
BOUND_STYLES = {
    "text": utc_text,
    "epoch_ms": lambda seconds: seconds * 1000,
    "seconds": lambda seconds: seconds,
}


@dataclass(frozen=True)
class Dialect:
    """The processor name and window bound format used in a job's result messages."""

    processor: str = "spark"
    bounds: str = "text"

    def __post_init__(self):
        if self.bounds not in BOUND_STYLES:
            raise ValueError(
                f"bounds must be one of {', '.join(BOUND_STYLES)}, not {self.bounds!r}"
            )


# The two dialects supported by consumers of the result topic.
TEXT_DIALECT = Dialect("spark", "text")
MILLISECOND_DIALECT = Dialect("flink", "epoch_ms")


def result_columns(
    dialect: Dialect, window_s: int, metrics: Sequence[str] = METRICS
) -> list[Column]:
    """Return the result fields, in wire format order, for a row of per-zone window aggregates."""
    format_bound = BOUND_STYLES[dialect.bounds]
    start = F.col("window_start")
    return [
        F.lit(dialect.processor).alias("processor"),
        format_bound(start).alias("window_start"),
        format_bound(start + window_s).alias("window_end"),
        F.col("zone").alias("location"),
        F.col("vehicle_count"),
        *(F.col(f"avg_{metric}") for metric in metrics),
    ]


def encode_results(
    aggregates: DataFrame,
    fields: Sequence[Column | str],
    keys: Sequence[str] = ("zone",),
) -> DataFrame:
    """Serialize ``fields`` to a JSON ``payload``, omitting nulls, and sort each key's rows by window.

    Consumers show the last result to arrive, so windows that close together must be emitted in order.
    Each key has one row per window, regardless of traffic volume.
    """
    ordered = aggregates.repartition(*keys).sortWithinPartitions("window_start")
    return ordered.withColumn(
        "payload", F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    )


def decode_results(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with the parsed result fields, dropping messages that lack a processor or location.

    Window bounds remain raw strings to support both dialects. Missing and mistyped fields are null.
    ``count_text`` is the raw vehicle count of any type, and ``count_is_number`` flags whether it is numeric.
    """
    parsed = F.col("_sent")
    count = F.col("_sent.vehicle_count")
    fallback_payload = F.when(count.isNull(), F.col("payload"))
    fallback_text, fallback_number = (
        parse_json_object(fallback_payload, f"STRUCT<vehicle_count {dtype}>")[
            "vehicle_count"
        ]
        for dtype in ("STRING", "DOUBLE")
    )
    return (
        with_computed(
            messages,
            {"_sent": parse_json_object(F.col("payload"), f"STRUCT<{RESULT_SCHEMA}>")},
        )
        .filter(parsed["processor"].isNotNull() & parsed["location"].isNotNull())
        .select(
            *(name for name in messages.columns if name != "payload"),
            *(f"_sent.{name}" for name in (*RESULT_KEYS, *RESULT_VALUES)),
            F.coalesce(count.cast("string"), fallback_text).alias("count_text"),
            (count.isNotNull() | finite(fallback_number).isNotNull()).alias(
                "count_is_number"
            ),
        )
        .withColumns({name: finite(F.col(name)) for name in MEAN_COLUMNS})
    )


def results_in_wire_format(
    messages: DataFrame, dialect: Dialect, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Decode one job's messages into a table whose columns match the wire format."""
    bound_type = "string" if dialect.bounds == "text" else "bigint"
    bounds = (F.col(name).cast(bound_type) for name in ("window_start", "window_end"))
    mean_cols = (f"avg_{metric}" for metric in metrics)
    return decode_results(messages).select(
        "processor", *bounds, "location", "vehicle_count", *mean_cols
    )


def bound_seconds(bound_col: str) -> Column:
    """Convert a decoded window bound of either dialect to whole seconds."""
    return F.floor(parse_instant(F.col(bound_col)) / 1000).alias(bound_col)


def latest_results(
    results: DataFrame, order: Sequence[str] = ("msg_offset",)
) -> DataFrame:
    """Return the last result to arrive per processor and location, even if its window is older.

    ``first_offset`` is the pair's minimum offset. The output can be fed back in with newer results.
    Offsets are ordered only within a topic partition; with several, pass ``("arrived_at", "msg_offset")``.
    """
    offset_col = "first_offset" if "first_offset" in results.columns else "msg_offset"
    return latest_rows(results, RESULT_KEYS, order, first_offset=F.min(offset_col))


def join_zone_coordinates(results: DataFrame, zones: DataFrame) -> DataFrame:
    """Add each zone's ``lat`` and ``lon``, dropping results for unknown zones."""
    return results.join(
        zones.select(F.col("zone").alias("location"), "lat", "lon"), "location"
    )


def zone_markers(geocoded_results: DataFrame) -> DataFrame:
    """Build one map marker per location, with a popup section per processor in order of first arrival."""
    raw_fields = [
        F.coalesce(name, F.lit(""))
        for name in ("window_start", "window_end", "count_text")
    ]
    section = F.concat_ws(
        "",
        F.format_string(
            "<b>%s</b><br>Window: %s - %s<br>Vehicles: %s<br>",
            F.upper("processor"),
            *raw_fields,
        ),
        *(
            F.concat(_format_metric(f"{label}: ", name), F.lit("<br>"))
            for name, label in POPUP_LABELS.items()
        ),
        F.lit("<hr>"),
    )
    sections = F.sort_array(
        F.collect_list(F.struct("first_offset", section.alias("html")))
    )["html"]
    return geocoded_results.groupBy("location", "lat", "lon").agg(
        F.col("location").alias("tooltip"),
        F.format_string("<h4>%s</h4>%s", "location", F.array_join(sections, "")).alias(
            "popup"
        ),
    )


def summary_line() -> Column:
    """Format a decoded result as a single log line, omitting missing fields."""
    return F.concat_ws(
        " | ",
        F.concat(F.lit("["), F.upper("processor"), F.lit("] "), "location"),
        F.when(F.col("count_is_number"), F.concat(F.lit("vehicles="), "count_text")),
        _format_metric("speed=", "avg_speed"),
        _format_metric("CO2=", "avg_co2"),
    )


def _format_metric(label: str, mean_col: str) -> Column:
    return F.concat(F.lit(label), two_decimals(F.col(mean_col)))
