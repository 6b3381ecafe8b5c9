"""City-wide aggregations on a grid of 0.001-degree cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.geo import map_cell
from kerbflow.operators.areas import label_connected_cells
from kerbflow.operators.figures import (
    SLOW_SPEED,
    Windowing,
    is_slow,
    merged_means,
    partial_sums,
    vehicle_count,
    aggregate_by_window,
)
from kerbflow.operators.joins import LookupTable
from kerbflow.operators.readings import usable, filter_valid_coordinates
from kerbflow.schemas import COORDINATES
from kerbflow.sources.storage import checkpoint, write_table
from kerbflow.sources.tables import read_readings

CELL_KEYS = ["cell_x", "cell_y"]


def assign_grid_cells(readings: DataFrame, *required: str) -> DataFrame:
    """Filter to readings with valid coordinates and the ``required`` fields, adding ``cell_x`` and ``cell_y``."""
    valid_df = usable(filter_valid_coordinates(readings), *COORDINATES, *required)
    return valid_df.withColumns(
        {"cell_x": map_cell(F.col("longitude")), "cell_y": map_cell(F.col("latitude"))}
    )


def emission_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the heat map table: vehicle count, speed, emissions and noise per cell and 15-minute window."""
    readings = assign_grid_cells(read_readings(spark, data_dir), "sim_time")
    return write_table(
        aggregate_by_window(readings, CELL_KEYS, Windowing.tumbling(900)), output
    )


def find_congested_areas(
    readings: DataFrame, min_readings: int = 10, slow_speed: float = SLOW_SPEED
) -> DataFrame:
    """Find connected components of low-speed cells, each identified by its minimum ``(cell_x, cell_y)``."""
    total_readings = F.sum("reading_count").alias("reading_count")
    partials = checkpoint(
        assign_grid_cells(readings, "speed")
        .groupBy(*CELL_KEYS, "vehicle_id")
        .agg(*partial_sums(["speed"]))
    )
    cells = (
        partials.groupBy(CELL_KEYS)
        .agg(total_readings, *merged_means(["speed"]))
        .filter(F.col("reading_count") >= min_readings)
    )
    slow_cells = LookupTable(
        label_connected_cells(cells.filter(is_slow(F.col("avg_speed"), slow_speed)))
    )
    areas = slow_cells.rows.groupBy("area").agg(
        F.min(F.struct(*CELL_KEYS)).alias("least"), F.count("*").alias("cell_count")
    )
    traffic = (
        slow_cells.join_to(partials, CELL_KEYS)
        .groupBy("area")
        .agg(total_readings, vehicle_count(), *merged_means(["speed"]))
    )
    return areas.join(traffic, "area").select(
        "least.*", "cell_count", "reading_count", "vehicle_count", "avg_speed"
    )


def congestion_hotspots(
    spark: SparkSession, data_dir: str, slow_speed: float = SLOW_SPEED
) -> DataFrame:
    """Report connected areas of slow traffic across the city."""
    return find_congested_areas(read_readings(spark, data_dir), slow_speed=slow_speed)
