"""Propose locations for circular monitoring zones based on where traffic is stationary."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.geo import (
    EARTH_RADIUS_M,
    MAP_CELLS_PER_DEGREE,
    haversine_distance,
)
from kerbflow.operators.coverage import Pick, top_candidates, greedy_cover
from kerbflow.operators.figures import STATIONARY_SPEED
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.plans.city_grid import CELL_KEYS, assign_grid_cells
from kerbflow.schemas import COORDINATES
from kerbflow.sources.storage import checkpoint, create_dataframe
from kerbflow.sources.tables import LANDMARK_RADIUS_M, read_readings, landmarks_to_zones

# Zone placement uses reading counts per patch, a subcell one quarter the width of a grid cell.
_PATCHES_PER_CELL = 4
_CELL_HEIGHT_M = math.radians(1 / MAP_CELLS_PER_DEGREE) * EARTH_RADIUS_M


def propose_landmarks(readings: DataFrame, count: int = 16) -> DataFrame:
    """Propose centres for up to ``count`` landmark zones that cover as many stationary readings as possible.

    Candidates are grid cell centres, scored by the patches fully contained in their radius and
    selected greedily. A zone fully covers its own cell, so the densest cells are used instead
    when they outscore the greedy selection. The reported counts are exact.
    """
    spark = readings.sparkSession
    stationary_readings = assign_grid_cells(readings, "speed").filter(
        F.col("speed") < STATIONARY_SPEED
    )
    weighted_points = checkpoint(
        stationary_readings.groupBy(*COORDINATES, *CELL_KEYS).agg(
            F.count("*").alias("weight")
        )
    )

    greedy_picks = greedy_cover(_find_covered_patches(weighted_points), count)
    densest_picks = top_candidates(
        weighted_points.withColumn("candidate", _encode_candidate_id()), count
    )
    zones = _build_candidate_zones(
        spark,
        max(
            greedy_picks,
            densest_picks,
            key=lambda picks: sum(pick.gain for pick in picks),
        ),
    )

    coverage = (
        ZoneIndex(zones)
        .nearest(weighted_points)
        .groupBy("zone")
        .agg(F.sum("weight").alias("covered_count"))
    )
    proposals = (
        coverage.join(zones, "zone")
        .orderBy("zone")
        .select("lat", "lon", "covered_count")
        .take(count)
    )
    return create_dataframe(
        spark,
        [
            (proposal_no, *proposal)
            for proposal_no, proposal in enumerate(proposals, start=1)
        ],
        "proposal_no INT, lat DOUBLE, lon DOUBLE, covered_count BIGINT",
    )


def landmark_proposals(
    spark: SparkSession, data_dir: str, count: int = 16
) -> DataFrame:
    """Propose up to ``count`` monitoring zones that best cover stationary traffic."""
    return propose_landmarks(read_readings(spark, data_dir), count)


def _find_covered_patches(weighted_points: DataFrame) -> DataFrame:
    """Return ``candidate, element, weight`` for each patch and nearby cell whose zone fully contains it."""
    x = F.col("x")
    y = F.col("y")
    patches_per_degree = MAP_CELLS_PER_DEGREE * _PATCHES_PER_CELL
    centre = _cell_centre()

    def cell_width(lat: Column) -> Column:
        return _CELL_HEIGHT_M * F.abs(F.cos(F.radians(lat)))

    def explode_nearby_cells(
        patch_index: Column, cell_size: Column, max_degrees: int, stride: Column
    ) -> Column:
        cell_index = F.floor(patch_index / _PATCHES_PER_CELL)
        radius_cells = F.ceil(LANDMARK_RADIUS_M / cell_size)
        max_index = F.lit(max_degrees * MAP_CELLS_PER_DEGREE)
        bounds = F.greatest(cell_index - radius_cells, -max_index), F.least(
            cell_index + radius_cells, max_index
        )
        return F.explode(
            F.sequence(*(bound - bound % stride for bound in bounds), stride)
        )

    # Cell width approaches zero near the poles, where spacing candidates about one patch height apart is sufficient.
    stride = F.greatest(
        F.floor(_CELL_HEIGHT_M / _PATCHES_PER_CELL / cell_width(centre["lat"])),
        F.lit(1),
    )
    centre_distance = haversine_distance(
        centre["lat"],
        centre["lon"],
        (y + 0.5) / patches_per_degree,
        (x + 0.5) / patches_per_degree,
    )
    patch_half_diagonal = _CELL_HEIGHT_M / _PATCHES_PER_CELL / math.sqrt(2)
    return (
        weighted_points.withColumns(
            {
                "x": F.floor(F.col("longitude") * patches_per_degree),
                "y": F.floor(F.col("latitude") * patches_per_degree),
            }
        )
        .groupBy(x, y)
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "cell_y", explode_nearby_cells(y, F.lit(_CELL_HEIGHT_M), 90, F.lit(1))
        )
        .withColumn(
            "cell_x",
            explode_nearby_cells(
                x, cell_width((y + 0.5) / patches_per_degree), 180, stride
            ),
        )
        .filter(centre_distance + patch_half_diagonal <= LANDMARK_RADIUS_M)
        .select(
            _encode_candidate_id().alias("candidate"),
            (x * 2**32 + y).alias("element"),
            "weight",
        )
    )


def _encode_candidate_id() -> Column:
    """Encode a cell's two indexes as one string, which :func:`_build_candidate_zones` decodes."""
    return F.concat_ws(" ", *CELL_KEYS)


def _build_candidate_zones(spark: SparkSession, picks: list[Pick]) -> DataFrame:
    """Build zones around the selected cells. Zone names sort in selection order, which breaks distance ties."""
    cells = [
        (f"{rank:06d}", *map(int, pick.candidate.split()))
        for rank, pick in enumerate(picks)
    ]
    landmarks = create_dataframe(
        spark, cells, "landmark STRING, cell_x INT, cell_y INT"
    ).withColumns(_cell_centre())
    return landmarks_to_zones(landmarks)


def _cell_centre() -> dict[str, Column]:
    return {
        "lat": F.least((F.col("cell_y") + 0.5) / MAP_CELLS_PER_DEGREE, F.lit(90.0)),
        "lon": F.least((F.col("cell_x") + 0.5) / MAP_CELLS_PER_DEGREE, F.lit(180.0)),
    }
