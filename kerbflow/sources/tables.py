"""Input table readers. Each table is a file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.geo import is_valid_coordinate
from kerbflow.functions.names import columns_of_type
from kerbflow.schemas import TABLE_SCHEMAS
from kerbflow.sources import files, storage

LANDMARK_RADIUS_M = 200.0

# The four Midtown Manhattan landmarks monitored by default, as (name, latitude, longitude).
DEFAULT_LANDMARKS = (
    ("Times Square", 40.7580, -73.9855),
    ("Empire State Building", 40.7484, -73.9857),
    ("Grand Central Terminal", 40.7527, -73.9772),
    ("Bryant Park", 40.7536, -73.9832),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw JSON or XML strings, repartitioning it for parsing if needed."""
    return repartition_for_parsing(
        read_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def stream_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a file stream; see :func:`read_raw_table`."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    stream = spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
    return repartition_for_parsing(stream, f"{data_dir}/{name}.parquet")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "telemetry_messages")


def stream_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_raw_table(spark, data_dir, "telemetry_messages")


def read_traces(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the archived timesteps of the position and emission traces."""
    return read_raw_table(spark, data_dir, "position_steps"), read_raw_table(
        spark, data_dir, "emission_steps"
    )


def read_landmarks(
    spark: SparkSession, data_dir: str, radius_m: float = LANDMARK_RADIUS_M
) -> DataFrame:
    """Read the landmarks as zones."""
    return landmarks_to_zones(read_table(spark, data_dir, "landmarks"), radius_m)


def read_geofences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the geofence catalogue as zones."""
    return read_table(spark, data_dir, "geofences").withColumnRenamed(
        "geofence", "zone"
    )


def read_catalogue(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``landmarks`` or ``geofences`` as CSV with a header if ``path`` ends in ``.csv``, otherwise as Parquet."""
    reader = spark.read.schema(TABLE_SCHEMAS[table])
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    return reader.parquet(path)


def create_default_landmarks(spark: SparkSession) -> DataFrame:
    return storage.create_dataframe(
        spark, DEFAULT_LANDMARKS, TABLE_SCHEMAS["landmarks"]
    )


def landmarks_to_zones(
    landmarks: DataFrame, radius_m: float = LANDMARK_RADIUS_M
) -> DataFrame:
    """Convert landmarks (``landmark, lat, lon``) to fixed-radius zones (``zone, lat, lon, radius_m``)."""
    return landmarks.select(
        F.col("landmark").alias("zone"),
        "lat",
        "lon",
        F.lit(validate_radius(radius_m)).alias("radius_m"),
    )


def validate_landmarks(landmarks: DataFrame) -> DataFrame:
    """Raise ``ValueError`` if a landmark has a null or duplicate name, or invalid coordinates.

    Such landmarks would silently match nothing or double-count their readings.
    """
    is_valid = F.col("landmark").isNotNull() & is_valid_coordinate(
        F.col("lat"), F.col("lon")
    )
    counts = landmarks.groupBy("landmark").agg(
        F.count("*").alias("rows"), F.count_if(is_valid).alias("usable")
    )
    if invalid_row := counts.filter(
        (F.col("rows") > 1) | (F.col("usable") == 0)
    ).first():
        raise ValueError(
            f"the place {invalid_row.landmark!r} needs a name of its own and coordinates within range"
        )
    return landmarks


def validate_radius(radius_m: float) -> float:
    if not 0 < radius_m < float("inf"):
        raise ValueError(
            f"the radius must be a positive number of metres, not {radius_m!r}"
        )
    return float(radius_m)


def repartition_for_parsing(raw_df: DataFrame, path: str) -> DataFrame:
    """Repartition a table with too few row groups to use most cores. Parsing costs far more than the shuffle."""
    spark = raw_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if files.estimate_read_parallelism(spark, path) > parallelism / 2:
        return raw_df
    return raw_df.repartition(parallelism, *columns_of_type(raw_df, "bigint"))
