"""Field names and table schemas."""

from collections.abc import Sequence

POLLUTANTS = ("co2", "co", "hc", "nox", "pmx")
METRICS = ("speed", *POLLUTANTS, "noise")

# Telemetry message fields, in the order they are written and validated.
TELEMETRY_FIELDS = (
    "timestamp",
    "vehicle_id",
    "longitude",
    "latitude",
    "speed",
    "lane",
    *POLLUTANTS,
    "noise",
)
TEXT_FIELDS = ("vehicle_id", "lane")
# Measurement fields: everything except the timestamp and vehicle ID.
MEASURED_FIELDS = TELEMETRY_FIELDS[2:]

COORDINATES = ("latitude", "longitude")
# Sort key for deduplicating messages: the highest value is the latest arrival.
ARRIVAL_ORDER = ("arrived_at", "topic_partition", "msg_offset")
MEAN_COLUMNS = tuple(f"avg_{metric}" for metric in METRICS)

ARRIVAL_SCHEMA = "topic_partition BIGINT, msg_offset BIGINT, arrived_at TIMESTAMP"
MESSAGE_SCHEMA = f"{ARRIVAL_SCHEMA}, payload STRING"
STEP_SCHEMA = "step_id BIGINT, run_id BIGINT, step_xml STRING"
READING_SCHEMA = (
    "reading_id BIGINT, sim_time DOUBLE, vehicle_id STRING, longitude DOUBLE, latitude DOUBLE, speed DOUBLE, "
    "lane STRING, co2 DOUBLE, co DOUBLE, hc DOUBLE, nox DOUBLE, pmx DOUBLE, noise DOUBLE"
)

TABLE_SCHEMAS = {
    "position_steps": STEP_SCHEMA,
    "emission_steps": STEP_SCHEMA,
    "telemetry_messages": MESSAGE_SCHEMA,
    "readings": READING_SCHEMA,
    "result_messages": "msg_offset BIGINT, payload STRING",
    "landmarks": "landmark STRING, lat DOUBLE, lon DOUBLE",
    "geofences": "geofence STRING, lat DOUBLE, lon DOUBLE, radius_m DOUBLE",
}


def telemetry_schema(fields: Sequence[str] = TELEMETRY_FIELDS) -> str:
    return ", ".join(
        f"{name} {'STRING' if name in TEXT_FIELDS else 'DOUBLE'}" for name in fields
    )
