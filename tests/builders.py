"""Builders for small test inputs. All locations, vehicles and messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kerbflow.schemas import READING_SCHEMA, TABLE_SCHEMAS
from kerbflow.sources.storage import create_dataframe
from kerbflow.sources.topics import FolderTopic

SQUARE = ("Square", 40.758, -73.9855, 200.0)
PARK = ("Park", 40.7536, -73.9832, 200.0)
AT_SQUARE = {"latitude": 40.758, "longitude": -73.9855}
AT_PARK = {"latitude": 40.7536, "longitude": -73.9832}
OUTSIDE_ZONES = {"latitude": 0.0, "longitude": 0.0}
FIRST_ARRIVAL = datetime(2026, 3, 8, 5, 29, 30, tzinfo=UTC)

_DEFAULT_MEASUREMENTS = {
    "speed": 10.0,
    "lane": "a_0",
    "co2": 2500.0,
    "co": 80.0,
    "hc": 0.5,
    "nox": 1.0,
    "pmx": 0.25,
    "noise": 60.0,
}
_DEFAULT_EMISSION_ATTRIBUTES = {
    "CO2": "2500",
    "CO": "80",
    "HC": ".5",
    "NOx": "1",
    "PMx": "2.5e-1",
    "noise": "60",
}
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def make_zones_df(spark, *zones):
    return create_dataframe(
        spark, zones, "zone STRING, lat DOUBLE, lon DOUBLE, radius_m DOUBLE"
    )


def make_reading(sim_time, vehicle_id, **changes) -> dict:
    """Build a reading at the centre of ``SQUARE``, with ``changes`` overriding the defaults."""
    return {
        "sim_time": sim_time,
        "vehicle_id": vehicle_id,
        **AT_SQUARE,
        **_DEFAULT_MEASUREMENTS,
        **changes,
    }


def make_readings_df(spark, rows):
    """Build a readings DataFrame, defaulting ``reading_id`` to the row index."""
    rows_with_ids = [{"reading_id": index, **row} for index, row in enumerate(rows)]
    return spark.createDataFrame(
        make_arrow_table("readings", rows_with_ids), READING_SCHEMA
    )


def telemetry(timestamp, vehicle_id, **changes) -> str:
    """Build a JSON telemetry payload with the same defaults as :func:`make_reading`."""
    return json.dumps(
        {
            "timestamp": timestamp,
            "vehicle_id": vehicle_id,
            **AT_SQUARE,
            **_DEFAULT_MEASUREMENTS,
            **changes,
        }
    )


def make_messages_df(spark, payloads):
    rows = [(0, offset, payload) for offset, payload in enumerate(payloads)]
    return create_dataframe(
        spark, rows, "topic_partition BIGINT, msg_offset BIGINT, payload STRING"
    )


def position(vehicle_id, **changes) -> str:
    return _format_vehicle_element(
        {
            "id": vehicle_id,
            "x": "-73.9855",
            "y": "40.758",
            "speed": "1",
            "lane": "a_0",
            **changes,
        }
    )


def emission(vehicle_id, **changes) -> str:
    return _format_vehicle_element(
        {"id": vehicle_id, **_DEFAULT_EMISSION_ATTRIBUTES, **changes}
    )


def timestep(time, *children) -> str:
    return (
        f'<timestep time="{time}">\n{"".join(children)}</timestep>'
        if children
        else f'<timestep time="{time}"/>'
    )


def write_trace(path: Path, *timesteps) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    body = "\n".join(timesteps)
    path.write_text(
        f'<?xml version="1.0"?>\n<!-- made up -->\n<timesteps>\n{body}\n</timesteps>\n',
        encoding="utf-8",
    )
    return str(path)


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build the named input table from dictionaries, or from tuples in column order."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, TABLE_SCHEMAS[name].split(", "))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class Producer:
    """Sends messages to a folder topic with ascending offsets and arrival times, one file per call."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.folder = folder
        self.topic = FolderTopic(str(folder))
        self.sent = 0

    def send(self, *payloads) -> None:
        offsets = range(self.sent, self.sent + len(payloads))
        rows = [
            (0, offset, FIRST_ARRIVAL + timedelta(seconds=offset), text)
            for offset, text in zip(offsets, payloads)
        ]
        pq.write_table(
            make_arrow_table("telemetry_messages", rows), self.folder / ".sending"
        )
        (self.folder / ".sending").rename(self.folder / f"{self.sent}.parquet")
        self.sent += len(payloads)


def _format_vehicle_element(attributes: dict) -> str:
    return (
        "<vehicle "
        + " ".join(
            f'{name}="{text}"' for name, text in attributes.items() if text is not None
        )
        + "/>\n"
    )
