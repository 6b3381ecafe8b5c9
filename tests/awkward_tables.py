"""Input tables with edge cases that are rare in or missing from the sample tables.

Covers negative times, gaps of exactly 30 s, infinities, the date line, a pole, coordinates that wrap
around the globe, very large geofences, and key skew (one vehicle has a third of all rows). All data is
synthetic, and the malformed messages and traces are intentional.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from kerbflow.schemas import MEAN_COLUMNS, METRICS
from tests.builders import FIRST_ARRIVAL, emission, position, timestep, write_tables

LANDMARKS = [
    ("Mill", 10.0, 20.0),
    ("Mill, annex", 10.0, 20.0),
    ("Övre Torg", 10.0013, 20.0017),
    ("\U0001f68f Stop", 10.0051, 20.0003),
    ("Ｓtop", 10.0044, 20.0009),
    ("Date Line", -16.8, 179.9995),
    ("Pole", 89.9995, 45.0),
    ("Nowhere", -40.0, -100.0),
]
VEHICLES = [
    "7",
    "007",
    "car",
    "Car",
    "car ",
    "",
    'say "hi"',
    "café",
    "café",
    "\U0001f697",
    "ｃ",
]


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(11)
    write_tables(
        folder,
        landmarks=LANDMARKS,
        geofences=_generate_geofences(rng),
        readings=_generate_readings(rng),
        telemetry_messages=_generate_telemetry_messages(rng),
        result_messages=_generate_result_messages(rng),
        position_steps=_steps(
            rng, position, ["x", "y", "speed", "lane"], runs=[1, 2, 3, -4]
        ),
        emission_steps=_steps(rng, emission, ["CO2", "NOx", "noise"], runs=[1, 2, 3, 5])
        + [(10**12, 6, "<timestep")],
    )


def _generate_geofences(rng: random.Random) -> list[tuple]:
    def jitter(lat: float, lon: float) -> tuple[float, float]:
        return 90 - abs(90 - lat - rng.uniform(-0.003, 0.003)), lon + rng.uniform(
            -0.003, 0.003
        )

    landmark_geofences = [
        (f"fence {name} {n}", *jitter(lat, lon), radius)
        for name, lat, lon in LANDMARKS
        for n, radius in enumerate((15, 60, 120, 200, 200.5))
    ]
    radii = (0, -1, None, math.nan, math.inf, 90, 90, 1700, 30_000, 3e7)
    return [
        *landmark_geofences,
        *((f"ring {n}", 10.0, 20.0, radius) for n, radius in enumerate(radii)),
        ("no latitude", None, 20.0, 100),
        ("not a number", 10.0, math.nan, 100),
        ("wrapped", 370.0, 20.0, 100),
    ]


def _generate_traffic(rng: random.Random) -> list[dict]:
    """Generate random walks around the landmarks, roughly in time order."""
    rows = []
    for index, vehicle in enumerate(
        ["busy", *VEHICLES, *(f"van {n}" for n in range(8))]
    ):
        _, origin_lat, origin_lon = LANDMARKS[index % 7]
        time, north, east, speed, lane = (
            rng.choice([-400, -61, 0, 280]),
            0.0,
            0.0,
            0.0,
            index % 7 * 4,
        )
        for _ in range(1400 if vehicle == "busy" else 150):
            if rng.random() < 0.08:
                speed = rng.choice([0.0, 0.05, 0.1, round(rng.uniform(0, 14), 2)])
            if rng.random() < 0.1:
                lane = (lane + rng.choice([-1, 1, 1, 2])) % 40
            metrics = {
                name: round(rng.uniform(0, 90) * rng.choice([1, 1, 1, 3]), 2)
                for name in METRICS
            }
            coords = {
                "latitude": round(origin_lat + north, 6),
                "longitude": round((origin_lon + east + 180) % 360 - 180, 6),
            }
            movement = {"speed": speed, "lane": f"l{lane}"}
            rows.append(
                {
                    "sim_time": float(time),
                    "vehicle_id": vehicle,
                    **coords,
                    **metrics,
                    **movement,
                }
            )
            time += rng.choices(
                [0.25, 1, 2, 2.25, 30, 30.25, 700], [20, 200, 20, 5, 3, 2, 0.1]
            )[0]
            north, east = (
                0.97 * offset + rng.uniform(-0.0007, 0.0007) * (speed > 0)
                for offset in (north, east)
            )
    return sorted(
        rows, key=lambda row: row["sim_time"] + rng.choice([0] * 30 + [15, 100])
    )


def _corrupt_row(rng: random.Random, row: dict, edge_case_values: list) -> dict:
    rand, column = rng.random(), rng.choice(list(row))
    if rand < 0.06:
        return {
            **row,
            column: (
                None
                if column in ("vehicle_id", "lane")
                else rng.choice(edge_case_values)
            ),
        }
    if rand < 0.07:
        return {**row, "latitude": row["latitude"] + 360}
    if rand < 0.08:
        return {
            **row,
            "latitude": 180 - row["latitude"],
            "longitude": row["longitude"] - 180,
        }
    return row


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for index, row in enumerate(_generate_traffic(rng)):
        reading = {
            "reading_id": 3 * index - 50,
            **_corrupt_row(rng, row, [None, math.nan, math.inf, -math.inf]),
        }
        rows += [reading] * rng.choices([1, 2, 40], [200, 4, 0.2])[0]
        if rng.random() < 0.03:
            correction = rng.choice([{}, {"speed": 3.5}, {"latitude": None}])
            rows.append(
                {**reading, "reading_id": reading["reading_id"] + 1, **correction}
            )
    rng.shuffle(rows)
    return rows


def _corrupt_payload(rng: random.Random, text: str) -> str | None:
    truncated = text[: rng.randrange(len(text))]
    return rng.choice(
        [None, "", "null", "42", f"[{text}]", truncated, text + "}", text + text]
    )


def _generate_telemetry_messages(rng: random.Random) -> list[tuple]:
    payloads = []
    for row in _generate_traffic(rng):
        fields = _corrupt_row(
            rng, row, [None, "2.5", "n/a", "", True, 3, [1], {"speed": 1}]
        )
        fields["timestamp"] = fields.pop("sim_time")
        if rng.random() < 0.02:
            name = rng.choice(list(fields))
            fields[name.upper()] = fields.pop(name)
        text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        payloads.append(_corrupt_payload(rng, text) if rng.random() < 0.02 else text)
        if rng.random() < 0.03:
            correction = rng.choice(
                [{}, {"latitude": 0.0}, {"vehicle_id": 7}, {"lane": 7}]
            )
            payloads.append(json.dumps({**fields, **correction}))

    def sample_arrival_time(index: int) -> datetime:
        return FIRST_ARRIVAL + timedelta(seconds=(index + rng.randrange(9)) // 5 / 4)

    return [
        (rng.choice([0, 0, 1, 5]), 700 * i, sample_arrival_time(i), text)
        for i, text in enumerate(payloads)
    ]


def _generate_result_messages(rng: random.Random) -> list[tuple]:
    locations = [name for name, *_ in LANDMARKS[:5]] + [
        "mill",
        "Mill ",
        "ring 1",
        "no latitude",
        None,
    ]
    means = [0.125, 2.675, 2.6750001, -0.001, 12345.678, 8, None, "1.5"]
    rows = []
    for offset in range(600):
        start = 30 * rng.randrange(-2, 5)
        as_text = rng.random() < 0.5
        fields = {
            "processor": rng.choice(
                ["spark", "spark", "flink", "flink", "Spark", "révision", None]
            ),
            "location": rng.choice(locations),
            "vehicle_count": rng.choice([0, 3, 12, 40, None, "7", 2.5]),
            **{name: rng.choice(means) for name in MEAN_COLUMNS},
        }
        for name, seconds in (("window_start", start), ("window_end", start + 60)):
            bound = (
                f"{datetime.fromtimestamp(seconds, UTC):%Y-%m-%d %H:%M:%S}"
                if as_text
                else seconds * 1000
            )
            fields[name] = rng.choice(
                [bound] * 20 + [None, "pending", "1970-02-30 00:00:00"]
            )
        text = json.dumps(
            {name: value for name, value in fields.items() if rng.random() < 0.95}
        )
        rows.append(
            (7 * offset, _corrupt_payload(rng, text) if rng.random() < 0.04 else text)
        )
    rng.shuffle(rows)
    return rows


def _steps(
    rng: random.Random, make_element, corruptible_attrs: list[str], runs: list[int]
) -> list[tuple]:
    rows = []
    for time in range(-3, 130, 2):
        for run in runs:
            children = ['<person id="walker"/>', '<!-- <vehicle id="7"/> -->']
            for vehicle in rng.choices(
                ["7", "007", "a&amp;b", "car ", "", None], k=rng.randrange(9)
            ):
                attrs = {
                    "x": f"{rng.uniform(19.998, 20.003):.6f}",
                    "y": f"{rng.uniform(9.998, 10.006):.6f}",
                }
                attrs["speed"] = f"{rng.uniform(0, 9):.1e}"
                attrs["CO2"] = "0" if run != 1 else f"{rng.uniform(0, 99):.2f}"
                if rng.random() < 0.1:
                    attrs[rng.choice(corruptible_attrs)] = rng.choice(
                        [None, "", "12,5", "NaN", "inf", "1e999", "1d"]
                    )
                children.append(make_element(vehicle, **attrs))
            text = timestep(
                rng.choice([f"{time}", f"{time}.000"]),
                *rng.choice([children] * 9 + [[]]),
            )
            if run == 2 and rng.random() < 0.1:
                text = rng.choice(
                    [
                        text[:-5],
                        timestep("soon", *children),
                        timestep(time - 2, *children),
                    ]
                )
            rows.append((len(rows) * 50_000 + rng.randrange(100), run, text))
    rng.shuffle(rows)
    return rows
