"""Tests for telemetry and result messages. The malformed messages are synthetic."""

import json
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbflow.operators.results import (
    MILLISECOND_DIALECT,
    TEXT_DIALECT,
    Dialect,
    decode_results,
    encode_results,
    latest_results,
    join_zone_coordinates,
    result_columns,
    summary_line,
    zone_markers,
)
from kerbflow.operators.telemetry import (
    decode_telemetry,
    decode_telemetry_strict,
    invalid_messages,
)
from kerbflow.plans.publishing import telemetry_replay
from kerbflow.plans.topic_reports import profile_fields
from kerbflow.schemas import TELEMETRY_FIELDS
from kerbflow.sources.storage import create_dataframe
from kerbflow.sources.tables import read_readings
from tests.builders import PARK, SQUARE, make_messages_df, telemetry, make_zones_df
from tests.comparison import assert_same_rows


def drop_json_key(payload: str, key: str) -> str:
    return json.dumps(
        {name: value for name, value in json.loads(payload).items() if name != key}
    )


def result(processor="spark", location="Square", **fields) -> str:
    return json.dumps({"processor": processor, "location": location, **fields})


def test_permissive_decoding_keeps_valid_fields(spark):
    payloads = [
        telemetry(1, " 007", debug={"speed": -1}),
        telemetry(2, 7, speed="1.5"),
        telemetry(3, None, speed=3).replace('"co2"', '"CO2"'),
        telemetry(4, "big").replace("2500.0", "1e999"),
        telemetry(5, "cut")[:-1],
        None,
    ]
    decoded = decode_telemetry(make_messages_df(spark, payloads)).select(
        "timestamp", "vehicle_id", "speed", "co2"
    )
    expected = [
        (1, " 007", 10, 2500),
        (2, "7", None, 2500),
        (3, None, 3, None),
        (4, "big", 10, None),
    ]
    assert_same_rows(decoded.collect(), expected + [(None,) * 4] * 2)


def test_strict_decoding_reports_first_validation_error(spark):
    expected_errors = {
        drop_json_key(telemetry(1, "a", noise="loud"), "lane"): ("missing", "lane"),
        telemetry(1, "a", co2=None, co="12,5"): ("null_value", "co2"),
        telemetry("NaN", "a"): ("not_numeric", "timestamp"),
        telemetry(1, "a", pmx=True): ("not_numeric", "pmx"),
        telemetry(1, "a").replace("2500.0", "1e999"): ("not_numeric", "co2"),
        "{}": ("missing", "timestamp"),
        "[]": ("malformed", None),
        None: ("malformed", None),
    }
    messages = make_messages_df(
        spark, [*expected_errors, telemetry("2.5e1", None, lane=None, extra=1)]
    )
    rejects = invalid_messages(messages).collect()
    assert {
        row.payload: (row.reason, row.field_name) for row in rejects
    } == expected_errors
    valid_df = decode_telemetry_strict(messages, fail=False).select(
        "timestamp", "vehicle_id", "lane", "speed"
    )
    assert_same_rows(valid_df.collect(), [(25, None, None, 10)])


def test_strict_decoding_fails_even_if_invalid_field_is_not_selected(spark):
    with pytest.raises(
        PySparkException, match="invalid telemetry message: null_value hc"
    ):
        decode_telemetry_strict(
            make_messages_df(spark, [telemetry(1, "a", hc=None)])
        ).select("msg_offset").collect()
    assert (
        decode_telemetry_strict(
            make_messages_df(spark, [telemetry(1, "a", hc="2")])
        ).count()
        == 1
    )


def test_profile_fields_uses_last_value_of_duplicate_key(spark):
    payloads = [
        '{"speed": 1, "speed": "x", "": null}',
        '{"speed": "x", "speed": 1e999}',
        '{"speed": -2.5}',
        "{}",
        "{",
    ]
    expected = [
        ("speed", True, 2, 1, 0, 0, 1, -2.5, -2.5),
        ("", False, 0, 0, 1, 0, 3, None, None),
    ]
    assert_same_rows(
        profile_fields(make_messages_df(spark, payloads)).collect(), expected
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_replayed_messages_round_trip(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_by_id = {
        reading_id: [
            None if isinstance(value, float) and not math.isfinite(value) else value
            for value in values
        ]
        for reading_id, *values in read_readings(spark, data_dir).collect()
    }
    messages = telemetry_replay(spark, data_dir).collect()
    assert sorted(row.reading_id for row in messages) == sorted(expected_by_id)
    for reading_id, payload in messages:
        assert list(json.loads(payload).items()) == list(
            zip(TELEMETRY_FIELDS, expected_by_id[reading_id])
        )


@pytest.mark.parametrize(
    "dialect, opening",
    [
        (
            TEXT_DIALECT,
            '{"processor":"spark","window_start":"1969-12-31 23:59:30","window_end":"1970-01-01 00:00:30",',
        ),
        (
            MILLISECOND_DIALECT,
            '{"processor":"flink","window_start":-30000,"window_end":30000,',
        ),
    ],
)
def test_encode_results_uses_requested_field_order_and_omits_nulls(
    spark, dialect, opening
):
    avg_fields = "avg_speed DOUBLE, avg_co2 DOUBLE, avg_noise DOUBLE"
    schema = f"window_start BIGINT, zone STRING, vehicle_count BIGINT, {avg_fields}"
    metrics_df = create_dataframe(spark, [(-30, "Park", 1, 8.0, None, 60.5)], schema)
    message = encode_results(
        metrics_df, result_columns(dialect, 60, ["noise", "co2", "speed"])
    ).first()
    assert (
        message.payload
        == opening
        + '"location":"Park","vehicle_count":1,"avg_noise":60.5,"avg_speed":8.0}'
    )


def test_dialect_rejects_unknown_bounds_format():
    with pytest.raises(ValueError, match="bounds"):
        Dialect(bounds="iso")


def test_popup_shows_latest_message_per_processor_in_first_seen_order(spark):
    window_bounds = {
        "window_start": "1970-01-01 00:01:00",
        "window_end": "1970-01-01 00:02:00",
    }
    payloads = [
        result(window_start="1970-01-01 00:09:00", avg_hc=1),
        result("flink", window_start=60000, window_end=None, avg_pmx=0.125),
        result(
            **window_bounds,
            vehicle_count=2,
            avg_noise=61.19,
            avg_co2=2546.14,
            avg_speed=7.43,
        ),
        result(location="square"),
    ]
    latest = latest_results(decode_results(make_messages_df(spark, payloads)))
    popup = (
        "<h4>Square</h4><b>SPARK</b><br>Window: 1970-01-01 00:01:00 - 1970-01-01 00:02:00<br>Vehicles: 2<br>"
        "Avg speed: 7.43<br>CO2: 2546.14<br>Noise: 61.19<br><hr>"
        "<b>FLINK</b><br>Window: 60000 - <br>Vehicles: <br>PMx: 0.12<br><hr>"
    )
    markers = zone_markers(
        join_zone_coordinates(latest, make_zones_df(spark, SQUARE, PARK))
    )
    assert_same_rows(markers.collect(), [(*SQUARE[:3], "Square", popup)])


def test_summary_line_omits_missing_fields(spark):
    payloads = [
        result(vehicle_count=1, avg_speed=8, avg_co2=2500.0),
        result("größe", vehicle_count="3", avg_speed=None, avg_co2=2.675),
        result(None),
    ]
    lines = (
        decode_results(make_messages_df(spark, payloads))
        .orderBy(F.col("msg_offset"))
        .select(summary_line())
    )
    expected = [
        "[SPARK] Square | vehicles=1 | speed=8.00 | CO2=2500.00",
        "[GRÖSSE] Square | CO2=2.67",
    ]
    assert [row[0] for row in lines.collect()] == expected
