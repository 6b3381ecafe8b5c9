import json

import pytest

from kerbflow import cli
from kerbflow.sources.topics import FolderTopic
from kerbflow.streaming.serving import read_markers
from tests.builders import (
    SQUARE,
    Producer,
    emission,
    position,
    make_reading,
    telemetry,
    timestep,
    write_tables,
    write_trace,
)


@pytest.fixture
def kerbflow(spark, tmp_path, monkeypatch, capsys):
    """Return a function that runs a CLI command, expanding ``~`` to ``tmp_path``, and returns its stdout."""
    monkeypatch.setattr(cli, "create_session", spark.newSession)
    (tmp_path / "places.csv").write_text(
        'landmark,lat,lon\n"Square, north",40.758,-73.9855\n'
    )

    def run_command(command: str) -> str:
        cli.main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_traces_to_dashboard_end_to_end_with_two_processors(spark, kerbflow, tmp_path):
    for filename, make_element in (("p.xml", position), ("e.xml", emission)):
        write_trace(
            tmp_path / filename,
            *(
                timestep(time, make_element("a", speed=str(time)))
                for time in range(0, 140, 10)
            ),
        )
    stdout = kerbflow(
        "ingest --positions ~/p.xml --emissions ~/e.xml --topic ~/telemetry --stretch 70"
    )
    assert stdout.startswith("published 14 messages")

    common_args = "--source ~/telemetry --results ~/results --places ~/places.csv --start earliest --once"
    kerbflow(
        f"stream {common_args} --checkpoint ~/one --estimate --attributes NOISE,speed"
    )
    kerbflow(
        f"stream {common_args} --checkpoint ~/two --processor flink --bounds epoch_ms --slide 30 --attributes co2"
    )
    results_df = FolderTopic(f"{tmp_path}/results").read(spark).orderBy("msg_offset")
    messages = [json.loads(row.payload) for row in results_df.collect()]
    assert [message["window_start"] for message in messages[2:]] == [
        -30000,
        0,
        30000,
        60000,
    ]

    kerbflow(
        "dashboard --source ~/results --places ~/places.csv --output ~/map --checkpoint ~/three --once"
    )
    assert read_markers(spark, f"{tmp_path}/map").first().popup == (
        "<h4>Square, north</h4><b>SPARK</b><br>Window: 1970-01-01 00:01:00 - 1970-01-01 00:02:00<br>Vehicles: 1<br>"
        "Avg speed: 85.00<br>Noise: 60.00<br><hr>"
        "<b>FLINK</b><br>Window: 60000 - 120000<br>Vehicles: 1<br>CO2: 2500.00<br><hr>"
    )


def test_commands_on_stored_readings(spark, kerbflow, tmp_path):
    rows = [
        make_reading(5, "near", reading_id=1),
        make_reading(65, "250 m off", reading_id=2, latitude=40.76025),
    ]
    write_tables(tmp_path, readings=rows, landmarks=[SQUARE[:3]], geofences=[SQUARE])
    analyse_command = "analyse --readings ~/readings.parquet --output ~/figures"
    assert kerbflow(
        f"{analyse_command} --places ~/landmarks.parquet --radius 300"
    ).startswith("wrote 2 rows")
    assert kerbflow(f"{analyse_command} --geofences ~/geofences.parquet").startswith(
        "wrote 1 rows"
    )
    assert (
        kerbflow("replay --readings ~/readings.parquet --topic ~/topic")
        == "published 2 messages\n"
    )
    assert kerbflow("report vehicle_trips --data ~ --output ~/trips").startswith(
        "wrote 2 rows"
    )


def test_report_parameters_are_exposed_as_cli_options(kerbflow, tmp_path):
    rows = [make_reading(time, "a", reading_id=time) for time in (0, 1, 100)]
    write_tables(tmp_path, readings=rows, landmarks=[SQUARE[:3]])
    assert kerbflow(
        "report vehicle_trips --data ~ --max-gap-s 0.5 --output ~/trips"
    ).startswith("wrote 3 rows")
    assert kerbflow(
        "report vehicle_sample --data ~ --fraction 1 --output ~/sample"
    ).startswith("wrote 3 rows")
    assert (
        kerbflow(
            "report radius_extract --data ~ --name Corner --lat 40.758 --lon -73.9855"
        ).count("Corner")
        == 3
    )
    stdout = kerbflow(
        "report zone_analytics --data ~ --window-s 200 --slide-s 200 --attributes noise"
    )
    assert (
        stdout.count("Square") == 1
        and "avg_noise" in stdout
        and "avg_speed" not in stdout
    )


def test_follow_and_export_positions(spark, kerbflow, tmp_path):
    Producer(tmp_path / "topic").send(telemetry(3, "a"))
    kerbflow(
        "follow positions --source ~/topic --places ~/places.csv --output ~/positions --checkpoint ~/one --once"
    )
    kerbflow("export positions --table ~/positions --output ~/current")
    assert spark.read.parquet(f"{tmp_path}/current").first().landmark == "Square, north"


def test_store_backfill_and_load_with_default_landmarks(spark, kerbflow, tmp_path):
    Producer(tmp_path / "topic").send(telemetry(3, "a"), telemetry(70, "a"))
    assert kerbflow("store --source ~/topic --output ~/history").startswith(
        "wrote 2 rows"
    )
    assert (
        kerbflow("backfill --readings ~/history --results ~/results --window 120")
        == "published 3 messages\n"
    )
    kerbflow("load --readings ~/history --load-id 1 --output ~/store")
    kerbflow("export load --table ~/store --output ~/figures")
    aggregates_df = spark.read.parquet(f"{tmp_path}/figures").select(
        "window_start", "location"
    )
    assert sorted(aggregates_df.collect()) == [
        (0, "Times Square"),
        (60, "Times Square"),
    ]


@pytest.mark.parametrize(
    "option",
    [
        "--window 0",
        "--slide 1.5",
        "--attributes speed,fuel",
        "--radius -1",
        "--radius nan",
    ],
)
def test_rejects_invalid_options(kerbflow, option, capsys):
    with pytest.raises(SystemExit):
        kerbflow(
            f"analyse --readings ~/none --places ~/places.csv --output ~/figures {option}"
        )
    assert f"argument {option.split()[0]}" in capsys.readouterr().err
