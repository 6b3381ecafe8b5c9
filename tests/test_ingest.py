"""Tests for ingesting XML trace files as messages. All traces, including malformed ones, are synthetic."""

import json
from contextlib import suppress
from xml.etree import ElementTree

import pytest

from kerbflow.operators import traces
from kerbflow.plans.chain import run_pipeline
from kerbflow.plans.ingest import IngestOptions, InvalidTraceError, ingest_files
from kerbflow.plans.trace_reports import count_vehicles_per_timestep
from kerbflow.schemas import STEP_SCHEMA, TELEMETRY_FIELDS
from kerbflow.sources.storage import create_dataframe
from kerbflow.sources.tables import read_table
from kerbflow.sources.topics import FolderTopic
from kerbflow.sources.trace_files import read_trace_files
from tests.builders import (
    PARK,
    SQUARE,
    emission,
    position,
    timestep,
    write_trace,
    make_zones_df,
)
from tests.comparison import assert_same_rows
from tests.sessions import create_session


@pytest.fixture
def files(tmp_path):
    """Write position and emission traces, with timestep 2 missing from the emission trace."""
    initial_elements = [
        position("007"),
        position("solo"),
        position("7"),
        position("007", speed="2"),
        '<person id="p"/>',
    ]
    positions = write_trace(
        tmp_path / "positions.xml",
        timestep("0.00", *initial_elements),
        timestep("1.00"),
        timestep("2.00", position("007", speed="3")),
        timestep(
            "3.00", position("bad", x="12,5", lane=None), position("007", speed="4")
        ),
    )
    emissions = write_trace(
        tmp_path / "emissions.xml",
        timestep(
            "0.000",
            emission("7"),
            emission("007", speed="9"),
            emission("ghost", CO2="n/a"),
        ),
        timestep("1.000"),
        timestep("3.000", emission("007"), emission("bad")),
    )
    return positions, emissions


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/topic")


def published(spark, topic) -> list[tuple]:
    messages = [json.loads(row.payload) for row in topic.read(spark).collect()]
    assert all(tuple(message) == TELEMETRY_FIELDS for message in messages)
    return sorted(
        (message["timestamp"], message["vehicle_id"], message["speed"])
        for message in messages
    )


def test_ingest_publishes_joined_vehicles_and_quarantines_invalid_ones(
    spark, files, topic, tmp_path
):
    report = ingest_files(spark, *files, topic, quarantine=f"{tmp_path}/quarantine")
    assert report.published == 3
    assert published(spark, topic) == [(0, "007", 2), (0, "7", 1), (3, "007", 4)]
    expected = [
        (0, 3, "bad", "x", "not_numeric", "12,5"),
        (0, 3, "bad", "lane", "missing", None),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/rejects").collect(), expected
    )


def test_lockstep_reports_mismatch_without_realigning(spark, files, topic):
    report = ingest_files(
        spark, *files, topic, IngestOptions(lockstep=True, strict=True)
    )
    assert published(spark, topic) == [(0, "007", 2), (0, "7", 1)]
    assert_same_rows(report.mismatches.collect(), [(0, 3, 2, 3)])


def test_strict_ingest_publishes_nothing_if_any_vehicle_is_invalid(spark, files, topic):
    with pytest.raises(InvalidTraceError, match="vehicle 'bad'"):
        ingest_files(spark, *files, topic, IngestOptions(strict=True))
    assert published(spark, topic) == []


@pytest.mark.parametrize("limit, expected", [(0, []), (1, [(0, "007", 2)])])
def test_limit_orders_vehicles_by_first_occurrence(
    spark, files, topic, limit, expected
):
    assert (
        ingest_files(spark, *files, topic, IngestOptions(limit=limit)).published
        == limit
    )
    assert published(spark, topic) == expected


@pytest.mark.parametrize("limit", [-1, 1.5])
def test_limit_must_be_non_negative_integer(limit):
    with pytest.raises(ValueError, match="limit"):
        IngestOptions(limit=limit)


def test_file_order_is_preserved_across_input_splits(spark, topic, tmp_path):
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": 9001})
    keys = [
        (time, vehicle) for time in range(400, 0, -1) for vehicle in ("z", "é", "a")
    ]
    files = [
        write_trace(
            tmp_path / name,
            *(timestep(time, *map(make_element, "zéa")) for time in range(400, 0, -1)),
        )
        for name, make_element in (
            ("positions.xml", position),
            ("emissions.xml", emission),
        )
    ]
    assert read_trace_files(session, files[0]).select("block").distinct().count() > 5
    report = ingest_files(
        session, *files, topic, IngestOptions(limit=1100, lockstep=True)
    )
    expected = [
        (index // 3 + 1, index + 1, *key) for index, key in enumerate(keys[:1100])
    ]
    assert_same_rows(
        report.readings.select(
            "ordinal", "reading_no", "timestamp", "vehicle_id"
        ).collect(),
        expected,
    )


def test_truncated_file_loses_only_last_timestep(spark, tmp_path):
    (tmp_path / "cut.xml").write_text(
        "<trace>" + timestep(0, position("a")) + timestep(1, position("a"))[:-20]
    )
    counts_df = count_vehicles_per_timestep(
        read_trace_files(spark, f"{tmp_path}/cut.xml"), traces.POSITIONS
    )
    assert_same_rows(
        counts_df.select("readable", "vehicle_elements").collect(),
        [(True, 1), (False, None)],
    )


def test_step_must_be_exactly_one_well_formed_timestep(spark):
    duplicate_id_xml = """<vehicle id='a&amp;b'></vehicle><vehicle id="a&#38;b"/>"""
    expected_counts = {
        f"<timestep time='1e1'>{duplicate_id_xml}<vehicle/></timestep>": (10, 3, 1),
        '<timestep time="1"><person><vehicle id="rider"/></person><!-- <vehicle id="old"/> --></timestep>': (
            1,
            0,
            0,
        ),
        '<timestep time="2"><vehicle id=""><param key="k"/></vehicle><vehicle id=" "/></timestep>': (
            2,
            2,
            2,
        ),
    }
    invalid = [
        "",
        "<timestep/>",
        '<other time="1"/>',
        timestep(1) * 2,
        timestep(1) + "junk",
    ]
    invalid.append(timestep(1, position("a&b")))
    steps = create_dataframe(
        spark,
        [(step_id, 1, xml) for step_id, xml in enumerate([*expected_counts, *invalid])],
        STEP_SCHEMA,
    )
    sorted_df = count_vehicles_per_timestep(steps, traces.POSITIONS).orderBy("step_id")
    counts_df = sorted_df.select("sim_time", "vehicle_elements", "distinct_ids")
    assert list(map(tuple, counts_df.collect())) == [
        *expected_counts.values(),
        *[(None, None, None)] * len(invalid),
    ]


EDGE_CASE_TIMESTEPS = [
    timestep(
        1,
        position("a", X="77", Lane="other"),
        position("b", x=None, X="77"),
        '<Vehicle id="c"></Vehicle>',
    ),
    timestep(2, """<vehicle ID="no" id='a X="1"/>' X='2' lane="a Y=" Y="3" y="4"/>"""),
    timestep(3, '<!-- was <timestep time="1"> -->', position("a", x="55")),
    timestep(
        4,
        '<timestepInfo a="1"/>',
        position("a"),
        "<timesteps></timesteps>",
        position("b"),
    ),
    timestep(
        5,
        f"<note><![CDATA[<!-- {timestep(1, position('quoted')) * 9}]]></note>",
        position("a"),
    ),
    timestep(6, position("a")) + f"<!-- {timestep(1, position('old')) * 9} -->",
    timestep(
        7,
        "<?note <timestep time='1'> <!-- ?>",
        position("a", lane="-->"),
        "<!-- <![CDATA[ -->",
    ),
    timestep(8, position("a")) + "junk",
    timestep(9, position("a")).replace("time=", "Time="),
    timestep(10, position("a")),
]


@pytest.mark.parametrize(
    "split_bytes", [None, 97, 2**20], ids=["table", "split_file", "whole_file"]
)
def test_table_and_file_parsing_matches_elementtree_for_any_split_size(
    spark, tmp_path, split_bytes
):
    expected = []
    for xml in EDGE_CASE_TIMESTEPS:
        with suppress(ElementTree.ParseError, KeyError):
            step = ElementTree.fromstring(xml)
            time = float(step.attrib["time"])
            expected += [
                (time, *map(vehicle.get, ["id", *traces.POSITIONS.fields]))
                for vehicle in step.findall("vehicle")
            ]
    if split_bytes:
        session = create_session(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        )
        write_trace(tmp_path / "1.xml", *EDGE_CASE_TIMESTEPS[:-1])
        write_trace(tmp_path / "2.xml", EDGE_CASE_TIMESTEPS[-1])
        steps = read_trace_files(session, str(tmp_path))
    else:
        steps = create_dataframe(
            spark,
            [(step_id, 0, xml) for step_id, xml in enumerate(EDGE_CASE_TIMESTEPS)],
            STEP_SCHEMA,
        )
    elements = traces.explode_vehicles(
        traces.parse_valid_timesteps(steps, traces.POSITIONS), traces.POSITIONS
    )
    actual = sorted(
        elements.select(
            "position_place", "timestamp", "vehicle_id", "position.*"
        ).collect()
    )
    assert [row[1:] for row in actual] == expected and len(expected) == 10


def test_sample_vehicle_elements_match_elementtree(spark, sample_dir):
    steps = read_table(spark, sample_dir, "emission_steps")
    expected = []
    for step_id, _, xml in steps.collect():
        try:
            vehicles = ElementTree.fromstring(xml).findall("vehicle[@id]")
        except ElementTree.ParseError:
            continue
        expected += [
            (step_id, *map(vehicle.get, ["id", *traces.EMISSIONS.fields]))
            for vehicle in vehicles
        ]
    elements = traces.explode_vehicles(
        traces.parse_valid_timesteps(steps, traces.EMISSIONS), traces.EMISSIONS
    )
    assert_same_rows(
        elements.select("emission_place.step_id", "vehicle_id", "emission.*").collect(),
        expected,
    )


def test_pipeline_isolates_runs_and_returns_latest_window(spark, tmp_path):
    for run_id, times in ((1, range(0, 700, 50)), (2, [10, 20])):
        for name, make_element in (("positions", position), ("emissions", emission)):
            steps = [
                timestep(time, make_element("a", speed=str(time))) for time in times
            ]
            write_trace(tmp_path / name / f"run_id={run_id}" / "trace.xml", *steps)
    zones = make_zones_df(spark, SQUARE, PARK)
    pipeline_args = (
        spark,
        f"{tmp_path}/positions",
        f"{tmp_path}/emissions",
        zones,
        f"{tmp_path}/out",
    )
    latest = run_pipeline(*pipeline_args).select(
        "run_id", "location", "window_count", "window_start", "avg_speed"
    )
    assert_same_rows(
        latest.collect(), [(1, "Square", 11, 600, 625), (2, "Square", 1, 0, 15)]
    )
    with pytest.raises(FileExistsError):
        run_pipeline(*pipeline_args)
