"""Test streaming jobs across multiple micro-batches and restarts. All messages are synthetic."""

import json
import logging
import os
import random
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from kerbflow.operators.figures import Windowing
from kerbflow.operators.results import MILLISECOND_DIALECT
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.operators.telemetry import decode_readings, filter_by_run
from kerbflow.plans.partials import WindowStore
from kerbflow.plans.publishing import messages_to_readings
from kerbflow.schemas import STEP_SCHEMA
from kerbflow.sources.storage import create_dataframe
from kerbflow.sources.topics import FolderTopic
from kerbflow.streaming import archive, serving, zone_events
from kerbflow.streaming.audit import dropped_reading_table, invalid_message_table
from kerbflow.streaming.busiest_lanes import busiest_lane_table, start_busiest_lanes
from kerbflow.streaming.processors import run_processors, compare_processor_results
from kerbflow.streaming.runner import StreamRun, await_all
from kerbflow.streaming.windows import OUT_OF_RANGE, closed_windows, with_watermark
from kerbflow.streaming.zone_job import (
    ZoneJob,
    read_metrics_with_late_counts,
    read_published_metrics,
    stream_throughput_benchmark,
)
from tests.builders import (
    AT_PARK,
    OUTSIDE_ZONES,
    PARK,
    SQUARE,
    Producer,
    make_arrow_table,
    emission,
    position,
    telemetry,
    timestep,
    write_trace,
    make_zones_df,
)
from tests.comparison import assert_same_rows, count_parquet_rows
from tests.sessions import LARGE_SCALE_CONF, create_session


@pytest.fixture(scope="module")
def spark(spark):
    return create_session(spark, {"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def producer(tmp_path):
    return Producer(tmp_path / "source")


@pytest.fixture
def run(tmp_path):
    return StreamRun(f"{tmp_path}/checkpoint")


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def zones(spark):
    return make_zones_df(spark, SQUARE, PARK)


@pytest.fixture
def catch_up(spark, producer, run):
    """Return a helper that sends messages and runs a job to completion from the test's checkpoint."""

    def send_and_run(start_job, *args, messages):
        if messages:
            producer.send(*messages)
        query = start_job(producer.topic.follow(spark), *args, run)
        await_all(query)
        return query

    return send_and_run


def make_watermark_message(timestamp) -> str:
    """Build a reading outside all zones that only advances the watermark."""
    return telemetry(timestamp, "clock", **OUTSIDE_ZONES)


def counts(spark, results_topic) -> list[tuple]:
    return sorted(
        map(
            tuple,
            read_published_metrics(spark, results_topic)
            .select("window_start", "vehicle_count")
            .collect(),
        )
    )


@pytest.mark.parametrize("exact", [True, False])
def test_restart_restores_open_windows_and_leaves_closed_windows_unchanged(
    spark, catch_up, zones, output, exact
):
    job_args = (ZoneJob(exact=exact).start, zones, FolderTopic(output))
    catch_up(
        *job_args,
        messages=[
            telemetry(-61, "early"),
            telemetry(0, "a"),
            "broken",
            make_watermark_message(69.999),
        ],
    )
    assert counts(spark, job_args[2]) == [(-120, 1)]
    catch_up(
        *job_args,
        messages=[
            telemetry(1, "late but in time"),
            telemetry(7, "a"),
            telemetry(70, "d"),
        ],
    )
    assert counts(spark, job_args[2]) == [(-120, 1), (0, 2)]
    query = catch_up(
        *job_args,
        messages=[
            telemetry(3, "too late"),
            telemetry(61, "e"),
            make_watermark_message(130),
        ],
    )
    assert (
        sum(
            state.numRowsDroppedByWatermark
            for batch in query.recentProgress
            for state in batch.stateOperators
        )
        == 1
    )
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 0
    catch_up(*job_args, messages=[])
    assert counts(spark, job_args[2]) == [(-120, 1), (0, 2), (60, 2)]


def test_checkpoint_rejects_state_incompatible_settings(catch_up, zones, output):
    job = ZoneJob(attributes="co2,noise")
    results_topic = FolderTopic(output)
    catch_up(job.start, zones, results_topic, messages=[telemetry(0, "a")])
    for overrides in (
        {"attributes": "noise,co2"},
        {"windowing": Windowing(60, 30)},
        {"exact": False},
    ):
        with pytest.raises(ValueError, match="needs a new checkpoint"):
            catch_up(replace(job, **overrides).start, zones, results_topic, messages=[])
    catch_up(
        replace(job, dialect=MILLISECOND_DIALECT).start,
        zones,
        results_topic,
        messages=[],
    )


def test_writes_no_files_when_no_window_closes(catch_up, zones, output):
    catch_up(ZoneJob().start, zones, FolderTopic(output), messages=[telemetry(0, "a")])
    assert not os.path.exists(output)


def test_batch_replayed_after_crash_is_published_exactly_once(
    spark, catch_up, zones, output, monkeypatch
):
    job_args = (ZoneJob().start, zones, FolderTopic(output))
    original_publish = FolderTopic.publish

    def publish_and_crash(topic, messages, delivery):
        if original_publish(topic, messages, delivery):
            raise OSError("crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(FolderTopic, "publish", publish_and_crash)
        catch_up(*job_args, messages=[telemetry(0, "a"), telemetry(75, "b")])
    catch_up(*job_args, messages=[make_watermark_message(200)])
    assert counts(spark, job_args[2]) == [(0, 1), (60, 1)]


@pytest.mark.parametrize(
    "size, slide, expected",
    [
        (20, 70, [(-70, 1), (0, 1), (70, 1)]),
        (33, 17, [(-85, 1), (-68, 1), (-17, 1), (0, 2), (17, 1), (51, 1)]),
    ],
)
def test_windows_align_and_close_for_any_size_and_slide(
    spark, catch_up, zones, output, size, slide, expected
):
    readings = [telemetry(time, f"car {time}") for time in (-55, 0, 20, 80)]
    catch_up(
        ZoneJob(Windowing(size, slide)).start,
        zones,
        FolderTopic(output),
        messages=[*readings, make_watermark_message(100)],
    )
    assert counts(spark, FolderTopic(output)) == expected


def test_unmatched_readings_advance_watermark(spark, catch_up, zones, output):
    out_of_range_message = telemetry(1e300, "out of range", latitude=400.758)
    catch_up(
        ZoneJob(geofences=True).start,
        zones,
        FolderTopic(output),
        messages=[telemetry(5, "a"), out_of_range_message],
    )
    assert counts(spark, FolderTopic(output)) == [(0, 1)]


def test_streaming_zone_join_works_without_broadcast(spark, producer, output, run):
    producer.send(
        telemetry(5, "a"), telemetry(6, "b", **AT_PARK), make_watermark_message(70)
    )
    session = create_session(spark, LARGE_SCALE_CONF)
    readings_df = with_watermark(
        decode_readings(producer.topic.follow(session), "vehicle_id")
    )
    metrics_df = closed_windows(
        ZoneIndex(make_zones_df(session, SQUARE, PARK)).matches(readings_df),
        ["zone"],
        metrics=(),
    )
    await_all(run.append_to_table(metrics_df, output))
    assert_same_rows(
        spark.read.parquet(output).collect(), [(0, "Square", 1), (0, "Park", 1)]
    )


def test_live_job_starts_at_latest_offset_and_resumes_from_checkpoint(
    spark, producer, zones, output, run
):
    job = ZoneJob(dialect=MILLISECOND_DIALECT)
    results_topic = FolderTopic(output)
    producer.send(telemetry(1, "backlog"), make_watermark_message(9000))
    stream_df = producer.topic.follow_from_newest(spark, run.checkpoint)
    query = job.start(
        stream_df, zones, results_topic, StreamRun(run.checkpoint, interval_s=0.05)
    )
    try:
        producer.send(telemetry(2, "a"), make_watermark_message(70))
        query.processAllAvailable()
        assert query.isActive and counts(spark, results_topic) == [(0, 1)]
    finally:
        query.stop()
    producer.send(
        telemetry(80, "sent while the job was down"), make_watermark_message(130)
    )
    await_all(
        job.start(
            producer.topic.follow_from_newest(spark, run.checkpoint),
            zones,
            results_topic,
            run,
        )
    )
    assert counts(spark, results_topic) == [(0, 1), (60, 1)]


def test_restart_from_latest_skips_no_messages_when_checkpoint_exists(
    spark, catch_up, producer, zones, output, run
):
    job = ZoneJob()
    results_topic = FolderTopic(output)
    catch_up(job.start, zones, results_topic, messages=[telemetry(1, "a")])
    producer.send(
        telemetry(2, "sent while the job was down"), make_watermark_message(70)
    )
    await_all(
        job.start(
            producer.topic.follow_from_newest(spark, run.checkpoint),
            zones,
            results_topic,
            run,
        )
    )
    assert counts(spark, results_topic) == [(0, 2)]


def test_invalid_messages_raise_in_fail_mode_and_are_quarantined_in_strict_mode(
    spark, catch_up, zones, output
):
    results_topic = FolderTopic(f"{output}/results")
    invalid_message = telemetry(500, "b", co2=None)
    valid_messages = [telemetry("1", "a"), telemetry(70, "c")]
    with pytest.raises(StreamingQueryException, match="null_value co2"):
        catch_up(
            ZoneJob(validation="fail").start_audited,
            zones,
            results_topic,
            output,
            messages=[*valid_messages, invalid_message],
        )
    query = catch_up(
        ZoneJob(validation="strict").start_audited,
        zones,
        results_topic,
        output,
        messages=[],
    )
    assert counts(spark, results_topic) == [(0, 1)]
    assert [
        row.payload for row in invalid_message_table(output).read(spark).collect()
    ] == [invalid_message]
    assert sum(batch.numInputRows for batch in query.recentProgress) == 3


def test_counted_and_dropped_readings_reconcile_with_zone_matches(
    spark, producer, output, run
):
    job = ZoneJob()
    results_topic = FolderTopic(f"{output}/results")
    overlapping_zones_df = make_zones_df(spark, SQUARE, (*PARK[:3], 900.0))
    batches = [
        [telemetry(0, "a", speed=2), telemetry(69.5, "b", **AT_PARK)],
        [
            telemetry(1, "a", speed=4),
            telemetry(-61, "closed though empty", **AT_PARK),
            make_watermark_message(70),
        ],
        [
            telemetry(59, "late for both"),
            telemetry(5, "late and nowhere", **OUTSIDE_ZONES),
            "broken",
        ],
        [
            telemetry(60, "c", **AT_PARK),
            telemetry(-1e13, "absurd"),
            telemetry(130, "still open"),
        ],
    ]
    for batch_id, batch in enumerate(batches):
        producer.send(*batch)
        os.utime(
            max(producer.folder.iterdir(), key=os.path.getmtime), (batch_id, batch_id)
        )
    rate_limited_df = FolderTopic(
        producer.topic.path, {"maxFilesPerTrigger": "1"}
    ).follow(spark)
    await_all(
        job.start_audited(
            rate_limited_df,
            overlapping_zones_df,
            results_topic,
            output,
            run,
            with_reading_count=True,
        )
    )

    metrics_df = read_metrics_with_late_counts(spark, results_topic, output)
    expected = [
        (-120, "Park", 0, 1, 0, None),
        (0, "Park", 2, 1, 1, 3),
        (0, "Square", 2, 1, 1, 3),
    ]
    expected.append((60, "Park", 2, 0, 2, 10))
    assert_same_rows(metrics_df.select(metrics_df.columns[:6]).collect(), expected)
    dropped_df = (
        dropped_reading_table(output).read(spark).select("msg_offset", "reason")
    )
    assert_same_rows(
        dropped_df.collect(), [(3, "late"), (5, "late"), (9, "out_of_range")]
    )


@pytest.mark.parametrize("windowing", [Windowing(33, 17), Windowing(20, 70)])
def test_audited_and_unaudited_results_match_across_restarts(
    spark, producer, zones, tmp_path, windowing
):
    job = ZoneJob(windowing, "speed")
    rng = random.Random(2)
    unaudited_topic = FolderTopic(f"{tmp_path}/plain")
    audited_topic = FolderTopic(f"{tmp_path}/audited")
    for base_time in (0, 150):
        producer.send(
            *(
                telemetry(base_time + rng.randrange(-150, 60), f"v{n % 7}", speed=n)
                for n in range(80)
            )
        )
        stream_df = producer.topic.follow(spark)
        await_all(
            job.start(stream_df, zones, unaudited_topic, StreamRun(f"{tmp_path}/one")),
            job.start_audited(
                stream_df,
                zones,
                audited_topic,
                f"{tmp_path}/aside",
                StreamRun(f"{tmp_path}/two"),
            ),
        )
    assert_same_rows(
        read_published_metrics(spark, audited_topic).collect(),
        read_published_metrics(spark, unaudited_topic).collect(),
    )
    assert dropped_reading_table(f"{tmp_path}/aside").read(spark).count() > 0


def test_sliding_windows_support_approximate_counts(spark, catch_up, zones, output):
    job_args = (
        ZoneJob(Windowing(60, 30), exact=False).start,
        zones,
        FolderTopic(output),
    )
    catch_up(
        *job_args,
        messages=[
            telemetry(0, "a"),
            telemetry(30, "b"),
            telemetry(31, None),
            make_watermark_message(40),
        ],
    )
    catch_up(
        *job_args,
        messages=[
            telemetry(29, "in time for one of its windows"),
            make_watermark_message(100),
        ],
    )
    assert counts(spark, job_args[2]) == [(-30, 1), (0, 3), (30, 1)]


def test_out_of_range_timestamp_is_reported_and_excluded_from_windows(
    spark, catch_up, zones, output
):
    query = catch_up(
        ZoneJob().start,
        zones,
        FolderTopic(output),
        messages=[telemetry(-1e13, "a"), make_watermark_message(0)],
    )
    assert counts(spark, FolderTopic(output)) == []
    assert query.recentProgress[0].observedMetrics[OUT_OF_RANGE].readings == 1


def test_runs_sharing_a_topic_are_isolated(spark, zones, tmp_path, output):
    topic = FolderTopic(f"{tmp_path}/runs")
    messages = [(run_id, telemetry(0, "a", speed=run_id)) for run_id in (1, 2)]
    topic.publish(create_dataframe(spark, messages, "run_id BIGINT, payload STRING"))
    await_all(
        archive.start_archive(
            topic.follow(spark), output, StreamRun(f"{tmp_path}/archive")
        )
    )
    assert_same_rows(
        archive.archive_table(output).read(spark).select("run_id", "speed").collect(),
        [(1, 1), (2, 2)],
    )

    with pytest.raises(StreamingQueryException, match="choose one run"):
        await_all(
            ZoneJob().start(
                topic.follow(spark),
                zones,
                FolderTopic(output),
                StreamRun(f"{tmp_path}/windows"),
            )
        )
    with pytest.raises(PySparkException, match="choose one run"):
        messages_to_readings(topic.read(spark)).collect()
    assert [
        row.speed
        for row in messages_to_readings(filter_by_run(topic.read(spark), 2)).collect()
    ] == [2]


def test_both_processors_update_dashboard_and_rerun_is_idempotent(
    spark, producer, zones, output, run
):
    producer.send(
        telemetry(0, "a"),
        telemetry("1", "quoted"),
        telemetry(61, "b", co2=None),
        make_watermark_message(130),
    )
    for _ in range(2):
        run_processors(
            producer.topic.follow(spark),
            zones,
            FolderTopic(f"{output}/results"),
            output,
            run,
        )
    comparison_df = compare_processor_results(spark, output, zones).select(
        "processor", "window_count", "window_start", "vehicle_count"
    )
    assert_same_rows(
        comparison_df.collect(),
        [("spark", 2, "1970-01-01 00:01:00", 1), ("flink", 1, "0", 2)],
    )
    (marker,) = serving.read_markers(spark, output).collect()
    assert "SPARK" in marker.popup and "FLINK" in marker.popup
    assert FolderTopic(f"{output}/results").read(spark).count() == 3


def test_rejects_unknown_validation_mode():
    with pytest.raises(ValueError, match="validation"):
        ZoneJob(validation="lenient")


def test_session_spans_restarts_and_closes_only_when_gap_is_exceeded(
    spark, catch_up, zones, output
):
    job_args = (zone_events.start_sessions, zones, output)
    catch_up(
        *job_args,
        messages=[telemetry(0, "a"), telemetry(1, None), make_watermark_message(39.75)],
    )
    catch_up(
        *job_args,
        messages=[
            telemetry(30, "a"),
            telemetry(60.25, "a"),
            telemetry(60.5, "b"),
            make_watermark_message(100.25),
        ],
    )
    sessions_df = spark.read.parquet(output).select(
        "vehicle_id", "first_seen", "last_seen", "reading_count"
    )
    assert_same_rows(sessions_df.collect(), [("a", 0, 30, 2), ("a", 60.25, 60.25, 1)])


def test_crossings_use_event_time_order_across_restarts(spark, catch_up, zones, output):
    job_args = (zone_events.start_crossings, zones, output)
    catch_up(
        *job_args,
        messages=[
            telemetry(0, "a"),
            telemetry(1, "silent"),
            telemetry(12, "a", **OUTSIDE_ZONES),
        ],
    )
    catch_up(
        *job_args,
        messages=[
            telemetry(14, "a", **AT_PARK),
            telemetry(12, "a"),
            telemetry(5, "a"),
            make_watermark_message(24),
        ],
    )
    catch_up(
        *job_args,
        messages=[
            telemetry(900, "a", **OUTSIDE_ZONES),
            telemetry(900, "silent"),
            telemetry(910, "a"),
        ],
    )
    events_df = zone_events.get_crossing_table(output).read(spark)
    square_events = [
        ("a", "Square", 0, "enter"),
        ("a", "Square", 14, "exit"),
        ("silent", "Square", 1, "enter"),
    ]
    assert_same_rows(
        events_df.collect(),
        [*square_events, ("a", "Park", 14, "enter"), ("a", "Park", 900, "exit")],
    )


def test_session_and_crossing_cutoffs_have_submillisecond_precision(
    spark, producer, zones, tmp_path
):
    event_times = {
        "over": 60.0625,
        "not quite over": 60.0626,
        "due": 90.0625,
        "not quite due": 90.0626,
    }
    producer.send(
        *(telemetry(time, vehicle_id) for vehicle_id, time in event_times.items()),
        make_watermark_message(100.0625),
    )
    for name, start_job in (
        ("sessions", zone_events.start_sessions),
        ("crossings", zone_events.start_crossings),
    ):
        await_all(
            start_job(
                producer.topic.follow(spark),
                zones,
                f"{tmp_path}/{name}",
                StreamRun(f"{tmp_path}/for_{name}"),
            )
        )
    assert [
        row.vehicle_id for row in spark.read.parquet(f"{tmp_path}/sessions").collect()
    ] == ["over"]
    crossings = (
        spark.read.parquet(f"{tmp_path}/crossings").orderBy("timestamp").collect()
    )
    assert [row.vehicle_id for row in crossings] == ["over", "not quite over", "due"]


def test_crossing_state_per_vehicle_is_bounded_by_watermark_delay(
    catch_up, zones, output, run
):
    vehicle_coords = {"inside": {}, "outside": OUTSIDE_ZONES}
    backlog = [
        telemetry(time, vehicle_id, **coords)
        for vehicle_id, coords in vehicle_coords.items()
        for time in range(2000)
    ]
    catch_up(zone_events.start_crossings, zones, output, messages=backlog)
    assert count_parquet_rows(run.checkpoint) == 2 * 10 + 1 and not os.path.exists(
        f"{run.checkpoint}/state"
    )


def test_alert_requires_two_consecutive_low_speed_windows(
    spark, catch_up, zones, output
):
    job_args = (zone_events.start_alerts, zones, FolderTopic(output))
    catch_up(
        *job_args, messages=[telemetry(0, "a", speed=1), telemetry(70, "a", speed=2)]
    )
    speeds = {120: None, 180: 3, 240: 5, 300: 4, 360: 4.5, 430: 0}
    catch_up(
        *job_args,
        messages=[telemetry(time, "a", speed=speed) for time, speed in speeds.items()],
    )
    alerts_df = zone_events.read_published_alerts(spark, job_args[2])
    assert_same_rows(
        alerts_df.collect(), [("Square", 60, 2, 1), ("Square", 360, 4.5, 4)]
    )


def test_provisional_metrics_include_open_windows_and_late_readings(
    spark, catch_up, zones, output
):
    job_args = (serving.start_provisional, zones, WindowStore(output))
    columns = ["window_start", "reading_count", "vehicle_count", "avg_speed"]
    catch_up(*job_args, messages=[telemetry(0, "a", speed=2), telemetry(5000, "b")])
    assert_same_rows(
        job_args[2].read(spark).select(columns).collect(),
        [(0, 1, 1, 2), (4980, 1, 1, 10)],
    )
    catch_up(*job_args, messages=[telemetry(1, "a", speed=4)])
    assert_same_rows(
        job_args[2].read(spark).select(columns).collect(),
        [(0, 2, 1, 3), (4980, 1, 1, 10)],
    )


def test_late_reading_does_not_overwrite_newer_position(spark, catch_up, zones, output):
    job_args = (serving.start_positions, zones, output)
    catch_up(
        *job_args,
        messages=[
            telemetry(9, "stays"),
            telemetry(9, "corrected"),
            telemetry(9, "leaves"),
        ],
    )
    park_messages = [
        telemetry(8, "stays", **AT_PARK),
        telemetry(9, "corrected", **AT_PARK),
    ]
    catch_up(
        *job_args, messages=[*park_messages, telemetry(10, "leaves", **OUTSIDE_ZONES)]
    )
    positions_df = (
        serving.position_table(output)
        .read(spark)
        .select("vehicle_id", "timestamp", "landmark")
    )
    assert_same_rows(
        positions_df.collect(),
        [("stays", 9, "Square"), ("corrected", 9, "Park"), ("leaves", 10, None)],
    )


def result(processor, location, **fields) -> str:
    return json.dumps({"processor": processor, "location": location, **fields})


def test_latest_result_by_offset_overwrites_entire_row(spark, catch_up, output):
    job_args = (serving.start_latest_results, output)
    catch_up(
        *job_args,
        messages=[
            result("spark", "Square", window_start=600, avg_speed=3),
            result("spark", "Park"),
        ],
    )
    catch_up(*job_args, messages=[result("spark", "Square", window_start=0)])
    latest_df = serving.latest_result_table(output).read(spark)
    rows = latest_df.select(
        "location", "msg_offset", "first_offset", "window_start", "avg_speed"
    ).collect()
    assert_same_rows(rows, [("Square", 2, 0, "0", None), ("Park", 1, 1, None, None)])


def test_dashboard_preserves_markers_and_order_across_restarts(
    spark, catch_up, zones, output
):
    job_args = (serving.start_dashboard, zones, output)
    catch_up(
        *job_args,
        messages=[
            result("z", "Square"),
            result("a", "Square", vehicle_count=2),
            result("z", "Elsewhere"),
        ],
    )
    expected_popup = "<h4>Square</h4><b>Z</b><br>Window:  - <br>Vehicles: 3<br><hr><b>A</b><br>Window:  - <br>Vehicles: 2<br><hr>"
    for messages in ([result("z", "Square", vehicle_count=3)], ["broken"], []):
        catch_up(*job_args, messages=messages)
        assert [row.popup for row in serving.read_markers(spark, output).collect()] == [
            expected_popup
        ]


def test_archive_upserts_corrections_regardless_of_lateness(spark, catch_up, output):
    null_id_message = telemetry(1, None)
    catch_up(
        archive.start_archive,
        output,
        messages=[telemetry(0, "a"), telemetry(9000, "a"), null_id_message],
    )
    catch_up(
        archive.start_archive,
        output,
        messages=[telemetry(0, "a", speed=None), "broken"],
    )
    readings_df = archive.archive_table(output).read(spark).select("timestamp", "speed")
    assert_same_rows(readings_df.collect(), [(0, None), (9000, 10)])
    assert_same_rows(
        archive.unusable_message_table(output).read(spark).select("payload").collect(),
        [(null_id_message,), ("broken",)],
    )


def test_small_batch_does_not_rewrite_existing_archive_rows(catch_up, output):
    history = [telemetry(time, f"v{n}") for time in range(100) for n in range(30)]
    catch_up(archive.start_archive, output, messages=history)
    catch_up(
        archive.start_archive,
        output,
        messages=[telemetry(time, "v1", speed=1) for time in range(0, 100, 20)],
    )
    assert count_parquet_rows(f"{output}/readings") == 3000 + 5


def test_trace_join_handles_lag_in_either_stream(spark, tmp_path, output, run):
    source_dirs = {position: tmp_path / "positions", emission: tmp_path / "emissions"}
    for source_dir in source_dirs.values():
        source_dir.mkdir()

    def write_and_join(make_element, step_id, time, **vehicle_speeds) -> list:
        xml = timestep(
            time,
            *(
                make_element(vehicle_id, speed=speed)
                for vehicle_id, speed in vehicle_speeds.items()
            ),
        )
        pq.write_table(
            make_arrow_table("position_steps", [(step_id, 1, xml)]),
            source_dirs[make_element] / f"{step_id}.parquet",
        )
        streams = (
            spark.readStream.schema(STEP_SCHEMA).parquet(str(source_dir))
            for source_dir in source_dirs.values()
        )
        await_all(archive.start_trace_join(*streams, output, run))
        return sorted(
            (row.vehicle_id, row.speed)
            for row in archive.joined_readings(spark, output).collect()
        )

    assert write_and_join(position, 5, "0", a="1", b="1", c="1") == []
    assert write_and_join(emission, 1, "0.00", a="9", b="9") == [("a", 1), ("b", 1)]
    assert write_and_join(position, 4, "0", a="superseded already") == [
        ("a", 1),
        ("b", 1),
    ]
    assert write_and_join(position, 6, "0", a="2", b="n/a") == [("a", 2)]


def test_trace_file_join_is_incremental_and_keeps_latest_by_filename(
    spark, tmp_path, output, run
):
    source_dirs = {position: tmp_path / "positions", emission: tmp_path / "emissions"}
    for source_dir in source_dirs.values():
        source_dir.mkdir()

    def write_and_join(make_element, relative_path, *speeds) -> list:
        write_trace(
            source_dirs[make_element] / relative_path,
            *(timestep(0, make_element("a", speed=speed)) for speed in speeds),
        )
        await_all(
            archive.start_trace_file_join(
                spark, *map(str, source_dirs.values()), output, run
            )
        )
        return [
            (row.run_id, row.speed)
            for row in archive.joined_readings(spark, output).collect()
        ]

    assert write_and_join(position, "run_id=-3/5.xml", "1", "2") == []
    assert write_and_join(emission, "run_id=4/1.xml", "9") == []
    assert write_and_join(emission, "run_id=-3/1.xml", "9") == [(-3, 2)]
    assert write_and_join(position, "run_id=-3/4.xml", "3") == [(-3, 2)]
    assert write_and_join(position, "run_id=-3/6.xml", "4") == [(-3, 4)]


def test_progress_is_logged_once_per_batch(catch_up, zones, output, caplog):
    with caplog.at_level(logging.INFO, "kerbflow.streaming"):
        catch_up(
            ZoneJob().start,
            zones,
            FolderTopic(output),
            messages=[telemetry(0, "a"), make_watermark_message(70)],
        )
    assert [message.partition(" at ")[0] for message in caplog.messages] == [
        "batch 0: 2 rows",
        "batch 1: 0 rows",
    ]


def test_busiest_lane_estimates_meet_error_bounds_with_bounded_state(
    spark, catch_up, output, run
):
    rng, exact_counts = random.Random(1), Counter()

    def start_job(stream_df, path, stream_run):
        return start_busiest_lanes(stream_df, path, stream_run, min_share=0.1)

    for batch_id, heavy_hitters in enumerate(
        (["first"] * 150, ["steady"] * 20, ["last"] * 300)
    ):
        lanes = (
            heavy_hitters
            + ["steady"] * 90
            + [f"{batch_id}/{rng.randrange(60)}" for _ in range(300)]
        )
        exact_counts.update(lanes)
        catch_up(
            start_job,
            output,
            messages=[
                telemetry(0, "a", lane=lane) for lane in [*lanes, *[7] * 400, None]
            ],
        )
        estimates = dict(busiest_lane_table(output).read(spark).collect())
        assert {
            lane
            for lane in exact_counts
            if exact_counts[lane] > 0.15 * exact_counts.total()
        } <= set(estimates)
        for lane, estimate in estimates.items():
            assert (
                exact_counts[lane] >= 0.1 * exact_counts.total()
                and 0 <= exact_counts[lane] - estimate <= 0.05 * exact_counts.total()
            )
        summary = run.carried_into(
            spark, batch_id + 1, "lane STRING, reading_count BIGINT"
        ).collect()
        assert (
            len(summary) <= 21
            and sum(count for _, count in summary) == exact_counts.total()
        )


def test_benchmark_counts_each_message_once(spark, awkward_dir):
    message_count = spark.read.parquet(
        f"{awkward_dir}/telemetry_messages.parquet"
    ).count()
    benchmark_rows = stream_throughput_benchmark(spark, awkward_dir).collect()
    assert [(row.job, row.records) for row in benchmark_rows] == [
        ("estimated", message_count),
        ("exact", message_count),
    ]
    assert all(
        row.results > 0 and 0 < row.processing_s <= row.elapsed_s
        for row in benchmark_rows
    )
