"""Tests for publishing readings to topics and reading them back. All messages, including malformed ones, are synthetic."""

import json
import logging
import math
import random
from itertools import groupby

import pytest

from kerbflow.plans.publishing import (
    publish_telemetry,
    build_replay_messages,
    telemetry_history,
    telemetry_replay,
)
from kerbflow.plans.shared_sql import DECODED_CTE
from kerbflow.schemas import TELEMETRY_FIELDS
from kerbflow.settings import SHUFFLE_TASKS
from kerbflow.sources import storage
from kerbflow.sources.tables import read_readings
from kerbflow.sources.topics import FolderTopic
from tests.builders import make_reading, make_readings_df, write_tables
from tests.comparison import assert_same_rows, query_duckdb, count_parquet_rows
from tests.sessions import create_session

TIMES = [-10.5, -0.25, 0, 9.75, 10, 500, 509]


class UnbufferedTopic(FolderTopic):
    """Simulates a broker, where consumers see each message as soon as it is sent."""

    delivers_at_once = False


@pytest.fixture
def messages(spark):
    shuffled = random.Random(1).sample(TIMES, len(TIMES))
    return build_replay_messages(
        make_readings_df(spark, [make_reading(time, "a") for time in shuffled])
    )


def collect_delivery_batches(spark, topic) -> list[set]:
    batches = groupby(
        topic.read(spark).orderBy("msg_offset").collect(),
        key=lambda message: message.arrived_at,
    )
    return [
        {json.loads(message.payload)["timestamp"] for message in batch}
        for _, batch in batches
    ]


def test_atomic_topic_receives_single_batch(spark, messages, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    assert publish_telemetry(messages, topic) == len(TIMES)
    assert collect_delivery_batches(spark, topic) == [set(TIMES)]


def test_broker_receives_single_write_sorted_by_time_within_partitions(
    spark, messages, tmp_path
):
    topic = UnbufferedTopic(f"{tmp_path}/topic")
    assert publish_telemetry(messages.coalesce(1), topic) == len(TIMES)
    assert collect_delivery_batches(spark, topic) == [set(TIMES)]
    assert [
        json.loads(row.payload)["timestamp"]
        for row in topic.read(spark).orderBy("msg_offset").collect()
    ] == TIMES


def test_windowed_publish_keeps_messages_within_watermark(spark, messages, tmp_path):
    topic = UnbufferedTopic(f"{tmp_path}/topic")
    assert publish_telemetry(messages, topic, stretch_s=10) == len(TIMES)
    assert collect_delivery_batches(spark, topic) == [
        {-10.5},
        {-0.25},
        {0, 9.75},
        {10},
        {500, 509},
    ]


def test_windowed_publish_keeps_readings_with_null_timestamps(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    messages = build_replay_messages(
        make_readings_df(spark, [make_reading(time, "a") for time in (60, None, 59)])
    )
    assert publish_telemetry(messages, topic, stretch_s=60) == 3
    assert collect_delivery_batches(spark, topic) == [{None, 59}, {60}]
    assert publish_telemetry(messages.limit(0), topic, stretch_s=60) == 0


@pytest.mark.parametrize("stretch_s", [0, float("nan")])
def test_publish_rejects_invalid_window_duration(messages, stretch_s):
    with pytest.raises(ValueError, match="stretch"):
        publish_telemetry(messages, FolderTopic("nowhere"), stretch_s)


@pytest.mark.parametrize("copies, count", [(2, 3), (0, 0)])
def test_replay_stores_each_message_once_and_returns_published_messages(
    spark, tmp_path, monkeypatch, caplog, copies, count
):
    monkeypatch.setattr(storage, "shared_folder", lambda _: f"{tmp_path}/shared")
    caplog.set_level(logging.INFO, "kerbflow")
    rows = [
        make_reading(0, 'é "a" ', reading_id=1),
        make_reading(math.nan, None, lane="", reading_id=2),
        {"reading_id": 3},
    ]
    replayed_df = telemetry_replay(
        spark, write_tables(tmp_path, readings=rows * copies)
    )
    assert replayed_df.dtypes == [("reading_id", "bigint"), ("payload", "string")]
    expected_df = build_replay_messages(make_readings_df(spark, rows * copies))
    assert_same_rows(replayed_df.collect(), expected_df.drop("timestamp").collect())
    (topic_dir,) = tmp_path.glob("shared/kerbflow-telemetry-*")
    published_df = FolderTopic(str(topic_dir)).read(spark)
    assert_same_rows(
        published_df.select("payload").collect(),
        expected_df.select("payload").collect(),
    )
    assert f"published {count} messages" in caplog.text
    assert count_parquet_rows(tmp_path / "shared") == count


def test_extra_columns_appear_in_batch_reads_but_not_streaming_reads(
    spark, messages, tmp_path
):
    topic = FolderTopic(
        f"{tmp_path}/topic",
        extra_columns={"reading_id": "BIGINT", "timestamp": "DOUBLE"},
    )
    publish_telemetry(messages, topic)
    assert_same_rows(
        topic.read(spark).select(*messages.columns).collect(), messages.collect()
    )
    assert topic.follow(spark).schema == FolderTopic(topic.path).read(spark).schema


def test_history_ids_follow_arrival_order_regardless_of_partition_count(
    spark, sample_dir
):
    sql = f"""WITH {DECODED_CTE}
              SELECT 499 + row_number() OVER (ORDER BY arrived_at, topic_partition, msg_offset), timestamp
              FROM decoded QUALIFY timestamp IS NOT NULL"""
    for num_tasks in (2, 13):
        history_df = telemetry_history(
            create_session(spark, {SHUFFLE_TASKS.key: num_tasks}),
            sample_dir,
            first_id=500,
        )
        assert_same_rows(
            history_df.select("reading_id", "sim_time").dropna().collect(),
            query_duckdb(sql, sample_dir),
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_history_contains_parseable_messages_in_arrival_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""WITH {DECODED_CTE} SELECT {", ".join(TELEMETRY_FIELDS)} FROM decoded WHERE doc IS NOT NULL
              ORDER BY arrived_at, topic_partition, msg_offset"""
    expected = [row for row in query_duckdb(sql, data_dir) if set(row) != {None}]
    history_df = telemetry_history(spark, data_dir)
    rows = history_df.orderBy("reading_id").collect()
    assert history_df.dtypes == read_readings(spark, data_dir).dtypes
    assert [row[1:] for row in rows] == expected
    assert len({row.reading_id for row in rows}) == len(rows)
