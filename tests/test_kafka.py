"""Tests for Kafka topics using a fake connector. All traces and messages are synthetic."""

import json

from pyspark import cloudpickle
from pyspark.sql import functions as F

from kerbflow.plans.ingest import ingest_files
from kerbflow.sources import topics
from kerbflow.sources.storage import create_dataframe
from kerbflow.sources.topics import KafkaTopic, open_topic
from kerbflow.streaming.runner import StreamRun
from kerbflow.streaming.zone_job import ZoneJob, read_published_metrics
from tests import kafka_stand_in
from tests.builders import (
    SQUARE,
    emission,
    position,
    timestep,
    write_trace,
    make_zones_df,
)
from tests.comparison import assert_same_rows


def test_kafka_options():
    topic = open_topic("kafka://one:9092/vehicle-data?kafka.security.protocol=SSL")
    connection_options = {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.security.protocol": "SSL",
    }
    assert "SSL" not in repr(topic)
    assert topic.sink_options() == {**connection_options, "topic": "vehicle-data"}
    assert topic.source_options("latest") == {
        **connection_options,
        "subscribe": "vehicle-data",
        "startingOffsets": "latest",
        "includeHeaders": "true",
    }


def test_kafka_records_are_unkeyed_utf8_with_run_id_header(spark):
    messages = [("货车", 7), ("plain", None)]
    records = KafkaTopic.to_records(
        create_dataframe(spark, messages, "payload STRING, run_id BIGINT")
    )
    assert records.dtypes == [
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    assert bytes(records.first().value) == "货车".encode()
    consumed_df = records.withColumns(
        {"partition": F.lit(0), "offset": F.lit(5), "timestamp": F.current_timestamp()}
    )
    assert_same_rows(
        KafkaTopic.from_records(consumed_df).select("payload", "run_id").collect(),
        messages,
    )


def test_end_to_end_from_trace_files_to_results_topic(spark, tmp_path, monkeypatch):
    cloudpickle.register_pickle_by_value(kafka_stand_in)
    spark.dataSource.register(kafka_stand_in.FakeKafkaDataSource)
    monkeypatch.setattr(
        topics, "KAFKA_FORMAT", kafka_stand_in.FakeKafkaDataSource.name()
    )
    telemetry_topic, results_topic = (
        open_topic(f"kafka://one:9092/{name}?folder={tmp_path}")
        for name in ("in", "out")
    )
    files = [
        write_trace(
            tmp_path / name,
            *(timestep(time, make_element("a")) for time in (130, 5, 65)),
        )
        for name, make_element in (
            ("positions.xml", position),
            ("emissions.xml", emission),
        )
    ]

    assert ingest_files(spark, *files, telemetry_topic).published == 3
    published = telemetry_topic.read(spark).orderBy("msg_offset").collect()
    assert [
        (row.run_id, json.loads(row.payload)["timestamp"]) for row in published
    ] == [(0, 5), (0, 65), (0, 130)]

    subscriptions = {
        "new": telemetry_topic.follow_from_newest(spark, f"{tmp_path}/new"),
        "all": telemetry_topic.follow(spark),
    }
    for (name, messages), expected in zip(
        subscriptions.items(), ([], [(0, 1), (60, 1)])
    ):
        query = ZoneJob().start(
            messages,
            make_zones_df(spark, SQUARE),
            results_topic,
            StreamRun(f"{tmp_path}/{name}", 0.05),
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        assert_same_rows(
            read_published_metrics(spark, results_topic)
            .select("window_start", "vehicle_count")
            .collect(),
            expected,
        )
