from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbflow.operators.ranking import latest_rows
from kerbflow.session import default_settings
from kerbflow.sources import files, maintained, storage
from kerbflow.sources.maintained import MergedTable
from kerbflow.sources.storage import create_dataframe
from kerbflow.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.comparison import assert_same_rows, count_parquet_rows

SCHEMA = "key STRING, version INT"


def newest(rows):
    return latest_rows(rows, ["key"], ["version"])


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert storage.create_scratch_folder(spark, "test").startswith(f"{checkpoint_dir}/")
    assert storage.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_checkpoint_is_reliable_and_truncates_lineage(spark):
    lineage = (
        storage.checkpoint(spark.range(9).groupBy("id").count())
        .rdd.toDebugString()
        .decode()
    )
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("target", ["", "/notes.txt"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        storage.write_table(spark.range(1), f"{tmp_path}{target}")
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_default_settings_preserve_user_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.minBatchesToRetain"
    with default_settings(spark, {configured_key: "3", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None


def test_folder_topic_preserves_order_and_deduplicates_deliveries(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    for delivery_id, payloads in (
        ("one", "cba"),
        ("two", "é"),
        ("one", "cba"),
        ("none", ""),
    ):
        messages_df = create_dataframe(
            spark, [(payload,) for payload in payloads], "payload STRING"
        ).coalesce(1)
        assert topic.publish(messages_df, delivery_id) == len(payloads)
    assert [
        row.payload for row in topic.read(spark).orderBy("msg_offset").collect()
    ] == list("cbaé")


def test_uncommitted_delivery_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    topic = FolderTopic(f"{tmp_path}/topic")
    monkeypatch.setattr(files, "rename", lambda *_: None)
    topic.publish(create_dataframe(spark, [("a",)], "payload STRING"))
    assert topic.read(spark).count() == 0


def test_open_topic_parses_addresses():
    assert open_topic("kafka://one:9092,two:9092/vehicle-data") == KafkaTopic(
        "one:9092,two:9092", "vehicle-data"
    )
    assert open_topic("hdfs:///topics/vehicle-data") == FolderTopic(
        "hdfs:///topics/vehicle-data"
    )
    assert open_topic("folder?maxFilesPerTrigger=1") == FolderTopic(
        "folder", {"maxFilesPerTrigger": "1"}
    )
    with pytest.raises(ValueError, match="kafka://"):
        open_topic("kafka://one:9092")


def test_small_upserts_keep_write_amplification_and_segment_count_low(spark, tmp_path):
    table = MergedTable(str(tmp_path), SCHEMA, newest)
    assert table.read(spark).count() == 0
    table.add(spark.range(50_000).selectExpr("string(id) AS key", "1 AS version"))
    for i in range(16):
        table.add(create_dataframe(spark, [(str(i), 2), ("7", 0), ("new", i)], SCHEMA))
    table.add(create_dataframe(spark, [], SCHEMA))
    current_df = table.read(spark)
    assert_same_rows(
        current_df.groupBy("version").count().collect(),
        [(1, 50_000 - 16), (2, 16), (15, 1)],
    )
    assert count_parquet_rows(tmp_path) - 50_000 <= 3 * 16 * 3
    assert len({Path(file).parent for file in current_df.inputFiles()}) <= 5


def test_loads_remain_idempotent_after_compaction(spark, tmp_path):
    for load_id in (5, 1, 2, 9, 3, 2, 4, 5, 9):
        table = MergedTable(
            str(tmp_path),
            SCHEMA,
            lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")),
        )
        table.add(
            create_dataframe(spark, [("a", 10**load_id)], "key STRING, n BIGINT"),
            load_id,
        )
    assert_same_rows(table.read(spark).collect(), [("a", 1_000_111_110)])


def test_readers_see_previous_snapshot_until_replace_commits(
    spark, tmp_path, monkeypatch
):
    table = MergedTable(str(tmp_path), SCHEMA)
    pre_commit_rows = []
    original_create_text = files.create_text
    table.replace(create_dataframe(spark, [("a", 1)], SCHEMA))
    snapshot_df = table.read(spark)

    def read_then_commit(*args) -> None:
        pre_commit_rows.extend(table.read(spark).collect())
        original_create_text(*args)

    monkeypatch.setattr(files, "create_text", read_then_commit)
    table.replace(create_dataframe(spark, [("b", 2)], SCHEMA))
    assert (pre_commit_rows, snapshot_df.collect(), table.read(spark).collect()) == (
        [("a", 1)],
        [("a", 1)],
        [("b", 2)],
    )


def test_writer_deletes_only_its_own_superseded_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(maintained, "READER_GRACE_S", 0)
    MergedTable(str(tmp_path), SCHEMA).replace(
        create_dataframe(spark, [("earlier run", 0)], SCHEMA)
    )
    table = MergedTable(str(tmp_path), SCHEMA)
    for version in range(3):
        table.replace(create_dataframe(spark, [("a", version)], SCHEMA))
    on_disk_df = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
    assert_same_rows(on_disk_df.collect(), [("earlier run", 0), ("a", 2)])
