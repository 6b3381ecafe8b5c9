"""A fake, file-backed data source with the Kafka connector's options and schema."""

import pickle
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

_RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT, "
    "headers ARRAY<STRUCT<key STRING, value BINARY>>"
)


class FakeKafkaDataSource(DataSource):
    """Stores single-partition topics as files in the directory set by the extra ``folder`` option."""

    @classmethod
    def name(cls):
        return "kafka_stand_in"

    def schema(self):
        return _RECORD_SCHEMA

    def reader(self, schema):
        return _BatchReader(self._file("subscribe"))

    def simpleStreamReader(self, schema):
        return _StreamReader(self._file("subscribe"), self.options["startingOffsets"])

    def writer(self, schema, overwrite):
        return _Writer(self._file("topic"))

    def _file(self, topic_option: str) -> Path:
        return Path(self.options["folder"], self.options[topic_option])


def _load_records(file: Path) -> list[tuple]:
    return pickle.loads(file.read_bytes()) if file.exists() else []


class _BatchReader(DataSourceReader):
    def __init__(self, file: Path):
        self.file = file

    def read(self, partition):
        return iter(_load_records(self.file))


class _StreamReader(SimpleDataSourceStreamReader):
    def __init__(self, file: Path, start: str):
        self.file, self.start = file, start

    def initialOffset(self):
        return {
            "next": {"earliest": 0, "latest": len(_load_records(self.file))}[self.start]
        }

    def read(self, start):
        end = {"next": len(_load_records(self.file))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        return iter(_load_records(self.file)[start["next"] : end["next"]])


class _CommitMessage(WriterCommitMessage):
    def __init__(self, messages: list):
        self.messages = messages


class _Writer(DataSourceWriter):
    def __init__(self, file: Path):
        self.file = file

    def write(self, iterator):
        return _CommitMessage([(row.value, row.headers) for row in iterator])

    def commit(self, messages):
        records = _load_records(self.file)
        for value, headers in (
            message for task_commit in messages for message in task_commit.messages
        ):
            records.append(
                (
                    None,
                    value,
                    self.file.name,
                    0,
                    len(records),
                    datetime.now(UTC),
                    0,
                    headers,
                )
            )
        self.file.write_bytes(pickle.dumps(records))
