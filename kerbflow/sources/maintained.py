"""Single-writer, incrementally updated Parquet tables. Write cost scales with the changes, not the table size."""

import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbflow.sources import files, storage

# Retention period for superseded files, so that in-flight reads can finish.
READER_GRACE_S = 300
_MIN_SEGMENTS_TO_COMPACT = 4


@dataclass(frozen=True)
class BatchTable:
    """Append-only table partitioned by micro-batch ID, which makes batch replays idempotent."""

    path: str
    schema: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        storage.write_table(rows, f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return storage.read_parquet_or_empty(spark, self.path, self.schema).drop(
            "batch_id"
        )


@dataclass(frozen=True)
class _Version:
    """Table manifest: active segment sizes in bytes, oldest first, and inclusive ranges of applied load IDs."""

    schema: str
    number: int = 0
    segments: dict[str, int] = field(default_factory=dict)
    loads: list[list[int]] = field(default_factory=list)


class MergedTable:
    """Merge-on-read table with one row per key. Changes are appended as segments.

    ``merge_fn`` reduces rows to one per key and must be commutative and associative. A segment is compacted
    with the newer ones once their total size reaches its own, so write amplification is logarithmic.

    Each commit ends by writing a small version file that lists the active segments. Commits are therefore
    atomic, and a crash leaves the last version intact. An instance deletes only the superseded files that
    it wrote itself.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.path = path
        self._schema = schema
        self._order = sort_by
        self._merge = merge_fn or DataFrame.distinct
        self._written: set[str] = set()
        self._superseded: deque[tuple[float, str]] = deque()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot. Filters on key columns are pushed down to the scan."""
        version = self._current(spark)
        rows = self._scan(spark, version, list(version.segments))
        return self._merge(rows) if len(version.segments) > 1 else rows

    def add(self, changes: DataFrame, load_id: int | None = None) -> None:
        """Upsert changes. If ``merge_fn`` is not idempotent, pass a ``load_id`` so they are applied only once."""
        spark = changes.sparkSession
        version = self._current(spark)
        if load_id is not None and any(
            first <= load_id <= last for first, last in version.loads
        ):
            return
        merged = self._merge(changes)
        if segment := self._write(merged):
            load_ranges = (
                version.loads
                if load_id is None
                else _merge_id_ranges([*version.loads, [load_id, load_id]])
            )
            updates = {
                "schema": merged.schema.toDDL(),
                "segments": version.segments | segment,
                "loads": load_ranges,
            }
            self._compact(spark, self._publish(spark, version, **updates))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table atomically. Readers see the previous version until the write completes."""
        self._publish(
            rows.sparkSession,
            self._current(rows.sparkSession),
            segments=self._write(rows),
        )

    def _compact(self, spark: SparkSession, version: _Version) -> None:
        names = list(version.segments)
        sizes = list(version.segments.values())
        for start in range(len(names) - _MIN_SEGMENTS_TO_COMPACT + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                segment = self._write(
                    self._merge(self._scan(spark, version, names[start:]))
                )
                self._publish(
                    spark, version, segments=dict(zip(names[:start], sizes)) | segment
                )
                return

    def _write(self, rows: DataFrame) -> dict[str, int]:
        """Write a new segment and return ``{name: size_in_bytes}``, or an empty dict if there are no rows."""
        spark = rows.sparkSession
        name = f"_segments/{uuid.uuid4().hex}"
        observation = Observation()
        sorted_rows = rows.sortWithinPartitions(*self._order) if self._order else rows
        sorted_rows.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{self.path}/{name}"
        )
        if not observation.get["rows"]:
            files.remove(spark, f"{self.path}/{name}")
            return {}
        self._written.add(name)
        return {name: files.size(spark, f"{self.path}/{name}")}

    def _publish(self, spark: SparkSession, old: _Version, **changed) -> _Version:
        new = replace(old, number=old.number + 1, **changed)
        files.create_text(
            spark, f"{self.path}/{_version_file(new.number)}", json.dumps(asdict(new))
        )
        self._written.add(_version_file(new.number))

        now = time.monotonic()
        active_files = {*new.segments, _version_file(new.number)}
        self._superseded.extend((now, name) for name in self._written - active_files)
        self._written &= active_files
        while self._superseded and self._superseded[0][0] + READER_GRACE_S <= now:
            files.remove(spark, f"{self.path}/{self._superseded.popleft()[1]}")
        return new

    def _current(self, spark: SparkSession) -> _Version:
        names = files.list_names(spark, f"{self.path}/_versions")
        version_numbers = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        if not version_numbers:
            return _Version(self._schema)
        return _Version(
            **json.loads(
                files.read_text(
                    spark, f"{self.path}/{_version_file(max(version_numbers))}"
                )
            )
        )

    def _scan(
        self, spark: SparkSession, version: _Version, segments: Sequence[str]
    ) -> DataFrame:
        if not segments:
            return storage.create_dataframe(spark, [], self._schema)
        return spark.read.schema(version.schema).parquet(
            *(f"{self.path}/{name}" for name in segments)
        )


def _version_file(number: int) -> str:
    return f"_versions/{number}.json"


def _merge_id_ranges(runs: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, last in sorted(runs):
        if merged and merged[-1][1] + 1 == first:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
