"""Streaming analytics job that aggregates telemetry messages into one result per closed window and zone."""

import math
import time
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.parsing import parse_json_object
from kerbflow.operators.figures import (
    ALL_ATTRIBUTES,
    MINUTE_WINDOWS,
    WATERMARK_DELAY_S,
    Windowing,
    select_metrics,
)
from kerbflow.operators.readings import filter_valid_coordinates
from kerbflow.operators.results import (
    MILLISECOND_DIALECT,
    TEXT_DIALECT,
    Dialect,
    bound_seconds,
    decode_results,
    encode_results,
    result_columns,
    results_in_wire_format,
)
from kerbflow.operators.spatial import (
    ZoneIndex,
    distinct_circles,
    expand_zone_aliases,
    filter_valid_zones,
)
from kerbflow.operators.telemetry import (
    decode_telemetry,
    decode_telemetry_strict,
    has_time_and_position,
    filter_by_run,
    validate_telemetry,
)
from kerbflow.schemas import COORDINATES, MEAN_COLUMNS, METRICS
from kerbflow.session import default_settings
from kerbflow.sources.storage import cached, create_dataframe
from kerbflow.sources.tables import read_geofences, read_landmarks, stream_telemetry
from kerbflow.sources.topics import FolderTopic, Topic
from kerbflow.streaming.audit import (
    MESSAGE_KEYS,
    AuditedWindows,
    dropped_reading_table,
    invalid_message_table,
)
from kerbflow.streaming.runner import (
    StreamRun,
    await_all,
    publish_batch,
    create_scratch_run,
)
from kerbflow.streaming.windows import closed_windows, with_watermark

VALIDATION_MODES = ("permissive", "strict", "fail")

_RETAIN_ALL_PROGRESS_CONF = {
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)
}


@dataclass(frozen=True)
class ZoneJob:
    """A windowed zone aggregation job with configurable input validation and output format.

    ``validation`` is ``permissive`` to use any fields that can be parsed, ``strict`` to use only
    valid messages, or ``fail`` to stop at the first invalid one. Set ``geofences`` when the zones are
    a geofence catalogue: out-of-range coordinates are filtered out, and circles with several names
    are deduplicated and computed once. Changing any setting other than ``validation``, ``dialect``
    or ``delay_s`` requires a new checkpoint.
    """

    windowing: Windowing = MINUTE_WINDOWS
    attributes: str | Iterable[str] = METRICS
    exact: bool = True
    validation: str = "permissive"
    dialect: Dialect = TEXT_DIALECT
    delay_s: int = WATERMARK_DELAY_S
    geofences: bool = False

    def __post_init__(self):
        object.__setattr__(self, "attributes", select_metrics(self.attributes))
        if self.validation not in VALIDATION_MODES:
            raise ValueError(
                f"validation must be one of {', '.join(VALIDATION_MODES)}, not {self.validation!r}"
            )
        if self.delay_s < 0:
            raise ValueError(
                f"the watermark delay must not be negative, not {self.delay_s!r}"
            )

    def figures(self, messages: DataFrame, zones: DataFrame) -> DataFrame:
        """Return a stream of ``window_start, zone, vehicle_count, avg_*``, one row per closed window and zone."""
        usable = self._decoded(messages).filter(_is_usable())
        readings = with_watermark(
            usable.select("sim_time", *COORDINATES, "vehicle_id", *self.attributes),
            self.delay_s,
        )
        matched = self._index(zones).matches(
            filter_valid_coordinates(readings) if self.geofences else readings
        )
        return closed_windows(
            matched, ["zone"], self.windowing, self.attributes, self.exact
        )

    def start(
        self, messages: DataFrame, zones: DataFrame, results: Topic, run: StreamRun
    ) -> StreamingQuery:
        """Publish each closed window as a JSON message."""
        self._pin(messages.sparkSession, run, exact=self.exact)
        return run.publish(self.figures(messages, zones), self._encoder(zones), results)

    def start_audited(
        self,
        messages: DataFrame,
        zones: DataFrame,
        results: Topic,
        quarantine_path: str,
        run: StreamRun,
        with_reading_count: bool = False,
    ) -> StreamingQuery:
        """Like :meth:`start`, but also write invalid messages and dropped readings to tables under ``quarantine_path``.

        Vehicle counts are always exact. Also use this for zone catalogues that are too large to
        broadcast, since each batch is joined with only the relevant subset of zones.
        """
        self._pin(messages.sparkSession, run, audited=True)
        windows = AuditedWindows(
            self._index(zones),
            self.windowing,
            self.attributes,
            self.delay_s,
            quarantine_path,
            run,
        )
        encode = (
            self._encoder(zones, "reading_count")
            if with_reading_count
            else self._encoder(zones)
        )
        is_usable = _is_usable()
        is_invalid = F.col("fault").isNotNull()
        usable_time = F.when(is_usable, F.col("sim_time"))
        batch_stats = (
            F.least(F.min(usable_time), F.lit(math.inf)),
            F.greatest(F.max(usable_time), F.lit(-math.inf)),
            F.count("fault"),
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                min_time, max_time, invalid_count = batch.agg(*batch_stats).first()
                if invalid_count:
                    invalid_messages = batch.filter(is_invalid).select(
                        *MESSAGE_KEYS, "fault.*", "payload"
                    )
                    invalid_message_table(quarantine_path).append(
                        invalid_messages, batch_id
                    )
                readings = (
                    filter_valid_coordinates(batch) if self.geofences else batch
                ).filter(is_usable)
                finalized = windows.advance(readings, min_time, max_time, batch_id)
            if finalized is not None:
                publish_batch(finalized, encode, results, batch_id)

        fields = (
            *MESSAGE_KEYS,
            "sim_time",
            *COORDINATES,
            "vehicle_id",
            *self.attributes,
            "fault",
        )
        decoded = self._decoded(messages).select(
            *fields, F.when(is_invalid, F.col("payload")).alias("payload")
        )
        return run.for_each_batch(decoded, process_batch)

    def _decoded(self, messages: DataFrame) -> DataFrame:
        """Decode messages and add a ``fault`` column that is non-null for those rejected by validation."""
        messages = filter_by_run(messages)
        null_fault = F.lit(None).cast("string")
        if self.validation == "strict":
            decoded = validate_telemetry(messages)
        elif self.validation == "fail":
            decoded = decode_telemetry_strict(messages).withColumn("fault", null_fault)
        else:
            fields = ("timestamp", *COORDINATES, "vehicle_id", *self.attributes)
            decoded = decode_telemetry(messages, fields).withColumn("fault", null_fault)
        return decoded.withColumnRenamed("timestamp", "sim_time")

    def _index(self, zones: DataFrame) -> ZoneIndex:
        return ZoneIndex(
            filter_valid_zones(distinct_circles(zones)) if self.geofences else zones
        )

    def _encoder(
        self, zones: DataFrame, *extra_fields: str
    ) -> Callable[[DataFrame], DataFrame]:
        fields = [
            *result_columns(self.dialect, self.windowing.size_s, self.attributes),
            *extra_fields,
        ]
        return lambda df: encode_results(
            expand_zone_aliases(df, zones) if self.geofences else df, fields
        )

    def _pin(self, spark: SparkSession, run: StreamRun, **state_flags: bool) -> None:
        run.pin(
            spark,
            **asdict(self.windowing),
            attributes=self.attributes,
            geofences=self.geofences,
            **state_flags,
        )


APPROXIMATE_JOB = ZoneJob(exact=False)
STRICT_JOB = ZoneJob(validation="strict", dialect=MILLISECOND_DIALECT)


def read_metrics_with_late_counts(
    spark: SparkSession, results: Topic, quarantine_path: str
) -> DataFrame:
    """Return the metrics and late reading count for each closed window and zone.

    Requires the output of an audited job that publishes reading counts.
    """
    join_keys = ["window_start", "location"]
    reading_count = parse_json_object(F.col("payload"), "STRUCT<reading_count BIGINT>")[
        "reading_count"
    ]
    published = decode_results(
        results.read(spark).withColumn("reading_count", reading_count)
    )
    late_readings = (
        dropped_reading_table(quarantine_path)
        .read(spark)
        .filter(F.col("reason") == "late")
        .select(F.inline("missed"))
    )
    count_columns = (
        F.zeroifnull(name).alias(name)
        for name in ("reading_count", "dropped_count", "vehicle_count")
    )
    return (
        published.withColumn("window_start", bound_seconds("window_start"))
        .join(
            late_readings.groupBy(join_keys).agg(F.count("*").alias("dropped_count")),
            join_keys,
            "full",
        )
        .select(*join_keys, *count_columns, *MEAN_COLUMNS)
    )


def read_published_metrics(spark: SparkSession, results: Topic) -> DataFrame:
    """Read metrics from a result topic in either dialect, normalizing window starts to seconds."""
    decoded = decode_results(results.read(spark))
    return decoded.select(
        bound_seconds("window_start"), "location", "vehicle_count", *MEAN_COLUMNS
    )


def zone_stream_estimated(
    spark: SparkSession,
    data_dir: str,
    window_s: int = 60,
    slide_s: int = 60,
    attributes: str = ALL_ATTRIBUTES,
) -> DataFrame:
    """Compute approximate vehicle counts and mean metrics per landmark and window, reading and writing JSON."""
    job = replace(
        APPROXIMATE_JOB, windowing=Windowing(window_s, slide_s), attributes=attributes
    )
    return _read_raw_results(spark, _run_available_now(spark, data_dir, job), job)


def zone_stream_strict(
    spark: SparkSession,
    data_dir: str,
    window_s: int = 60,
    slide_s: int = 60,
    attributes: str = ALL_ATTRIBUTES,
) -> DataFrame:
    """Compute exact vehicle counts and mean metrics with millisecond window bounds, quarantining invalid messages."""
    job = replace(
        STRICT_JOB, windowing=Windowing(window_s, slide_s), attributes=attributes
    )
    return _read_raw_results(
        spark,
        _run_audited_available_now(
            spark, data_dir, job, read_landmarks(spark, data_dir)
        ),
        job,
    )


def zone_stream_sliding(
    spark: SparkSession,
    data_dir: str,
    window_s: int = 60,
    slide_s: int = 30,
    attributes: str = "speed,co2,noise",
) -> DataFrame:
    """Compute mean speed, CO2 and noise per landmark over one-minute windows sliding every 30 seconds."""
    job = ZoneJob(Windowing(window_s, slide_s), attributes)
    return _read_raw_results(spark, _run_available_now(spark, data_dir, job), job)


def zone_stream_sliding_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate vehicle counts and all means per landmark over one-minute windows with a 30-second slide."""
    return zone_stream_estimated(spark, data_dir, slide_s=30)


def zone_stream_gapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute landmark metrics for only the first 20 seconds of every minute."""
    job = ZoneJob(Windowing(20, 60), dialect=MILLISECOND_DIALECT)
    return _read_raw_results(spark, _run_available_now(spark, data_dir, job), job).drop(
        "processor"
    )


def geofence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job against the geofence catalogue."""
    results = _run_audited_available_now(
        spark, data_dir, ZoneJob(geofences=True), read_geofences(spark, data_dir)
    )
    return read_published_metrics(spark, results)


def stream_throughput_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure records per second for the approximate and exact jobs on the same input, each from a clean checkpoint.

    ``elapsed_s`` includes job startup; ``processing_s`` is the time spent in micro-batches.
    """
    measurements = []
    for name, job in (("estimated", APPROXIMATE_JOB), ("exact", STRICT_JOB)):
        output_path, run = create_scratch_run(spark)
        results = FolderTopic(output_path)
        start_time = time.perf_counter()
        with default_settings(spark, _RETAIN_ALL_PROGRESS_CONF):
            query = job.start(
                stream_telemetry(spark, data_dir),
                read_landmarks(spark, data_dir),
                results,
                run,
            )
            await_all(query)
        elapsed_s = time.perf_counter() - start_time
        record_count = sum(progress.numInputRows for progress in query.recentProgress)
        processing_s = (
            sum(progress.batchDuration for progress in query.recentProgress) / 1000
        )
        measurements.append(
            (
                name,
                record_count,
                results.read(spark).count(),
                elapsed_s,
                processing_s,
                record_count / elapsed_s,
            )
        )
    return create_dataframe(
        spark,
        measurements,
        "job STRING, records BIGINT, results BIGINT, elapsed_s DOUBLE, processing_s DOUBLE, records_per_second DOUBLE",
    )


def _run_available_now(spark: SparkSession, data_dir: str, job: ZoneJob) -> Topic:
    output_path, run = create_scratch_run(spark)
    results = FolderTopic(output_path)
    await_all(
        job.start(
            stream_telemetry(spark, data_dir),
            read_landmarks(spark, data_dir),
            results,
            run,
        )
    )
    return results


def _run_audited_available_now(
    spark: SparkSession, data_dir: str, job: ZoneJob, zones: DataFrame
) -> Topic:
    output_path, run = create_scratch_run(spark)
    results = FolderTopic(f"{output_path}/results")
    await_all(
        job.start_audited(
            stream_telemetry(spark, data_dir),
            zones,
            results,
            f"{output_path}/set_aside",
            run,
        )
    )
    return results


def _is_usable() -> Column:
    return F.col("fault").isNull() & has_time_and_position()


def _read_raw_results(spark: SparkSession, results: Topic, job: ZoneJob) -> DataFrame:
    return results_in_wire_format(results.read(spark), job.dialect, job.attributes)
