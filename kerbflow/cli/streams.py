"""CLI commands for streaming jobs, which run until stopped."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbflow.cli import options as shared
from kerbflow.cli.options import (
    add_command,
    number_at_least,
    output_option,
    topic_option,
)
from kerbflow.operators.figures import WATERMARK_DELAY_S
from kerbflow.plans.partials import WindowStore
from kerbflow.reports import summary
from kerbflow.sources.storage import write_table
from kerbflow.sources.topics import open_topic
from kerbflow.streaming import archive, busiest_lanes, serving, zone_events
from kerbflow.streaming.processors import run_processors
from kerbflow.streaming.runner import await_all
from kerbflow.streaming.zone_job import VALIDATION_MODES, ZoneJob


@dataclass(frozen=True)
class StreamJobSpec:
    """A streaming job that reads a topic from the earliest offset. ``destination`` maps ``--output`` to its sink."""

    start: Callable[..., StreamingQuery]
    takes_zones: bool = False
    destination: Callable[[str], object] = str

    def __call__(self, spark: SparkSession, options: Namespace) -> None:
        zone_args = (
            [shared.zones_from_options(spark, options)] if self.takes_zones else []
        )
        messages = _read_message_stream(spark, options)
        run = shared.stream_run_from_options(options)
        job_kwargs = shared.job_kwargs_from_options(self.start, options)
        await_all(
            self.start(
                messages,
                *zone_args,
                self.destination(options.output),
                run,
                **job_kwargs,
            )
        )


STREAM_JOBS = {
    "archive": StreamJobSpec(archive.start_archive),
    "busiest-lanes": StreamJobSpec(busiest_lanes.start_busiest_lanes),
    "latest-results": StreamJobSpec(serving.start_latest_results),
    "result-log": StreamJobSpec(serving.start_result_log),
    "positions": StreamJobSpec(serving.start_positions, takes_zones=True),
    "provisional": StreamJobSpec(
        serving.start_provisional, takes_zones=True, destination=WindowStore
    ),
    "sessions": StreamJobSpec(zone_events.start_sessions, takes_zones=True),
    "crossings": StreamJobSpec(zone_events.start_crossings, takes_zones=True),
    "alerts": StreamJobSpec(
        zone_events.start_alerts, takes_zones=True, destination=open_topic
    ),
}
MAINTAINED_TABLES = {
    "archive": lambda spark, path: archive.archive_table(path).read(spark),
    "busiest-lanes": lambda spark, path: busiest_lanes.busiest_lane_table(path).read(
        spark
    ),
    "dashboard": serving.read_markers,
    "latest-results": lambda spark, path: serving.latest_result_table(path).read(spark),
    "positions": lambda spark, path: serving.position_table(path).read(spark),
    "traces": archive.joined_readings,
    **dict.fromkeys(
        ("load", "provisional"), lambda spark, path: WindowStore(path).read(spark)
    ),
}


def add_commands(subparsers) -> None:
    stream_options = (shared.source_options, shared.run_options)
    analysis_options = (
        shared.zone_options,
        shared.window_options,
        shared.figure_options,
        shared.dialect_options,
    )

    parser = add_command(
        subparsers,
        "stream",
        stream,
        *stream_options,
        *analysis_options,
        topic_option("--results"),
    )
    parser.add_argument(
        "--start",
        choices=("latest", "earliest"),
        default="latest",
        help="where a new job begins",
    )
    parser.add_argument("--validation", choices=VALIDATION_MODES, default="permissive")
    parser.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="keep invalid messages and late readings here",
    )
    parser.add_argument(
        "--delay",
        type=number_at_least(0),
        default=WATERMARK_DELAY_S,
        help="watermark delay, seconds",
    )

    add_command(
        subparsers,
        "dashboard",
        dashboard,
        *stream_options,
        shared.zone_options,
        output_option,
    )
    processor_options = (shared.zone_options, topic_option("--results"), output_option)
    add_command(
        subparsers, "processors", processors, *stream_options, *processor_options
    )

    parser = add_command(subparsers, "export", export, output_option)
    parser.add_argument("job", choices=MAINTAINED_TABLES)
    parser.add_argument(
        "--table", required=True, metavar="FOLDER", help="the output of that job"
    )

    jobs = subparsers.add_parser("follow", help="Run one of the other streaming jobs.")
    jobs = jobs.add_subparsers(required=True, metavar="JOB")
    add_command(
        jobs, "traces", traces, shared.trace_options, shared.run_options, output_option
    )
    for name, spec in STREAM_JOBS.items():
        zone_options = [shared.zone_options] if spec.takes_zones else []
        job_options = shared.job_options(spec.start)
        add_command(
            jobs,
            name,
            spec,
            *stream_options,
            *zone_options,
            output_option,
            job_options,
            about=summary(spec.start),
        )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Consume a telemetry topic, and publish vehicle counts and mean metrics for each closed window and zone."""
    job = ZoneJob(
        windowing=shared.windowing_from_options(options),
        attributes=options.attributes,
        exact=options.exact,
        validation=options.validation,
        dialect=shared.dialect_from_options(options),
        delay_s=options.delay,
        geofences=bool(options.geofences),
    )
    run = shared.stream_run_from_options(options)
    source = options.source
    messages = (
        source.follow_from_newest(spark, run.checkpoint)
        if options.start == "latest"
        else source.follow(spark)
    )
    job_args = (
        shared.apply_run_filter(messages, options),
        shared.zones_from_options(spark, options),
        options.results,
    )
    if options.quarantine or job.geofences or job.validation != "permissive":
        await_all(
            job.start_audited(
                *job_args, options.quarantine or f"{run.checkpoint}/set_aside", run
            )
        )
    else:
        await_all(job.start(*job_args, run))


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Consume a result topic, and maintain a table with one map marker per zone."""
    messages = _read_message_stream(spark, options)
    zones = shared.zones_from_options(spark, options)
    await_all(
        serving.start_dashboard(
            messages, zones, options.output, shared.stream_run_from_options(options)
        )
    )


def processors(spark: SparkSession, options: Namespace) -> None:
    """Run the approximate and strict jobs with a shared result topic, plus a dashboard that shows both."""
    messages = _read_message_stream(spark, options)
    zones = shared.zones_from_options(spark, options)
    run_processors(
        messages,
        zones,
        options.results,
        options.output,
        shared.stream_run_from_options(options),
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Export the current snapshot of a job's output table as plain Parquet."""
    snapshot = write_table(
        MAINTAINED_TABLES[options.job](spark, options.table), options.output
    )
    print(f"wrote {snapshot.count()} rows to {options.output}")


def traces(spark: SparkSession, options: Namespace) -> None:
    """Join two folders of XML traces into a readings table as a running simulation writes new files."""
    run = shared.stream_run_from_options(options)
    await_all(
        archive.start_trace_file_join(
            spark, options.positions, options.emissions, options.output, run
        )
    )


def _read_message_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return shared.apply_run_filter(options.source.follow(spark), options)
