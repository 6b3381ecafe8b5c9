"""CLI commands for batch jobs."""

import inspect
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbflow.cli import options as shared
from kerbflow.cli.options import (
    add_command,
    number_at_least,
    output_option,
    topic_option,
)
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.plans.chain import run_pipeline
from kerbflow.plans.ingest import IngestOptions, ingest_files
from kerbflow.plans.partials import WindowStore
from kerbflow.plans.publishing import (
    messages_to_readings,
    publish_telemetry,
    build_replay_messages,
)
from kerbflow.plans.zones import analyse_zones, publish_results
from kerbflow.reports import Report, available_reports, summary
from kerbflow.sources.storage import write_table


def add_commands(subparsers) -> None:
    publish_options = (topic_option("--topic"), shared.stretch_option)
    analysis_options = (
        shared.readings_option,
        shared.zone_options,
        shared.window_options,
        shared.figure_options,
    )

    parser = add_command(
        subparsers, "ingest", ingest, shared.trace_options, *publish_options
    )
    parser.add_argument(
        "--limit",
        type=number_at_least(0),
        help="publish only the first so many readings of each run",
    )
    parser.add_argument(
        "--lockstep",
        action="store_true",
        help="pair timesteps by position instead of by time",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if a vehicle has a bad attribute",
    )
    parser.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="keep tables of rejects and mismatches here",
    )

    parser = add_command(
        subparsers, "store", store, shared.source_options, output_option
    )
    parser.add_argument(
        "--first-id", type=int, default=0, help="the id of the first message"
    )

    add_command(subparsers, "replay", replay, shared.readings_option, *publish_options)
    add_command(subparsers, "analyse", analyse, *analysis_options, output_option)
    add_command(
        subparsers,
        "backfill",
        backfill,
        *analysis_options,
        shared.dialect_options,
        topic_option("--results"),
    )

    parser = add_command(
        subparsers,
        "load",
        load,
        shared.readings_option,
        shared.zone_options,
        output_option,
    )
    parser.add_argument(
        "--load-id",
        required=True,
        type=int,
        help="a load that is applied again counts once",
    )

    pipeline_options = (
        shared.trace_options,
        shared.zone_options,
        shared.window_options,
    )
    add_command(subparsers, "chain", chain, *pipeline_options, output_option)

    reports = subparsers.add_parser("report", help=summary(run_report)).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, report in sorted(available_reports().items()):
        command = partial(run_report, report)
        parser = add_command(
            reports, name, command, shared.job_options(report), about=summary(report)
        )
        parser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the input tables"
        )
        parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write a table here instead of showing the first rows",
        )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Join position and emission XML traces, and publish one JSON message per reading."""
    config = IngestOptions(
        options.limit, options.lockstep, options.strict, options.stretch
    )
    result = ingest_files(
        spark,
        options.positions,
        options.emissions,
        options.topic,
        config,
        options.quarantine,
    )
    print(
        f"published {result.published} messages; {result.rejects.count()} bad attributes set aside"
    )
    if result.mismatches is not None:
        print(
            f"{result.mismatches.count()} pairs of timesteps dropped because their times differ"
        )


def store(spark: SparkSession, options: Namespace) -> None:
    """Write the messages in a telemetry topic to a readings table."""
    _write(
        messages_to_readings(
            shared.apply_run_filter(options.source.read(spark), options),
            options.first_id,
        ),
        options.output,
    )


def replay(spark: SparkSession, options: Namespace) -> None:
    """Republish stored readings as JSON messages."""
    messages = build_replay_messages(shared.readings_from_options(spark, options))
    print(
        f"published {publish_telemetry(messages, options.topic, options.stretch)} messages"
    )


def analyse(spark: SparkSession, options: Namespace) -> None:
    """Write vehicle counts and mean metrics per window and zone from stored readings."""
    readings, zones = _load_readings_and_zone_index(spark, options)
    results = analyse_zones(
        readings,
        zones,
        shared.windowing_from_options(options),
        options.attributes,
        options.exact,
    )
    _write(results, options.output)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Publish the results for stored readings to a result topic."""
    readings, zones = _load_readings_and_zone_index(spark, options)
    windowing = shared.windowing_from_options(options)
    dialect = shared.dialect_from_options(options)
    published = publish_results(
        readings,
        zones,
        options.results,
        windowing,
        options.attributes,
        options.exact,
        dialect,
    )
    print(f"published {published} messages")


def load(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of readings into the stored aggregates per minute and zone, updating the affected minutes."""
    WindowStore(options.output).apply(
        *_load_readings_and_zone_index(spark, options), options.load_id
    )
    print(f"applied load {options.load_id} to {options.output}")


def chain(spark: SparkSession, options: Namespace) -> None:
    """Run the pipeline from XML traces through telemetry and window results to the latest result per run and zone."""
    zones = shared.zones_from_options(spark, options)
    windowing = shared.windowing_from_options(options)
    latest = run_pipeline(
        spark, options.positions, options.emissions, zones, options.output, windowing
    )
    print(f"wrote {latest.count()} rows to {options.output}/latest")


def run_report(report: Report, spark: SparkSession, options: Namespace) -> None:
    """Run a report on a folder of input tables."""
    run = partial(
        report, spark, options.data, **shared.job_kwargs_from_options(report, options)
    )
    if not options.output:
        run().show(truncate=False)
    elif "output" in inspect.signature(report).parameters:
        run(output=options.output)
        print(
            f"wrote {spark.read.parquet(options.output).count()} rows to {options.output}"
        )
    else:
        _write(run(), options.output)


def _load_readings_and_zone_index(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, ZoneIndex]:
    return shared.readings_from_options(spark, options), ZoneIndex(
        shared.zones_from_options(spark, options)
    )


def _write(df: DataFrame, path: str) -> None:
    print(f"wrote {write_table(df, path).count()} rows to {path}")
