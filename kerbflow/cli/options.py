"""Shared CLI option groups, and helpers that build job inputs from the parsed options."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.figures import (
    ALL_ATTRIBUTES,
    MINUTE_WINDOWS,
    Windowing,
    select_metrics,
)
from kerbflow.operators.results import TEXT_DIALECT, Dialect
from kerbflow.operators.telemetry import filter_by_run
from kerbflow.reports import summary
from kerbflow.schemas import READING_SCHEMA
from kerbflow.sources.tables import (
    LANDMARK_RADIUS_M,
    validate_landmarks,
    validate_radius,
    create_default_landmarks,
    read_catalogue,
    landmarks_to_zones,
)
from kerbflow.sources.topics import open_topic
from kerbflow.streaming.runner import StreamRun

Command = Callable[[SparkSession, Namespace], None]
OptionGroup = Callable[[ArgumentParser], None]


def add_command(
    subparsers, name: str, command: Command, *groups: OptionGroup, about: str = ""
) -> ArgumentParser:
    """Add a subcommand. Its help text defaults to the first line of the command's docstring."""
    about = about or summary(command)
    parser = subparsers.add_parser(name, help=about, description=about)
    parser.set_defaults(command=command)
    for add_group in groups:
        add_group(parser)
    return parser


def argument_type(convert: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap a converter so that argparse shows its ``ValueError`` message for an invalid value."""

    def convert_argument(text: str) -> object:
        try:
            return convert(text)
        except ValueError as error:
            raise ArgumentTypeError(str(error)) from error

    return convert_argument


def number_at_least(minimum: int, number_type: type = int) -> Callable[[str], object]:
    def convert(text: str) -> float:
        if not number_type(text) >= minimum:
            raise ValueError(f"must be at least {minimum}")
        return number_type(text)

    return argument_type(convert)


def job_options(job: Callable) -> OptionGroup:
    """Build an option group with a flag for each job parameter that has a numeric or string default."""

    def add_options(parser: ArgumentParser) -> None:
        for name, parameter in _get_tunable_parameters(job).items():
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag,
                type=parameter.annotation,
                default=parameter.default,
                help="default: %(default)s",
            )

    return add_options


def job_kwargs_from_options(job: Callable, options: Namespace) -> dict[str, object]:
    return {name: getattr(options, name) for name in _get_tunable_parameters(job)}


def topic_option(flag: str) -> OptionGroup:
    def add_option(parser: ArgumentParser) -> None:
        parser.add_argument(
            flag, required=True, type=argument_type(open_topic), metavar="TOPIC"
        )

    return add_option


def output_option(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, metavar="FOLDER")


def trace_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--positions",
        required=True,
        metavar="XML",
        help="a file, or a folder of files or runs",
    )
    parser.add_argument(
        "--emissions",
        required=True,
        metavar="XML",
        help="a file, or a folder of files or runs",
    )


def figure_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--attributes",
        type=argument_type(select_metrics),
        default=ALL_ATTRIBUTES,
        help=ALL_ATTRIBUTES,
    )
    parser.add_argument(
        "--estimate",
        dest="exact",
        action="store_false",
        help="count vehicles with a sketch",
    )


def readings_option(parser: ArgumentParser) -> None:
    parser.add_argument("--readings", required=True, metavar="TABLE")


def readings_from_options(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(READING_SCHEMA).parquet(options.readings)


def zone_options(parser: ArgumentParser) -> None:
    exclusive_group = parser.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--places", metavar="FILE", help="CSV or Parquet with landmark, lat, lon"
    )
    exclusive_group.add_argument(
        "--geofences",
        metavar="FILE",
        help="CSV or Parquet with geofence, lat, lon, radius_m",
    )
    parse_radius = argument_type(lambda text: validate_radius(float(text)))
    parser.add_argument(
        "--radius",
        type=parse_radius,
        default=LANDMARK_RADIUS_M,
        help="metres around each place",
    )


def zones_from_options(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.geofences:
        return read_catalogue(spark, options.geofences, "geofences").withColumnRenamed(
            "geofence", "zone"
        )
    if options.places:
        return landmarks_to_zones(
            validate_landmarks(read_catalogue(spark, options.places, "landmarks")),
            options.radius,
        )
    return landmarks_to_zones(create_default_landmarks(spark), options.radius)


def window_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--window",
        type=number_at_least(1),
        default=MINUTE_WINDOWS.size_s,
        help="seconds that a window lasts",
    )
    parser.add_argument(
        "--slide",
        type=number_at_least(1),
        default=MINUTE_WINDOWS.slide_s,
        help="seconds between window starts",
    )


def windowing_from_options(options: Namespace) -> Windowing:
    return Windowing(options.window, options.slide)


def dialect_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--processor", default=TEXT_DIALECT.processor, help="the label on every result"
    )
    parser.add_argument(
        "--bounds", choices=("text", "epoch_ms"), default=TEXT_DIALECT.bounds
    )


def dialect_from_options(options: Namespace) -> Dialect:
    return Dialect(options.processor, options.bounds)


def stretch_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stretch",
        type=number_at_least(1),
        help="publish in time order, so many seconds at a time",
    )


def source_options(parser: ArgumentParser) -> None:
    topic_option("--source")(parser)
    parser.add_argument(
        "--run-id", type=int, help="read only this simulation run of the topic"
    )


def apply_run_filter(messages: DataFrame, options: Namespace) -> DataFrame:
    return (
        messages if options.run_id is None else filter_by_run(messages, options.run_id)
    )


def run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="on storage that all executors share",
    )
    parser.add_argument(
        "--interval",
        type=number_at_least(0, float),
        default=1.0,
        help="seconds between looks for input",
    )
    parser.add_argument(
        "--once", action="store_true", help="work through what has arrived, then stop"
    )


def stream_run_from_options(options: Namespace) -> StreamRun:
    return StreamRun(options.checkpoint, None if options.once else options.interval)


def _get_tunable_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if type(parameter.default) in (int, float, str)
    }
