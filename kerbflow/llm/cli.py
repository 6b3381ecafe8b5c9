"""CLI entry point: ``python -m kerbflow.llm REPORT --data FOLDER --output FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from kerbflow.llm.reports import REPORTS
from kerbflow.reports import Report, summary
from kerbflow.session import create_session
from kerbflow.sources.storage import write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="kerbflow.llm")
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        add_report(subparsers.add_parser(report.__name__, help=summary(report)), report)
    subparsers.choices["stored_tokens"].add_argument(
        "--store", metavar="FOLDER", help="keep the token store here"
    )
    run_selected_report(parser, argv)


def add_report(parser: ArgumentParser, report: Report) -> ArgumentParser:
    parser.description = summary(report)
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the input tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="the result table; a rerun replaces it",
    )
    parser.set_defaults(report=report)
    return parser


def run_selected_report(
    parser: ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    options = vars(parser.parse_args(argv))
    report, data, output = map(options.pop, ("report", "data", "output"))
    print(
        f"wrote {write_table(report(create_session(), data, **options), output).count()} rows to {output}"
    )
