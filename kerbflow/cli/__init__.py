"""CLI entry point: run ``python -m kerbflow COMMAND``, or pass the package's ``__main__.py`` to ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from kerbflow.cli import batch, streams
from kerbflow.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="kerbflow", epilog="A TOPIC is kafka://host:port/name or a folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    batch.add_commands(subparsers)
    streams.add_commands(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    options.command(create_session(), options)
