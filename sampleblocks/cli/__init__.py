"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from sampleblocks.cli import analyse, baskets, learn, prepare, stream
from sampleblocks.cli.options import Command
from sampleblocks.session import build_session
from sampleblocks.sources import filesystem

_ROWS_SHOWN = 200
_MODULES = prepare, analyse, baskets, learn, stream


def build_parser(
    name: str = "sampleblocks",
    description: str = "Make and analyse random sample blocks.",
    modules: Sequence[ModuleType] = _MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with all subcommands declared in ``modules``."""
    parser = argparse.ArgumentParser(name, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in modules:
        for command in vars(module).values():
            if isinstance(command, Command):
                command.add_to(subparsers)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a subcommand. If it returns a DataFrame, write it to ``--output`` when set, or show its first rows."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("sampleblocks").setLevel(logging.INFO)
    spark = build_session()
    output_path = getattr(args, "output", None)
    if output_path:
        filesystem.require_absent(spark, output_path)
    result: DataFrame | None = args.run(spark, args)
    if output_path:
        with filesystem.publishing(spark, output_path) as staging_path:
            result.write.parquet(staging_path)
    elif result is not None:
        result.show(_ROWS_SHOWN, truncate=False)
