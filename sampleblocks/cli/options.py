"""Helpers for declaring subcommands, and shared CLI options."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from sampleblocks.functions.draws import DEFAULT_SEED, Key, relative_file_position
from sampleblocks.functions.lines import Baskets, LabelFirst, LabelLast, LineFormat
from sampleblocks.functions.records import RecordShape
from sampleblocks.learning.classifiers import (
    decision_tree,
    logistic_regression,
    random_forest,
)
from sampleblocks.operators.lines import infer_csv_width
from sampleblocks.sources.text import read_lines

Args = argparse.Namespace
Options = list[tuple[str, dict[str, Any]]]
Job = Callable[[SparkSession, Args], DataFrame | None]


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name and help text from the wrapped function's name and docstring."""

    run: Job
    options: Sequence[Options]

    def add_to(self, subparsers: Any) -> None:
        """Register this subcommand as an argparse subparser."""
        name = self.run.__name__.replace("_", "-")
        summary = self.run.__doc__
        parser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for flag, kwargs in {
            flag: kwargs for group in self.options for flag, kwargs in group
        }.items():
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run)


def command(*options: Options) -> Callable[[Job], Command]:
    """Decorate a ``(spark, args)`` function as a subcommand. Later options override earlier ones of the same name."""
    return lambda func: Command(func, options)


def option(flag: str, help_text: str, default: Any = None, **kwargs: Any) -> Options:
    """Define a CLI argument, inferring its type from the default. A default of False makes it a boolean flag."""
    if default is False:
        kwargs["action"] = "store_true"
    elif isinstance(default, int | float):
        kwargs["type"] = type(default)
    return [(flag, {"help": help_text, "default": default, **kwargs})]


SOURCE = option("source", "the file or folder to read")
STORE = option("store", "the block store to read")
ANY_BLOCKS = option(
    "store", "the block store, or plain folder of Parquet block files, to read"
)
TARGET = option("target", "the folder to write")
OUTPUT = option("--output", "write the result here as Parquet instead of printing it")
BLOCKS = option("--blocks", "the number of blocks", type=int, required=True)
DRAW = option("--draw", "the number of blocks to draw", 4)
SEED = option("--seed", "the seed of all random draws", DEFAULT_SEED)
KEY = option(
    "--key",
    "columns that tell rows apart; without them, a row's place in its file does",
    [],
    nargs="+",
)
KEYED = option("--keyed", "each line starts with its id and a tab", False)
VECTORS = option("--vectors", "store features as MLlib vectors", False)
FILES_PER_BLOCK = option(
    "--files-per-block", "write each block as this many files, by as many tasks", 1
)
STRICT = option("--strict", "fail on a bad line instead of setting it aside", False)
FEATURE = option("--feature", "the number of the feature, from 0", 0)
WIDTH = option("--width", "the number of features", type=int, required=True)
CANDIDATES = option("candidates", "a Parquet table with the column item_list")
LINE_FORMAT = [
    *option(
        "--format",
        "the format of the lines",
        required=True,
        choices=["label-first", "label-last", "baskets"],
    ),
    *option(
        "--width",
        "the number of features in a label-first line; found by an extra pass if left out",
        type=int,
    ),
    *KEYED,
]
SHAPE = [
    *WIDTH,
    *option("--classes", "the labels that are classes", [0, 1], type=float, nargs="+"),
]
MODEL_SETTINGS = [
    *option(
        "--max-depth",
        "the depth of trees, if not 10 for a single tree and 5 in a forest",
        type=int,
    ),
    *option("--min-leaf", "the fewest rows in a leaf of a single tree", 10),
    *option("--trees", "the number of trees in a forest", 20),
    *option("--max-iter", "the most iterations of a logistic regression", 500),
    *option("--reg-param", "the L2 strength of a logistic regression", 0.1),
    *SEED,
]
_ALGORITHMS = ["decision_tree", "random_forest", "logistic_regression"]
ONE_MODEL = [
    *option("--algorithm", "the classifier", _ALGORITHMS[0], choices=_ALGORITHMS),
    *MODEL_SETTINGS,
]
MODELS = [
    *option(
        "--algorithms", "the classifiers", _ALGORITHMS, choices=_ALGORITHMS, nargs="+"
    ),
    *MODEL_SETTINGS,
]


def key(spark: SparkSession, args: Args) -> Key:
    """Return the row key from :data:`KEY`, defaulting to the file position within the source or store."""
    return args.key or relative_file_position(
        spark, args.source if "source" in args else args.store
    )


def line_format(spark: SparkSession, args: Args) -> LineFormat:
    """Build the line format from :data:`LINE_FORMAT`, inferring the width from :data:`SOURCE` if needed."""
    if args.format != "label-first":
        return LabelLast() if args.format == "label-last" else Baskets()
    if args.width is None:
        return LabelFirst(infer_csv_width(read_lines(spark, args.source, args.keyed)))
    return LabelFirst(args.width)


def shape(args: Args) -> RecordShape:
    """Build the record shape from the :data:`SHAPE` options."""
    return RecordShape(args.width, tuple(sorted(map(float, args.classes))))


def build_estimator(args: Args, algorithm: str | None = None) -> Estimator:
    """Build an estimator from the :data:`ONE_MODEL` options, optionally overriding the algorithm."""
    depth_kwargs = {} if args.max_depth is None else {"max_depth": args.max_depth}
    match algorithm or args.algorithm:
        case "decision_tree":
            return decision_tree(min_leaf=args.min_leaf, seed=args.seed, **depth_kwargs)
        case "random_forest":
            return random_forest(args.trees, seed=args.seed, **depth_kwargs)
        case _:
            return logistic_regression(args.max_iter, args.reg_param)


def build_estimators(args: Args) -> dict[str, Estimator]:
    """Build estimators from the :data:`MODELS` options, keyed by algorithm name."""
    return {
        algorithm: build_estimator(args, algorithm) for algorithm in args.algorithms
    }
