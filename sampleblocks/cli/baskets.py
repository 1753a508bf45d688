"""Subcommands for market basket analysis on text files."""

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.cli import options as o
from sampleblocks.cli.options import Args, command, option
from sampleblocks.functions.lines import Baskets
from sampleblocks.operators import itemsets, mining
from sampleblocks.operators.lines import parse_lines
from sampleblocks.plans import reports
from sampleblocks.sources.text import read_lines


def _read_baskets(spark: SparkSession, args: Args) -> DataFrame:
    return parse_lines(read_lines(spark, args.source, args.keyed), Baskets())


@command(o.SOURCE, o.CANDIDATES, o.TARGET, o.STRICT, o.KEYED)
def itemset_support(spark: SparkSession, args: Args) -> None:
    """Write each candidate itemset's support count over text files of baskets."""
    candidates = spark.read.parquet(args.candidates)
    reports.report_itemset_support(
        spark, args.source, candidates, args.target, args.strict, args.keyed
    )


@command(o.SOURCE, o.CANDIDATES, o.KEYED, o.OUTPUT)
def support_by_file(spark: SparkSession, args: Args) -> DataFrame:
    """Compute each candidate itemset's running support across files."""
    return itemsets.running_support(
        _read_baskets(spark, args), spark.read.parquet(args.candidates)
    )


@command(o.SOURCE, o.CANDIDATES, o.BLOCKS, o.DRAW, o.KEYED, o.SEED, o.OUTPUT)
def estimate_support(spark: SparkSession, args: Args) -> DataFrame:
    """Estimate each candidate itemset's support from the baskets in sampled blocks."""
    baskets = _read_baskets(spark, args)
    candidates = spark.read.parquet(args.candidates)
    return itemsets.estimated_support(
        baskets, candidates, ["line_id"], args.blocks, args.draw, args.seed
    )


@command(
    o.SOURCE,
    option(
        "--min-share", "the lowest share of the baskets that must hold an itemset", 0.01
    ),
    option(
        "--blocks",
        "mine only one of this many random blocks, then count on all",
        type=int,
    ),
    option(
        "--min-confidence",
        "give association rules of at least this confidence instead",
        type=float,
    ),
    o.KEYED,
    o.SEED,
    o.OUTPUT,
)
def mine(spark: SparkSession, args: Args) -> DataFrame:
    """Find frequent itemsets or association rules in text files of baskets."""
    baskets = _read_baskets(spark, args)
    if args.blocks is None:
        frequent_itemsets = mining.mine_frequent_itemsets(baskets, args.min_share)
    else:
        frequent_itemsets = mining.mine_itemsets_from_block(
            baskets, ["line_id"], args.min_share, args.blocks, seed=args.seed
        )
    if args.min_confidence is None:
        return mining.format_itemsets(frequent_itemsets)
    return mining.generate_association_rules(frequent_itemsets, args.min_confidence)
