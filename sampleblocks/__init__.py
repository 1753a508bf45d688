"""Random sample blocks for Spark.

A data set is cut once into disjoint blocks that are each a random sample of the whole. From then on,
statistics and models can be had from a few blocks instead of a full scan.
"""

from sampleblocks.functions.records import RecordShape
from sampleblocks.operators.blocks import assign_blocks
from sampleblocks.sources.block_files import open_blocks
from sampleblocks.sources.blocks import BlockSample
from sampleblocks.sources.store import BlockStore

__all__ = ["BlockSample", "BlockStore", "RecordShape", "assign_blocks", "open_blocks"]
