"""The corpus commands, for ``python -m sampleblocks.llm`` or ``spark-submit``."""

from collections.abc import Sequence

from sampleblocks import cli
from sampleblocks.llm import commands


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus command."""
    cli.main(
        argv,
        cli.build_parser(
            "python -m sampleblocks.llm",
            "Prepare text corpora for training.",
            [commands],
        ),
    )


if __name__ == "__main__":
    main()
