"""Runs ``python -m sampleblocks`` and ``spark-submit sampleblocks/__main__.py``."""

from sampleblocks.cli import main

if __name__ == "__main__":
    main()
