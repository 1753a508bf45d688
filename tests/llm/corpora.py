"""Small test corpora. All texts are synthetic."""

import random
import re

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.llm.bundles import TaskSizing

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Small enough that a test corpus spans many bundles, relays, shards and tiles.
FINE_GRAIN = TaskSizing(bundle_bytes=4000, shard_keys=400, fan_out=6)

EDGE_CASE_TEXTS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\n\x0b\x0c\r"),
    (9003, "Über\u00a0\U0001f600 e\u0301 \x00 \x1c \u4e2d\u6587"),
    (9004, "one row that is listed twice"),
    (9004, "one row that is listed twice"),
    (9005, "one id"),
    (9005, "with two texts"),
    (None, "no id"),
    (None, "with two texts"),
    (None, None),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
]


def tokenize_words(text):
    """Split text on ASCII whitespace into UTF-8 encoded tokens, lowercasing only A-Z."""
    return [
        word.encode().lower() for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ]


def generate_text(seed, n_words, n_kinds=2000):
    """Generate sentences of synthetic words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la mé ni po ru sa te".split()
    words = []
    for i in range(n_words):
        word_rng = random.Random(int(n_kinds ** rng.random()))
        word = "".join(word_rng.choices(syllables, k=word_rng.randint(1, 4)))
        words.append(
            word.capitalize()
            if i % 11 == 0
            else word + ".\n"[: (i % 11 == 10) + (i % 44 == 43)]
        )
    return " ".join(words)


def make_near_duplicate(text, seed, n_edits):
    """Return a near-duplicate of ``text`` with up to ``n_edits`` random words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows, n_partitions=3):
    """Build a documents DataFrame from rows of ID and text, with optional language and source."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return create_local_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(
        n_partitions
    )


def add_conflicting_columns(df, *extra_columns):
    """Add the given columns, some that may collide with operators' internal columns, and one with a dotted name."""
    conflicting_columns = "computed identity key group owner row count edges draw law run rank id shard bundle a.b".split()
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in dict.fromkeys([*conflicting_columns, *extra_columns])
        ),
    )
