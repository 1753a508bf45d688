"""Small edge-case versions of the standard tables. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa

from tests.helpers import INF, NAN, make_incomplete_vectors, write_parquet

_START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)
_EDGE_CASE_FIELDS = [
    " 2 ",
    '"3.5"',
    '" 4 "',
    "+.5",
    "-2.",
    "1E3",
    "NaN",
    "-Infinity",
    "1e999",
    "-0",
]
_INVALID_FIELDS = [
    "",
    "  ",
    '""',
    "?",
    "nan",
    "1e",
    "１",
    "1.2.3",
    "0x10",
    "1d",
    "\t1",
    "+Infinity",
    '"1',
    "1 ",
]
_BATCH_NAMES = [
    "b-10",
    "b-9",
    "B-2",
    "_hidden",
    "b é+%20[1]",
    "success",
    "b-SUCCESS",
    "unlisted",
]


def _make_line_columns(folder, lines):
    paths = [f"{folder}/file-{i % 3}" for i in range(len(lines))]
    return {
        "line_id": list(range(-5, len(lines) - 5)),
        "file_path": paths,
        "line": lines,
    }


def _make_numeric_lines(rng, n_fields):
    def make_line(injected_field=None):
        fields = [
            rng.choice(["-1", "0", "1"]),
            *(f"{rng.gauss(0, 5):.3e}" for _ in range(n_fields - 1)),
        ]
        if injected_field is not None:
            fields[rng.choice([0, 3, n_fields - 1])] = injected_field
        return ",".join(fields)

    lines = [
        make_line(field)
        for field in [None] * 30 + (_EDGE_CASE_FIELDS + _INVALID_FIELDS) * 2
    ]
    extra_field_lines = [
        make_line() + suffix for suffix in (",", ",,", ",junk", ",1" * 5000)
    ]
    return [
        *lines,
        *extra_field_lines,
        lines[0],
        "",
        " ",
        ",,,",
        "7",
        "1,2,",
        "label,f0",
        make_line().replace(",", ";"),
    ]


def _make_basket_lines(rng):
    lines = [
        ",".join(str(min(rng.randrange(40), rng.randrange(40))) for _ in range(4))
        for _ in range(688)
    ]
    valid_lines = [
        "007,+2,1,",
        "-2147483648,2147483647",
        "0,-0,-3,,",
        "00000000000001,2",
        ",".join(map(str, range(3000))),
    ]
    invalid_lines = [
        "",
        ",",
        "1,,2",
        "1, 2",
        "1.0",
        "2147483648",
        "-2147483649,1",
        "98765432109876543210",
        "１",
        "1,+",
    ]
    return lines + ["5,4,3,2,1,-3"] * 7 + valid_lines + invalid_lines


def _make_record_columns(rng, width, classes):
    def make_vector():
        return [rng.randrange(-300, 300) / 2, 0.25, rng.choice([0.0, -0.0, 1.0])] + [
            rng.randrange(-20, 20) / 8 for _ in range(width - 3)
        ]

    vectors = (
        [make_vector() for _ in range(200)]
        + [make_vector()] * 100
        + make_incomplete_vectors(width)
    )
    vectors += [
        [value]
        for value in (None, NAN, INF, -INF, 4e9, -4e9, -0.0, 0.0, 1.2, 1.7, -0.5)
    ]
    labels = [rng.choice([*classes] * 20 + [None, -1, 0.5, NAN, INF]) for _ in vectors]
    return {
        "label": pa.array(labels, pa.float64()),
        "features": pa.array(vectors, pa.list_(pa.float64())),
    }


def _make_block_columns(rng, n_blocks, n_batches, width, classes):
    record_columns = _make_record_columns(rng, width, classes)
    n_rows = len(record_columns["label"])
    block_numbers = [
        rng.choice([5, *rng.sample(range(1, min(n_blocks - 1, 19)), 2)])
        for _ in range(n_rows - 2)
    ]
    return {
        "row_id": list(range(n_rows)),
        "block_no": pa.array([n_blocks - 1, *block_numbers, 0], pa.int32()),
        "batch_no": pa.array(
            [rng.randrange(n_batches) * 2 for _ in range(n_rows)], pa.int32()
        ),
        **record_columns,
    }


def _make_batch_columns(rng):
    record_columns = _make_record_columns(rng, 28, (0, 1))
    n_rows = len(record_columns["label"])
    edge_cases = [
        None,
        _START_TIME,
        _START_TIME - timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc),
    ]
    timestamps = edge_cases + [
        _START_TIME + timedelta(hours=rng.randrange(100))
        for _ in range(n_rows - len(edge_cases))
    ]
    return {
        "row_id": list(range(n_rows)),
        "file_path": [
            f"collision_batches/{rng.choice(_BATCH_NAMES)}" for _ in range(n_rows)
        ],
        "recorded_at": timestamps,
        **record_columns,
    }


def _make_listing_columns(rng):
    names = [*_BATCH_NAMES[:-1], "a-empty", "_SUCCESS"]
    paths = [
        f"{folder}/{name}"
        for folder in ("collision_batches", "text_lines")
        for name in names
    ]
    return {
        "file_path": paths,
        "folder": [path.split("/")[0] for path in paths],
        "modified_at": [_START_TIME + timedelta(hours=rng.randrange(4)) for _ in paths],
    }


def write_edge_case_tables(output_dir):
    """Write each edge-case table to ``output_dir`` as Parquet."""
    rng = random.Random(7)
    texts = ["-- idle --"] * 200 + [
        "",
        " ",
        "\tx\t",
        '"a",\\b',
        "é",
        "é",
        "x" * 40_000,
        "a b",
    ] * 5
    itemsets = [
        [1, 2],
        [2, 1],
        [1, 2],
        [2, 2, 1],
        [],
        None,
        [1, None],
        [7],
        [-3],
        [9999],
        [1, 2, 3, 4],
        list(range(60)),
    ]
    tables = {
        "collision_lines": _make_line_columns(
            "collision_lines", _make_numeric_lines(rng, 29)
        ),
        "terrain_lines": _make_line_columns(
            "terrain_lines", _make_numeric_lines(rng, 55)
        ),
        "basket_lines": _make_line_columns("basket_lines", _make_basket_lines(rng)),
        "text_lines": {
            "file_path": [f"text_lines/{rng.choice(_BATCH_NAMES)}" for _ in texts],
            "line": texts,
        },
        "collision_batches": _make_batch_columns(rng),
        "collision_blocks": _make_block_columns(rng, 100, 70, 28, (0, 1)),
        "terrain_blocks": _make_block_columns(rng, 12, 5, 54, range(1, 8)),
        "candidate_itemsets": {
            "candidate_id": list(range(len(itemsets))),
            "item_list": pa.array(itemsets, pa.list_(pa.int32())),
        },
        "file_listing": _make_listing_columns(rng),
    }
    for name, columns in tables.items():
        write_parquet(output_dir / f"{name}.parquet", **columns)
