"""Tests for line format parsing and conversion. The malformed lines are synthetic."""

import random

import pytest
from pyspark.errors import PySparkException

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.functions.lines import Baskets, LabelFirst, LabelLast
from sampleblocks.operators.lines import (
    bad_lines,
    diagnose_bad_csv_lines,
    parse_lines,
    sorted_out,
)
from sampleblocks.plans.convert import convert_lines
from sampleblocks.sources.text import read_csv_fields, read_lines
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    collect_rows,
    read_parquet_column,
    write_lines,
)


def make_lines_df(spark, lines):
    return create_local_dataframe(spark, [[line] for line in lines], "line string")


def test_label_first_clamps_only_negative_labels(spark):
    lines = [
        "1.0e+00,0.5,-1.25",
        "-1,2,3",
        '"-0.5", +.5 ,"-2.",junk',
        "NaN,Infinity,1E3,",
        "2,0,0",
    ]
    assert_same_rows(
        parse_lines(make_lines_df(spark, lines), LabelFirst(2)),
        [
            (1.0, [0.5, -1.25]),
            (0.0, [2.0, 3.0]),
            (0.0, [0.5, -2.0]),
            (NAN, [INF, 1e3]),
            (2.0, [0.0, 0.0]),
        ],
    )


def test_label_last_preserves_labels_and_allows_any_field_count(spark):
    lines = ["10,20,3,5", "11,2,,", "7,-1", "4", "1," * 50_000]
    assert_same_rows(
        parse_lines(make_lines_df(spark, lines), LabelLast()),
        [
            (5.0, [10.0, 20.0, 3.0]),
            (2.0, [11.0]),
            (-1.0, [7.0]),
            (4.0, []),
            (1.0, [1.0] * 49_999),
        ],
    )


def test_numbers_parse_to_nearest_double(spark):
    rng = random.Random(1)
    numbers = [f"{rng.getrandbits(70)}e{rng.randrange(-350, 300)}" for _ in range(500)]
    parsed = parse_lines(
        make_lines_df(spark, [",".join([*numbers, "0"])]), LabelLast()
    ).first()
    assert parsed.features == [float(number) for number in numbers]


def test_baskets_parse_to_sorted_distinct_32_bit_integers(spark):
    lines = [
        "3,1,3,",
        "007,+7,-0",
        "2147483647,-2147483648",
        "2147483648",
        "1, 2",
        "1,,2",
        "",
        "1.0",
    ]
    assert_same_rows(
        parse_lines(make_lines_df(spark, lines), Baskets()),
        [([1, 3],), ([0, 7],), ([-(2**31), 2**31 - 1],)],
    )


@pytest.mark.parametrize(
    "line_format", [LabelFirst(1), LabelLast(), Baskets()], ids=repr
)
def test_every_line_is_fully_parsed_or_rejected(spark, line_format):
    rng = random.Random(2)
    tokens = [
        "1",
        "23",
        "99999",
        ",",
        ",",
        ".",
        "-",
        "+",
        "e",
        " ",
        '"',
        "NaN",
        "\t",
        "٣",
    ]
    lines_df = make_lines_df(
        spark,
        [None]
        + ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(5000)],
    )

    valid_rows = collect_rows(parse_lines(lines_df, line_format))

    assert len(valid_rows) > 20
    assert len(valid_rows) + bad_lines(lines_df, line_format).count() == 5001
    assert all(None not in row and None not in row[-1] for row in valid_rows)


def test_diagnostics_report_first_invalid_field(spark):
    expected_errors = {
        "": (0, "empty", 1),
        "1,2": (2, "absent", 2),
        "1,2,": (2, "empty", 3),
        "1, ,x": (1, "empty", 3),
        '1,"",3': (1, "malformed", 3),
        "1,2,3x,,": (2, "malformed", 5),
    }
    lines_df = make_lines_df(spark, [*expected_errors, "1,2,3,junk"]).selectExpr(
        "line AS text", "line"
    )
    assert_same_rows(
        diagnose_bad_csv_lines(lines_df, 2),
        [(line, *error) for line, error in expected_errors.items()],
    )


def test_conversion_writes_balanced_files_and_quarantines_bad_lines_verbatim(
    spark, tmp_path
):
    write_lines(
        tmp_path / "raw" / "a.csv", [f"1,{i}" for i in range(40)] + [' "x";y ', ""]
    )
    args = spark, str(tmp_path / "raw"), str(tmp_path / "out"), LabelFirst(1), 4

    records_df = convert_lines(*args)

    assert sorted(row.features[0] for row in records_df.collect()) == list(range(40))
    assert [
        len(read_parquet_column([file], "label"))
        for file in (tmp_path / "out/records").glob("part-*")
    ] == [10] * 4
    assert sorted(
        read_parquet_column((tmp_path / "out/quarantine").glob("part-*"), "line")
    ) == ["", ' "x";y ']
    with pytest.raises(FileExistsError):
        convert_lines(*args)


def test_strict_conversion_fails_on_bad_line_without_partial_output(spark, tmp_path):
    write_lines(tmp_path / "good.txt", ["1,2"])
    write_lines(tmp_path / "bad.txt", ["1,2", "1,oops"])

    assert (
        convert_lines(
            spark, f"{tmp_path}/good.txt", f"{tmp_path}/a", LabelLast(), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="bad line: 1,oops"):
        convert_lines(
            spark, f"{tmp_path}/bad.txt", f"{tmp_path}/b", LabelLast(), 2, strict=True
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "a",
        "bad.txt",
        "good.txt",
    ]


def test_keyed_lines_preserve_ids_and_embedded_tabs(spark, tmp_path):
    write_lines(tmp_path / "a.txt", ["7\tx\ty", "-1\t"])
    lines_df = read_lines(spark, str(tmp_path), keyed=True)
    assert_same_rows(lines_df.select("line_id", "line"), [(7, "x\ty"), (-1, "")])


def test_csv_reader_preserves_all_fields_as_strings(spark, tmp_path):
    wide_row = [str(i) for i in range(174)]
    write_lines(
        tmp_path / "a.csv",
        ['01,"2,5"', "", ",".join(wide_row), '"a ""b""","",x"y,"z,', "3,,"],
    )
    fields = [
        row.fields for row in sorted(read_csv_fields(spark, str(tmp_path)).collect())
    ]
    assert fields == [
        ["01", "2,5"],
        [""],
        wide_row,
        ['a "b"', "", 'x"y', '"z', ""],
        ["3", "", ""],
    ]


def test_records_and_quarantine_share_single_input_scan(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    lines_df = make_lines_df(spark, ["1,2", "oops", None]).selectExpr(
        "'a' AS file_path", "line"
    )
    with sorted_out(lines_df.mapInArrow(count_lines, lines_df.schema), LabelLast()) as (
        records_df,
        quarantine_df,
    ):
        assert_same_rows(records_df, [(2.0, [1.0])])
        assert_same_rows(quarantine_df, [("a", "oops"), ("a", None)])
    assert n_read.value == 3


def test_conversion_accepts_leading_byte_order_mark(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["\ufeff1,2"])
    assert (
        convert_lines(
            spark, f"{tmp_path}/a.csv", f"{tmp_path}/out", LabelFirst(1), strict=True
        ).count()
        == 1
    )
