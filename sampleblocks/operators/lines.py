"""Validation and parsing of raw lines."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.cluster import cached
from sampleblocks.functions.lines import CSV_NUMBER, LabelFirst, LineFormat


def parse_lines(
    lines: DataFrame, line_format: LineFormat, strict: bool = False
) -> DataFrame:
    """Parse the valid lines. An invalid line is dropped or, if ``strict``, fails the job."""
    is_valid = line_format.is_good()
    if strict:
        is_valid = F.isnull(
            F.assert_true(is_valid, F.concat(F.lit("bad line: "), "line"))
        )
    return line_format.convert(lines.filter(is_valid))


def bad_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the rows that :func:`parse_lines` drops, unchanged."""
    return lines.filter(line_format.is_good().eqNullSafe(False) | F.isnull("line"))


@contextmanager
def sorted_out(
    lines: DataFrame, line_format: LineFormat, strict: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the parsed valid lines, without ``file_path``, and the invalid lines (see :func:`bad_lines`).

    Both outputs share a cache within the context, so each line is read and validated once. If ``strict``, an
    invalid line fails the job.
    """
    if strict:
        yield parse_lines(lines.drop("file_path"), line_format, strict), lines.limit(0)
        return
    validated_df = lines.withColumn("is_good", line_format.is_good()).withColumns(
        {
            "rejected": F.expr("if(is_good, NULL, struct(file_path, line))"),
            "line": F.expr("if(is_good, line, NULL)"),
        }
    )
    with cached(
        line_format.convert(validated_df.drop("is_good", "file_path"))
    ) as cached_df:
        invalid_df = (
            cached_df.filter("rejected IS NOT NULL")
            .select("*", "rejected.*")
            .select(lines.columns)
        )
        yield cached_df.filter("rejected IS NULL").drop("rejected"), invalid_df


def infer_csv_width(lines: DataFrame) -> int:
    """Infer the width as the most common number of features in label-first CSV lines."""
    width = lines.selectExpr(
        "mode(regexp_count(trim(TRAILING ',' FROM line), ','), true)"
    ).first()[0]
    if not width:
        raise ValueError("most lines hold no feature")
    return width


def diagnose_bad_csv_lines(lines: DataFrame, width: int) -> DataFrame:
    """Replace each invalid label-first line with its first invalid ``field_no``, the ``reason`` and ``n_fields``."""
    valid_prefix = F.regexp_extract("line", rf"\A(?:{CSV_NUMBER}(?:,|\z))*+", 0)
    invalid_df = bad_lines(lines, LabelFirst(width)).withColumns(
        {
            "field_no": F.regexp_count(valid_prefix, F.lit("[^,]++")),
            "fields": F.split("line", ","),
        }
    )
    reason = """CASE WHEN field_no >= size(fields) THEN 'absent'
                     WHEN trim(fields[field_no]) = '' THEN 'empty'
                     ELSE 'malformed' END"""
    return invalid_df.withColumns(
        {"reason": F.expr(reason), "n_fields": F.size("fields")}
    ).drop("line", "fields")
