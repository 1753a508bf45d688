"""Raw text line formats: how to validate a line and parse it into columns.

Each line is validated with one regex and parsed with one cast. All quantifiers are possessive, so the patterns
run in linear time and constant stack space on lines of any length.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import require_positive

_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
NUMBER = rf" *+(?:{_DECIMAL}|NaN|-?Infinity) *+"
CSV_NUMBER = rf'(?:{NUMBER}| *+"{NUMBER}" *+)'


def _is_list_of(field_pattern: str) -> Column:
    """True where ``line`` is one or more comma-separated matching fields, with optional trailing commas."""
    return F.regexp_like(
        "line", F.lit(rf"\A{field_pattern}(?:,{field_pattern})*+,*+\z")
    )


def _split_and_cast(element_type: str) -> Column:
    return F.expr(
        f"try_cast(split(trim(TRAILING ',' FROM line), ',') AS array<{element_type}>)"
    )


def clamp_label(label: Column) -> Column:
    """Clamp negative labels to 0, so that -1/1 labels become 0/1. NaN and null are preserved."""
    return F.when(label < 0, 0.0).otherwise(label)


def render_itemset(items: str | Column) -> Column:
    """Format an array of items as a string such as ``{3,1}``, preserving their order."""
    return F.concat(F.lit("{"), F.array_join(items, ","), F.lit("}"))


class LineFormat(Protocol):
    """Interface for validating and parsing the ``line`` column."""

    def is_good(self) -> Column:
        """True where the line is valid for this format."""

    def convert(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` with its parsed columns. Every line must be valid."""


@dataclass(frozen=True)
class LabelFirst:
    """Headerless CSV: a label, then ``width`` features, each optionally quoted. Extra fields are ignored.

    Lines are split here rather than by Spark's CSV reader, which drops blank lines and discards the raw text,
    so malformed lines could not be quarantined unchanged.
    """

    width: int

    def __post_init__(self) -> None:
        require_positive(width=self.width)

    def is_good(self) -> Column:
        return F.regexp_like(
            "line", F.lit(rf"\A{CSV_NUMBER}(?:,{CSV_NUMBER}){{{self.width}}}+(?:,|\z)")
        )

    def convert(self, lines: DataFrame) -> DataFrame:
        n_fields = self.width + 1
        fields_sql = (
            f"""slice(split(replace(line, '"'), ',', {n_fields + 1}), 1, {n_fields})"""
        )
        parsed = lines.withColumn(
            "numbers", F.expr(f"try_cast({fields_sql} AS array<double>)")
        )
        columns = {
            "label": clamp_label(F.get("numbers", 0)),
            "features": F.slice("numbers", 2, self.width),
        }
        return parsed.withColumns(columns).drop("line", "numbers")


@dataclass(frozen=True)
class LabelLast:
    """Unquoted comma-separated numbers: any number of features, then a label, which is not clamped."""

    def is_good(self) -> Column:
        return _is_list_of(NUMBER)

    def convert(self, lines: DataFrame) -> DataFrame:
        columns = {
            "label": F.expr("element_at(numbers, -1)"),
            "features": F.expr("slice(numbers, 1, size(numbers) - 1)"),
        }
        return (
            lines.withColumn("numbers", _split_and_cast("double"))
            .withColumns(columns)
            .drop("line", "numbers")
        )


@dataclass(frozen=True)
class Baskets:
    """Comma-separated 32-bit integers, parsed into ``item_set``: the distinct items in ascending order."""

    def is_good(self) -> Column:
        # Nine digits always fit in 32 bits, so only lines with longer numbers need a cast to check for overflow.
        # A number that overflows becomes null, which sorts first.
        fits_int32 = F.isnotnull(F.get(F.sort_array(_split_and_cast("int")), 0))
        return _is_list_of("[+-]?+[0-9]{1,9}+") | (
            _is_list_of("[+-]?+[0-9]++") & fits_int32
        )

    def convert(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn(
            "item_set", F.sort_array(F.array_distinct(_split_and_cast("int")))
        ).drop("line")
