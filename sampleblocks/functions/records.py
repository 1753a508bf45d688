"""Expressions on labelled records: rows with ``label double`` and ``features array<double>``."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sampleblocks.bounds import require_positive

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def is_finite(value: str | Column) -> Column:
    """True for a number that is not NaN or infinite; null for null input."""
    return F.abs(value) < math.inf


def feature(feature_no: int) -> Column:
    """Return the element of ``features`` at a zero-based index, or null if the index is out of bounds."""
    if feature_no < 0:
        raise ValueError(f"feature_no must not be negative, got {feature_no}")
    return F.get("features", feature_no)


def has_width(width: int) -> Column:
    """True where ``features`` has exactly ``width`` elements; never null."""
    return F.expr(f"size(features) <=> {width:d}")


def is_complete(width: int) -> Column:
    """True where ``features`` has exactly ``width`` elements, all finite and non-null; never null."""
    # NaN sorts above infinity, and array_contains returns null rather than false for an array containing a null.
    # Unlike forall, both functions support whole-stage code generation.
    all_finite_sql = "array_max(features) < double('inf') AND array_contains(features, double('-inf')) <=> false"
    return F.expr(f"size(features) <=> {width:d} AND {all_finite_sql}")


def truncate_to_int(value: str) -> Column:
    """Truncate toward zero without raising: NaN becomes 0, and values are clamped to the 32-bit range."""
    return F.greatest(
        F.least(F.nanvl(value, F.lit(0.0)), F.lit(INT_MAX)), F.lit(INT_MIN)
    ).cast("int")


def floor_to_multiple(value: Column, step: float) -> Column:
    """Round ``value`` down to a multiple of ``step``, returning a double of any magnitude."""
    truncated = value - value % step
    return F.when(truncated > value, truncated - step).otherwise(truncated)


@dataclass(frozen=True)
class RecordShape:
    """The number of features and the class labels that a classifier expects."""

    width: int
    classes: tuple[float, ...] = (0, 1)

    def __post_init__(self) -> None:
        require_positive(width=self.width)
        if len(self.classes) < 2 or list(self.classes) != sorted(set(self.classes)):
            raise ValueError(
                f"classes must be two or more labels in ascending order, got {self.classes}"
            )

    def has_class(self) -> Column:
        """True where the label is one of the classes; never null."""
        return F.expr(f"array_contains({self._class_array}, double(label)) <=> true")

    def is_usable(self) -> Column:
        """True for a valid training record: one with a known label and complete features."""
        return self.has_class() & is_complete(self.width)

    def class_no(self) -> Column:
        """Return the label's zero-based class index."""
        return F.expr(f"int(array_position({self._class_array}, double(label))) - 1")

    def label_of(self, class_no: Column) -> Column:
        """Return the label for a class index."""
        return F.get(F.expr(self._class_array), class_no.cast("int"))

    @property
    def _class_array(self) -> str:
        return "array({})".format(
            ", ".join(f"{float(label)!r}D" for label in self.classes)
        )
