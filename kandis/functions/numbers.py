"""Exact arithmetic and rounding.

Money and measurements are stored as doubles with a fixed number of decimals.
Summing or averaging them as doubles makes the last digit depend on the order in
which executors combine partial sums, so an amount that should round up can round
down on one run and up on the next.  Every total, mean and ratio that is rounded
for a report is therefore computed on ``DECIMAL(24, 6)`` values (Spark turns a
double into the decimal of its shortest text form, so 12.34 stays 12.34) and then
rounded half away from zero, which is what "half up" means for the reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Working type for exact sums, means and ratios: 18 integer and 6 fractional digits.
EXACT = DecimalType(24, 6)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact(col: Column | str) -> Column:
    """The value as an exact decimal."""
    return _c(col).cast(EXACT)


def half_up(col: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals and return a double.

    Exact for decimal input.  A double input is rounded on its shortest text form.
    """
    return F.round(_c(col), digits).cast("double")


def sum_half_up(col: Column | str, digits: int) -> Column:
    """Aggregate: exact sum of a stored decimal quantity, rounded half up."""
    return half_up(F.sum(exact(col)), digits)


def mean_half_up(col: Column | str, digits: int) -> Column:
    """Aggregate: mean of the non-null values, computed exactly, rounded half up."""
    return half_up(F.avg(exact(col)), digits)


def ratio_half_up(numerator: Column | str, denominator: Column | str, digits: int) -> Column:
    """``numerator / denominator`` rounded half up; null when the denominator is 0."""
    return half_up(F.try_divide(exact(numerator), exact(denominator)), digits)


def plain_number_text(col: Column | str) -> Column:
    """A double as plain decimal text with at least one decimal: 900.0, 12500000.0, 0.25.

    The digits are those of the shortest text that reads back as the same double;
    trailing zeros are trimmed down to one decimal.
    """
    c = _c(col)
    digits = F.regexp_replace(c.cast(DecimalType(38, 18)).cast("string"), "0+$", "")
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    return F.when(F.abs(c) < F.lit(1e19), plain).otherwise(
        F.coalesce(F.concat(c.cast(DecimalType(38, 0)).cast("string"), F.lit(".0")), c.cast("string"))
    )


def thousands_text(col: Column | str) -> Column:
    """A number rounded to a whole number with ',' between groups of thousands."""
    return F.format_number(_c(col), 0)
