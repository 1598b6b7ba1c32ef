"""Numeric column functions: strict parsing and the two rounding rules.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as people write it: optional sign, digits with an optional '.'
# fraction (or a bare fraction) and an optional exponent. Anything else, such
# as '12,5', 'n/a', '<10', 'NaN', 'Infinity' or '1d', is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; every other double is kept."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def parse_number(text) -> Column:
    """The double a text spells, or null when it is not a plain number.

    Surrounding white space is not accepted here; trim first where a field may
    carry it. Values too large for a double become null rather than infinity.
    """
    t = _col(text)
    value = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def whole_number_int(value) -> Column:
    """An integer when the double is whole and fits an INT, else null."""
    v = _col(value)
    return F.when(v == F.floor(v), v.try_cast("int"))


def round_half_even(c, places: int) -> Column:
    """Scale by 10^places, round to the nearest integer with ties to even, scale back.

    This is the rule of daily means, maxima and trailing sums.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_decimal_half_even(c, places: int) -> Column:
    """Half-even rounding of an exact decimal value, returned as a double."""
    return F.bround(_col(c), places).cast("double")


def exact_decimal(c, precision: int = 38, scale: int = 10) -> Column:
    """A double as the decimal it is written as, for exact sums and means.

    Doubles that do not fit become null; callers keep a double fallback.
    """
    return _col(c).try_cast(f"decimal({precision},{scale})")


def round_correctly(c, places: int) -> Column:
    """Round a double to ``places`` decimals by its exact binary value, ties to even.

    Gives the decimal nearest to the double itself (so 0.005 rounds up because
    the double is slightly above 0.005), which is how sunshine hours are
    published. Java's DecimalFormat does exactly this.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", _col(c), F.lit(pattern)).cast("double")


def sunshine_hours(seconds) -> Column:
    """Daily sunshine seconds to hours with two decimals; zero stays 0.0."""
    return round_correctly(nan_to_null(_col(seconds)) / F.lit(3600.0), 2)


def forecast_sunshine_hours(seconds) -> Column:
    """Forecast sunshine seconds to hours with one decimal; zero becomes null."""
    s = nan_to_null(_col(seconds))
    return F.when(s != 0, round_correctly(s / F.lit(3600.0), 1))
