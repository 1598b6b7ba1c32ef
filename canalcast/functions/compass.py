"""Eight-point compass labels for wind directions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The published labels of the eight compass sectors, clockwise from north
# (Dutch: N, NO = north-east, O = east, ZO, Z, ZW, W, NW).
COMPASS_LABELS = ["N", "NO", "O", "ZO", "Z", "ZW", "W", "NW"]


def compass_label(degrees) -> Column:
    """Label of round(degrees / 45) mod 8, halves to even, modulus non-negative.

    Null, NaN, infinite or non-numeric input gives '' (never null).
    """
    d = F.col(degrees) if isinstance(degrees, str) else degrees
    g = d.try_cast("double")
    finite = ~F.isnan(g) & (F.abs(g) != F.lit(float("inf")))
    sector = F.pmod(F.rint(g / F.lit(45.0)), F.lit(8.0)).try_cast("int")
    labels = F.array(*[F.lit(x) for x in COMPASS_LABELS])
    return F.coalesce(F.when(finite, F.get(labels, sector)), F.lit(""))
