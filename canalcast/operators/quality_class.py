"""Bathing-water quality class per site from its bacteria samples.

Percentile evaluation: take log10 of every count, compute the mean m and
standard deviation s per site; the upper 95th percentile is 10^(m + 1.65 s)
and the upper 90th percentile 10^(m + 1.282 s). A site is 'excellent' when
both 95th percentiles are within the excellent limits, 'good' when within the
good limits, 'sufficient' when both 90th percentiles are within the
sufficient limits, else 'poor'. Counts below 1 are taken as 1 (log10 of zero
is undefined). Sites with fewer samples than the assessment minimum get
'insufficient'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limits per 100 ml for inland bathing water: E. coli and intestinal
# enterococci; excellent and good apply to the 95th percentile, sufficient to
# the 90th percentile.
LIMITS = {
    "ss_ecoli": {"excellent": 500.0, "good": 1000.0, "sufficient": 900.0},
    "ss_enterococcen": {"excellent": 200.0, "good": 400.0, "sufficient": 330.0},
}
Z95 = 1.65
Z90 = 1.282
MIN_SAMPLES = 16
SEASONS = 4


def quality_class(samples: DataFrame, as_of, min_samples: int = MIN_SAMPLES, seasons: int = SEASONS) -> DataFrame:
    """Per site with samples in the last ``seasons`` years up to ``as_of``:
    sample count, upper 95th/90th percentiles per indicator, and the class."""
    end = dt.date.fromisoformat(str(as_of))
    start = end.replace(year=end.year - seasons)
    recent = samples.where((F.col("datum") > F.lit(start)) & (F.col("datum") <= F.lit(end)))
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in LIMITS:
        logged = F.log10(F.greatest(F.col(c), F.lit(1.0)))
        aggs += [F.count(c).alias(f"{c}_n"), F.avg(logged).alias(f"{c}_mean"), F.stddev_samp(logged).alias(f"{c}_sd")]
    stats = recent.groupBy("site_id").agg(*aggs)

    cols = ["site_id", "n"]
    for c in LIMITS:
        m, s = F.col(f"{c}_mean"), F.coalesce(F.col(f"{c}_sd"), F.lit(0.0))
        cols += [F.pow(F.lit(10.0), m + Z95 * s).alias(f"{c}_p95"), F.pow(F.lit(10.0), m + Z90 * s).alias(f"{c}_p90")]
    out = stats.select(*cols, *[F.col(f"{c}_n") for c in LIMITS])

    def within(level: str, pct: str):
        cond = F.lit(True)
        for c, lim in LIMITS.items():
            cond = cond & (F.col(f"{c}_{pct}") <= F.lit(lim[level]))
        return cond

    enough = F.least(*[F.col(f"{c}_n") for c in LIMITS]) >= min_samples
    klass = (
        F.when(~enough, "insufficient")
        .when(within("excellent", "p95"), "excellent")
        .when(within("good", "p95"), "good")
        .when(within("sufficient", "p90"), "sufficient")
        .otherwise("poor")
    )
    return out.select(
        "site_id", "n",
        "ss_ecoli_p95", "ss_ecoli_p90", "ss_enterococcen_p95", "ss_enterococcen_p90",
        klass.alias("klasse"),
    )
