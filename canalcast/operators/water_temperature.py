"""Water temperatures between samples, learned from the weather.

A linear model gives the difference between water and air from the day's air temperature, that
of the week before and the season; each site then has its own offset. Every estimate comes from
a model of all measurements but those of its own date. That needs no model fit for each date over
all rows: a least-squares fit needs sums only, and the sums of one date can be taken off again.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canalcast.columns import SITE_DAY
from canalcast.functions import nan_to_null, round_half_even

#: Measurements beyond these are typing errors, which a least-squares fit must not see.
PLAUSIBLE_WATER_C = (-2.0, 45.0)
#: Weight of the prior (no effect) in measurements, for each feature and for a site's offset.
PRIOR_MEASUREMENTS = 10.0
_FEATURES = ["x0", "x1", "x2", "x3", "x4"]
_PRODUCTS = [(a, b) for i, a in enumerate(_FEATURES) for b in [*_FEATURES[i:], "y"]]


def _with_features(days: DataFrame) -> DataFrame:
    """Days with ``air`` (a missing value is the site's last known one, else its mean) and features of about one unit."""
    by_day = Window.partitionBy("site_id").orderBy(F.unix_date("datum"))
    known = F.col("temp_gemiddeld_c")
    last = F.last(known, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    days = days.withColumn("air", F.coalesce(last, F.avg(known).over(Window.partitionBy("site_id"))))
    week = F.coalesce(F.avg(known).over(by_day.rangeBetween(-6, 0)), "air")
    season = F.dayofyear("datum") * F.lit(2 * math.pi / 365.25)
    values = [F.lit(1.0), (F.col("air") - 12) / 8, (week - F.col("air")) / 4, F.sin(season), F.cos(season)]
    return days.withColumns(dict(zip(_FEATURES, values)))


def _fit_without_each_date(sums: pd.DataFrame) -> pd.DataFrame:
    """Per date, the coefficients and the mean measurement of all other dates.

    ``sums`` has one row for each calendar date, however many sites there are.
    """
    others = sums.drop(columns="datum").astype(float)
    others = others.sum() - others
    n = len(_FEATURES)
    matrix, target = np.zeros((len(sums), n, n)), np.zeros((len(sums), n, 1))
    for a, b in _PRODUCTS:
        i, values = _FEATURES.index(a), others[f"{a}_{b}"]
        if b == "y":
            target[:, i, 0] = values
        else:
            matrix[:, i, _FEATURES.index(b)] = matrix[:, _FEATURES.index(b), i] = values
    matrix += np.diag([1e-6, *[PRIOR_MEASUREMENTS] * (n - 1)])
    fitted = np.linalg.solve(matrix, target)[:, :, 0]
    fitted[others["fitted"].round() == 0] = np.nan
    found = pd.DataFrame(fitted, columns=[f"b{i}" for i in range(n)])
    measured = others["measured"].round().to_numpy()
    found["mean_c"] = np.where(measured > 0, others["measured_sum"] / np.maximum(measured, 1), np.nan)
    found.insert(0, "datum", sums["datum"].to_numpy())
    return found


def water_temperatures(days: DataFrame, samples: DataFrame) -> DataFrame:
    """Measured and estimated water temperature of each site and day of ``days``.

    ``days`` has one row per site_id and datum with temp_gemiddeld_c, ``samples`` with
    ss_watertemp_c. Columns: site_id, datum, measured_c, estimate_c (two decimals) and
    watertemp_c, the measured value or else the estimate. A day's own samples, of any site, never
    change its estimates. Sites without any air temperature get the mean of the measurements on
    other dates; without those the estimate is null. ``days`` is read twice; give it as written.
    """
    measured = samples.select(*SITE_DAY, nan_to_null("ss_watertemp_c").alias("measured_c"))
    days = days.select(*SITE_DAY, nan_to_null("temp_gemiddeld_c").alias("temp_gemiddeld_c"), F.lit(True).alias("listed"))
    rows = _with_features(days.join(measured, SITE_DAY, "full"))
    usable = F.col("measured_c").between(*PLAUSIBLE_WATER_C) & F.col("temp_gemiddeld_c").isNotNull()
    rows = rows.withColumn("y", F.when(usable, F.col("measured_c") - F.col("air")))

    def fitted(value: Column) -> Column:
        return F.when(F.col("y").isNotNull(), value).otherwise(0.0)

    sums = rows.groupBy("datum").agg(
        F.count("y").alias("fitted"), F.count("measured_c").alias("measured"), F.coalesce(F.sum("measured_c"), F.lit(0.0)).alias("measured_sum"),
        *[F.sum(fitted(F.col(a) * F.col(b))).alias(f"{a}_{b}") for a, b in _PRODUCTS],
    )
    schema = "datum date, " + ", ".join(f"b{i} double" for i in range(len(_FEATURES))) + ", mean_c double"
    models = sums.groupBy().applyInPandas(_fit_without_each_date, schema)

    # The site's sums over its other days give its mean error under any day's model.
    site = Window.partitionBy("site_id")
    others = {f"s_{c}": F.sum(fitted(F.col(c))).over(site) - fitted(F.col(c)) for c in [*_FEATURES, "y"]}
    rows = rows.withColumns(others).where("listed").join(models, "datum")

    def model(prefix: str) -> Column:
        return sum((F.col(f"b{i}") * F.col(f"{prefix}{c}") for i, c in enumerate(_FEATURES)), F.lit(0.0))

    offset = (F.col("s_y") - model("s_")) / (F.col("s_x0") + PRIOR_MEASUREMENTS)
    estimate = F.coalesce(F.nanvl(F.col("air") + model("") + offset, F.lit(None)), F.nanvl("mean_c", F.lit(None)))
    rows = rows.select(*SITE_DAY, "measured_c", round_half_even(estimate, 2).alias("estimate_c"))
    return rows.withColumn("watertemp_c", F.coalesce("measured_c", "estimate_c"))
