"""Revising stored days with what later, complete responses say about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canalcast.columns import GAUGE_COLUMNS, GAUGE_PREFIXES, NEW_DAY_COLUMNS, PEAK_COLUMN, SITE_DAY, STORED_COLUMNS, WEATHER_COLUMNS
from canalcast.functions import utc_date
from canalcast.operators.gauges import finish_daily_stats, gauges_wide
from canalcast.operators.selection import first_per_key


def _latest_complete(days: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest fetch made after its day was over; equal times go to the body key."""
    complete = days.where(F.col("datum") < utc_date(F.col("fetched_at")))
    return first_per_key(complete, keys, [F.col("fetched_at").desc(), F.col("body_key").asc()])


def repaired_days(base: DataFrame, weather_days: DataFrame, gauge_days: DataFrame, resolved: DataFrame) -> DataFrame:
    """``base`` (one row per site and day, stored layout) with its days revised and holes filled.

    A response is complete for the days before its fetch date. Each day takes all weather values
    and the hourly peak of its latest complete response, nulls included; days that ``base``
    lacks are added. A configured series takes the statistics of its latest complete response
    with a value on the day; otherwise its columns stay. ``change`` is 'added', 'revised' (any
    of these columns differs, null differing from a number) or 'kept'.
    """
    weather = [*WEATHER_COLUMNS, PEAK_COLUMN]
    fresh = _latest_complete(weather_days, SITE_DAY).select(*SITE_DAY, F.struct(*weather).alias("fresh"))
    valued = _latest_complete(gauge_days.where("n_values > 0"), ["site_id", "ts_id", "datum"])
    series = resolved.select("site_id", "ts_id", "prefix", "heeft_min")
    levels = gauges_wide(finish_daily_stats(valued.join(series, ["site_id", "ts_id"])))
    levels = levels.select(*SITE_DAY, F.struct(*GAUGE_COLUMNS).alias("levels"))
    stored = base.select(*SITE_DAY, F.struct(*STORED_COLUMNS).alias("stored"))
    both = stored.join(fresh, SITE_DAY, "full").join(levels, SITE_DAY, "left")

    def value(column: str) -> Column:
        old = F.col("stored")[column]
        if column in weather:
            return F.when(F.col("fresh").isNotNull(), F.col("fresh")[column]).otherwise(old)
        prefix = next((p for p in GAUGE_PREFIXES if column in GAUGE_COLUMNS and column.rsplit("_", 1)[0] == p), None)
        return F.when(F.col("levels")[f"{prefix}_gem"].isNotNull(), F.col("levels")[column]).otherwise(old) if prefix else old

    values = [value(c).alias(c) for c in STORED_COLUMNS if c not in SITE_DAY]
    repaired = both.select(*SITE_DAY, "stored", *values)
    same = F.struct(*NEW_DAY_COLUMNS).eqNullSafe(F.struct(*(F.col("stored")[c].alias(c) for c in NEW_DAY_COLUMNS)))
    change = F.when(F.col("stored").isNull(), "added").when(~same, "revised").otherwise("kept")
    return repaired.select(*STORED_COLUMNS, change.alias("change"))
