"""Daily weather: earliest-fetch selection, hourly peaks and fetch conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canalcast.columns import PEAK_COLUMN, SITE_DAY, WEATHER_COLUMNS
from canalcast.operators.selection import earliest_fetch


def earliest_weather_days(weather_days: DataFrame) -> DataFrame:
    """One whole row per site and day: the earliest-fetched payload's values.

    A later fetch never revises an earlier one, even when it differs, and values
    are never mixed across fetches.
    """
    return earliest_fetch(weather_days, SITE_DAY)


def daily_peak_rain(weather_days: DataFrame) -> DataFrame:
    """Largest hourly rain per site and day, from the payload that supplies the day."""
    return earliest_weather_days(weather_days).select(*SITE_DAY, PEAK_COLUMN)


def conflicting_weather_fetches(weather_days: DataFrame) -> DataFrame:
    """Site-days fetched with two or more distinct value combinations.

    Null equals null and differs from a number. ``fetches`` counts distinct
    fetch times, ``versions`` distinct combinations of the 13 measures.
    """
    values = F.struct(*[F.col(c) for c in WEATHER_COLUMNS])
    per_day = weather_days.groupBy(*SITE_DAY).agg(
        F.count_distinct("fetched_at").alias("fetches"),
        F.count_distinct(values).alias("versions"),
    )
    return per_day.where(F.col("versions") >= 2).select(*SITE_DAY, "fetches", "versions")
