"""Which dates are worth requesting again from the providers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canalcast.columns import GAUGE_PREFIXES, SITE_DAY
from canalcast.functions import utc_date
from canalcast.operators.history import FIRST_LOAD_DAYS, as_date

WEATHER = "weather"
SOURCE_DAY = ["site_id", "source", "datum"]


def given_dates(weather_days: DataFrame, readings: DataFrame, resolved: DataFrame) -> DataFrame:
    """(site_id, source, datum, complete): dates that responses give, and whether a complete one does.

    A response is complete for the dates before its own UTC fetch date. A gauge response gives
    a date if it has a value on it. Responses are reduced to their dates before any shuffle.
    """
    complete = F.bool_or(F.col("datum") < utc_date(F.col("fetched_at"))).alias("complete")
    weather = weather_days.groupBy(*SITE_DAY).agg(complete).select("site_id", F.lit(WEATHER).alias("source"), "datum", "complete")
    gauges = readings.where("waarde is not null").groupBy("site_id", "ts_id", "datum").agg(complete)
    series = resolved.select("site_id", "ts_id", F.col("prefix").alias("source")).distinct()
    return weather.unionByName(gauges.join(series, ["site_id", "ts_id"]).select(*SOURCE_DAY, "complete"))


def stored_dates(history: DataFrame) -> DataFrame:
    """(site_id, source, datum) that history holds: weather for each row, a series where its mean isn't null."""
    held = [F.when(F.col(f"{p}_gem").isNotNull(), F.lit(p)) for p in GAUGE_PREFIXES]
    rows = history.select(*SITE_DAY, F.explode(F.array_compact(F.array(F.lit(WEATHER), *held))).alias("source"))
    return rows.select(*SOURCE_DAY)


def refetch_ranges(sites: DataFrame, history: DataFrame, given: DataFrame, resolved: DataFrame, as_of) -> DataFrame:
    """Runs of dates that neither history nor a complete response covers, per site and source.

    Dates run from a site's earliest stored day (``FIRST_LOAD_DAYS`` - 1 days before ``as_of``
    without history) to the day before ``as_of``. A source is 'weather' or the prefix of a
    resolved gauge series. ``missing_days`` counts the days of a run that incomplete responses
    don't give either. Repeated rows change nothing; sources without open dates have no row.
    """
    end = as_date(as_of) - dt.timedelta(days=1)
    stored_from = history.groupBy("site_id").agg(F.min("datum").alias("first"))
    first = F.coalesce("first", F.lit(end - dt.timedelta(days=FIRST_LOAD_DAYS - 2)))
    spans = sites.select("site_id").distinct().join(stored_from, "site_id", "left").select("site_id", first.alias("first")).where(F.col("first") <= F.lit(end))
    series = resolved.select("site_id", F.col("prefix").alias("source"), "ts_id").distinct()
    weather = spans.select("site_id", F.lit(WEATHER).alias("source"), F.lit(None).cast("string").alias("ts_id"))
    wanted = spans.join(weather.unionByName(series), "site_id").select(
        "site_id", "source", "ts_id", F.explode(F.sequence("first", F.lit(end))).alias("datum")
    )
    known = given.unionByName(stored_dates(history).withColumn("complete", F.lit(True)))
    known = known.groupBy(*SOURCE_DAY).agg(F.bool_or("complete").alias("complete"))
    still_open = wanted.join(known, SOURCE_DAY, "left").where("complete is null or not complete")
    # In an unbroken run, dates and their positions rise together.
    position = F.row_number().over(Window.partitionBy("site_id", "source", "ts_id").orderBy("datum"))
    runs = still_open.withColumn("run", F.date_sub("datum", position)).groupBy("site_id", "source", "ts_id", "run").agg(
        F.min("datum").alias("start_datum"), F.max("datum").alias("eind_datum"),
        F.count("*").alias("days"), F.count_if(F.col("complete").isNull()).alias("missing_days"),
    )
    return runs.drop("run")
