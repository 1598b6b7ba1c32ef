"""Gauge series: catalogue resolution, daily statistics and the wide layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canalcast.columns import GAUGE_COLUMNS, GAUGE_PREFIXES, SITE_DAY
from canalcast.functions import exact_decimal, round_decimal_half_even, round_half_even
from canalcast.operators.history import within_range
from canalcast.operators.selection import earliest_fetch, first_per_key

SERIES_KEY = ["site_id", "station", "parameter"]


def resolve_series(series_config: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Each configured series with the provider id of its latest catalogue match.

    The id is the first listed series (pos 1) of the latest-fetched catalogue
    response for the same site, station and parameter (exact text match) that
    lists any series; equal fetch times go to the smaller id. Series without
    such a response drop out. Filter ``catalog_rows`` by fetch time first to
    resolve as of a date.
    """
    first = catalog_rows.where(F.col("pos") == 1)
    latest = first_per_key(
        first, SERIES_KEY, [F.col("fetched_at").desc(), F.col("ts_id").asc_nulls_last()]
    ).select(*SERIES_KEY, "ts_id")
    config = series_config.select(*SERIES_KEY, "prefix", "heeft_min").distinct()
    return config.join(latest, SERIES_KEY, "inner").select(
        "site_id", "station", "parameter", "prefix", "heeft_min", "ts_id"
    )


def payload_day_stats(readings: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Partial statistics per gauge payload and local day.

    All readings of one payload sit in one row of the landed table, hence in
    one task, so map-side partial aggregation reduces them to one row per
    payload-day before anything is shuffled.
    """
    dec = exact_decimal(F.col("waarde"))
    keys = ["site_id", "ts_id", "fetched_at", "body_key", "datum", *(extra or [])]
    return readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("waarde").alias("n_values"),
        F.count(dec).alias("n_exact"),
        F.try_sum(dec).alias("sum_exact"),
        F.sum("waarde").alias("sum_double"),
        F.max("waarde").alias("max_value"),
        F.min("waarde").alias("min_value"),
    )


def gauge_daily_stats(readings: DataFrame, resolved: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Daily mean, maximum and optional minimum per site, series prefix and day.

    Only the readings of the earliest-fetched payload that has readings on a
    day count for that day. The mean is exact (decimal sum divided by the
    count) and, like the extremes, rounded half-even to 3 places. A day whose
    readings are all null keeps a row of nulls; the minimum is null unless the
    series publishes one. With ``ranges`` (site_id, start_datum, eind_datum)
    only days inside each site's range are kept; the range is applied to the
    per-payload day statistics, after readings were reduced map-side.
    """
    return stats_of_gauge_days(payload_day_stats(readings), resolved, ranges)


def stats_of_gauge_days(per_payload: DataFrame, resolved: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """``gauge_daily_stats`` from the partial statistics of each payload and day."""
    if ranges is not None:
        per_payload = within_range(per_payload, ranges)
    day_stats = earliest_fetch(per_payload, ["site_id", "ts_id", "datum"])
    series = resolved.select("site_id", "ts_id", "prefix", "heeft_min")
    return finish_daily_stats(day_stats.join(series, ["site_id", "ts_id"], "inner"))


def finish_daily_stats(day_stats: DataFrame) -> DataFrame:
    """Rounded daily statistics from the winning payload's partial statistics.

    Keeps every column that is not a partial statistic (keys such as a batch).
    """
    exact_ok = (F.col("n_exact") == F.col("n_values")) & F.col("sum_exact").isNotNull()
    mean_exact = F.col("sum_exact") / F.col("n_values").cast("decimal(20,0)")
    mean = F.when(
        F.col("n_values") > 0,
        F.when(exact_ok, round_decimal_half_even(mean_exact, 3)).otherwise(
            round_half_even(F.col("sum_double") / F.col("n_values"), 3)
        ),
    )
    partial = {"ts_id", "fetched_at", "body_key", "n", "n_values", "n_exact", "sum_exact",
               "sum_double", "max_value", "min_value", "heeft_min", "prefix", "site_id", "datum"}
    extra = [c for c in day_stats.columns if c not in partial]
    return day_stats.select(
        "site_id",
        "prefix",
        "datum",
        *extra,
        mean.alias("gem"),
        round_half_even(F.col("max_value"), 3).alias("max"),
        F.when(F.col("heeft_min"), round_half_even(F.col("min_value"), 3)).alias("min"),
    )


def gauges_wide(stats: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per site and day that any series has, nine fixed gauge columns.

    Written as one aggregation with a conditional pick per prefix, so the four
    series cost a single shuffle instead of three outer joins.
    """
    aggs = []
    for col in GAUGE_COLUMNS:
        prefix, stat = col.rsplit("_", 1)
        assert prefix in GAUGE_PREFIXES
        aggs.append(F.max(F.when(F.col("prefix") == prefix, F.col(stat))).alias(col))
    return stats.groupBy(*(keys or SITE_DAY)).agg(*aggs)


def attach_gauges(weather: DataFrame, wide: DataFrame) -> DataFrame:
    """Weather is the spine: gauge columns join on site and day, gauge-only days drop."""
    return weather.join(wide, SITE_DAY, "left")
