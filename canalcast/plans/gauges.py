"""Plans over gauge series: resolution, daily statistics and fetch health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canalcast.columns import NEW_DAY_COLUMNS, SITE_DAY
from canalcast.operators import gauges as G
from canalcast.operators.history import missing_range, within_range
from canalcast.operators.weather import earliest_weather_days
from canalcast.plans import inputs
from canalcast.plans.payloads import USABLE_PAYLOADS_SQL
from canalcast.sources.payloads import classify_payloads

# Percentiles of gauge levels, and the accuracy of the approximate quantiles
# (relative rank error about 1/accuracy).
LEVEL_QUANTILES = [0.05, 0.5, 0.95]
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def resolved_series(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return G.resolve_series(inputs.series_config(spark, tables_dir), inputs.catalog_rows(spark, tables_dir, as_of))


def daily_stats(spark: SparkSession, tables_dir: str, as_of=None, ranges: DataFrame | None = None) -> DataFrame:
    """Gauge statistics per site, prefix and day from payloads fetched by ``as_of``."""
    readings = inputs.gauge_readings(spark, tables_dir, as_of)
    return G.gauge_daily_stats(readings, resolved_series(spark, tables_dir, as_of), ranges)


def resolve_series(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Each configured series with the provider id from its latest catalogue response."""
    return resolved_series(spark, tables_dir, as_of)


def gauge_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean, maximum and optional minimum per site, series and local day."""
    return daily_stats(spark, tables_dir)


def gauges_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All configured series' daily statistics as one wide row per site and day."""
    return G.gauges_wide(daily_stats(spark, tables_dir))


def weather_with_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest weather per site and day with that day's gauge statistics attached."""
    weather = earliest_weather_days(inputs.weather_days(spark, tables_dir, peaks=True))
    wide = G.gauges_wide(daily_stats(spark, tables_dir))
    return G.attach_gauges(weather, wide).select(*NEW_DAY_COLUMNS)


def date_range_filter(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Gauge readings inside each site's missing date range, both ends included."""
    ranges = missing_range(inputs.sites(spark, tables_dir), inputs.history(spark, tables_dir), as_of)
    readings = inputs.gauge_readings(spark, tables_dir)
    return within_range(readings, ranges).select(
        "site_id", "ts_id", "fetched_at", "datum_uur", "datum", "waarde"
    )


def series_fetch_status(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Per configured series: catalogue responses, resolved id, gauge responses landed
    and usable, and days with readings (payloads fetched after ``as_of`` ignored)."""
    config = inputs.series_config(spark, tables_dir).select(
        "site_id", "prefix", "station", "parameter"
    ).dropDuplicates(["site_id", "prefix"])
    catalog = inputs.payloads_as_of(spark, tables_dir, "catalog", as_of)
    catalog_counts = catalog.groupBy("site_id", "station", "parameter").agg(F.count(F.lit(1)).alias("catalog_rows"))
    resolved = resolved_series(spark, tables_dir, as_of).select("site_id", "prefix", "ts_id")
    gauge_status = classify_payloads(inputs.payloads_as_of(spark, tables_dir, "gauge", as_of))
    gauge_counts = gauge_status.groupBy("site_id", "ts_id").agg(
        F.count(F.lit(1)).alias("gauge_rows"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("usable_rows"),
    )
    days = (
        inputs.gauge_readings(spark, tables_dir, as_of)
        .groupBy("site_id", "ts_id")
        .agg(F.count_distinct("datum").alias("reading_days"))
    )
    out = (
        config.join(catalog_counts, ["site_id", "station", "parameter"], "left")
        .join(resolved, ["site_id", "prefix"], "left")
        .join(gauge_counts, ["site_id", "ts_id"], "left")
        .join(days, ["site_id", "ts_id"], "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "site_id",
        "prefix",
        F.coalesce("catalog_rows", zero).alias("catalog_rows"),
        "ts_id",
        F.when(F.col("ts_id").isNotNull(), F.coalesce("gauge_rows", zero)).otherwise(zero).alias("gauge_rows"),
        F.when(F.col("ts_id").isNotNull(), F.coalesce("usable_rows", zero)).otherwise(zero).alias("usable_rows"),
        F.when(F.col("ts_id").isNotNull(), F.coalesce("reading_days", zero)).otherwise(zero).alias("reading_days"),
    )


def counted_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that count for daily statistics: per site, series and day those of
    the earliest payload with readings that day; non-null values only.

    A dense rank of 1 keeps all readings of the winning payload; the partial
    group limit drops other fetches' readings before the shuffle.
    """
    readings = inputs.gauge_readings(spark, tables_dir)
    w = Window.partitionBy("site_id", "ts_id", "datum").orderBy("fetched_at", "body_key")
    first = readings.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") == 1)
    series = resolved_series(spark, tables_dir).select("site_id", "ts_id", "prefix")
    return first.where(F.col("waarde").isNotNull()).join(series, ["site_id", "ts_id"], "inner")


def gauge_level_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of gauge levels per site and series."""
    q = F.percentile_approx("waarde", LEVEL_QUANTILES, QUANTILE_ACCURACY)
    out = counted_readings(spark, tables_dir).groupBy("site_id", "prefix").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return out.select(
        "site_id", "prefix", "n",
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
    )


def gauge_readings_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count of distinct (series, reading time) per site over repeated fetches."""
    readings = inputs.gauge_readings(spark, tables_dir).where(F.col("datum_uur").isNotNull())
    return readings.groupBy("site_id").agg(
        F.approx_count_distinct(F.struct("ts_id", "datum_uur"), DISTINCT_RSD).alias("readings_approx")
    )


__all__ = [
    "SITE_DAY",
    "date_range_filter",
    "gauge_daily_stats",
    "gauge_level_quantiles_approx",
    "gauge_readings_distinct_approx",
    "gauges_wide",
    "resolve_series",
    "series_fetch_status",
    "weather_with_gauges",
]


# Reference SQL (DuckDB, over the input tables registered as views) for the
# gauge plans; used by the tests to check the Spark plans.
GAUGE_READINGS_SQL = """
WITH first_series AS (
  SELECT site_id, ts_id, fetched_at, body, json_array_length(body, '$[0].data') AS n
  FROM payloads
  WHERE source = 'gauge' AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND json_type(body, '$[0]') = 'OBJECT' AND json_type(body, '$[0].data') = 'ARRAY'
), pairs AS (
  SELECT site_id, ts_id, fetched_at, body,
    json_extract_string(body, '$[0].data[' || i || '][0]') AS t,
    json_extract_string(body, '$[0].data[' || i || '][1]') AS v
  FROM first_series, range(CAST(n AS BIGINT)) AS r(i)
)
SELECT site_id, ts_id, fetched_at, body,
  CAST(left(t, 19) AS TIMESTAMP) AS datum_uur,
  CAST(left(t, 10) AS DATE) AS datum,
  CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(v AS DOUBLE) END AS waarde
FROM pairs
WHERE TRY_CAST(left(t, 19) AS TIMESTAMP) IS NOT NULL
"""
GAUGE_READINGS_SCAN_SQL = f"SELECT * EXCLUDE (body) FROM ({GAUGE_READINGS_SQL})"
RESOLVE_SERIES_SQL = """
WITH firsts AS (
  SELECT site_id, station, parameter, fetched_at,
    json_extract_string(body, '$[1][0]') AS ts_id
  FROM payloads
  WHERE source = 'catalog' AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND json_array_length(body) >= 2 AND json_type(body, '$[1]') = 'ARRAY'
    AND fetched_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, station, parameter
                                 ORDER BY fetched_at DESC, ts_id ASC NULLS LAST) AS rn
    FROM firsts
  ) WHERE rn = 1
)
SELECT c.site_id, c.station, c.parameter, c.prefix, c.heeft_min, l.ts_id
FROM (SELECT DISTINCT * FROM series_config) c
JOIN latest l USING (site_id, station, parameter)
"""
GAUGE_DAILY_STATS_SQL = f"""
WITH readings AS ({GAUGE_READINGS_SQL}),
firsts AS (
  SELECT site_id, station, parameter, fetched_at, json_extract_string(body, '$[1][0]') AS ts_id
  FROM payloads
  WHERE source = 'catalog' AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND json_array_length(body) >= 2 AND json_type(body, '$[1]') = 'ARRAY'
),
series AS (
  SELECT c.site_id, c.prefix, c.heeft_min, l.ts_id
  FROM (SELECT DISTINCT * FROM series_config) c
  JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, station, parameter
                                                 ORDER BY fetched_at DESC, ts_id ASC NULLS LAST) AS rn
                       FROM firsts) WHERE rn = 1) l USING (site_id, station, parameter)
),
winner AS (
  SELECT site_id, ts_id, datum, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts_id, datum ORDER BY fetched_at, body) AS rn
    FROM (SELECT DISTINCT site_id, ts_id, datum, fetched_at, body FROM readings)
  ) WHERE rn = 1
),
counted AS (
  SELECT r.* FROM readings r SEMI JOIN winner w
    ON r.site_id = w.site_id AND r.ts_id = w.ts_id AND r.datum = w.datum
   AND r.fetched_at = w.fetched_at AND r.body = w.body
)
SELECT s.site_id, s.prefix, c.datum,
  CAST(round_even(avg(CAST(c.waarde AS DECIMAL(38, 10))), 3) AS DOUBLE) AS gem,
  round_even(max(c.waarde) * 1000, 0) / 1000 AS max,
  CASE WHEN s.heeft_min THEN round_even(min(c.waarde) * 1000, 0) / 1000 END AS min
FROM counted c JOIN series s ON s.site_id = c.site_id AND s.ts_id = c.ts_id
GROUP BY s.site_id, s.prefix, c.datum, s.heeft_min
"""
LOCAL_DATE_SQL = """
SELECT site_id, ts_id, fetched_at, t AS ts_text,
  CAST(TRY_CAST(regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?)', 1) AS TIMESTAMP) AS DATE) AS datum
FROM (
  SELECT site_id, ts_id, fetched_at, json_extract_string(body, '$[0].data[' || i || '][0]') AS t
  FROM (SELECT site_id, ts_id, fetched_at, body, json_array_length(body, '$[0].data') AS n FROM payloads
        WHERE source = 'gauge' AND json_valid(body) AND json_type(body) = 'ARRAY'
          AND json_type(body, '$[0]') = 'OBJECT' AND json_type(body, '$[0].data') = 'ARRAY'),
       range(CAST(n AS BIGINT)) AS r(i)
)
"""
COERCE_NUMERIC_SQL = """
SELECT site_id, ts_id, fetched_at, v AS raw,
  CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(v AS DOUBLE) END AS waarde
FROM (
  SELECT site_id, ts_id, fetched_at, json_extract_string(body, '$[0].data[' || i || '][1]') AS v
  FROM (SELECT site_id, ts_id, fetched_at, body, json_array_length(body, '$[0].data') AS n FROM payloads
        WHERE source = 'gauge' AND json_valid(body) AND json_type(body) = 'ARRAY'
          AND json_type(body, '$[0]') = 'OBJECT' AND json_type(body, '$[0].data') = 'ARRAY'),
       range(CAST(n AS BIGINT)) AS r(i)
)
"""
GAUGES_WIDE_SQL = f"""
SELECT site_id, datum,
  max(CASE WHEN prefix = 'kanaal_afvoer' THEN gem END) AS kanaal_afvoer_gem,
  max(CASE WHEN prefix = 'kanaal_afvoer' THEN max END) AS kanaal_afvoer_max,
  max(CASE WHEN prefix = 'kanaal_afvoer' THEN min END) AS kanaal_afvoer_min,
  max(CASE WHEN prefix = 'kanaal_peil' THEN gem END) AS kanaal_peil_gem,
  max(CASE WHEN prefix = 'kanaal_peil' THEN max END) AS kanaal_peil_max,
  max(CASE WHEN prefix = 'opw_peil' THEN gem END) AS opw_peil_gem,
  max(CASE WHEN prefix = 'opw_peil' THEN max END) AS opw_peil_max,
  max(CASE WHEN prefix = 'afw_peil' THEN gem END) AS afw_peil_gem,
  max(CASE WHEN prefix = 'afw_peil' THEN max END) AS afw_peil_max
FROM ({GAUGE_DAILY_STATS_SQL})
GROUP BY site_id, datum
"""
_STATUSES_AS_OF_SQL = USABLE_PAYLOADS_SQL.replace(
    "FROM payloads)", "FROM payloads WHERE fetched_at < TIMESTAMPTZ '2026-04-01 00:00:00+00')"
)
SERIES_FETCH_STATUS_SQL = f"""
WITH config AS (SELECT DISTINCT site_id, prefix, station, parameter FROM series_config),
cut AS (SELECT * FROM payloads WHERE fetched_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
catalog_counts AS (
  SELECT site_id, station, parameter, count(*) AS n FROM cut WHERE source = 'catalog' GROUP BY ALL
),
resolved AS (SELECT site_id, prefix, ts_id FROM ({RESOLVE_SERIES_SQL})),
statuses AS (SELECT * FROM ({_STATUSES_AS_OF_SQL})),
gauge_counts AS (
  SELECT site_id, ts_id, count(*) AS n, count(*) FILTER (WHERE status = 'ok') AS ok
  FROM statuses WHERE source = 'gauge' GROUP BY ALL
),
days AS (
  SELECT site_id, ts_id, count(DISTINCT datum) AS n
  FROM ({GAUGE_READINGS_SQL}) WHERE fetched_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY ALL
)
SELECT c.site_id, c.prefix, coalesce(cc.n, 0) AS catalog_rows, r.ts_id,
  CASE WHEN r.ts_id IS NULL THEN 0 ELSE coalesce(g.n, 0) END AS gauge_rows,
  CASE WHEN r.ts_id IS NULL THEN 0 ELSE coalesce(g.ok, 0) END AS usable_rows,
  CASE WHEN r.ts_id IS NULL THEN 0 ELSE coalesce(d.n, 0) END AS reading_days
FROM config c
LEFT JOIN catalog_counts cc USING (site_id, station, parameter)
LEFT JOIN resolved r USING (site_id, prefix)
LEFT JOIN gauge_counts g ON g.site_id = c.site_id AND g.ts_id = r.ts_id
LEFT JOIN days d ON d.site_id = c.site_id AND d.ts_id = r.ts_id
"""
