"""Plans over landed responses: decoding, classification and weather days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canalcast.columns import PEAK_COLUMN, ROLLING_COLUMNS, SITE_DAY, WEATHER_COLUMNS, WEATHER_FIELDS
from canalcast.functions import compass_label, parse_number, wall_clock_timestamp
from canalcast.functions import nan_to_null as nan_to_null_column
from canalcast.operators import weather as W
from canalcast.operators.history import fetched_by, high_water_mark, rolling_rain
from canalcast.plans import inputs
from canalcast.sources import payloads as P
from canalcast.session import run_folder
from canalcast.sources.tables import read_payloads

WEATHER_SCAN_COLUMNS = ["site_id", "fetched_at", "datum", *WEATHER_COLUMNS]


def weather_daily_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed weather responses decoded to one row per payload row and day."""
    return inputs.weather_days(spark, tables_dir).select(*WEATHER_SCAN_COLUMNS)


def weather_hourly_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly precipitation of landed weather responses, one row per payload row and hour."""
    hourly = P.decode_weather_hourly(inputs.payloads_as_of(spark, tables_dir, "weather"))
    return hourly.select("site_id", "fetched_at", "datum_uur", "datum", "neerslag_mm_uur")


def sunshine_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sunshine seconds next to the published hours (two decimals, zero kept)."""
    return inputs.weather_days(spark, tables_dir).select(
        "site_id", "fetched_at", "datum", "sunshine_s", "zonneschijn_uur"
    )


def _forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.decode_forecast(inputs.payloads_as_of(spark, tables_dir, "forecast"))


FORECAST_RECORD = [
    "site_id", "fetched_at", "pos", "datum", "temp_max_c", "temp_min_c", "temp_gemiddeld_c",
    "neerslag_mm", "neerslag_kans_pct", "windsnelheid_max_kmh", "windrichting_naam",
    "uv_index_max", "zonneschijn_uur", "bewolking_pct", "weathercode",
]


def forecast_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed forecast decoded to day records with compass labels and sunshine hours."""
    return _forecast(spark, tables_dir).select(*FORECAST_RECORD)


def forecast_sunshine_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast sunshine seconds next to the published hours (one decimal, zero as null)."""
    return _forecast(spark, tables_dir).select(
        "site_id", "fetched_at", "pos", "datum", "sunshine_s", "zonneschijn_uur"
    )


def current_forecast(forecast: DataFrame, as_of) -> DataFrame:
    """Per site the records of the newest forecast fetched by ``as_of`` (first 7 days).

    A dense rank of 1 keeps every record of the winning response; like
    ``row_number`` it plans with a partial group limit before the shuffle.
    A response that landed twice gives its records once.
    """
    recent = forecast.where(fetched_by(as_of))
    w = Window.partitionBy("site_id").orderBy(F.col("fetched_at").desc(), F.col("body_key").asc())
    newest = recent.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
    return newest.where(F.col("pos") < 7).dropDuplicates(["site_id", "pos"])


def forecast_horizon(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """The current seven-day forecast per site, from its newest usable response."""
    return current_forecast(_forecast(spark, tables_dir), as_of).select(*FORECAST_RECORD)


def series_catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series ids listed by each landed catalogue response, header skipped."""
    return inputs.catalog_rows(spark, tables_dir)


def gauge_readings_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed gauge responses expanded to one reading per row."""
    return inputs.gauge_readings(spark, tables_dir).select(
        "site_id", "ts_id", "fetched_at", "datum_uur", "datum", "waarde"
    )


def local_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wall-clock date written in each gauge reading's time, offset ignored."""
    pairs = P.decode_gauge_pairs(inputs.payloads_as_of(spark, tables_dir, "gauge"))
    return pairs.select(
        "site_id", "ts_id", "fetched_at", "ts_text",
        F.to_date(wall_clock_timestamp(F.col("ts_text"))).alias("datum"),
    )


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw gauge values as text next to the number they spell (else null)."""
    pairs = P.decode_gauge_pairs(inputs.payloads_as_of(spark, tables_dir, "gauge"), as_written=True)
    return pairs.select("site_id", "ts_id", "fetched_at", "raw", parse_number(F.col("raw")).alias("waarde"))


def usable_payloads(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Status of every landed response: 'ok' or the reason it is rejected.

    The statuses are written once (``statuses``) and the rejected rows are kept
    as a quarantine table with their reason (``quarantine``); the statuses are
    returned as written.
    """
    folder = folder or run_folder(spark, "usable_payloads")
    P.classify_payloads(read_payloads(spark, tables_dir)).write.parquet(f"{folder}/statuses")
    statuses = spark.read.parquet(f"{folder}/statuses")
    statuses.where(F.col("status") != "ok").write.parquet(f"{folder}/quarantine")
    return statuses


def weather_with_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded weather day with the largest hourly rain of the same response."""
    return inputs.weather_days(spark, tables_dir, peaks=True).select(*WEATHER_SCAN_COLUMNS, PEAK_COLUMN)


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole weather row per site and day, the earliest fetch winning (of equal ones the smaller text)."""
    payloads = P.rank_texts(inputs.payloads_as_of(spark, tables_dir, "weather"))
    days = W.earliest_weather_days(P.decode_weather_daily(payloads, peaks=False))
    return days.select(*SITE_DAY, "fetched_at", *WEATHER_COLUMNS)


def daily_peak_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest hourly rain per site and day, from the response that supplies the day."""
    return W.daily_peak_rain(inputs.weather_days(spark, tables_dir, peaks=True))


def conflicting_weather_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-days whose repeated weather fetches disagree (the earliest silently wins)."""
    return W.conflicting_weather_fetches(inputs.weather_days(spark, tables_dir))


def daily_rain_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and landed day: rain, hourly peak, trailing totals, sunshine and wind label."""
    days = W.earliest_weather_days(inputs.weather_days(spark, tables_dir, peaks=True))
    summed = rolling_rain(days)
    return summed.select(
        *SITE_DAY,
        "neerslag_mm",
        PEAK_COLUMN,
        *ROLLING_COLUMNS,
        "zonneschijn_uur",
        compass_label(F.col("windrichting_graden")).alias("windrichting_naam"),
    )


def ignored_late_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed weather days on or before the site's last stored day (a refresh skips them)."""
    marks = high_water_mark(inputs.history(spark, tables_dir))
    days = inputs.weather_days(spark, tables_dir).select("site_id", "datum", "fetched_at")
    return (
        days.join(marks, "site_id", "inner")
        .where(F.col("datum") <= F.col("last_datum"))
        .select("site_id", "datum", "fetched_at")
        .distinct()
    )


# Reference SQL (DuckDB, over the input tables registered as views) for the
# decoded weather days; used by the tests to check the Spark plans.
_WEATHER_MEASURES = [
    ("precipitation_sum", "neerslag_mm"), ("precipitation_hours", "neerslag_uren"),
    ("rain_sum", "regen_mm"), ("snowfall_sum", "sneeuw_cm"), ("showers_sum", "buien_mm"),
    ("temperature_2m_max", "temp_max_c"), ("temperature_2m_min", "temp_min_c"),
    ("temperature_2m_mean", "temp_gemiddeld_c"), ("windspeed_10m_max", "windsnelheid_max_kmh"),
    ("winddirection_10m_dominant", "windrichting_graden"), ("uv_index_max", "uv_index_max"),
    ("sunshine_duration", "zonneschijn_uur"), ("cloudcover_mean", "bewolking_pct"),
]
_USABLE_WEATHER = " AND ".join(
    [f"json_array_length(body, '$.daily.{f}') = json_array_length(body, '$.daily.time')" for f, _ in _WEATHER_MEASURES]
    + ["json_array_length(body, '$.hourly.time') = json_array_length(body, '$.hourly.precipitation')"]
)
_DAY_VALUES = ",\n  ".join(
    f"CAST(printf('%.2f', CAST(json_extract(body, '$.daily.{f}[' || i || ']') AS DOUBLE) / 3600) AS DOUBLE) AS {c}"
    if c == "zonneschijn_uur"
    else f"CAST(json_extract(body, '$.daily.{f}[' || i || ']') AS DOUBLE) AS {c}"
    for f, c in _WEATHER_MEASURES
)
WEATHER_DAYS_SQL = f"""
WITH usable AS (
  SELECT site_id, fetched_at, body, json_array_length(body, '$.daily.time') AS n
  FROM payloads
  WHERE source = 'weather' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_array_length(body, '$.daily.time') > 0 AND {_USABLE_WEATHER}
)
SELECT site_id, fetched_at, body,
  CAST(json_extract_string(body, '$.daily.time[' || i || ']') AS DATE) AS datum,
  {_DAY_VALUES}
FROM usable, range(CAST(n AS BIGINT)) AS t(i)
"""
WEATHER_DAILY_SCAN_SQL = f"SELECT * EXCLUDE (body) FROM ({WEATHER_DAYS_SQL})"
EARLIEST_WEATHER_DAYS_SQL = f"""
SELECT * EXCLUDE (body, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, datum ORDER BY fetched_at, body) AS rn
  FROM ({WEATHER_DAYS_SQL})
) WHERE rn = 1
"""
HOURLY_PEAKS_SQL = f"""
WITH usable AS (
  SELECT site_id, fetched_at, body, json_array_length(body, '$.hourly.time') AS n
  FROM payloads
  WHERE source = 'weather' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_array_length(body, '$.daily.time') > 0 AND {_USABLE_WEATHER}
), hours AS (
  SELECT site_id, fetched_at, body,
    CAST(left(json_extract_string(body, '$.hourly.time[' || i || ']'), 10) AS DATE) AS datum,
    CAST(json_extract(body, '$.hourly.precipitation[' || i || ']') AS DOUBLE) AS rain
  FROM usable, range(CAST(n AS BIGINT)) AS t(i)
)
SELECT site_id, fetched_at, body, datum, max(rain) AS peak FROM hours GROUP BY ALL
"""
DAILY_PEAK_RAIN_SQL = f"""
WITH first_days AS (
  SELECT site_id, datum, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, datum ORDER BY fetched_at, body) AS rn
    FROM ({WEATHER_DAYS_SQL})
  ) WHERE rn = 1
)
SELECT d.site_id, d.datum, h.peak AS neerslag_max_mm_per_uur
FROM first_days d LEFT JOIN ({HOURLY_PEAKS_SQL}) h
  ON h.site_id = d.site_id AND h.fetched_at = d.fetched_at AND h.body = d.body AND h.datum = d.datum
"""
WEATHER_HOURLY_SCAN_SQL = f"""
WITH usable AS (
  SELECT site_id, fetched_at, body, json_array_length(body, '$.hourly.time') AS n
  FROM payloads
  WHERE source = 'weather' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_array_length(body, '$.daily.time') > 0 AND {_USABLE_WEATHER}
), hours AS (
  SELECT site_id, fetched_at, json_extract_string(body, '$.hourly.time[' || i || ']') AS t,
    CAST(json_extract(body, '$.hourly.precipitation[' || i || ']') AS DOUBLE) AS neerslag_mm_uur
  FROM usable, range(CAST(n AS BIGINT)) AS r(i)
)
SELECT site_id, fetched_at, TRY_CAST(left(t, 16) AS TIMESTAMP) AS datum_uur,
  CAST(TRY_CAST(left(t, 16) AS TIMESTAMP) AS DATE) AS datum, neerslag_mm_uur
FROM hours
"""
SUNSHINE_HOURS_SQL = f"""
SELECT site_id, fetched_at, datum, sunshine_s, zonneschijn_uur FROM (
  SELECT site_id, fetched_at,
    CAST(json_extract_string(body, '$.daily.time[' || i || ']') AS DATE) AS datum,
    CAST(json_extract(body, '$.daily.sunshine_duration[' || i || ']') AS DOUBLE) AS sunshine_s,
    CAST(printf('%.2f', CAST(json_extract(body, '$.daily.sunshine_duration[' || i || ']') AS DOUBLE) / 3600) AS DOUBLE)
      AS zonneschijn_uur
  FROM (SELECT site_id, fetched_at, body, json_array_length(body, '$.daily.time') AS n FROM payloads
        WHERE source = 'weather' AND json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_array_length(body, '$.daily.time') > 0 AND {_USABLE_WEATHER}),
       range(CAST(n AS BIGINT)) AS r(i)
)
"""
_FORECAST_ARRAYS = [
    "precipitation_sum", "precipitation_probability_max", "temperature_2m_max", "temperature_2m_min",
    "temperature_2m_mean", "windspeed_10m_max", "winddirection_10m_dominant", "uv_index_max",
    "sunshine_duration", "cloudcover_mean", "weathercode",
]
_USABLE_FORECAST = " AND ".join(
    f"json_array_length(body, '$.daily.{f}') = json_array_length(body, '$.daily.time')" for f in _FORECAST_ARRAYS
)


def _fc(field: str) -> str:
    return f"CAST(json_extract(body, '$.daily.{field}[' || i || ']') AS DOUBLE)"


FORECAST_SCAN_SQL = f"""
SELECT site_id, fetched_at, CAST(i AS INTEGER) AS pos,
  CAST(json_extract_string(body, '$.daily.time[' || i || ']') AS DATE) AS datum,
  {_fc('temperature_2m_max')} AS temp_max_c, {_fc('temperature_2m_min')} AS temp_min_c,
  {_fc('temperature_2m_mean')} AS temp_gemiddeld_c, {_fc('precipitation_sum')} AS neerslag_mm,
  {_fc('precipitation_probability_max')} AS neerslag_kans_pct, {_fc('windspeed_10m_max')} AS windsnelheid_max_kmh,
  CASE WHEN {_fc('winddirection_10m_dominant')} IS NULL OR NOT isfinite({_fc('winddirection_10m_dominant')}) THEN ''
       ELSE ['N', 'NO', 'O', 'ZO', 'Z', 'ZW', 'W', 'NW'][
         CAST(((CAST(round_even({_fc('winddirection_10m_dominant')} / 45, 0) AS BIGINT) % 8) + 8) % 8 AS INTEGER) + 1]
  END AS windrichting_naam,
  {_fc('uv_index_max')} AS uv_index_max,
  CASE WHEN {_fc('sunshine_duration')} <> 0
       THEN CAST(printf('%.1f', {_fc('sunshine_duration')} / 3600) AS DOUBLE) END AS zonneschijn_uur,
  {_fc('cloudcover_mean')} AS bewolking_pct,
  CASE WHEN {_fc('weathercode')} = floor({_fc('weathercode')}) THEN CAST({_fc('weathercode')} AS INTEGER) END AS weathercode
FROM (SELECT site_id, fetched_at, body, json_array_length(body, '$.daily.time') AS n FROM payloads
      WHERE source = 'forecast' AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_array_length(body, '$.daily.time') > 0 AND {_USABLE_FORECAST}),
     range(CAST(n AS BIGINT)) AS r(i)
"""
SERIES_CATALOG_SCAN_SQL = """
SELECT site_id, station, parameter, fetched_at, CAST(i AS INTEGER) AS pos,
  json_extract_string(body, '$[' || i || '][0]') AS ts_id
FROM (SELECT * FROM payloads
      WHERE source = 'catalog' AND json_valid(body) AND json_type(body) = 'ARRAY'
        AND NOT EXISTS (SELECT 1 FROM unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS e(x) WHERE json_type(x) <> 'ARRAY')),
     range(1, CAST(json_array_length(body) AS BIGINT)) AS r(i)
"""
CONFLICTING_WEATHER_FETCHES_SQL = f"""
SELECT site_id, datum, count(DISTINCT fetched_at) AS fetches,
  count(DISTINCT (neerslag_mm, neerslag_uren, regen_mm, sneeuw_cm, buien_mm, temp_max_c, temp_min_c,
                  temp_gemiddeld_c, windsnelheid_max_kmh, windrichting_graden, uv_index_max,
                  zonneschijn_uur, bewolking_pct)) AS versions
FROM ({WEATHER_DAYS_SQL})
GROUP BY site_id, datum
HAVING count(DISTINCT (neerslag_mm, neerslag_uren, regen_mm, sneeuw_cm, buien_mm, temp_max_c, temp_min_c,
                       temp_gemiddeld_c, windsnelheid_max_kmh, windrichting_graden, uv_index_max,
                       zonneschijn_uur, bewolking_pct)) >= 2
"""
IGNORED_LATE_DAYS_SQL = f"""
SELECT DISTINCT w.site_id, w.datum, w.fetched_at
FROM ({WEATHER_DAYS_SQL}) w
JOIN (SELECT site_id, max(datum) AS last_datum FROM history GROUP BY 1) h USING (site_id)
WHERE w.datum <= h.last_datum
"""
_WEATHER_PRESENT = " AND ".join(
    [f"json_array_length(vb, '$.daily.{f}') IS NOT NULL" for f, _ in _WEATHER_MEASURES]
    + ["json_array_length(vb, '$.hourly.time') IS NOT NULL",
       "json_array_length(vb, '$.hourly.precipitation') IS NOT NULL"]
)
_FORECAST_PRESENT = " AND ".join(f"json_array_length(vb, '$.daily.{f}') IS NOT NULL" for f in _FORECAST_ARRAYS)
USABLE_PAYLOADS_SQL = f"""
SELECT site_id, source, station, parameter, ts_id, fetched_at,
  CASE
    WHEN vb IS NULL THEN 'unparsable'
    WHEN source = 'weather' THEN CASE
      WHEN json_type(vb) <> 'OBJECT' OR NOT coalesce(json_array_length(vb, '$.daily.time') > 0, false)
        OR NOT ({_WEATHER_PRESENT}) THEN 'bad_shape'
      WHEN {_USABLE_WEATHER.replace('(body', '(vb')} THEN 'ok' ELSE 'ragged' END
    WHEN source = 'forecast' THEN CASE
      WHEN json_type(vb) <> 'OBJECT' OR NOT coalesce(json_array_length(vb, '$.daily.time') > 0, false)
        OR NOT ({_FORECAST_PRESENT}) THEN 'bad_shape'
      WHEN {_USABLE_FORECAST.replace('(body', '(vb')} THEN 'ok' ELSE 'ragged' END
    WHEN source = 'catalog' THEN CASE
      WHEN json_type(vb) <> 'ARRAY'
        OR EXISTS (SELECT 1 FROM unnest(CAST(json_extract(vb, '$[*]') AS JSON[])) AS e(x) WHERE json_type(x) <> 'ARRAY')
        THEN 'bad_shape'
      WHEN json_array_length(vb) >= 2 THEN 'ok'
      WHEN json_array_length(vb) = 1 THEN 'not_found'
      ELSE 'bad_shape' END
    WHEN source = 'gauge' THEN CASE
      WHEN json_type(vb) <> 'ARRAY' THEN 'bad_shape'
      WHEN json_array_length(vb) = 0 THEN 'empty'
      WHEN json_type(vb, '$[0]') <> 'OBJECT' THEN 'bad_shape'
      WHEN coalesce(json_type(vb, '$[0].data') <> 'ARRAY', true) OR json_array_length(vb, '$[0].data') = 0 THEN 'empty'
      ELSE 'ok' END
    ELSE 'bad_shape'
  END AS status
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM payloads)
"""


def weather_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider weather fields renamed to the published daily columns, per usable
    weather response and day (no fetch time or derived columns)."""
    return inputs.weather_days(spark, tables_dir).select(*SITE_DAY, *WEATHER_COLUMNS)


def nan_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather values as published: any NaN the provider sends becomes null.

    JSON bodies may carry bare NaN tokens, which Spark reads as NaN doubles;
    ``nan_values`` counts how many of a row's 13 measures were NaN before.
    """
    w = P._parsed_weather(inputs.payloads_as_of(spark, tables_dir, "weather"))
    daily = F.col("j.daily")
    zipped = F.arrays_zip(daily["time"].alias("time"), *[daily[f].alias(c) for f, c in WEATHER_FIELDS])
    rows = P.explode_rows(w, ["site_id", "fetched_at"], F.when(F.col("usable"), zipped)).select(
        "site_id", "fetched_at", "col.*"
    )
    measures = [c for _, c in WEATHER_FIELDS]
    nan_count = sum((F.isnan(F.col(c)).cast("int") for c in measures), F.lit(0))
    return rows.select(
        "site_id", "fetched_at", F.col("time").try_cast("date").alias("datum"),
        *[nan_to_null_column(F.col(c)).alias(c) for c in measures],
        nan_count.alias("nan_values"),
    )
WEATHER_WITH_PEAK_SQL = f"""
SELECT d.* EXCLUDE (body), h.peak AS neerslag_max_mm_per_uur
FROM ({WEATHER_DAYS_SQL}) d LEFT JOIN ({HOURLY_PEAKS_SQL}) h
  ON h.site_id = d.site_id AND h.fetched_at = d.fetched_at AND h.body = d.body AND h.datum = d.datum
"""
_FORECAST_WITH_BODY_SQL = FORECAST_SCAN_SQL.replace(
    "SELECT site_id, fetched_at, CAST(i AS INTEGER) AS pos", "SELECT body, site_id, fetched_at, CAST(i AS INTEGER) AS pos"
)
FORECAST_HORIZON_SQL = f"""
SELECT DISTINCT * EXCLUDE (body, rk) FROM (
  SELECT *, dense_rank() OVER (PARTITION BY site_id ORDER BY fetched_at DESC, body) AS rk
  FROM ({_FORECAST_WITH_BODY_SQL})
  WHERE fetched_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
) WHERE rk = 1 AND pos < 7
"""
DAILY_RAIN_SUMMARY_SQL = f"""
WITH first_days AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, datum ORDER BY fetched_at, body) AS rn
    FROM ({WEATHER_DAYS_SQL})
  ) WHERE rn = 1
), days AS (
  SELECT d.*, h.peak FROM first_days d LEFT JOIN ({HOURLY_PEAKS_SQL}) h
    ON h.site_id = d.site_id AND h.fetched_at = d.fetched_at AND h.body = d.body AND h.datum = d.datum
)
SELECT site_id, datum, neerslag_mm, peak AS neerslag_max_mm_per_uur,
  CAST(round_even(sum(CAST(neerslag_mm AS DECIMAL(38, 10))) OVER (PARTITION BY site_id ORDER BY datum ROWS BETWEEN CURRENT ROW AND CURRENT ROW), 1) AS DOUBLE) AS neerslag_24u_mm,
  CAST(round_even(sum(CAST(neerslag_mm AS DECIMAL(38, 10))) OVER (PARTITION BY site_id ORDER BY datum ROWS BETWEEN 1 PRECEDING AND CURRENT ROW), 1) AS DOUBLE) AS neerslag_48u_mm,
  CAST(round_even(sum(CAST(neerslag_mm AS DECIMAL(38, 10))) OVER (PARTITION BY site_id ORDER BY datum ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 1) AS DOUBLE) AS neerslag_72u_mm,
  zonneschijn_uur,
  CASE WHEN windrichting_graden IS NULL OR NOT isfinite(windrichting_graden) THEN ''
       ELSE ['N', 'NO', 'O', 'ZO', 'Z', 'ZW', 'W', 'NW'][
         CAST(((CAST(round_even(windrichting_graden / 45, 0) AS BIGINT) % 8) + 8) % 8 AS INTEGER) + 1]
  END AS windrichting_naam
FROM days
"""
DEDUPE_KEEP_FIRST_SQL = f"""
SELECT site_id, datum, fetched_at, {", ".join(c for _, c in _WEATHER_MEASURES)}
FROM ({EARLIEST_WEATHER_DAYS_SQL})
"""
