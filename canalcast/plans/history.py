"""Plans over stored history: ranges, merges, trailing sums and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canalcast.columns import NEW_DAY_COLUMNS, ROLLING_COLUMNS, SITE_DAY, STORED_COLUMNS
from canalcast.functions import compass_label as label_of
from canalcast.functions import iso_date_text as iso_text
from canalcast.functions import round_half_even as half_even
from canalcast.operators import gauges as G
from canalcast.operators import history as H
from canalcast.operators.weather import earliest_weather_days
from canalcast.plans import inputs
from canalcast.plans.gauges import GAUGE_READINGS_SQL, GAUGES_WIDE_SQL, resolved_series
from canalcast.plans.payloads import HOURLY_PEAKS_SQL, WEATHER_DAYS_SQL
from canalcast.plans.samples import stored_samples


def new_days(
    payloads_weather: DataFrame,
    readings: DataFrame,
    resolved: DataFrame,
    ranges: DataFrame,
) -> DataFrame:
    """The daily rows one run adds, before merging.

    For each site and day in its missing range: the earliest-fetched usable
    weather payload covering the day, that payload's hourly peak and the gauge
    statistics per configured prefix. Days without usable weather are absent
    (gauge-only days drop). Ranges are applied before any selection, so only
    the new days' payload rows are shuffled.
    """
    return days_to_add(payloads_weather, G.payload_day_stats(readings), resolved, ranges)


def days_to_add(payloads_weather: DataFrame, gauge_days: DataFrame, resolved: DataFrame, ranges: DataFrame) -> DataFrame:
    """``new_days`` from the partial gauge statistics of each payload and day."""
    weather = earliest_weather_days(H.within_range(payloads_weather, ranges))
    stats = G.stats_of_gauge_days(gauge_days, resolved, ranges)
    return G.attach_gauges(weather, G.gauges_wide(stats)).select(*NEW_DAY_COLUMNS)


def new_site_days_as_of(spark: SparkSession, tables_dir: str, as_of) -> tuple[DataFrame, DataFrame]:
    """(stored history, new days) of a refresh as of a date."""
    stored = inputs.history(spark, tables_dir)
    ranges = H.missing_range(inputs.sites(spark, tables_dir), stored, as_of)
    days = new_days(
        inputs.weather_days(spark, tables_dir, as_of, peaks=True),
        inputs.gauge_readings(spark, tables_dir, as_of),
        resolved_series(spark, tables_dir, as_of),
        ranges,
    )
    return stored, days


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored date per site: where the next refresh continues."""
    return H.high_water_mark(inputs.history(spark, tables_dir))


def missing_range(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Date range each site still needs (90 days on a first load)."""
    return H.missing_range(inputs.sites(spark, tables_dir), inputs.history(spark, tables_dir), as_of)


def rolling_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24/48/72-hour rain over each site's stored days, counted in rows."""
    days = H.one_row_per_day(inputs.history(spark, tables_dir))
    return H.rolling_rain(days).select(*SITE_DAY, *ROLLING_COLUMNS)


def chronological_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each stored day in its site's ascending date order."""
    return H.chronological_order(inputs.history(spark, tables_dir))


def compass_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-point compass labels of stored wind directions."""
    degrees = F.col("windrichting_graden")
    return inputs.history(spark, tables_dir).select(
        *SITE_DAY, "windrichting_graden", label_of(degrees).alias("windrichting_naam")
    )


def duplicate_history_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-days stored more than once, with copy and variant counts."""
    return H.duplicate_keys(inputs.history(spark, tables_dir))


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days missing inside each site's stored history (never refilled)."""
    return H.history_gaps(inputs.history(spark, tables_dir))


def new_site_days(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """New daily rows of one run: weather, hourly peak and gauges for each missing range."""
    return new_site_days_as_of(spark, tables_dir, as_of)[1]


def union_by_name(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Stored history stacked with a run's new days by column name, before deduplication."""
    stored, days = new_site_days_as_of(spark, tables_dir, as_of)
    return H.stack_history(stored, days)


def merge_history(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Insert-only merge of a run's new days into stored history (stored days win)."""
    stored, days = new_site_days_as_of(spark, tables_dir, as_of)
    return H.merge_history(stored, days).select(*STORED_COLUMNS)


def rolling_rain_incremental(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Trailing rain for a run's new days only, continuing from the stored rows.

    Only the last two stored days of each site are needed in front of the new
    days, so the window never reads the full history.
    """
    stored, days = new_site_days_as_of(spark, tables_dir, as_of)
    stored_days = H.one_row_per_day(stored)
    w = F.row_number().over(Window.partitionBy("site_id").orderBy(F.col("datum").desc()))
    tail = stored_days.withColumn("_back", w).where(F.col("_back") <= 2).drop("_back")
    fresh = days.join(stored_days.select(*SITE_DAY), SITE_DAY, "left_anti")
    both = tail.select(*SITE_DAY, "neerslag_mm", F.lit(False).alias("_new")).unionByName(
        fresh.select(*SITE_DAY, "neerslag_mm", F.lit(True).alias("_new"))
    )
    return H.rolling_rain(both).where(F.col("_new")).select(*SITE_DAY, *ROLLING_COLUMNS)


def overlay_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history with sample columns replaced by the current sample files."""
    days = H.one_row_per_day(inputs.history(spark, tables_dir))
    return H.overlay_samples(days, stored_samples(spark, tables_dir)).select(*STORED_COLUMNS)



# Reference SQL (DuckDB, over the input tables registered as views) for the
# history plans; used by the tests to check the Spark plans.
HIGH_WATER_MARK_SQL = "SELECT site_id, max(datum) AS last_datum FROM history GROUP BY site_id"
MISSING_RANGE_SQL = """
SELECT s.site_id,
  COALESCE(h.last_datum + 1, DATE '2026-03-31' - 89) AS start_datum,
  DATE '2026-03-31' AS eind_datum
FROM (SELECT DISTINCT site_id FROM sites) s
LEFT JOIN (SELECT site_id, max(datum) AS last_datum FROM history GROUP BY 1) h USING (site_id)
WHERE COALESCE(h.last_datum + 1, DATE '2026-03-31' - 89) <= DATE '2026-03-31'
"""
ROLLING_RAIN_SQL = """
WITH days AS (SELECT site_id, datum, min(neerslag_mm) AS rain FROM history GROUP BY 1, 2)
SELECT site_id, datum,
  CAST(round_even(sum(CAST(rain AS DECIMAL(38, 10))) OVER (PARTITION BY site_id ORDER BY datum ROWS BETWEEN CURRENT ROW AND CURRENT ROW), 1) AS DOUBLE) AS neerslag_24u_mm,
  CAST(round_even(sum(CAST(rain AS DECIMAL(38, 10))) OVER (PARTITION BY site_id ORDER BY datum ROWS BETWEEN 1 PRECEDING AND CURRENT ROW), 1) AS DOUBLE) AS neerslag_48u_mm,
  CAST(round_even(sum(CAST(rain AS DECIMAL(38, 10))) OVER (PARTITION BY site_id ORDER BY datum ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 1) AS DOUBLE) AS neerslag_72u_mm
FROM days
"""
CHRONOLOGICAL_ORDER_SQL = """
SELECT site_id, datum, CAST(row_number() OVER (PARTITION BY site_id ORDER BY datum) AS INTEGER) AS rn
FROM (SELECT DISTINCT site_id, datum FROM history)
"""
COMPASS_LABEL_SQL = """
SELECT site_id, datum, windrichting_graden,
  CASE WHEN windrichting_graden IS NULL OR NOT isfinite(windrichting_graden) THEN ''
       ELSE ['N', 'NO', 'O', 'ZO', 'Z', 'ZW', 'W', 'NW'][
         CAST(((CAST(round_even(windrichting_graden / 45, 0) AS BIGINT) % 8) + 8) % 8 AS INTEGER) + 1]
  END AS windrichting_naam
FROM history
"""
DUPLICATE_HISTORY_KEYS_SQL = """
SELECT site_id, datum, count(*) AS copies, count(DISTINCT history) AS variants
FROM history GROUP BY site_id, datum HAVING count(*) >= 2
"""
HISTORY_GAPS_SQL = """
WITH spans AS (SELECT site_id, min(datum) AS lo, max(datum) AS hi FROM history GROUP BY 1),
calendar AS (
  SELECT site_id, CAST(d AS DATE) AS datum
  FROM spans, generate_series(lo + 1, hi - 1, INTERVAL 1 DAY) AS g(d)
  WHERE hi - lo > 1
)
SELECT c.site_id, c.datum FROM calendar c
ANTI JOIN (SELECT DISTINCT site_id, datum FROM history) h ON h.site_id = c.site_id AND h.datum = c.datum
"""


def iso_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored dates as the YYYY-MM-DD text the documents publish."""
    return inputs.history(spark, tables_dir).select(*SITE_DAY, iso_text(F.col("datum")).alias("datum_text"))


def round_half_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gauge means rounded half-even to 3 places and rain to 1 place
    (scale, round to the nearest integer with ties to even, scale back)."""
    h = inputs.history(spark, tables_dir)
    return h.select(
        *SITE_DAY,
        "neerslag_mm", half_even(F.col("neerslag_mm"), 1).alias("neerslag_mm_1"),
        "kanaal_peil_gem", half_even(F.col("kanaal_peil_gem"), 3).alias("kanaal_peil_gem_3"),
    )


ISO_DATE_TEXT_SQL = "SELECT site_id, datum, strftime(datum, '%Y-%m-%d') AS datum_text FROM history"
ROUND_HALF_EVEN_SQL = """
SELECT site_id, datum,
  neerslag_mm, round_even(neerslag_mm * 10, 0) / 10 AS neerslag_mm_1,
  kanaal_peil_gem, round_even(kanaal_peil_gem * 1000, 0) / 1000 AS kanaal_peil_gem_3
FROM history
"""


def _fetched_by_2026_03_31(sql: str) -> str:
    """The same SQL over payloads fetched on or before 2026-03-31 (UTC)."""
    return sql.replace(
        "FROM payloads", "FROM (SELECT * FROM payloads WHERE fetched_at < TIMESTAMPTZ '2026-04-01 00:00:00+00')"
    )


def _weather_with_gauges_sql(weather_days: str, peaks: str, wide: str) -> str:
    measures = ", ".join(f"d.{c}" for c in NEW_DAY_COLUMNS[2:15])
    gauges = ", ".join(f"g.{c}" for c in NEW_DAY_COLUMNS[16:])
    return f"""
WITH first_days AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, datum ORDER BY fetched_at, body) AS rn FROM ({weather_days})
  ) WHERE rn = 1
)
SELECT d.site_id, d.datum, {measures}, h.peak AS neerslag_max_mm_per_uur, {gauges}
FROM first_days d
LEFT JOIN ({peaks}) h ON h.site_id = d.site_id AND h.fetched_at = d.fetched_at AND h.body = d.body AND h.datum = d.datum
LEFT JOIN ({wide}) g ON g.site_id = d.site_id AND g.datum = d.datum
"""


WEATHER_WITH_GAUGES_SQL = _weather_with_gauges_sql(WEATHER_DAYS_SQL, HOURLY_PEAKS_SQL, GAUGES_WIDE_SQL)
NEW_SITE_DAYS_SQL = f"""
SELECT n.* FROM ({_weather_with_gauges_sql(
    _fetched_by_2026_03_31(WEATHER_DAYS_SQL), _fetched_by_2026_03_31(HOURLY_PEAKS_SQL),
    _fetched_by_2026_03_31(GAUGES_WIDE_SQL))}) n
JOIN ({MISSING_RANGE_SQL}) r ON r.site_id = n.site_id AND n.datum BETWEEN r.start_datum AND r.eind_datum
"""
DATE_RANGE_FILTER_SQL = f"""
SELECT g.site_id, g.ts_id, g.fetched_at, g.datum_uur, g.datum, g.waarde
FROM ({GAUGE_READINGS_SQL}) g
JOIN ({MISSING_RANGE_SQL}) r ON r.site_id = g.site_id AND g.datum BETWEEN r.start_datum AND r.eind_datum
"""
UNION_BY_NAME_SQL = f"""
SELECT {", ".join(STORED_COLUMNS)}, 'stored' AS origin FROM history
UNION ALL
SELECT {", ".join(NEW_DAY_COLUMNS)}, {", ".join(f"NULL AS {c}" for c in STORED_COLUMNS[len(NEW_DAY_COLUMNS):])}, 'new' AS origin
FROM ({NEW_SITE_DAYS_SQL})
"""
