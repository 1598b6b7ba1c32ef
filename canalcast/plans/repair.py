"""Repairing published history from later, complete responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canalcast.operators import gauges as G
from canalcast.operators import history as H
from canalcast.operators.refetch import given_dates, refetch_ranges
from canalcast.operators.repair import repaired_days
from canalcast.plans import inputs
from canalcast.plans.gauges import GAUGE_READINGS_SQL, RESOLVE_SERIES_SQL, resolved_series
from canalcast.plans.payloads import WEATHER_DAYS_SQL
from canalcast.plans.replay import parsed_responses, write_replay
from canalcast.plans.samples import stored_samples
from canalcast.session import run_folder
from canalcast.sources.payloads import decode_catalog, decode_gauge_readings, decode_weather_daily
from canalcast.store import RunStore


def repair_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """History as the daily runs left it, revised and filled from complete responses, with what changed.

    Days are stored on their own morning, from partly forecast weather and a few hours of gauge
    readings. This takes the values that later responses give for them. The result is saved as
    a new ``history`` version in ``folder``; the table it starts from is only read.
    """
    folder = folder or run_folder(spark, "repair_history")
    responses = parsed_responses(spark, tables_dir, folder)
    base = write_replay(spark, tables_dir, responses, folder)
    listed = inputs.sites(spark, tables_dir).select("site_id").distinct()
    by_as_of = decode_catalog(responses.where(H.fetched_by(inputs.DEFAULT_AS_OF)))
    repaired = repaired_days(
        base,
        decode_weather_daily(responses).join(listed, "site_id", "left_semi"),
        G.payload_day_stats(decode_gauge_readings(responses)),
        G.resolve_series(inputs.series_config(spark, tables_dir), by_as_of),
    )
    with RunStore(spark, folder).run("repair") as run:
        return run.write("history", H.publish_days(repaired, stored_samples(spark, tables_dir), keep=("change",)))


def refetch_plan(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """The date ranges to request again per site and source, for holes, failed days and half-finished ones."""
    series = resolved_series(spark, tables_dir, as_of)
    given = given_dates(inputs.weather_days(spark, tables_dir, as_of), inputs.gauge_readings(spark, tables_dir, as_of), series)
    return refetch_ranges(inputs.sites(spark, tables_dir), inputs.history(spark, tables_dir), given, series, as_of)


# Reference SQL (DuckDB, over the input tables registered as views), used by the tests.
REFETCH_PLAN_SQL = f"""
WITH series AS (SELECT DISTINCT site_id, prefix AS source, ts_id FROM ({RESOLVE_SERIES_SQL})),
given AS (
  SELECT site_id, 'weather' AS source, datum, fetched_at FROM ({WEATHER_DAYS_SQL})
  UNION ALL
  SELECT r.site_id, s.source, r.datum, r.fetched_at FROM ({GAUGE_READINGS_SQL}) r JOIN series s USING (site_id, ts_id)
  WHERE r.waarde IS NOT NULL
),
known AS (
  SELECT site_id, source, datum, datum < CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS complete FROM given
  WHERE fetched_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  UNION ALL SELECT site_id, 'weather', datum, true FROM history
  UNION ALL
  SELECT site_id, source, datum, true
  FROM (SELECT site_id, datum, kanaal_afvoer_gem AS kanaal_afvoer, kanaal_peil_gem AS kanaal_peil, opw_peil_gem AS opw_peil,
          afw_peil_gem AS afw_peil FROM history)
  UNPIVOT (waarde FOR source IN (kanaal_afvoer, kanaal_peil, opw_peil, afw_peil))
),
wanted AS (
  SELECT s.site_id, t.source, t.ts_id, CAST(unnest(generate_series(
      coalesce((SELECT min(datum) FROM history h WHERE h.site_id = s.site_id), DATE '2026-01-01'), DATE '2026-03-30', INTERVAL 1 DAY
    )) AS DATE) AS datum
  FROM (SELECT DISTINCT site_id FROM sites) s
  JOIN (FROM series UNION ALL SELECT DISTINCT site_id, 'weather', NULL FROM sites) t USING (site_id)
),
still_open AS (
  SELECT w.*, k.complete IS NULL AS missing
  FROM wanted w LEFT JOIN (SELECT site_id, source, datum, bool_or(complete) AS complete FROM known GROUP BY ALL) k
    USING (site_id, source, datum)
  WHERE k.complete IS NOT true
)
SELECT site_id, source, ts_id, min(datum) AS start_datum, max(datum) AS eind_datum, count(*) AS days, count_if(missing) AS missing_days
FROM (SELECT *, datum - CAST(row_number() OVER (PARTITION BY site_id, source, ts_id ORDER BY datum) AS INTEGER) AS run FROM still_open)
GROUP BY site_id, source, ts_id, run
"""
