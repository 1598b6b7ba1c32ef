"""Spark plans against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from canalcast.plans import gauges, history, payloads, samples
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    ("weather_daily_scan", payloads.weather_daily_scan, payloads.WEATHER_DAILY_SCAN_SQL),
    ("dedupe_keep_first", payloads.dedupe_keep_first, payloads.DEDUPE_KEEP_FIRST_SQL),
    ("daily_peak_rain", payloads.daily_peak_rain, payloads.DAILY_PEAK_RAIN_SQL),
    ("high_water_mark", history.high_water_mark, history.HIGH_WATER_MARK_SQL),
    ("missing_range", history.missing_range, history.MISSING_RANGE_SQL),
    ("rolling_rain", history.rolling_rain, history.ROLLING_RAIN_SQL),
    ("chronological_order", history.chronological_order, history.CHRONOLOGICAL_ORDER_SQL),
    ("compass_label", history.compass_label, history.COMPASS_LABEL_SQL),
    ("duplicate_history_keys", history.duplicate_history_keys, history.DUPLICATE_HISTORY_KEYS_SQL),
    ("history_gaps", history.history_gaps, history.HISTORY_GAPS_SQL),
    ("gauge_readings_scan", payloads.gauge_readings_scan, gauges.GAUGE_READINGS_SCAN_SQL),
    ("resolve_series", gauges.resolve_series, gauges.RESOLVE_SERIES_SQL),
    ("gauge_daily_stats", gauges.gauge_daily_stats, gauges.GAUGE_DAILY_STATS_SQL),
    ("weather_hourly_scan", payloads.weather_hourly_scan, payloads.WEATHER_HOURLY_SCAN_SQL),
    ("sunshine_hours", payloads.sunshine_hours, payloads.SUNSHINE_HOURS_SQL),
    ("forecast_scan", payloads.forecast_scan, payloads.FORECAST_SCAN_SQL),
    ("series_catalog_scan", payloads.series_catalog_scan, payloads.SERIES_CATALOG_SCAN_SQL),
    ("conflicting_weather_fetches", payloads.conflicting_weather_fetches, payloads.CONFLICTING_WEATHER_FETCHES_SQL),
    ("ignored_late_days", payloads.ignored_late_days, payloads.IGNORED_LATE_DAYS_SQL),
    ("local_date", payloads.local_date, gauges.LOCAL_DATE_SQL),
    ("coerce_numeric", payloads.coerce_numeric, gauges.COERCE_NUMERIC_SQL),
    ("usable_payloads", payloads.usable_payloads, payloads.USABLE_PAYLOADS_SQL),
    ("normalize_submissions", samples.normalize_submissions, samples.NORMALIZE_SUBMISSIONS_SQL),
    ("iso_date_text", history.iso_date_text, history.ISO_DATE_TEXT_SQL),
    ("round_half_even", history.round_half_even, history.ROUND_HALF_EVEN_SQL),
    ("weather_with_peak", payloads.weather_with_peak, payloads.WEATHER_WITH_PEAK_SQL),
    ("forecast_horizon", payloads.forecast_horizon, payloads.FORECAST_HORIZON_SQL),
    ("gauges_wide", gauges.gauges_wide, gauges.GAUGES_WIDE_SQL),
    ("series_fetch_status", gauges.series_fetch_status, gauges.SERIES_FETCH_STATUS_SQL),
    ("superseded_submissions", samples.superseded_submissions, samples.SUPERSEDED_SUBMISSIONS_SQL),
    ("weather_with_gauges", gauges.weather_with_gauges, history.WEATHER_WITH_GAUGES_SQL),
    ("new_site_days", history.new_site_days, history.NEW_SITE_DAYS_SQL),
    ("date_range_filter", gauges.date_range_filter, history.DATE_RANGE_FILTER_SQL),
    ("union_by_name", history.union_by_name, history.UNION_BY_NAME_SQL),
    ("daily_rain_summary", payloads.daily_rain_summary, payloads.DAILY_RAIN_SUMMARY_SQL),
    ("validate_submissions", samples.validate_submissions, samples.VALIDATE_SUBMISSIONS_SQL),
    ("submit_samples", samples.submit_samples, samples.SUBMIT_SAMPLES_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_matches_reference_sql(spark, tables, name, plan, sql):
    folder = data_dir(tables)
    df = plan(spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(duck(folder), sql, df.columns))
