"""Laws that tie the refresh plans together, on the sf0.1 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from canalcast.columns import PUBLISHED_COLUMNS, ROLLING_COLUMNS, SITE_DAY
from canalcast.operators import history as H
from canalcast.plans import inputs
from canalcast.plans.history import new_site_days_as_of, rolling_rain_incremental
from canalcast.plans.refresh import first_load, published_days, refresh_counts
from canalcast.session import run_folder
from tests.conftest import data_dir, spark_rows


def test_first_load_equals_refresh_rows_of_sites_without_history(spark):
    folder = data_dir("sf0.1")
    loaded = first_load(spark, folder, history_dir=f"{run_folder(spark, 'test_first_load')}/history")
    fresh_sites = inputs.sites(spark, folder).join(inputs.history(spark, folder), "site_id", "left_anti")
    expected = published_days(spark, folder).join(fresh_sites.select("site_id"), "site_id", "left_semi")
    assert loaded.count() > 0
    assert spark_rows(loaded.select(*PUBLISHED_COLUMNS)) == spark_rows(expected.select(*PUBLISHED_COLUMNS))


def test_incremental_trailing_rain_equals_full_recompute(spark):
    folder = data_dir("sf0.1")
    stored, days = new_site_days_as_of(spark, folder, "2026-03-31")
    full = H.rolling_rain(H.merge_history(stored, days)).join(days.select(*SITE_DAY), SITE_DAY, "left_semi")
    got = rolling_rain_incremental(spark, folder)
    assert got.count() > 0
    assert spark_rows(got) == spark_rows(full.select(*SITE_DAY, *ROLLING_COLUMNS))


def test_refresh_counts_add_up(spark):
    folder = data_dir("sf0.01")
    counts = refresh_counts(spark, folder).collect()
    stored_days = {r.site_id: r.n for r in inputs.history(spark, folder).select(*SITE_DAY).distinct()
                   .groupBy("site_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in counts:
        assert r.published_days == stored_days.get(r.site_id, 0) + r.new_days
