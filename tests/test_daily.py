"""Daily runs over saved state: what each leaves behind is where the next one starts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from canalcast.columns import GAUGE_COLUMNS, NEW_DAY_COLUMNS, PEAK_COLUMN, PUBLISHED_COLUMNS, SAMPLE_COLUMNS, SITE_DAY, WEATHER_COLUMNS
from canalcast.operators import history as H
from canalcast.operators import samples as S
from canalcast.plans import inputs
from canalcast.plans.daily import SiteState, consecutive_daily_runs
from canalcast.plans.refresh import published_days, refresh_counts
from canalcast.plans.samples import stored_samples, upsert_samples
from canalcast.session import run_folder
from canalcast.sources.samples_csv import parse_sample_files
from canalcast.sources.tables import read_payloads, read_table
from tests.conftest import data_dir, spark_rows


def test_refresh_saves_what_the_lazy_plan_gives(spark):
    tables = data_dir("odd")
    state = SiteState(spark, tables, run_folder(spark, "test_daily"))
    published = state.refresh("2026-03-31")
    assert spark_rows(published) == spark_rows(published_days(spark, tables).select(*PUBLISHED_COLUMNS))
    assert spark_rows(state.store.latest("counts")) == spark_rows(refresh_counts(spark, tables))
    documents = {r.site_id: json.loads(r.value) for r in spark.read.text(state.documents).collect()}
    assert set(documents) == {r.site_id for r in inputs.sites(spark, tables).collect()}
    assert sum(len(d["data"]) for d in documents.values()) == published.count()
    rejected = state.store.parts("responses").where("status != 'ok'")
    assert rejected.count() > 0 and rejected.where("body is null and source = 'weather'").count() == 0


def test_three_runs_share_one_state(spark):
    folder, tables = run_folder(spark, "test_daily"), data_dir("odd")
    last = consecutive_daily_runs(spark, tables, folder=folder)
    state = SiteState(spark, tables, folder)
    first = published_days(spark, tables, "2026-03-30")
    saved = state.store.latest("history", before=state.store.runs("history")[-1])
    assert spark_rows(saved.select(*PUBLISHED_COLUMNS)) == spark_rows(first.select(*PUBLISHED_COLUMNS))

    # Days of the first run keep their values; the others come from the second.
    frozen = [*SITE_DAY, *WEATHER_COLUMNS, PEAK_COLUMN, *GAUGE_COLUMNS]
    assert spark_rows(last.join(first.select(*SITE_DAY), SITE_DAY, "left_semi").select(*frozen)) == spark_rows(first.select(*frozen))
    added = last.join(first.select(*SITE_DAY), SITE_DAY, "left_anti")
    starts = first.groupBy("site_id").agg(F.max("datum").alias("mark"))
    assert added.count() > 0 and added.join(starts, "site_id").where("datum <= mark").count() == 0

    # Samples are those saved between the runs.
    samples = upsert_samples(spark, tables)
    assert spark_rows(parse_sample_files(state.sample_files())) == spark_rows(samples)
    stored = last.select(*NEW_DAY_COLUMNS).join(first.select(*SITE_DAY, *SAMPLE_COLUMNS), SITE_DAY, "left")
    expected = H.overlay_samples(stored, samples).select(*SITE_DAY, *SAMPLE_COLUMNS)
    assert spark_rows(last.select(*SITE_DAY, *SAMPLE_COLUMNS)) == spark_rows(expected)

    before = spark_rows(last)
    submissions = read_table(spark, tables, "submissions")
    outcomes = state.submit(submissions)
    assert spark_rows(outcomes) == spark_rows(S.submission_outcomes(submissions))
    assert spark_rows(state.refresh("2026-03-31")) == before
    assert spark_rows(parse_sample_files(state.sample_files())) == spark_rows(samples)


def test_second_refresh_parses_only_new_responses(spark):
    tables = data_dir("sf0.001")
    state = SiteState(spark, tables, run_folder(spark, "test_daily"))
    state.refresh("2026-03-30")
    state.refresh("2026-03-31")
    first, second = state.store.runs("responses")
    new = state.store.parts("responses").where(F.col("run") == second)
    landed = read_payloads(spark, tables).where(H.fetched_by("2026-03-31") & ~H.fetched_by("2026-03-30")).distinct()
    assert new.count() == landed.count() > 0
    assert stored_samples(spark, tables).count() == state.store.latest("samples").count()
