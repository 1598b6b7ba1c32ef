"""The daily jobs over saved state: each run continues from what earlier ones left behind.

The state of a monitoring service lies in one folder: the decoded responses, every version of
the history, the sample files as last saved, one document for each site, and what each run
rejected and counted. The input tables only give what was there before the first run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canalcast.columns import PUBLISHED_COLUMNS, SITE_DAY, STORED_COLUMNS
from canalcast.operators import gauges as G
from canalcast.operators import history as H
from canalcast.operators import samples as S
from canalcast.plans import inputs
from canalcast.plans.history import days_to_add
from canalcast.plans.ingest import ingest
from canalcast.plans.payloads import current_forecast
from canalcast.plans.refresh import refresh_counts_of, site_documents, write_documents
from canalcast.session import run_folder
from canalcast.sources.samples_csv import parse_sample_files, read_sample_contents, write_sample_files
from canalcast.sources.tables import read_payloads, read_table
from canalcast.store import RunStore


class SiteState:
    """Saved state in ``folder``, begun from the input tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str):
        self.spark, self.tables_dir, self.store = spark, tables_dir, RunStore(spark, folder)

    def history(self) -> DataFrame:
        """The rows of the last refresh in the stored layout; at first the ``history`` table."""
        saved = self.store.latest("history")
        return inputs.history(self.spark, self.tables_dir) if saved is None else saved.select(*STORED_COLUMNS)

    def sample_files(self) -> DataFrame:
        """(site_id, content) of each site's sample file as last saved."""
        given = read_table(self.spark, self.tables_dir, "sample_files").select("site_id", "content")
        folders = self.store.paths("sample_files")
        if not folders:
            return given
        saved = read_sample_contents(self.spark, f"{self.store.folder}/sample_files", folders)
        newest = saved.groupBy("site_id").agg(F.max_by("content", "run").alias("content"))
        return given.join(newest, "site_id", "left_anti").unionByName(newest)

    def _decoded(self, table: str, as_of) -> DataFrame:
        return self.store.parts(table).where(H.fetched_by(as_of))

    def refresh(self, as_of) -> DataFrame:
        """Run the daily refresh as of a date and return the published rows it saved.

        Only responses that no earlier run has handled are parsed. Writes a new ``history``
        version (published rows), ``counts`` and the document of each site. Rejected responses
        stay in ``responses`` with their status and text. A repeated run finds nothing new and
        saves the same rows.
        """
        ingest(self.store, read_payloads(self.spark, self.tables_dir).where(H.fetched_by(as_of)))
        sites, stored = inputs.sites(self.spark, self.tables_dir), self.history()
        config = inputs.series_config(self.spark, self.tables_dir)
        resolved = G.resolve_series(config, self._decoded("catalog_ids", as_of))
        ranges = H.missing_range(sites, stored, as_of)
        days = days_to_add(self._decoded("weather_days", as_of), self._decoded("gauge_days", as_of), resolved, ranges)
        with self.store.run("refresh") as run:
            samples = run.write("samples", parse_sample_files(self.sample_files()))
            published = run.write("history", H.publish_days(H.merge_history(stored, days), samples))
            new_days = published.select(*SITE_DAY).join(stored.select(*SITE_DAY), SITE_DAY, "left_anti")
            run.write("counts", refresh_counts_of(sites, stored, samples, new_days, published))
            forecast = current_forecast(self._decoded("forecast_days", as_of), as_of)
            write_documents(site_documents(sites, published, samples, forecast, as_of), self.documents)
        return published.select(*PUBLISHED_COLUMNS)

    @property
    def documents(self) -> str:
        """The folder of the published documents, one file for each site."""
        return f"{self.store.folder}/documents"

    def submit(self, submissions: DataFrame) -> DataFrame:
        """Save form submissions to the sample files and return the outcome of each.

        Writes a new file for each site that an accepted submission is for, and keeps
        rejected submissions with their reason and raw fields (``rejected_submissions``).
        """
        outcomes = S.submission_outcomes(submissions)
        rejected = outcomes.where("outcome = 'rejected'").select("seq", F.lit("missing or invalid date").alias("reason"))
        accepted = S.accepted_submissions(submissions)
        current = parse_sample_files(self.sample_files())
        touched = S.upsert_samples(current, accepted).join(accepted.select("site_id").distinct(), "site_id", "left_semi")
        with self.store.run("submit") as run:
            run.write("rejected_submissions", rejected.join(submissions.dropDuplicates(["seq"]), "seq"))
            write_sample_files(self.spark, touched, run.path("sample_files"))
            return run.write("outcomes", outcomes)


def daily_refresh(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Run the daily refresh for all sites and return the published rows it saved."""
    return SiteState(spark, tables_dir, run_folder(spark, "daily_refresh")).refresh(as_of)


def consecutive_daily_runs(
    spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF, folder: str | None = None
) -> DataFrame:
    """Refresh, save the pending submissions and refresh again a day later, over one state.

    Returns the published rows of the second refresh.
    """
    state = SiteState(spark, tables_dir, folder or run_folder(spark, "consecutive_daily_runs"))
    state.refresh(H.as_date(as_of) - dt.timedelta(days=1))
    state.submit(read_table(spark, tables_dir, "submissions"))
    return state.refresh(as_of)
