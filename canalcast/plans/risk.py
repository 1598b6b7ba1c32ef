"""Swim-risk forecast per site and upcoming day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canalcast.columns import ROLLING_COLUMNS
from canalcast.operators import risk as R
from canalcast.operators.history import as_date
from canalcast.plans import inputs
from canalcast.plans.payloads import _forecast, current_forecast
from canalcast.plans.refresh import published_days
from canalcast.plans.samples import stored_samples
from canalcast.session import run_folder


def swim_risk_classifier(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Probability per site and forecast day that a sample would exceed a bacterial limit.

    The model is trained on all sites' sampled days (a model shared by all
    sites) and applied to each site's current seven-day forecast.
    """
    folder = run_folder(spark, "swim_risk")
    published_days(spark, tables_dir, as_of).write.parquet(f"{folder}/published")
    published = spark.read.parquet(f"{folder}/published")
    train = R.labelled_days(published, stored_samples(spark, tables_dir))
    model = R.fit_risk_model(train)
    upcoming = R.upcoming_days(published, current_forecast(_forecast(spark, tables_dir), as_of))
    scored = R.score(model, upcoming)
    return scored.select("site_id", "datum", "pos", *ROLLING_COLUMNS, "temp_gemiddeld_c", "p_exceed", "exceeds")


def swim_risk_backtest(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Per site, how well the risk model ranks and catches the exceedances of the last year.

    Every sample is scored by a model that learned only from samples of earlier dates.
    """
    folder, end = run_folder(spark, "swim_risk_backtest"), as_date(as_of)
    days = R.labelled_days(published_days(spark, tables_dir, as_of), stored_samples(spark, tables_dir))
    days.write.parquet(f"{folder}/days")
    scored = R.earlier_only_scores(spark.read.parquet(f"{folder}/days"), end - dt.timedelta(days=364), end)
    limits = [F.lit(R.ECOLI_LIMIT).alias("ecoli_limit"), F.lit(R.ENTEROCOCCI_LIMIT).alias("enterococcen_limit")]
    return R.backtest(scored).select("*", *limits)
