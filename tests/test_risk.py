"""The swim-risk model must rank held-out sampled days better than chance."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from canalcast.operators import risk as R
from canalcast.plans.refresh import published_days
from canalcast.plans.samples import stored_samples
from tests.conftest import data_dir


def test_held_out_auc(spark):
    folder = data_dir("sf0.1")
    days = R.labelled_days(published_days(spark, folder), stored_samples(spark, folder))
    bucket = F.pmod(F.xxhash64("site_id", "datum"), F.lit(4))
    train, test = days.where(bucket != 0), days.where(bucket == 0)
    model = R.fit_risk_model(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert test.where(F.col("label") == 1.0).count() > 0
    assert auc > 0.7, auc


def test_upcoming_days_continue_trailing_rain(spark):
    import datetime as dt

    published = spark.createDataFrame(
        [(1, dt.date(2026, 3, 29), 1.0, 3.0), (1, dt.date(2026, 3, 30), 2.0, None)],
        "site_id bigint, datum date, neerslag_mm double, kanaal_peil_gem double",
    ).withColumn("kanaal_afvoer_gem", F.lit(None).cast("double")).withColumn(
        "opw_peil_gem", F.lit(None).cast("double")).withColumn("afw_peil_gem", F.lit(None).cast("double"))
    forecast = spark.createDataFrame(
        [(1, 0, dt.date(2026, 3, 31), 4.0, 10.0), (1, 1, dt.date(2026, 4, 1), 0.5, 11.0)],
        "site_id bigint, pos int, datum date, neerslag_mm double, temp_gemiddeld_c double",
    )
    got = {r.pos: r for r in R.upcoming_days(published, forecast).collect()}
    assert (got[0].neerslag_48u_mm, got[0].neerslag_72u_mm) == (6.0, 7.0)
    assert (got[1].neerslag_24u_mm, got[1].neerslag_72u_mm) == (0.5, 6.5)
    assert got[1].kanaal_peil_gem == 3.0
