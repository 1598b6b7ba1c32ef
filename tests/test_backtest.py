"""The backtest of the risk model: no look ahead, and the right figures for each site."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from canalcast.operators import risk as R

START, END = dt.date(2026, 1, 10), dt.date(2026, 2, 20)


@pytest.fixture(scope="module")
def days(spark):
    draw = random.Random(8)
    rows = []
    for site in (1, 2, 3):
        for i in range(0, 110, 3):
            rain = draw.choice([0.0, 2.0, 9.0, 20.0])
            values = [rain, rain + 1, rain + 2, 10.0 + draw.random(), draw.random(), draw.random(), None, draw.random()]
            rows.append((site, dt.date(2025, 11, 10) + dt.timedelta(days=i), *values, float(rain + draw.gauss(0, 4) > 8)))
    columns = ", ".join(f"{c} double" for c in [*R.FEATURES, "label"])
    return spark.createDataFrame(rows, f"site_id long, datum date, {columns}").repartition(2).cache()


def test_later_samples_change_no_score(days):
    scored = R.earlier_only_scores(days, START, END, refit_days=21)
    first = {(r.site_id, r.datum): r.p_exceed for r in scored.collect()}
    assert len(first) == days.where(F.col("datum").between(START, END)).count()
    cut = START + dt.timedelta(days=21)
    turned = days.withColumn("label", F.when(F.col("datum") >= F.lit(cut), 1.0 - F.col("label")).otherwise(F.col("label")))
    again = {(r.site_id, r.datum): r.p_exceed for r in R.earlier_only_scores(turned, START, END, refit_days=21).collect()}
    assert again == pytest.approx(first)  # the last block starts at the cut and learns from what is before it
    alone = days.where(F.col("datum") >= F.lit(START))
    assert {r.p_exceed for r in R.earlier_only_scores(alone, START, START + dt.timedelta(days=9), refit_days=21).collect()} == {0.0}


def test_figures_match_all_pairs(spark):
    draw = random.Random(1)
    rows = [(site, START + dt.timedelta(days=i), float(draw.random() < share), draw.choice([0.1, 0.4, 0.5, 0.9]))
            for site, share in [(1, 0.5), (2, 0.2), (3, 0.0), (4, 1.0)] for i in range(25)]
    df = spark.createDataFrame(rows, "site_id long, datum date, label double, p_exceed double").withColumn("exceeds", F.expr("p_exceed >= 0.5"))
    for r in R.backtest(df).collect():
        high = [p for s, _, label, p in rows if s == r.site_id and label]
        low = [p for s, _, label, p in rows if s == r.site_id and not label]
        pairs = [(a > b) + (a == b) / 2 for a in high for b in low]
        hits = sum(p >= 0.5 for p in high)
        assert (r.samples, r.exceedances, r.hits) == (25, len(high), hits)
        assert r.flagged == hits + sum(p >= 0.5 for p in low)
        assert r.hit_rate == (hits / len(high) if high else None)
        assert r.auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
