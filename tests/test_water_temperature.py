"""Estimated water temperatures: what they may use, how good they are, and odd input."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from canalcast.operators.water_temperature import water_temperatures
from canalcast.plans.water import water_temperature
from tests.conftest import data_dir

START = dt.date(2025, 1, 1)
DAYS, SAMPLES = "site_id long, datum date, temp_gemiddeld_c double", "site_id long, datum date, ss_watertemp_c double"


def made_up(sites=3, days=200, every=9):
    draw = random.Random(3)
    air = {(s, START + dt.timedelta(days=i)): 12 - 8 * math.cos(i / 58) + draw.gauss(0, 3) for s in range(sites) for i in range(days)}
    water = {k: v + 2 + k[0] + draw.gauss(0, 0.5) for n, (k, v) in enumerate(air.items()) if n % every == 0}
    return air, water


def estimates(spark, air, water):
    days = spark.createDataFrame([(*k, v) for k, v in air.items()], DAYS)
    found = water_temperatures(days, spark.createDataFrame([(*k, v) for k, v in water.items()], SAMPLES)).collect()
    assert len(found) == len(air)
    return {(r.site_id, r.datum): r for r in found}


def test_samples_of_a_day_never_change_its_estimates(spark):
    air, water = made_up()
    day = next(k for k in list(water)[5:])[1]
    before = estimates(spark, air, water)
    after = estimates(spark, air, {k: v + 15 if k[1] == day else v for k, v in water.items()})
    gone = estimates(spark, air, {k: v for k, v in water.items() if k[1] != day})
    same_day = [k for k in air if k[1] == day]
    assert all(before[k].estimate_c == after[k].estimate_c == gone[k].estimate_c for k in same_day)
    assert any(before[k].estimate_c != after[k].estimate_c for k in air)
    errors = [abs(before[k].estimate_c - v) for k, v in water.items()]
    assert statistics.median(errors) < 0.8
    assert all(r.watertemp_c == (r.estimate_c if r.measured_c is None else r.measured_c) for r in before.values())


def test_missing_weather_and_few_measurements(spark):
    days = {(s, START + dt.timedelta(days=i)): None if s == 2 or i == 1 else 10.0 + i for s in (1, 2) for i in range(4)}
    days[1, START] = math.nan
    one = estimates(spark, days, {(1, START + dt.timedelta(days=2)): 14.0})
    for (site, day), r in one.items():
        assert (r.estimate_c is None) == (day == START + dt.timedelta(days=2))
        assert r.estimate_c is None or math.isfinite(r.estimate_c)
    assert one[2, START].estimate_c == 14.0
    assert all(r.watertemp_c is None for r in estimates(spark, days, {(9, START): None}).values())
    # A measurement on a day without weather still counts where nothing else is known.
    assert estimates(spark, days, {(9, START - dt.timedelta(days=9)): 8.0})[1, START].estimate_c == 8.0
    assert water_temperatures(spark.createDataFrame([], DAYS), spark.createDataFrame([], SAMPLES)).collect() == []


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1"])
def test_estimates_beat_simple_guesses(spark, tables):
    found = water_temperature(spark, data_dir(tables)).toPandas()
    assert not found.duplicated(["site_id", "datum"]).any() and found.estimate_c.notna().all()
    measured = found.dropna(subset="measured_c").sort_values(["site_id", "datum"])
    assert len(measured) >= 30
    error = (measured.estimate_c - measured.measured_c).abs()
    previous = measured.groupby("site_id").measured_c.shift()
    assert error[previous.notna()].median() < (previous - measured.measured_c).abs().median()
    assert error.median() < 1.5
