"""Date ranges to request again, against a hand-made case and reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from canalcast.columns import GAUGE_PREFIXES
from canalcast.operators.refetch import given_dates, refetch_ranges
from canalcast.plans import repair
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows


def day(n):
    return dt.date(2026, 3, n)


def fetched(n):
    return dt.datetime(2026, 3, n, 6, tzinfo=dt.timezone.utc)


def test_ranges_of_open_dates(spark):
    means = ", ".join(f"{p}_gem double" for p in GAUGE_PREFIXES)
    history = spark.createDataFrame(
        [(1, day(1), 2.0, None, None, None), (1, day(2), None, None, None, None), (1, day(2), None, None, None, None), (1, day(6), None, None, None, None)],
        f"site_id long, datum date, {means}",
    )
    # The response of the 4th is complete for the 3rd only.
    weather = spark.createDataFrame([(1, day(3), fetched(4)), (1, day(4), fetched(4))], "site_id long, datum date, fetched_at timestamp")
    readings = spark.createDataFrame(
        [(1, "s", day(2), fetched(2), 1.0), (1, "s", day(3), fetched(9), None), (1, "s", day(4), fetched(9), 3.0), (1, "other", day(3), fetched(9), 3.0)],
        "site_id long, ts_id string, datum date, fetched_at timestamp, waarde double",
    )
    series = spark.createDataFrame([(1, "s", "kanaal_afvoer")], "site_id long, ts_id string, prefix string")
    sites = spark.createDataFrame([(1,), (1,), (2,)], "site_id long")
    found = refetch_ranges(sites, history, given_dates(weather, readings, series), series, day(8)).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, "kanaal_afvoer", "s", day(2), day(3), 2, 1),
        (1, "kanaal_afvoer", "s", day(5), day(7), 3, 3),
        (1, "weather", None, day(4), day(5), 2, 1),
        (1, "weather", None, day(7), day(7), 1, 1),
        (2, "weather", None, day(8) - dt.timedelta(days=89), day(7), 89, 89),
    ]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_plan_matches_reference_sql(spark, tables):
    found = repair.refetch_plan(spark, data_dir(tables))
    assert_same_rows(spark_rows(found), duck_rows(duck(data_dir(tables)), repair.REFETCH_PLAN_SQL, found.columns))
