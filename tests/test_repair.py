"""Repaired history: hand-made cases, and what holds for whole tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from canalcast.columns import PEAK_COLUMN, STORED_COLUMNS, WEATHER_COLUMNS
from canalcast.operators.gauges import payload_day_stats
from canalcast.operators.history import with_columns
from canalcast.operators.repair import repaired_days
from canalcast.plans.repair import repair_history


def day(n: int) -> dt.date:
    return dt.date(2026, 1, n)


def at(n: int, hour: int = 6) -> dt.datetime:
    return dt.datetime(2026, 1, n, hour, tzinfo=dt.timezone.utc)


def test_days_are_added_revised_and_kept(spark):
    base = with_columns(spark.createDataFrame(
        [(1, day(1), 1.0, 5.0, 9.0, "note"), (1, day(2), 2.0, 5.0, None, None), (1, day(4), None, None, 9.0, None), (1, day(5), 4.0, 5.0, 7.0, None)],
        "site_id long, datum date, neerslag_mm double, kanaal_peil_gem double, opw_peil_gem double, notities string"), STORED_COLUMNS)
    fetched = [  # (fetched, text rank, day, rain)
        (at(2), 1, 1, 8.0), (at(3), 1, 1, 1.0), (at(3), 2, 1, 6.0),  # the latest, and of two the first text
        (at(2), 1, 2, 7.0),  # fetched on its own day: not complete
        (at(9), 1, 3, 3.0), (at(9), 1, 4, None),  # a hole is filled; null where there was null
    ]
    columns = [*WEATHER_COLUMNS[1:], PEAK_COLUMN]
    weather = spark.createDataFrame([(1, f, k, day(d), r) for f, k, d, r in fetched],
                                    "site_id long, fetched_at timestamp, body_key long, datum date, neerslag_mm double")
    weather = weather.select("*", *(F.lit(None).cast("double").alias(c) for c in columns))
    readings = spark.createDataFrame(
        [(1, "p", at(3), 1, day(1), 5.0), (1, "p", at(4), 1, day(1), None), (1, "p", at(9), 1, day(5), 5.5), (1, "p", at(9), 1, day(5), 6.5),
         (1, "p", at(2), 1, day(2), 1.0), (1, "gone", at(9), 1, day(2), 1.0)],
        "site_id long, ts_id string, fetched_at timestamp, body_key long, datum date, waarde double")
    resolved = spark.createDataFrame([(1, "p", "kanaal_peil", False)], "site_id long, ts_id string, prefix string, heeft_min boolean")
    found = {r.datum.day: r for r in repaired_days(base, weather, payload_day_stats(readings), resolved).collect()}
    assert {d: (r.neerslag_mm, r.kanaal_peil_gem, r.opw_peil_gem) for d, r in found.items()} == {
        1: (1.0, 5.0, 9.0), 2: (2.0, 5.0, None), 3: (3.0, None, None), 4: (None, None, 9.0), 5: (4.0, 6.0, 7.0)}
    assert {d: r.change for d, r in found.items()} == {1: "revised", 2: "kept", 3: "added", 4: "kept", 5: "revised"}  # day 1 has a new maximum
    assert found[1].kanaal_peil_max == 5.0 and found[1].notities == "note"
