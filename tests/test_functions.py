"""Hand-derived cases for the column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from canalcast.functions import (
    compass_label,
    forecast_sunshine_hours,
    parse_number,
    round_half_even,
    sunshine_hours,
    wall_clock_timestamp,
)


def column(spark, values, expr, kind="double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_compass_labels(spark):
    degrees = [0, 22.5, 23, 67.5, 112.5, 157.5, 202.5, 247.5, 292.5, 337.5, 360, 405, -10, -45]
    expected = ["N", "N", "NO", "O", "O", "Z", "Z", "W", "W", "N", "N", "NO", "N", "NW"]
    assert column(spark, [float(d) for d in degrees], compass_label) == expected


def test_compass_missing_values_give_empty_text(spark):
    assert column(spark, [None, float("nan"), float("inf"), float("-inf")], compass_label) == ["", "", "", ""]
    assert column(spark, ["abc", "90"], compass_label, "string") == ["", "O"]


def test_sunshine_hours_two_decimals_zero_kept(spark):
    got = column(spark, [0.0, 18.0, 54.0, 450.0, 30000.0, None], sunshine_hours)
    assert got == [0.0, 0.01, 0.01, 0.12, 8.33, None]


def test_forecast_sunshine_one_decimal_zero_missing(spark):
    got = column(spark, [0.0, 18.0, 540.0, 900.0, 30000.0, None], forecast_sunshine_hours)
    assert got == [None, 0.0, 0.1, 0.2, 8.3, None]


def test_sunshine_matches_correct_rounding_everywhere(spark):
    seconds = spark.range(0, 86401).select(F.col("id").cast("double").alias("s"))
    rows = seconds.select("s", sunshine_hours(F.col("s")).alias("h")).collect()
    assert all(r.h == round(r.s / 3600, 2) for r in rows)


def test_parse_number_is_strict(spark):
    got = column(spark, ["2.5", "", "1,5", "NaN", "-1e3", "+.5", "1d", " 2", "Infinity", None], parse_number, "string")
    assert got == [2.5, None, None, None, -1000.0, 0.5, None, None, None, None]


def test_round_half_even(spark):
    assert column(spark, [0.25, 0.35], lambda c: round_half_even(c, 1)) == [0.2, 0.4]
    assert column(spark, [1.0625], lambda c: round_half_even(c, 3)) == [1.062]


def test_wall_clock_date_ignores_offset_and_session_zone(spark):
    texts = ["2026-03-01T00:15:00.000+01:00", "2025-10-26T02:30:00.000+02:00", "2025-10-26T02:30:00.000+01:00", "bad"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = column(spark, texts, lambda c: F.to_date(wall_clock_timestamp(c)), "string")
            assert got == [dt.date(2026, 3, 1), dt.date(2025, 10, 26), dt.date(2025, 10, 26), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
