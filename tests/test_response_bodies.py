"""Odd response bodies: what counts as valid JSON, as empty, and how numbers are kept.

All bodies are made up for the test.
"""

from __future__ import annotations

import json

import pytest

from canalcast.columns import WEATHER_FIELDS
from canalcast.sources.payloads import classify_payloads, decode_gauge_pairs, decode_gauge_readings, decode_weather_daily

SCHEMA = "source string, site_id long, station string, parameter string, ts_id string, fetched_at timestamp, body string"
PAIR = '["2026-03-01T00:15:00.000+01:00", 1.5]'


def landed(spark, source, bodies):
    rows = [(source, i, None, None, "7", None, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


def statuses(spark, source, bodies):
    return [r.status for r in classify_payloads(landed(spark, source, bodies)).orderBy("site_id").collect()]


def weather_body(days=("2026-03-01",), hours=("2026-03-01T00:00",), rain=(1.0,)):
    daily = {"time": list(days)} | {field: [1.0] * len(days) for field, _ in WEATHER_FIELDS}
    return json.dumps({"daily": daily, "hourly": {"time": list(hours), "precipitation": list(rain)}})


def test_only_one_whole_json_value_is_valid(spark):
    good = weather_body()
    bodies = [good, f" {good}\n", good + " x", f"{good},{good}", good + "]", good.replace('"', "'"), good[:-1], "", None, "[]"]
    assert statuses(spark, "weather", bodies) == ["ok", "ok"] + ["unparsable"] * 7 + ["bad_shape"]
    assert {r.site_id for r in decode_weather_daily(landed(spark, "weather", bodies)).collect()} == {0, 1}


@pytest.mark.parametrize("body,status", [
    (f'[{{"data":[{PAIR}]}}]', "ok"),
    (f'[{{"data":[{PAIR}]}},"x"]', "ok"),
    ("[]", "empty"),
    ("[{}]", "empty"),
    ('[{"data":[]}]', "empty"),
    ('[{"data":"x"}]', "bad_shape"),
    ("[null]", "bad_shape"),
    (f'{{"data":[{PAIR}]}}', "bad_shape"),
    ('{"error":"x"}', "bad_shape"),
    (f'[{{"data":[{PAIR}]}}] x', "unparsable"),
])
def test_gauge_status(spark, body, status):
    assert statuses(spark, "gauge", [body]) == [status]
    assert decode_gauge_readings(landed(spark, "gauge", [body])).count() == (status == "ok")


def test_numbers_keep_their_written_form(spark):
    written = ["1.10", "0.00001", "123456789.5", "-1e3", "7"]
    texts = ["n/a 5, 6]", 'a "quoted" 1.0', ""]
    pairs = ",".join([f'["t 1.50", {n}]' for n in written] + [f'["t", {json.dumps(t)}]' for t in texts] + ['["t",null]'])
    rows = decode_gauge_pairs(landed(spark, "gauge", [f'[{{"rows":"9","data":[{pairs}]}}]']), as_written=True).collect()
    assert [r.raw for r in rows] == [*written, *texts, None]
    assert rows[0].ts_text == "t 1.50"
    bad = f'[{{"data":[["t",01],{PAIR}]}}]'
    assert decode_gauge_pairs(landed(spark, "gauge", [bad]), as_written=True).count() == 0


def test_peaks_follow_the_parsed_hour(spark):
    hours = ["2026-03-01T00:00", "2026-03-01T05:00", "2026-03-01T99:00", "2026-03-02T00:00", "x"]
    body = weather_body(["2026-03-01", "2026-03-02", "2026-03-03", "y"], hours, [1.0, 3.0, 9.0, None, 7.0])
    rows = decode_weather_daily(landed(spark, "weather", [body, body])).collect()
    peaks = [(str(r.datum), r.neerslag_max_mm_per_uur) for r in rows if r.site_id == 0]
    assert sorted(peaks) == [("2026-03-01", 3.0), ("2026-03-02", None), ("2026-03-03", None), ("None", None)]
    assert len(rows) == 8


def test_each_reading_is_read_once(spark):
    readings = decode_gauge_readings(landed(spark, "gauge", ['[{"data":[["2026-03-01T00:15:00+01:00","1e999"],["2026-03-01","1"]]}]']))
    assert [(str(r.datum), r.waarde) for r in readings.collect()] == [("2026-03-01", None)]
    plan = readings._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract(") == 1
