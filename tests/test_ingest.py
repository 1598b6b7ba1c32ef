"""Responses are decoded once, into tables that equal those decoded in one go."""

from __future__ import annotations

import pytest

from canalcast.plans import ingest as I
from canalcast.plans import payloads as queries


def test_the_smaller_text_comes_first(spark):
    rows = [("gauge", 1, None, None, "a", "2026-01-01 06:00:00", body) for body in ("[2]", "[10]", "[10]", "[3]")]
    columns = "source string, site_id long, station string, parameter string, ts_id string, fetched_at string, body string"
    df = spark.createDataFrame(rows, columns).withColumn("fetched_at", I.F.col("fetched_at").cast("timestamp"))
    found = I._one_of_each(I.with_response_id(df)).select("body", "body_key").collect()
    assert sorted(map(tuple, found)) == [("[10]", 1), ("[2]", 2), ("[3]", 3)]
