"""Bathing-water class from the percentile evaluation, on samples built here."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from canalcast.columns import SAMPLE_COLUMNS
from canalcast.operators.quality_class import quality_class


def samples(spark, site, ecoli, entero):
    rows = []
    for i, (e, n) in enumerate(zip(ecoli, entero)):
        day = dt.date(2025, 6, 1) + dt.timedelta(days=7 * i)
        rows.append((site, day, *[e if c == "ss_ecoli" else n if c == "ss_enterococcen" else None for c in SAMPLE_COLUMNS]))
    schema = "site_id bigint, datum date, " + ", ".join(
        f"{c} {'int' if c == 'cyano_observatie' else 'string' if c == 'notities' else 'double'}" for c in SAMPLE_COLUMNS
    )
    return spark.createDataFrame(rows, schema)


def test_classes(spark):
    clean = samples(spark, 1, [20.0, 40.0, 30.0, 25.0] * 4, [5.0, 10.0, 8.0, 6.0] * 4)
    dirty = samples(spark, 2, [2000.0, 5000.0, 800.0, 0.0] * 4, [900.0, 50.0, 400.0, 300.0] * 4)
    few = samples(spark, 3, [20.0] * 5, [5.0] * 5)
    got = {r.site_id: r for r in quality_class(clean.union(dirty).union(few), "2026-03-31").collect()}
    assert got[1].klasse == "excellent" and got[2].klasse == "poor" and got[3].klasse == "insufficient"
    logs = [math.log10(max(v, 1.0)) for v in [2000.0, 5000.0, 800.0, 0.0] * 4]
    expected = 10 ** (statistics.mean(logs) + 1.65 * statistics.stdev(logs))
    assert math.isclose(got[2].ss_ecoli_p95, expected, rel_tol=1e-9)
