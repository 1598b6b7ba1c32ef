"""Which response wins a tie, and how rows of one site spread."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from canalcast.columns import WEATHER_FIELDS
from canalcast.operators.history import within_range
from canalcast.plans.payloads import dedupe_keep_first


def test_equal_fetch_times_go_to_the_smaller_text(spark, tmp_path):
    def body(rain: float) -> str:
        daily = {f: [rain] for f, _ in WEATHER_FIELDS} | {"time": ["2026-01-01"]}
        return json.dumps({"daily": daily, "hourly": {"time": [], "precipitation": []}})

    first, later = dt.datetime(2026, 1, 2, 6, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 3, 6, tzinfo=dt.timezone.utc)
    texts = {site: [body(float(r)) for r in (site, site + 5, site + 11)] for site in range(20)}
    rows = [("weather", site, None, None, None, first, text) for site, some in texts.items() for text in some]
    rows += [("weather", site, None, None, None, later, "{}" + body(0.0)) for site in texts]
    columns = "source string, site_id long, station string, parameter string, ts_id string, fetched_at timestamp, body string"
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{tmp_path}/payloads.parquet")
    found = {r.site_id: r.neerslag_mm for r in dedupe_keep_first(spark, str(tmp_path)).collect()}
    assert found == {site: json.loads(min(some))["daily"]["rain_sum"][0] for site, some in texts.items()}


def test_a_large_site_spreads_over_tasks(spark):
    start = dt.date(2026, 1, 1)
    ranges = spark.createDataFrame([(s, start, start + dt.timedelta(days=59)) for s in range(5)], "site_id long, start_datum date, eind_datum date")
    rows = spark.range(12_000).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 5).alias("site_id"),
        F.date_add(F.lit(start), (F.col("id") % 70).cast("int")).alias("datum"), "id")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sizes = [r["count"] for r in within_range(rows, ranges).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    kept = rows.where(F.col("datum") <= F.lit(start + dt.timedelta(days=59))).count()
    assert sum(sizes) == kept and max(sizes) < kept / 4
