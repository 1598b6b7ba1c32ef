"""Decoding landed responses once, into typed tables that later runs read.

Each run parses only responses that no earlier run has handled. What it parses is kept with
its status (``responses``, with the text of those that are rejected) and as rows:
``weather_days``, ``weather_hours``, ``forecast_days``, ``catalog_ids``, ``gauge_readings``
and ``gauge_days`` (the partial statistics of each gauge response and day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canalcast.functions import utc_date
from canalcast.operators.gauges import payload_day_stats
from canalcast.operators.history import as_date
from canalcast.plans.inputs import DEFAULT_AS_OF
from canalcast.session import run_folder
from canalcast.sources import payloads as P
from canalcast.sources.tables import TABLE_COLUMNS, read_payloads
from canalcast.store import RunStore

SOURCES = ["weather", "forecast", "catalog", "gauge"]
#: Typed tables with the rows that count as added, by source.
ROW_TABLES = {
    "weather": ["weather_days", "weather_hours"], "forecast": ["forecast_days"],
    "catalog": ["catalog_ids"], "gauge": ["gauge_readings"],
}


def with_response_id(payloads: DataFrame) -> DataFrame:
    """Responses of known sources with ``response_id``, equal where all columns are (nulls too)."""
    columns = TABLE_COLUMNS["payloads"]
    text = [F.unix_micros(c).cast("string") if c == "fetched_at" else F.col(c).cast("string") for c in columns]
    marked = F.concat_ws("\x1f", *(F.coalesce(F.concat(F.lit("="), t), F.lit("")) for t in text))
    return payloads.where(F.col("source").isin(SOURCES)).select(*columns, F.md5(marked).alias("response_id"))


def _one_of_each(payloads: DataFrame) -> DataFrame:
    """Each response once, with the rank of its text as ``body_key``."""
    copies = Window.partitionBy("source", "site_id", "station", "parameter", "ts_id", "fetched_at", "body_key").orderBy("response_id")
    return P.rank_texts(payloads).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def ingest(store: RunStore, payloads: DataFrame) -> DataFrame:
    """Decode the responses that ``store`` doesn't hold yet; return what was done, by source.

    Columns: source, offered, skipped (handled before), decoded, rejected and rows_added.
    Copies of a response are one response. Offering the same responses again adds nothing.
    """
    offered = with_response_id(payloads)
    handled = store.parts("responses")
    new = offered if handled is None else offered.join(handled.select("response_id"), "response_id", "left_anti")
    with store.run("ingest") as run:
        parsed = P.parse_responses(_one_of_each(new))
        kept = parsed.withColumn("body", F.when(F.col("status") != "ok", F.col("body")))
        responses = run.write("responses", kept)
        usable = responses.where("status = 'ok'")
        added = {
            "weather_days": run.write("weather_days", P.decode_weather_daily(usable)),
            "weather_hours": run.write("weather_hours", P.decode_weather_hourly(usable)),
            "forecast_days": run.write("forecast_days", P.decode_forecast(usable)),
            "catalog_ids": run.write("catalog_ids", P.decode_catalog(usable)),
            "gauge_readings": run.write("gauge_readings", P.decode_gauge_readings(usable)),
        }
        run.write("gauge_days", payload_day_stats(added["gauge_readings"]))

        seen = offered.groupBy("source").agg(F.count_distinct("response_id").alias("offered"))
        ok = F.col("status") == "ok"
        outcome = responses.groupBy("source").agg(F.count_if(ok).alias("decoded"), F.count_if(~ok).alias("rejected"))
        rows = store.spark.createDataFrame(
            [(s, sum(added[t].count() for t in tables)) for s, tables in ROW_TABLES.items()], "source string, rows_added long"
        )
        counts = rows.join(seen, "source", "left").join(outcome, "source", "left").na.fill(0)
        skipped = (F.col("offered") - F.col("decoded") - F.col("rejected")).alias("skipped")
        return run.write("ingest_counts", counts.select("source", "offered", skipped, "decoded", "rejected", "rows_added"))


def ingest_responses(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Two runs over one store: the responses fetched before ``as_of``, then the whole table."""
    store = RunStore(spark, folder or run_folder(spark, "ingest_responses"))
    payloads = read_payloads(spark, tables_dir)
    first = ingest(store, payloads.where(utc_date(F.col("fetched_at")) < F.lit(as_date(as_of))))
    second = ingest(store, payloads)
    return first.select(F.lit(1).alias("run"), "*").union(second.select(F.lit(2).alias("run"), "*"))
