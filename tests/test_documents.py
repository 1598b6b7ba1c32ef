"""Site documents: structure, and reading them back gives the published rows."""

from __future__ import annotations

import json

from canalcast.columns import PUBLISHED_COLUMNS
from canalcast.plans import inputs
from canalcast.plans.payloads import _forecast, current_forecast
from canalcast.plans.refresh import published_days, read_documents_history, site_documents, write_documents
from canalcast.plans.samples import stored_samples
from canalcast.session import run_folder
from canalcast.sources.payloads import decode_forecast
from tests.conftest import data_dir, spark_rows


def test_documents_round_trip_and_shape(spark):
    folder = data_dir("odd")
    published = published_days(spark, folder)
    samples = stored_samples(spark, folder)
    forecast = current_forecast(_forecast(spark, folder), "2026-03-31")
    docs = site_documents(inputs.sites(spark, folder), published, samples, forecast, "2026-03-31")
    out = f"{run_folder(spark, 'test_documents')}/documents"
    write_documents(docs, out)

    back = read_documents_history(spark, out)
    assert spark_rows(back) == spark_rows(published.select(*PUBLISHED_COLUMNS))

    texts = {r.site_id: json.loads(r.document) for r in docs.collect()}
    assert set(texts) == {r.site_id for r in inputs.sites(spark, folder).collect()}
    for doc in texts.values():
        assert doc["gegenereerd_op"] == "2026-03-31"
        assert list(doc) == ["gegenereerd_op", "locatie", "data", "metingen", "voorspelling"]
        days = [d["datum"] for d in doc["data"]]
        assert days == sorted(days)
        assert [m["datum"] for m in doc["metingen"]] == sorted(m["datum"] for m in doc["metingen"])
        assert len(doc["voorspelling"]) <= 7
        for d in doc["data"]:
            assert len(d) == len(PUBLISHED_COLUMNS) - 1


def test_forecast_that_landed_twice_gives_its_records_once(spark):
    payloads = spark.read.parquet(f"{data_dir('odd')}/payloads.parquet").where("source = 'forecast'")
    as_of = "2026-03-31"
    once = current_forecast(decode_forecast(payloads.distinct()), as_of)
    twice = current_forecast(decode_forecast(payloads.union(payloads)), as_of)
    assert once.count() == twice.count() == twice.select("site_id", "pos").distinct().count() > 0
