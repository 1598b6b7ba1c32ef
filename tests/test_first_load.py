"""The first load adds to a history table and leaves what is there."""

from __future__ import annotations

from pyspark.sql import functions as F

from canalcast.plans import inputs
from canalcast.plans.refresh import first_load
from canalcast.session import run_folder
from tests.conftest import data_dir


def test_first_load_appends_once_and_keeps_stored_rows(spark):
    tables = data_dir("sf0.001")
    history = inputs.history(spark, tables)
    new_site = history.agg(F.max("site_id")).first()[0]
    folder = f"{run_folder(spark, 'test_first_load')}/history"
    history.where(F.col("site_id") != new_site).write.parquet(folder)
    before = spark.read.parquet(folder).count()
    loaded = first_load(spark, tables, history_dir=folder)
    added = loaded.count()
    assert added and new_site in {r.site_id for r in loaded.select("site_id").distinct().collect()}
    assert spark.read.parquet(folder).count() == before + added
    assert first_load(spark, tables, history_dir=folder).count() == 0
    assert spark.read.parquet(folder).count() == before + added
