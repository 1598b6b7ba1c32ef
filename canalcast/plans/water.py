"""Water temperature of every site and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canalcast.columns import SITE_DAY
from canalcast.operators.water_temperature import water_temperatures
from canalcast.plans import inputs
from canalcast.plans.payloads import forecast_horizon
from canalcast.plans.refresh import published_days
from canalcast.plans.samples import stored_samples
from canalcast.session import run_folder


def water_temperature(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Measured or estimated water temperature of each site's published and forecast days."""
    air = "temp_gemiddeld_c"
    published = published_days(spark, tables_dir, as_of).select(*SITE_DAY, F.col(air).alias("stored"))
    forecast = forecast_horizon(spark, tables_dir, as_of).select(*SITE_DAY, F.col(air).alias("expected"))
    days = published.unionByName(forecast, allowMissingColumns=True).where("datum is not null").groupBy(*SITE_DAY)
    days = days.agg(F.coalesce(F.max("stored"), F.max("expected")).alias(air))
    folder = run_folder(spark, "water_temperature")
    days.join(inputs.sites(spark, tables_dir), "site_id", "left_semi").write.parquet(f"{folder}/days")
    return water_temperatures(spark.read.parquet(f"{folder}/days"), stored_samples(spark, tables_dir))
