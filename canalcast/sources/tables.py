"""Readers for the job's input tables (Parquet, one table per folder or file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canalcast.columns import STORED_COLUMNS, column_type

TABLE_COLUMNS = {
    "sites": ["site_id", "naam", "lat", "lon", "tz"],
    "series_config": ["site_id", "station", "parameter", "prefix", "heeft_min"],
    "payloads": ["source", "site_id", "station", "parameter", "ts_id", "fetched_at", "body"],
    "history": STORED_COLUMNS,
    "sample_files": ["site_id", "path", "content"],
    "submissions": ["site_id", "seq", "datum"] + STORED_COLUMNS[-15:],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, keeping its declared columns in declared order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*TABLE_COLUMNS[name])


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily history with every column in its published type."""
    df = spark.read.parquet(table_path(tables_dir, "history"))
    return df.select(*[F.col(c).cast(column_type(c)).alias(c) for c in STORED_COLUMNS])


DECODE_PARTITIONS = "spark.canalcast.decode.partitions"


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Deal rows over as many partitions as ``spark.canalcast.decode.partitions`` says, if it is set.

    Response bodies are parsed with from_json, which is CPU-bound. A table that landed in
    a few large row groups is decoded by as few tasks; this setting spreads it at the
    price of one shuffle. Tables landed in many files don't need it.
    """
    partitions = spark.conf.get(DECODE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_payloads(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Landed provider responses, optionally of one source (pushed to the scan)."""
    df = read_table(spark, tables_dir, "payloads")
    if source is not None:
        df = df.where(F.col("source") == source)
    return spread(spark, df)
