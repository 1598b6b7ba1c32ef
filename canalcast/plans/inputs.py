"""Decoded inputs shared by several plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canalcast.operators.history import fetched_by
from canalcast.sources.payloads import decode_catalog, decode_gauge_readings, decode_weather_daily
from canalcast.sources.tables import read_history, read_payloads, read_table

DEFAULT_AS_OF = "2026-03-31"  # reporting date used when a caller gives none


def payloads_as_of(spark: SparkSession, tables_dir: str, source: str, as_of=None) -> DataFrame:
    """Landed payloads of one source, optionally only those fetched by ``as_of`` (UTC date)."""
    p = read_payloads(spark, tables_dir, source)
    return p if as_of is None else p.where(fetched_by(as_of))


def weather_days(spark: SparkSession, tables_dir: str, as_of=None, peaks: bool = False) -> DataFrame:
    return decode_weather_daily(payloads_as_of(spark, tables_dir, "weather", as_of), peaks)


def gauge_readings(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return decode_gauge_readings(payloads_as_of(spark, tables_dir, "gauge", as_of))


def catalog_rows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return decode_catalog(payloads_as_of(spark, tables_dir, "catalog", as_of))


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sites")


def series_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_config")


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_history(spark, tables_dir)
