"""Versioned keyed state for streams: the best row per key after each batch.

State is a folder of Parquet versions ``v=<batch id>``. Batch ``n`` reads the
latest committed version before ``n``, merges its own rows, keeps the best row per key
and writes ``v=<n>``. Replaying batch ``n`` reads the same input version and
rewrites the same output, so it changes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from canalcast.operators.selection import first_per_key
from canalcast.store import read_if_present


def committed_versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the committed versions in ``folder``, ascending.

    Only committed output is listed: a write in progress keeps its files under
    ``_temporary``, which is not part of the table.
    """
    table = read_if_present(spark, folder)
    if table is None:
        return []
    found = (re.search(r"/v=([0-9]+)/", path) for path in table.inputFiles())
    return sorted({int(m.group(1)) for m in found if m})


def read_version_before(spark: SparkSession, folder: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The latest committed version older than ``batch_id`` (empty when none)."""
    older = [v for v in committed_versions(spark, folder) if v < batch_id]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/v={older[-1]}")


def read_latest(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The latest committed version (empty when none)."""
    versions = committed_versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/v={versions[-1]}")


def merge_best(
    spark: SparkSession,
    folder: str,
    batch_id: int,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Merge a batch's rows into the keyed state and write version ``batch_id``."""
    previous = read_version_before(spark, folder, batch_id, rows.schema)
    best = first_per_key(previous.unionByName(rows), keys, order)
    best.write.mode("overwrite").parquet(f"{folder}/v={batch_id}")
    return spark.read.schema(rows.schema).parquet(f"{folder}/v={batch_id}")
