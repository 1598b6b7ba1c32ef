"""Pick one row per key by an explicit priority.

``row_number() == 1`` over a key plans as a partial ``WindowGroupLimit``
before the shuffle and a final one after it, so each map task forwards at most
one row per key: a key repeated in a third of all rows still moves only one
row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every key under ``order`` (whole rows, never mixed)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def earliest_fetch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the earliest fetch; equal fetch times go to the body key."""
    return first_per_key(df, keys, [F.col("fetched_at").asc(), F.col("body_key").asc()])


def smallest_row(columns: Sequence[str]) -> list[Column]:
    """An order over whole rows, column by column with nulls first, so a choice among copies is repeatable."""
    return [F.col(c).asc_nulls_first() for c in columns]
