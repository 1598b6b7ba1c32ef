"""Input spreading follows its setting and nothing else."""

from __future__ import annotations

from canalcast.sources.tables import DECODE_PARTITIONS, spread


def test_rows_are_spread_only_when_set(spark):
    one = spark.range(100).coalesce(1)
    assert spread(spark, one) is one
    spark.conf.set(DECODE_PARTITIONS, "7")
    try:
        assert spread(spark, one).rdd.getNumPartitions() == 7
    finally:
        spark.conf.unset(DECODE_PARTITIONS)
