"""Durable frames: computed once and holding no cache afterwards."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ahuflow.session import durable


def test_durable_computes_once_and_keeps_rows(spark):
    calls = spark.sparkContext.accumulator(0)

    def traced(x):
        calls.add(1)
        return x * 2

    doubled = F.udf(traced, T.LongType())
    df = spark.range(0, 500, numPartitions=4).select("id", doubled("id").alias("twice"))
    out = durable(df)
    assert calls.value == 500
    rows = sorted((r.id, r.twice) for r in out.collect())
    assert rows == [(i, 2 * i) for i in range(500)]
    assert out.count() == 500
    assert calls.value == 500
    assert not df.is_cached


def test_durable_leaves_a_callers_cache_alone(spark):
    df = spark.range(0, 50).persist()
    out = durable(df)
    assert out.count() == 50
    assert df.is_cached
    df.unpersist()
