"""Edge cases of the column functions and simple operators, on rows built here."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ahuflow.functions.columns import minmax_scale, round_minute, snap_level, step_calendar, sum_channels
from ahuflow.operators.series import drop_incomplete, slice_dates, holdout_count


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_round_minute_half_to_even(spark):
    df = spark.createDataFrame([(ts("2021-07-30 00:00:30"),), (ts("2021-07-30 00:01:30"),),
                                (ts("2021-07-30 00:02:30.000001"),), (ts("1969-12-31 23:59:30"),),
                                (ts("2021-07-30 00:03:29.999999"),)], "ts timestamp_ntz")
    got = [r.m for r in df.select(round_minute("ts").alias("m")).collect()]
    assert got == [ts("2021-07-30 00:00:00"), ts("2021-07-30 00:02:00"), ts("2021-07-30 00:03:00"),
                   ts("1970-01-01 00:00:00"), ts("2021-07-30 00:03:00")]


def test_round_minute_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(ts("2021-03-28 02:30:30"),)], "ts timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "Europe/Berlin", "Asia/Seoul"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(df.select(round_minute("ts").alias("m")).collect()[0].m)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results == [ts("2021-03-28 02:30:00")] * 3


def test_step_calendar(spark):
    df = spark.createDataFrame([(0,), (600,), (87_000,)], "seconds long")
    day, step = step_calendar("seconds")
    got = [(r.d, r.s) for r in df.select(day.alias("d"), step.alias("s")).collect()]
    assert got == [(6, 143), (0, 0), (1, 0)]


def test_sum_channels_counts_missing_as_zero(spark):
    df = spark.createDataFrame([(1.0, None, 1.0, 0.0), (None, None, None, None), (float("nan"), 1.0, 1.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r.n for r in df.select(sum_channels(["a", "b", "c", "d"]).alias("n")).collect()]
    assert got == [2.0, 0.0, 3.0]


def test_snap_level_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (2.9999999,), (3.5,), (None,), (float("nan"),)], "x double")
    assert [r.l for r in df.select(snap_level("x").alias("l")).collect()] == [2, 3, 4, None, None]


def test_slice_dates_keeps_whole_last_day(spark):
    df = spark.createDataFrame([(ts("2021-09-17 23:59:00"),), (ts("2021-09-18 00:00:00"),),
                                (ts("2021-07-29 23:59:59"),), (ts("2021-07-30 00:00:00"),)], "ts timestamp_ntz")
    got = [r.ts for r in slice_dates(df, "ts", "2021-07-30", "2021-09-17").collect()]
    assert sorted(got) == [ts("2021-07-30 00:00:00"), ts("2021-09-17 23:59:00")]


def test_drop_incomplete_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, float("nan"), 1.0), (3, 1.0, 2.0)], "id int, a double, b double")
    assert [r.id for r in drop_incomplete(df, ["a", "b"]).collect()] == [3]


def test_minmax_scale_constant_and_out_of_range(spark):
    df = spark.createDataFrame([(6.0,), (None,)], "x double")
    got = df.select(minmax_scale("x", 0.0, 4.0).alias("a"), minmax_scale("x", 3.0, 3.0).alias("b")).collect()
    assert got[0].a == 1.5 and got[0].b == 0.0
    assert got[1].a is None and got[1].b is None


def test_holdout_count_is_exact_decimal_ceiling(spark):
    df = spark.createDataFrame([(n,) for n in (11, 15, 10, 0, 1)], "n long")
    got = [r.t for r in df.select(holdout_count(F.col("n"), 0.2).alias("t")).collect()]
    assert got == [3, 3, 2, 0, 1]
