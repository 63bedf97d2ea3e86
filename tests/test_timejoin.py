"""Matching logs in time: the nearest event wins, and every row stays as it is."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ahuflow.operators.series import dedupe_minutes
from ahuflow.operators.timejoin import SECOND, match_in_time

NOON = datetime(2021, 8, 1, 12)


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def test_rows_keep_their_number_and_take_the_nearest_event(spark):
    rows = spark.createDataFrame([(1, at(0)), (1, at(0)), (1, at(59)), (1, at(500)), (2, at(0)), (None, at(0))],
                                 "asset long, ts timestamp_ntz")
    events = spark.createDataFrame([(1, at(-20), 7, "a"), (1, at(20), 5, "b"), (1, at(61), 9, "late"), (1, at(61), 8, None)],
                                   "asset long, ts timestamp_ntz, id long, what string")
    got = match_in_time(rows, events, ["asset"], "id", ["what"], 60 * SECOND, 60 * SECOND,
                        lambda offset: [F.abs(offset), offset])
    found = sorted(((r.asset or 0, r.ts, r.event and (r.event.offset, r.event.id, r.event.what)) for r in got.collect()),
                   key=lambda r: r[:2])
    first = (-20 * SECOND, 7, "a")
    assert found == [(0, at(0), None), (1, at(0), first), (1, at(0), first), (1, at(59), (2 * SECOND, 8, None)),
                     (1, at(500), None), (2, at(0), None)]


def test_readings_are_dealt_to_partitions_before_they_are_sorted(spark):
    rows = spark.createDataFrame([(1, at(0), 3), (1, at(0), 2)], "asset long, minute timestamp_ntz, id long")
    kept = dedupe_minutes(rows, ["asset"], "minute", ["id"])
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("Exchange"):]
    assert [r.id for r in kept.collect()] == [2]
