"""Joining two logs whose times do not agree exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ahuflow.functions.columns import ntz_micros

SECOND = 1_000_000


def match_in_time(rows: DataFrame, events: DataFrame, keys, event_id: str, payload, back: int, ahead: int,
                  preference) -> DataFrame:
    """``rows`` with the event of the same ``keys`` that suits each best, as a struct ``event``.

    Both frames have ``keys`` and ``ts``.  An event is in reach of a row if it lies at most
    ``back`` microseconds before and at most ``ahead`` after it.  ``preference(offset)``
    returns the columns to minimise, ``offset`` being event time less row time; the smallest
    ``event_id`` decides ties.  ``event`` holds ``offset``, ``event_id`` and the
    ``payload`` columns, and is NULL without an event in reach.

    Times are cut into cells as long as the reach.  An event is copied to its own cell and
    both neighbours, and a cell's events travel as one array.  So the join is on equality, no
    window spans a series, a busy key is spread over its cells, and a row meets its events at
    once: the rows are neither multiplied nor grouped again.  Of events at one instant only
    that with the smallest id can win; the others leave before the join.
    """
    keys, payload = list(keys), list(payload)
    cell = max(back, ahead, 1)
    at = events.groupBy(*keys, "ts").agg(F.min(F.struct(event_id, *payload)).alias("what")).withColumn("us", ntz_micros(F.col("ts")))
    own = F.floor(F.col("us") / F.lit(cell))
    cells = (at.select(*keys, F.struct("us", "what").alias("_event"), F.explode(F.array(own - 1, own, own + 1)).alias("_cell"))
             .groupBy(*keys, "_cell").agg(F.collect_list("_event").alias("_events")))

    timed = rows.withColumn("_us", ntz_micros(F.col("ts"))).withColumn("_cell", F.floor(F.col("_us") / F.lit(cell)))

    def ranked(event: Column) -> Column:
        offset, what = event["us"] - F.col("_us"), event["what"]
        return F.struct(*[c.alias(f"p{i}") for i, c in enumerate(preference(offset))], what[event_id].alias("tie"),
                        F.struct(offset.alias("offset"), *[what[c].alias(c) for c in (event_id, *payload)]).alias("event"))

    near = F.filter("_events", lambda event: (event["us"] - F.col("_us")).between(-back, ahead))
    met = timed.join(cells, [*keys, "_cell"], "left")
    return met.select(*[F.col(c) for c in rows.columns], F.array_min(F.transform(near, ranked))["event"].alias("event"))
