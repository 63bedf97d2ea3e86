"""Ordered operators over per-asset time series.

A window partitioned by the series key alone sorts a whole series in one task, which
fails when one asset holds a large share of all rows.  Here positions are computed in
bounded pieces instead: rows are bucketed by day, a small table of bucket sizes gives
each bucket's offset in its series, and a row number within the bucket completes the
ordinal.  Leads, splits and traces are then arithmetic on that ordinal, so no task ever
sees more than one bucket of one series.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ahuflow.functions.columns import nan_to_null
from ahuflow.session import durable


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def select_channels(df: DataFrame, mapping: dict, keep=()) -> DataFrame:
    """Pick, order and rename channels: ``mapping`` is ``{raw_name: new_name}``.

    ``keep`` columns pass through first under their own names.  Raw names may hold any
    character; they are quoted.
    """
    out = [F.col(f"`{k}`") for k in keep]
    out += [F.col(f"`{raw}`").alias(new) for raw, new in mapping.items()]
    return df.select(*out)


def slice_dates(df: DataFrame, ts: str, first_day: str, last_day: str) -> DataFrame:
    """Keep ``first_day 00:00 <= ts < last_day + 1 day``: the whole last day is kept."""
    lo = F.to_timestamp_ntz(F.lit(f"{first_day} 00:00:00"))
    hi = F.to_timestamp_ntz(F.lit(f"{last_day} 00:00:00")) + F.expr("INTERVAL 1 DAY")
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def drop_incomplete(df: DataFrame, cols) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL or NaN."""
    return df.dropna(subset=list(cols))


def filter_levels(df: DataFrame, col: str, levels=(0, 4)) -> DataFrame:
    """Keep rows whose control value equals one of ``levels`` exactly; NULL and NaN drop out."""
    return df.where(F.col(col).isin([float(v) for v in levels]))


def clean_channels(df: DataFrame, cols) -> DataFrame:
    """Replace NaN by NULL in ``cols``."""
    return df.withColumns({c: nan_to_null(c) for c in cols})


def dedupe_minutes(df: DataFrame, keys, minute: str, order) -> DataFrame:
    """Keep one row per ``(keys, minute)``: the first by ``order``.

    The window is partitioned by the series key and the minute, so a partition holds only
    the readings of one minute and exchanges stay balanced however long a series is.  Rows are
    dealt to partitions before anything is sorted: a task that reads a file would otherwise
    sort all that it reads, which takes several times the size of the file in memory.
    """
    w = Window.partitionBy(*keys, minute).orderBy(*_cols(order))
    return df.repartition(*keys, minute).withColumn("_dup_rank", F.row_number().over(w)).where("_dup_rank = 1").drop("_dup_rank")


def day_bucket(ts: str) -> dict:
    """Bucket a time-ordered series by calendar day of ``ts``."""
    return {"_b0": F.date_trunc("day", F.col(ts))}


def step_bucket(run: str, step: str, size: int = 100_000) -> dict:
    """Bucket a step-ordered series by run and blocks of ``size`` steps."""
    return {"_b0": F.col(run), "_b1": F.floor(F.col(step) / F.lit(size))}


def series_ordinal(df: DataFrame, keys, order, buckets: dict, lead_col: str | None = None,
                   lead_rows: int = 0, lead_cols=()) -> DataFrame:
    """Add ``_ordinal`` (1-based position in its series by ``order``) and ``_n`` (series length).

    ``buckets`` maps names to expressions that never decrease along ``order`` (for
    example :func:`day_bucket`); they bound how many rows any one task sorts.  With
    ``lead_col`` it also adds ``_lead`` plus ``_lead_<c>`` for each of ``lead_cols``: the
    values of the row ``lead_rows`` places later in the series (earlier, if negative),
    NULL near its end.  Without ``keys`` all rows are one series, which has no leads.

    The input is read twice: once for a small table with each bucket's size and the few
    rows that leads from other buckets can reach, once for the rows themselves, which then
    meet that table.
    """
    keys, bnames = list(keys), list(buckets)
    if lead_col is not None and not keys:
        raise ValueError("leads need a series key")
    part = [*keys, *bnames]
    reach, later = abs(lead_rows), lead_rows >= 0
    carried = {c: ("_lead" if c == lead_col else f"_lead_{c}") for c in [lead_col, *lead_cols] if c is not None}
    staged = df.withColumns(buckets)
    w = Window.partitionBy(*part).orderBy(*_cols(order))

    # Positions counted from the end of the bucket that a lead enters first.
    inward = w if later else Window.partitionBy(*part).orderBy(*[c.desc() for c in _cols(order)])
    sizes = [F.max("_rn").alias("_bucket_n")]
    if carried:
        values = F.struct("_rn", *[F.col(c).alias(name) for c, name in carried.items()])
        sizes.append(F.array_sort(F.collect_list(F.when(F.col("_rn") <= reach, values))).alias("_edge"))
    table = staged.withColumn("_rn", F.row_number().over(inward)).groupBy(*part).agg(*sizes)
    table = _offsets(table, keys, bnames)
    if carried:
        # Every bucket holds a row, so ``reach`` buckets hold all rows within reach.
        near = Window.partitionBy(*keys).orderBy(*[F.col(b) if later else F.col(b).desc() for b in bnames])
        table = table.withColumn("_beyond", F.flatten(F.collect_list("_edge").over(near.rowsBetween(1, max(reach, 1)))))
        table = table.drop("_edge")

    ranked = staged.withColumn("_rn", F.row_number().over(w))
    if carried:
        ranked = ranked.withColumns({f"_in{name}": F.lead(c, lead_rows).over(w) for c, name in carried.items()})
    ranked = ranked.join(table, part).withColumn("_ordinal", F.col("_offset") + F.col("_rn"))
    if carried:
        past_end = F.col("_rn") + lead_rows - F.col("_bucket_n") if later else F.lit(reach + 1) - F.col("_rn")
        ranked = ranked.withColumns({
            name: F.when(past_end > 0, F.get("_beyond", (past_end - 1).cast("int"))[name])
            .otherwise(F.col(f"_in{name}")) for name in carried.values()})
        ranked = ranked.drop("_beyond", *[f"_in{name}" for name in carried.values()])
    return ranked.drop(*bnames, "_rn", "_bucket_n", "_offset")


def _offsets(table: DataFrame, keys, bnames) -> DataFrame:
    """Add ``_offset`` (rows in earlier buckets of the series) and ``_n`` to a table of bucket sizes.

    Without keys the buckets of all rows are one sequence.  It is cut into ranges first, and
    only the totals of those ranges are summed in one place.
    """
    before = (Window.unboundedPreceding, -1)
    if keys:
        ordered = Window.partitionBy(*keys).orderBy(*bnames).rowsBetween(*before)
        return table.withColumns({"_offset": F.coalesce(F.sum("_bucket_n").over(ordered), F.lit(0)),
                                  "_n": F.sum("_bucket_n").over(Window.partitionBy(*keys))})
    table = durable(table.repartitionByRange(*bnames).withColumn("_range", F.spark_partition_id()))
    ranges = table.groupBy("_range").agg(F.sum("_bucket_n").alias("_range_n"))
    ranges = ranges.select("_range", F.sum("_range_n").over(Window.partitionBy()).alias("_n"), F.coalesce(
        F.sum("_range_n").over(Window.orderBy("_range").rowsBetween(*before)), F.lit(0)).alias("_range_offset"))
    inside = F.sum("_bucket_n").over(Window.partitionBy("_range").orderBy(*bnames).rowsBetween(*before))
    return (table.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(ranges, "_range")
            .withColumn("_offset", F.col("_range_offset") + F.col("_inside"))
            .drop("_range", "_range_offset", "_inside"))


def carry_forward(df: DataFrame, keys, order, buckets: dict, marker: Column, value: Column,
                  out: str = "_carried") -> DataFrame:
    """For each row, ``value`` at the latest row at or before it (by ``order``) where ``marker`` holds.

    The result is a struct ``out`` with field ``v``; it is NULL when no marked row precedes,
    and ``out.v`` is NULL when the marked row's value is NULL.  Within a bucket a running
    ``last(ignorenulls)`` finds the mark; a small table of each bucket's last mark carries
    it across buckets, so no window spans a whole series.
    """
    keys = list(keys)
    bnames = list(buckets)
    part = [*keys, *bnames]
    w = Window.partitionBy(*part).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    mark = F.when(marker, F.struct(value.alias("v")))
    staged = df.withColumns(buckets).withColumn("_mark", mark).withColumn(
        "_in_bucket", F.last("_mark", ignorenulls=True).over(w))
    last_marks = (staged.groupBy(*part).agg(F.max_by("_in_bucket", F.struct(*_cols(order)))
                                            .alias("_bucket_last")))
    wk = Window.partitionBy(*keys).orderBy(*bnames) if keys else Window.orderBy(*bnames)
    carried_in = last_marks.withColumn(
        "_from_before", F.last("_bucket_last", ignorenulls=True).over(wk.rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_bucket_last")
    joined = staged.join(carried_in, part)
    return joined.withColumn(out, F.coalesce("_in_bucket", "_from_before")).drop(
        *bnames, "_mark", "_in_bucket", "_from_before")


def lead_target(df: DataFrame, keys, order, ts: str, col: str, rows: int = 10,
                label: str = "label", label_ts: str = "label_ts") -> DataFrame:
    """Attach ``col`` of the row ``rows`` places later in each series as ``label``.

    ``label_ts`` is that row's timestamp.  The last ``rows`` rows of a series get NULL.
    The label is positional: after gaps are dropped it need not be exactly
    ``rows`` minutes ahead, which ``label_ts`` lets callers check.
    """
    out = series_ordinal(df, keys, order, day_bucket(ts), lead_col=col, lead_rows=rows, lead_cols=[ts])
    return (out.withColumnRenamed("_lead", label).withColumnRenamed(f"_lead_{ts}", label_ts)
               .drop("_ordinal", "_n"))


def holdout_count(n: Column, test_size) -> Column:
    """``ceil(test_size * n)`` in exact integer arithmetic (``test_size`` read as a decimal)."""
    frac = Fraction(str(test_size))
    p, q = frac.numerator, frac.denominator
    num = n.cast("long") * F.lit(p) + F.lit(q - 1)
    return ((num - F.pmod(num, F.lit(q))) / F.lit(q)).cast("long")


def split_label(ordinal: Column, n: Column, test_size) -> Column:
    """'test' for the last ``ceil(test_size * n)`` ordinals of a series of ``n``, else 'train'."""
    return F.when(ordinal > n - holdout_count(n, test_size), F.lit("test")).otherwise(F.lit("train"))


def ordered_split(df: DataFrame, keys, order, buckets: dict, test_size=0.2, split: str = "split") -> DataFrame:
    """Mark the last ``ceil(test_size * n)`` rows of each series as 'test', unshuffled."""
    out = series_ordinal(df, keys, order, buckets)
    return out.withColumn(split, split_label(F.col("_ordinal"), F.col("_n"), test_size)).drop("_ordinal", "_n")


def align_on_time(controls: DataFrame, sensors: DataFrame, keys, how: str = "full") -> DataFrame:
    """Equi-join controls and sensors on the series keys and the (already rounded) time.

    Both frames carry ``keys`` and ``ts``.  ``how='full'`` keeps unmatched rows of both
    sides; ``how='inner'`` is what a later drop of incomplete rows reduces it to.
    """
    return controls.join(sensors, [*keys, "ts"], how)
