"""Stream ingest and incremental merge on export files built here, against brute force."""

import datetime as dt
import os
import random

import pandas as pd
import pytest

from ahuflow.session import fresh_dir
from ahuflow.sources.tables import SENSOR_LOG
from ahuflow.streaming import ingest, merge


def readings(seed=5, n=400):
    """Made-up logger readings: mostly on time, some hours or days late, some copies."""
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2021, 8, 1)
    for i in range(n):
        ts = base + dt.timedelta(seconds=rng.randint(0, 4 * 86400))
        delay = rng.choice([60, 120, 300, 300, 600, 4 * 3600, 30 * 3600])
        oat = float("nan") if rng.random() < 0.05 else round(rng.uniform(20, 30), 2)
        rows.append((i + 1, 1, rng.randint(1, 2), ts, oat, 60.0, 15.0, ts + dt.timedelta(seconds=delay), "f"))
    return rows


def write_arrivals(spark, rows, folder):
    """One file per arrival day, file times in arrival order."""
    df = spark.createDataFrame(rows, SENSOR_LOG).toPandas()
    df["day"] = df["ingested_at"].dt.date
    local = folder.replace("file:", "")
    os.makedirs(local, exist_ok=True)
    for i, (day, part) in enumerate(sorted(df.groupby("day"), key=lambda kv: kv[0])):
        path = os.path.join(local, f"part-{i:03d}.parquet")
        part.drop(columns="day").to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def expected_minutes(rows):
    pdf = pd.DataFrame(rows, columns=[f.name for f in SENSOR_LOG.fields])
    pdf = pdf.sort_values(["ingested_at", "reading_id"]).reset_index(drop=True)
    us = (pdf["ts"] - pd.Timestamp("1970-01-01")) // pd.Timedelta(microseconds=1)
    whole, rem = us // 60_000_000, us % 60_000_000
    up = (rem > 30_000_000) | ((rem == 30_000_000) & (whole % 2 == 1))
    pdf["minute"] = pd.to_datetime((whole + up.astype(int)) * 60_000_000, unit="us")
    prev = []
    for i, arr in enumerate(pdf["ingested_at"]):
        earlier = pdf["ts"][pdf["ingested_at"] < arr]
        prev.append(earlier.max() if len(earlier) else pd.NaT)
    pdf["prev"] = prev
    late = pdf["prev"].notna() & (pdf["minute"] < pdf["prev"] - pd.Timedelta(hours=6))
    kept = pdf[~late].sort_values(["ingested_at", "reading_id"]).groupby(["asset_id", "minute"]).head(1)
    return kept, int(late.sum())


def test_stream_ingest_matches_row_by_row_rule(spark):
    rows = readings()
    src = fresh_dir(spark, "test_stream_src")
    write_arrivals(spark, rows, src)
    out, chk = fresh_dir(spark, "test_stream_out"), fresh_dir(spark, "test_stream_chk")
    q = ingest.start_sensor_ingest(spark, src, out, chk, max_files_per_trigger=1)
    q.awaitTermination()
    got = ingest.minute_table(spark, out).toPandas()
    kept, n_late = expected_minutes(rows)
    assert n_late > 0
    assert sorted(zip(got.asset_id, got.reading_id)) == sorted(zip(kept.asset_id, kept.reading_id))
    assert ingest.late_table(spark, out).count() == n_late
    # A restart on the same checkpoint finds nothing new and repeats nothing.
    q2 = ingest.start_sensor_ingest(spark, src, out, chk, max_files_per_trigger=1)
    q2.awaitTermination()
    assert ingest.minute_table(spark, out).count() == len(kept)
    assert ingest.late_table(spark, out).count() == n_late


def test_merge_is_order_free_and_idempotent(spark):
    rows = readings(seed=9, n=300)
    df = spark.createDataFrame(rows, SENSOR_LOG)
    root = fresh_dir(spark, "test_merge")
    assert merge.merge_by_arrival_day(spark, df, f"{root}/t", f"{root}/l") > 0
    assert merge.merge_by_arrival_day(spark, df, f"{root}/t", f"{root}/l") == 0
    first = merge.read_table(spark, f"{root}/t", f"{root}/l").toPandas()
    other = fresh_dir(spark, "test_merge_rev")
    days = sorted({r[7].date() for r in rows}, reverse=True)
    for d in days:
        part = spark.createDataFrame([r for r in rows if r[7].date() == d], SENSOR_LOG)
        merge.merge_batch(spark, f"{other}/t", f"{other}/l", str(d), part)
    merge.merge_batch(spark, f"{other}/t", f"{other}/l", str(days[0]),
                      spark.createDataFrame([r for r in rows if r[7].date() == days[0]], SENSOR_LOG), force=True)
    second = merge.read_table(spark, f"{other}/t", f"{other}/l").toPandas()
    key = ["asset_id", "minute"]
    a = first.sort_values(key).reset_index(drop=True)
    b = second.sort_values(key).reset_index(drop=True)
    assert a["reading_id"].tolist() == b["reading_id"].tolist()
    assert a.groupby(key).size().max() == 1
    latest = latest_readings(rows)
    assert dict(zip(zip(a["asset_id"], a["minute"]), a["reading_id"])) == latest
    merge.compact(spark, f"{root}/t", f"{root}/l")
    assert merge.merge_by_arrival_day(spark, df, f"{root}/t", f"{root}/l") == 0
    folded = merge.read_table(spark, f"{root}/t", f"{root}/l").toPandas()
    assert dict(zip(zip(folded["asset_id"], folded["minute"]), folded["reading_id"])) == latest


def latest_readings(rows):
    """The reading that arrived last for each key, ties to the smallest id, by a plain loop."""
    best = {}
    for r in rows:
        us = int((r[3] - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
        whole, rest = divmod(us, 60_000_000)
        whole += rest > 30_000_000 or (rest == 30_000_000 and whole % 2 == 1)
        key = (r[2], pd.Timestamp(whole * 60_000_000, unit="us"))
        if key not in best or (r[7], -r[0]) > (best[key][7], -best[key][0]):
            best[key] = r
    return {key: r[0] for key, r in best.items()}


def test_merge_stopped_before_its_ledger_entry_loses_nothing(spark, monkeypatch):
    rows = readings(seed=3, n=200)
    df = spark.createDataFrame(rows, SENSOR_LOG)
    root = fresh_dir(spark, "test_merge_stop")
    ledger, calls = merge._ledger, []

    def stop_in_third_batch(*args):
        calls.append(1)
        if len(calls) == 4:  # one call lists the applied batches, then one for each entry
            raise KeyboardInterrupt
        return ledger(*args)

    monkeypatch.setattr(merge, "_ledger", stop_in_third_batch)
    with pytest.raises(KeyboardInterrupt):
        merge.merge_by_arrival_day(spark, df, f"{root}/t", f"{root}/l")
    monkeypatch.undo()
    days = len({r[7].date() for r in rows})
    assert merge.merge_by_arrival_day(spark, df, f"{root}/t", f"{root}/l") == days - 2
    got = merge.read_table(spark, f"{root}/t", f"{root}/l").toPandas()
    assert dict(zip(zip(got["asset_id"], got["minute"]), got["reading_id"])) == latest_readings(rows)
