"""Bucketed ordinals, leads, lags, splits and carry-forward against brute force on built rows."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from ahuflow.operators.series import carry_forward, day_bucket, ordered_split, series_ordinal, step_bucket


def sparse_series(seed=7, n_assets=3):
    """Readings at irregular gaps, including days with fewer rows than the lead and empty days."""
    rng = random.Random(seed)
    rows = []
    rid = 0
    for a in range(n_assets):
        t = dt.datetime(2021, 8, 1)
        for _ in range(rng.randint(5, 120)):
            t += dt.timedelta(minutes=rng.choice([1, 1, 2, 30, 700, 2000, 4000]))
            rid += 1
            rows.append((rid, a, t, float(rng.randint(0, 50))))
            if rng.random() < 0.1:
                rid += 1
                rows.append((rid, a, t, float(rng.randint(0, 50))))  # same time: tie broken by id
    return rows


def brute(rows, k):
    pdf = pd.DataFrame(rows, columns=["rid", "asset", "ts", "v"]).sort_values(["asset", "ts", "rid"])
    pdf["ordinal"] = pdf.groupby("asset").cumcount() + 1
    pdf["n"] = pdf.groupby("asset")["rid"].transform("count")
    pdf["lead"] = pdf.groupby("asset")["v"].shift(-k)
    pdf["lead_ts"] = pdf.groupby("asset")["ts"].shift(-k)
    return pdf.set_index("rid")


def test_lead_and_lag_match_brute_force(spark):
    rows = sparse_series()
    df = spark.createDataFrame(rows, "rid long, asset long, ts timestamp_ntz, v double")
    for k in (10, 3, 1, -1, -4):
        got = series_ordinal(df, ["asset"], ["ts", "rid"], day_bucket("ts"), lead_col="v", lead_rows=k,
                             lead_cols=["ts"]).toPandas().set_index("rid").sort_index()
        exp = brute(rows, k).sort_index()
        assert (got["_ordinal"] == exp["ordinal"]).all()
        assert (got["_n"] == exp["n"]).all()
        assert got["_lead"].fillna(-1).tolist() == exp["lead"].fillna(-1).tolist()
        assert [None if pd.isna(x) else x for x in got["_lead_ts"]] == \
               [None if pd.isna(x) else x for x in exp["lead_ts"]]


def test_lead_on_ten_rows_gives_no_label(spark):
    rows = [(i, 0, dt.datetime(2021, 8, 1, 0, i), float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "rid long, asset long, ts timestamp_ntz, v double")
    got = series_ordinal(df, ["asset"], ["ts", "rid"], day_bucket("ts"), lead_col="v", lead_rows=10)
    assert got.where(F.col("_lead").isNotNull()).count() == 0


def test_ordered_split_eleven_rows(spark):
    rows = [(i, 0, dt.datetime(2021, 8, 1 + i % 3, i), float(i)) for i in range(11)]
    df = spark.createDataFrame(rows, "rid long, asset long, ts timestamp_ntz, v double")
    got = ordered_split(df, ["asset"], ["ts", "rid"], day_bucket("ts"), 0.2).toPandas().sort_values("ts")
    assert got["split"].tolist() == ["train"] * 8 + ["test"] * 3


def test_global_split_does_not_depend_on_partitioning(spark):
    rows = [(r, s, float(s)) for r in range(3) for s in range(50 + 7 * r)]
    df = spark.createDataFrame(rows, "run long, step long, v double")
    a = ordered_split(df, [], ["run", "step"], step_bucket("run", "step", 16), 0.3).toPandas()
    b = ordered_split(df.repartition(5), [], ["run", "step"], step_bucket("run", "step", 7), 0.3).toPandas()
    key = ["run", "step"]
    assert a.sort_values(key)["split"].tolist() == b.sort_values(key)["split"].tolist()
    n = len(rows)
    assert (a["split"] == "test").sum() == -(-3 * n // 10)


def test_carry_forward_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    sid = 0
    for run in range(2):
        for k in range(1, 400):
            if rng.random() < 0.15:
                continue  # a missing record
            sid += 1
            prop = None if rng.random() < 0.05 else rng.randint(0, 5)
            rows.append((sid, run, k * 600, prop))
    df = spark.createDataFrame(rows, "sid long, run long, seconds long, prop int")
    got = carry_forward(df, ["run"], ["seconds", "sid"], step_bucket("run", "seconds", 7200),
                        F.pmod(F.col("seconds"), F.lit(1800)) == 0, F.col("prop"), out="c")
    got = got.select("sid", F.when(F.col("c").isNull(), F.lit(0)).otherwise(F.col("c.v")).alias("h")).toPandas()
    exp = {}
    for run in range(2):
        held, seen = 0, False
        for sid_, r, sec, prop in sorted((x for x in rows if x[1] == run), key=lambda x: x[2]):
            if sec % 1800 == 0:
                held, seen = prop, True
            exp[sid_] = held if seen else 0
    got_map = {int(r.sid): (None if pd.isna(r.h) else int(r.h)) for r in got.itertuples()}
    assert got_map == exp
