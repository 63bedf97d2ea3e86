"""Round trips of the stores and run files, and control validation, on rows built here."""

import datetime as dt
import math
import uuid
from ahuflow.session import fresh_dir
from ahuflow.sources import exports, runs


def test_run_csv_roundtrip_keeps_rows_and_order(spark):
    rows = [(r, s, 20.0 + s, None if s == 3 else 50.0, 1.0, 0.0, 0.0, 0.0, 1.0, float("nan") if s == 2 else 15.5)
            for r in (2, 1) for s in range(6)]
    df = spark.createDataFrame(rows, runs.RUN_CSV_SCHEMA)
    path = fresh_dir(spark, "test_run_csv")
    runs.write_run_csv(df, path, partitions=2)
    back = runs.read_run_csv(spark, path)
    assert back.count() == len(rows)
    got = {(r.run_id, r.step): r for r in back.collect()}
    for row in rows:
        g = got[(row[0], row[1])]
        for v, w in zip(row[2:], list(g)[2:]):
            assert (v is None and w is None) or (math.isnan(v) and (w is None or math.isnan(w))) or v == w
    with open(next(p for p in __import__("glob").glob(path.replace("file:", "") + "/*.csv"))) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "run_id,step,oat,oah,cdu1,cdu2,cdu3,cdu4,fan,sat"
    keys = [tuple(int(x) for x in line.split(",")[:2]) for line in lines[1:]]
    assert keys == sorted(keys)


def test_control_validation_quarantines_with_reasons(spark):
    t = dt.datetime(2021, 8, 1)
    rows = [(1, 1, "origin", t, 0.0, 0.0), (2, 1, "origin", t, 2.5, 2.0), (3, 1, "origin", t, None, 2.0),
            (4, 1, "origin", t, float("nan"), 2.0), (5, 1, "origin", t, 4.0, 1.0), (6, 1, "origin", t, 3.0, 2.0)]
    df = spark.createDataFrame(rows, "control_id long, asset_id long, sheet string, ts timestamp_ntz, cdu double, "
                                     "fan double")
    valid, quarantine = exports.validate_controls(df)
    assert sorted(r.control_id for r in valid.collect()) == [1, 6]
    reasons = {r.control_id: r.reason for r in quarantine.collect()}
    assert set(reasons) == {2, 3, 4, 5} and reasons[3] == "cdu missing" and reasons[5] == "fan not 0 or 2"


def test_sensor_copies_keep_first_arrival(spark):
    t = dt.datetime(2021, 8, 1, 10, 0, 5)
    later = dt.datetime(2021, 8, 3)
    rows = [(10, 1, 7, t, 20.0, float("nan"), 15.0, later, "f.xlsx"),
            (11, 1, 7, t, 20.0, None, 15.0, dt.datetime(2021, 8, 1, 10, 5), "f.xlsx"),
            (12, 1, 7, t, 20.0, None, 15.0, dt.datetime(2021, 8, 1, 10, 5), "f.xlsx"),
            (13, 1, 7, t, 20.0, None, 15.0, dt.datetime(2021, 8, 1, 10, 1), "g.xlsx"),
            (14, 1, 7, dt.datetime(2021, 8, 1, 10, 0, 6), 20.0, None, 15.0, later, "f.xlsx")]
    df = spark.createDataFrame(rows, "reading_id long, site_id long, asset_id long, ts timestamp_ntz, oat double, "
                                     "oah double, sat double, ingested_at timestamp_ntz, source_file string")
    out = exports.clean_sensor_readings(df).collect()
    assert sorted(r.reading_id for r in out) == [11, 13, 14]
    assert all(r.oah is None for r in out)
    assert uuid.UUID(fresh_dir(spark, "x").rsplit("/", 1)[1])
