"""Incremental scores after every batch against the whole preparation of the same readings."""

import datetime as dt
import random

import numpy as np
import pytest

from ahuflow.operators.network import Layer, Network
from ahuflow.operators.scaling import Ranges
from ahuflow.plans.prepare import FieldRanges
from ahuflow.session import fresh_dir
from ahuflow.sources.tables import SENSOR_LOG
from ahuflow.streaming import scoring
from ahuflow.streaming.common import read_batches


def made_up_logs(minutes=600):
    """Made-up readings in batches of arrival, some of them late, and a control row for every minute."""
    rng = random.Random(7)
    start = dt.datetime(2021, 8, 1)
    readings, controls = [], []
    for asset in (1, 2):
        for i in range(minutes):
            ts = start + dt.timedelta(minutes=i * (1 if asset == 1 else 15), seconds=rng.randrange(-20, 20))
            oat = None if rng.random() < 0.05 else round(rng.uniform(20, 30), 2)
            batch = min(i // 150 + (rng.random() < 0.03) * rng.randrange(1, 4), 4)
            readings.append((batch, (len(readings) + 1, 1, asset, ts, oat, 60.0, round(rng.uniform(14, 18), 2), ts, "f")))
            if rng.random() < 0.03:
                again = (len(readings) + 1, 1, asset, ts - dt.timedelta(seconds=3), None, 60.0, 15.0, ts, "f")
                readings.append((min(batch + 2, 4), again))
            if rng.random() < 0.97:
                minute = start + dt.timedelta(minutes=i * (1 if asset == 1 else 15))
                controls.append((len(controls), asset, "origin", minute, float(rng.randrange(5)), 2.0))
    return readings, controls


def test_every_batch_equals_the_whole(spark):
    readings, controls = made_up_logs()
    controls = spark.createDataFrame(controls, "control_id long, asset_id long, sheet string, ts timestamp_ntz, cdu double, fan double").cache()
    ranges = FieldRanges(Ranges({"cdu": (0.0, 4.0), "fan": (0.0, 2.0), "oat": (20.0, 30.0), "oah": (50.0, 70.0)}), Ranges({"sat": (10.0, 20.0)}))
    net = Network("n", [Layer(np.array([[0.1], [0.2], [0.3], [0.4]]), np.array([0.05]), "linear")])
    out = fresh_dir(spark, "scores")
    handle = scoring.batch_handler(out, controls, net, ranges)
    sizes = []
    for number in range(5):
        batch = spark.createDataFrame([r for b, r in readings if b == number], SENSOR_LOG)
        handle(batch, number)
        if number == 3:
            handle(batch, number)  # A replay after a failure.
        seen = spark.createDataFrame([r for b, r in readings if b <= number], SENSOR_LOG)
        want = {(r.asset_id, r.ts): (r.label, pytest.approx(r.pred)) for r in scoring.score_rows(seen, controls, net, ranges).collect()}
        got = {(r.asset_id, r.ts): (r.label, r.pred) for r in scoring.scored_table(spark, out).collect()}
        assert got == want and len(got) > 100
        sizes.append(len(got))
    log = read_batches(spark, f"{out}/scored", scoring.SCORED)
    assert log.count() < 2 * sizes[-1] < sum(sizes)
    handle(spark.createDataFrame([], SENSOR_LOG), 5)
    assert scoring.scored_table(spark, out).count() == sizes[-1]


def test_a_batch_prepares_only_control_rows_that_it_can_need(spark, monkeypatch):
    start = dt.datetime(2021, 8, 1)
    minutes = [start + dt.timedelta(minutes=i) for i in range(200)]
    controls = spark.createDataFrame([(i, 1, "origin", ts, 1.0, 2.0) for i, ts in enumerate(minutes)],
                                     "control_id long, asset_id long, sheet string, ts timestamp_ntz, cdu double, fan double")
    ranges = FieldRanges(Ranges({c: (0.0, 100.0) for c in ("cdu", "fan", "oat", "oah")}), Ranges({"sat": (0.0, 100.0)}))
    net = Network("n", [Layer(np.array([[0.1], [0.2], [0.3], [0.4]]), np.array([0.05]), "linear")])
    prepared, original = [], scoring.score_rows

    def noted(sensors, acts, *others):
        prepared.append(sorted(r.ts for r in acts.select("ts").collect()))
        return original(sensors, acts, *others)

    monkeypatch.setattr(scoring, "score_rows", noted)
    handle = scoring.batch_handler(fresh_dir(spark, "scores"), controls, net, ranges)
    for number, (lo, hi) in enumerate([(0, 60), (60, 100)]):
        handle(spark.createDataFrame([(i, 1, 1, minutes[i], 25.0, 60.0, 15.0, minutes[i], "f") for i in range(lo, hi)], SENSOR_LOG), number)
    # Of the first 60 rows 50 have a label; the tenth of them from the end is row 40.
    assert prepared == [minutes[:60], minutes[40:100]]
