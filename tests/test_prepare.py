"""The stage report against the preparation itself, stage by stage."""

import pytest

from ahuflow.plans import prepare
from ahuflow.sources.tables import read_table
from tests.conftest import table_dirs


@pytest.mark.parametrize("base_dir", table_dirs())
@pytest.mark.parametrize("sheet", ["on_off", "origin"])
def test_stage_report(spark, base_dir, sheet):
    sensors, controls = read_table(spark, base_dir, "sensor_log"), read_table(spark, base_dir, "control_log")
    lo, hi = prepare.study_window(prepare.STUDY_FIRST_DAY, prepare.STUDY_LAST_DAY)
    minutes = prepare.sensor_minutes(sensors)
    acts = prepare.control_sheet(controls, sheet).withColumnRenamed("ts", "minute")
    joined = minutes.join(acts, ["asset_id", "minute"])
    complete = prepare.aligned_field(sensors, controls, sheet)
    kept = [sensors.count(), sensors.where((sensors.ts >= lo) & (sensors.ts < hi)).count(), minutes.count(), joined.count(),
            complete.count(), prepare.labelled_field(complete).count()]
    lost = [0, kept[0] - kept[1], kept[1] - kept[2], minutes.join(acts, ["asset_id", "minute"], "left_anti").count(),
            kept[3] - kept[4], kept[4] - kept[5]]
    got = prepare.stage_counts(sensors, controls, sheet).orderBy("stage_order").collect()
    assert [r["rows"] for r in got] == kept and [r.dropped for r in got] == lost and min(lost[1:]) > 0


def test_stage_report_of_no_rows(spark, sf0001):
    sensors, controls = read_table(spark, sf0001, "sensor_log"), read_table(spark, sf0001, "control_log")
    got = prepare.stage_counts(sensors.where("false"), controls, "origin").collect()
    assert len(got) == 6 and all(r["rows"] == r.dropped == 0 for r in got)
