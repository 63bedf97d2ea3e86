"""Plan shape: pushdown and pruning reach the scan, no row-at-a-time Python, bounded windows."""

from ahuflow.plans import basics, quality, scoring
from ahuflow.plans.prepare import aligned_field
from ahuflow.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prepared_scan_is_pruned_and_filtered(spark, sf001):
    aligned = aligned_field(read_table(spark, sf001, "sensor_log"), read_table(spark, sf001, "control_log"), "origin")
    text = plan(aligned)
    sensor_scans = [line for line in text.splitlines() if "sensor_log" in line and "FileScan" in line]
    assert sensor_scans
    for line in sensor_scans:
        assert "PushedFilters: [IsNotNull(ts)" in line or "GreaterThanOrEqual(ts" in line
        assert "ingested_at" not in line.split("ReadSchema")[1] and "source_file" not in line.split("ReadSchema")[1]


def test_no_row_at_a_time_python(spark, sf001):
    for df in (scoring.scorecard(spark, sf001), quality.sensor_gap_report(spark, sf001),
               basics.lead_target_table(spark, sf001), basics.hold_actions_table(spark, sf001)):
        text = plan(df)
        assert "BatchEvalPython" not in text


def test_series_windows_are_bucketed(spark, sf001):
    text = plan(basics.lead_target_table(spark, sf001))
    row_number_windows = [line for line in text.splitlines() if "row_number()" in line and "Window [" in line]
    assert row_number_windows and all("_b0" in line for line in row_number_windows)


def test_scoring_uses_arrow_batches(spark, sf001):
    assert "ArrowEvalPython" in plan(scoring.scorecard(spark, sf001))


def test_leads_read_the_sensor_log_twice(spark, sf001):
    assert 1 <= plan(basics.lead_target_table(spark, sf001)).count("FileScan parquet") <= 2
