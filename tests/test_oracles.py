"""Jobs compared with their reference SQL (DuckDB) on the sf0.01 tables and on the odd tables."""

import pytest

from ahuflow.plans import basics, quality, scoring, sql
from tests.conftest import assert_same_rows, duck, table_dirs


@pytest.mark.parametrize("base_dir", table_dirs())
def test_persistence_errors_match_reference_sql(spark, base_dir):
    exp = duck(base_dir).sql(sql.load("persistence_errors")).df()
    cv = basics.cv_rmse_table(spark, base_dir).toPandas()
    nm = basics.nmbe_table(spark, base_dir).toPandas()
    assert_same_rows(cv, exp[["asset_id", "n", "cv_rmse"]], ["asset_id"])
    assert_same_rows(nm, exp[["asset_id", "n", "nmbe"]], ["asset_id"])


def test_network_predictions_match_reference_sql(spark, sf001):
    from ahuflow.operators.network import stack_predictions
    from ahuflow.plans.prepare import SCALED
    ranges = scoring.stored_field_ranges(spark, sf001)
    nets = scoring.valid_networks(spark, sf001)
    test = scoring.full_test_rows(spark, sf001).select("asset_id", "ts", "label", *SCALED)
    scored = scoring.attach_predictions(test, nets, ranges)
    got = stack_predictions(scored, list(nets), ["asset_id", "ts", "label"], prefix="_p_", value_col="pred")
    exp = duck(sf001).sql(sql.load("network_scores_full_test")).df()
    assert_same_rows(got.toPandas(), exp, ["asset_id", "ts", "model_name"], rel=1e-9, abs_tol=1e-9)
