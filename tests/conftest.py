import math
import os
import sys
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from ahuflow.session import checkpoint_root

TABLES = ["sensor_log", "control_log", "run_rows", "run_states", "assets", "action_space", "model_layers",
          "scaler_ranges"]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]").appName("ahuflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


def table_dirs():
    root = data_root()
    dirs = [root / "sf0.01"]
    odd = root.parent / "odd" if not (root / "odd").exists() else root / "odd"
    if odd.exists():
        dirs.append(odd)
    return [str(d) for d in dirs]


def duck(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x.item() if isinstance(x, np.generic) else x) for x in v]
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "year") and not isinstance(v, pd.Timestamp):
        return pd.Timestamp(v)
    return v


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, key, rel: float = 1e-9, abs_tol: float = 1e-9,
                     cols=None):
    """Rows match one to one by ``key``; floats within tolerance, NULL and NaN alike."""
    cols = cols or list(got.columns)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    g = got[cols].sort_values(key, kind="mergesort").reset_index(drop=True)
    e = exp[cols].sort_values(key, kind="mergesort").reset_index(drop=True)
    for c in cols:
        for i, (a, b) in enumerate(zip(g[c].tolist(), e[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, f"{c} row {i}: {a!r} vs {b!r}"
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), f"{c} row {i}: {a} vs {b}"
            else:
                assert a == b, f"{c} row {i}: {a!r} vs {b!r}"
