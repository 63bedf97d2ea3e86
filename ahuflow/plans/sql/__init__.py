"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes one job's result from the input tables registered as views under
their own names.  ``{{name}}`` inside a file stands for the text of ``name.sql`` as a
subquery.  NaN is detected through the text form of a value because DuckDB folds
``isnan`` using Parquet statistics, which exclude NaN.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + load(m.group(1)) + ")", text)


def names() -> list:
    return sorted(p.stem for p in HERE.glob("*.sql"))
