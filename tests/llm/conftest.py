import os

import pytest

# Rows with the usual faults: nulls, empty and repeated texts, a repeated id, a very long text.
LONG = "word other thing. " * 20_000
ODD = [(1, "some plain words stand here", "x"), (2, None, None), (3, "", "y"), (4, "   \n ", "y"), (None, "a text without an id", "z"),
       (5, "some plain words stand here", "x"), (6, LONG, "x"), (6, LONG, "x"), (7, "ünï ¿ 漢字 🙂", "y")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with clashing extra columns that operators must not mistake for their own."""
    rows = [(i, t, s, 0, 0, "k", 0) for i, t, s in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, bits int, node int, kind string, row int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder")
    return folder
