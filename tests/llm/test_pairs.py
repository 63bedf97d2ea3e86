"""Operators that link documents or vectors, compared with brute force."""

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from ahuflow.llm import simhash, vectors
from ahuflow.llm.components import connected_components
from ahuflow.llm.tables import table
from tests.llm.conftest import ODD


def smallest_reachable(ids, linked):
    """Component of every row by repeated minima over a full link matrix."""
    label = np.array(ids)
    while True:
        new = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
        if (new == label).all():
            return label
        label = new


def test_components(spark):
    pairs = [(i, i + 1) for i in range(10, 60)] + [(5, 1), (1, 5), (7, 7), (None, 3), (100, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {1: 1, 5: 1, 100: 1}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_by_hand():
    import xxhash

    words = "one two three four five six".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(4)]
    want = sum((sum(h >> b & 1 for h in hashes) > 2) << b for b in range(64))
    assert simhash.simhash(" One  two\tTHREE four\nfive six ") == want
    assert simhash.simhash("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_long_text_is_hashed_in_runs(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(1000))
    whole = simhash.simhash(text)
    monkeypatch.setattr(simhash, "RUN", 64)
    assert simhash.simhash(text) == whole


def test_near_documents(spark, sf001, odd_docs, no_docs):
    docs = table(spark, sf001, "documents")
    rows = docs.select("doc_id", "text").toPandas()
    bits = np.array([simhash.simhash(t) for t in rows.text], np.uint64)
    want = smallest_reachable(rows.doc_id, np.bitwise_count(bits[:, None] ^ bits) <= 3)
    got = simhash.near_duplicates(docs).toPandas().set_index("doc_id")
    assert (got.component_id.loc[rows.doc_id].to_numpy() == want).all()
    assert (got.fingerprint.loc[rows.doc_id] == [f"{b:016x}" for b in bits.tolist()]).all()
    odd = simhash.near_duplicates(odd_docs).toPandas()
    assert len(odd) == len(ODD) and dict(zip(odd.doc_id, odd.component_id))[5] == 1
    assert simhash.near_duplicates(no_docs).count() == 0


def test_every_near_fingerprint_is_found(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 300)
    near = [int(b) ^ sum(1 << int(i) for i in rng.choice(63, rng.integers(1, 6), replace=False)) for b in base]
    bits = np.unique(np.concatenate([base, near]))
    got = simhash.near_fingerprints(spark.createDataFrame(pd.DataFrame({"bits": bits})))
    a, b = np.nonzero(np.triu(np.bitwise_count(bits[:, None] ^ bits) <= 3, 1))
    assert {tuple(r) for r in got.collect()} == {(int(bits[i]), int(bits[j])) for i, j in zip(a, b)}


def test_near_vectors(spark, monkeypatch):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((700, 32))
    close = base[:500] + rng.standard_normal((500, 32)) * rng.uniform(0.05, 0.5, (500, 1))
    group = base[0] + rng.standard_normal((300, 32)) * 0.15
    x = np.concatenate([base, close, group, base[:5] * 2, base[5:9]])
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0]]
    rows = [*enumerate(x.tolist()), *enumerate(odd, len(x))]
    monkeypatch.setattr(vectors, "TILE", 64)
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, node int")
    got = vectors.near_duplicates(frame, rows_per_filter=100).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert (got.n_links[:len(x)] == linked.sum(axis=1) - 1).mean() > 0.999
    assert (got.component_id[:len(x)] == smallest_reachable(range(len(x)), linked)).mean() > 0.999
    assert got.n_links[len(x):].tolist() == [0] * 6 + [1, 1]
    assert (got.kept == (got.index == got.component_id)).all()
    assert vectors.near_duplicates(frame.where("false")).count() == 0


@pytest.mark.parametrize("rows", [10**6, 10**9])
def test_few_links_are_missed_at_any_size(rows):
    """Pairs of cosine 0.95, with as many filters as that many vectors have."""
    rng, count = np.random.default_rng(3), 20_000
    a, b = rng.standard_normal((2, count, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    filters = rows * 3 / 256
    cap = vectors.CapFilters(64, filters, vectors.codes_for(filters), 3, 7)
    x, y = (cap.passed(v).reshape(count, -1, 3, 1) for v in (a, b))
    met = (x == y.swapaxes(2, 3)).any(axis=(1, 2, 3))
    assert (~met).sum() <= 2


def test_pipeline_stages(spark, sf001, tokenizers):
    docs = table(spark, sf001, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        assert 0.6 * len(ids) < kept.count() <= len(ids)
    last = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in last.collect()} < ids


def test_pipeline_stages_on_odd_rows(spark, sf001, tokenizers):
    rows = [(i, t, "en", s, 1) for i, t, s in ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() in (len(rows), len(rows) - 4)
        assert stage(spark, docs.where("false"), sf001).count() == 0


def test_rows_of_one_id_are_told_apart(spark, sf001):
    copy = " ".join(f"word{i}" for i in range(40))
    rows = [(1, copy), (2, copy), (2, "another text of its own " * 9), (None, copy), (None, "a text without an id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()
    assert sorted(r.text for r in kept) == sorted({t for _, t in rows})
