"""Ranked search against scores computed for every document."""

import math
import re
from collections import Counter

import pytest

from ahuflow.llm import jobs, search
from ahuflow.llm.tables import table
from tests.llm.conftest import LONG, ODD


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, top=10):
    """``(item_id, rank, doc_id, score)`` by scoring every document for every item."""
    counts = [(i, Counter(words(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, n_words = sum(map(bool, sizes)), sum(sizes)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        asked, found = words(text), []
        for (doc, c), n in zip(counts, sizes):
            score = 0
            for term in asked:
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                    m = 100 - 75 + 75 * n * n_docs // n_words
                    score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
            if score > 0:
                found.append((-score, doc is not None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=str)


def rows(result):
    return sorted(map(tuple, result.collect()), key=str)


@pytest.mark.parametrize("block,queries", [(1 << 16, 2048), (64, 7)])
def test_ranks_of_all_documents(spark, sf0001, monkeypatch, block, queries):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "QUERIES", queries)
    docs, items = table(spark, sf0001, "documents"), table(spark, sf0001, "benchmark")
    want = by_hand([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert rows(search.search(docs, items)) == want
    if block > 64:
        assert rows(jobs.benchmark_search(spark, sf0001)) == want


def test_ties_repeats_and_odd_rows(spark, odd_docs, no_docs):
    texts = [(9, "some WORDS, some things"), (9, "some WORDS, some things"), (8, None), (7, ""), (None, "漢字 text id"), (6, LONG), (5, "absent")]
    items = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], "item_id long, text string, block int, term int")
    docs = odd_docs.unionByName(odd_docs).unionByName(odd_docs)
    want = by_hand([(i, t) for i, t, _ in ODD] * 3, texts)
    assert rows(search.search(docs, items)) == want and len(want) > 20
    for few in (1, 3):
        assert rows(search.search(docs, items, top=few)) == [r for r in want if r[1] <= few]
    assert search.search(no_docs, items).count() == 0 == search.search(docs, items.where("false")).count()
