"""Collocations and repeated paths against counts of every run of words."""

import random
import re
from collections import Counter

import pytest

from ahuflow.llm import jobs, phrases
from ahuflow.llm.tables import table
from tests.llm.conftest import ODD


def counted(docs):
    """Occurrences of all runs of one to four words, by language and run."""
    found = Counter()
    for lang, text in docs:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                found.update((lang or "und", *run) for run in zip(*(words[i:] for i in range(size))))
    return found


def by_hand(docs, least=30, top=2000):
    found, out = counted(docs), {}
    frequent = {run: a for run, a in found.items() if len(run) > 2 and a >= least}
    swallowed = set()
    for (lang, *words), a in frequent.items():
        for size in range(2, len(words)):
            for at in range(len(words) - size + 1):
                inner = (lang, *words[at:at + size])
                if 100 * a >= 80 * found[inner]:
                    swallowed.add(inner)
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in swallowed:
            cuts = [(2_000_000 * a // (found[lang, *words[:k]] + found[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), found[lang, *words[:k]], found[lang, *words[k:]]))
    totals = Counter()
    for run, a in found.items():
        if len(run) == 2:
            totals[run[0]] += a
    return sorted((lang, rank, p.decode(), -a, l, r, totals[lang], -s)
                  for lang, rows in out.items() for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1))


def test_collocations_of_documents(spark, sf001):
    docs = [tuple(r) for r in table(spark, sf001, "documents").select("lang", "text").collect()]
    want = by_hand(docs)
    assert sorted(map(tuple, jobs.phrase_collocations(spark, sf001).collect())) == want and len(want) > 200


@pytest.mark.parametrize("slots", [1 << 26, 1 << 15])
def test_small_vocabulary(spark, monkeypatch, slots):
    monkeypatch.setattr(phrases, "SLOTS", slots)
    monkeypatch.setattr(phrases, "RUN", 50)
    monkeypatch.setattr(phrases, "KNOWN", 20)
    rng = random.Random(3)
    passage = "one Two three four five six seven\teight nine ten eleven"
    parts = ["a", "b", "c", "a b", "É é", ".", "\n", "漢字", "  ", "it's", passage, "z z z z z z"]
    docs = [(rng.choice(["x", None, "und"]), " ".join(rng.choices(parts, k=rng.randrange(0, 60)))) for _ in range(150)] + [("x", None), ("x", "")]
    frame = spark.createDataFrame([(*r, 1, "q") for r in docs], "lang string, text string, size int, phrase string")
    assert sorted(map(tuple, phrases.collocations(frame).collect())) == by_hand(docs)
    assert sorted(map(tuple, phrases.collocations(frame, top=3).collect())) == by_hand(docs, top=3)
    paths = {r.phrase for r in phrases.repeated_paths(frame)[0].collect()}
    assert any("two three four five six seven eight nine ten" in p for p in paths)


def test_unusual_rows(spark, odd_docs, no_docs):
    want = by_hand([(s, t) for _, t, s in ODD])
    assert sorted(map(tuple, phrases.collocations(odd_docs, lang_col="found").collect())) == want and want
    assert phrases.collocations(no_docs, lang_col="found").count() == 0
