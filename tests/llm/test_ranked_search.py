"""Ranked search against a plain scoring of every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from marginlens.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, top=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, words in wanted.items():
        scored = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in words if t in c
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1):
            out.append((item, rank, doc_id, -score))
    return sorted(out, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def invented(seed, n_docs, n_items):
    """Texts of made-up words, some very common, with copies, odd marks and empty rows."""
    rng = np.random.default_rng(seed)
    words = [f"W{i}" for i in range(60)] + ["É", "é", "naïve", "Straße", "x_y", "a-b", " ", "\x00q"]
    chance = 1 / np.arange(1, len(words) + 1)

    def text(size):
        return " ".join(rng.choice(words, size, p=chance / chance.sum()))

    docs = [(i, text(rng.integers(0, 40))) for i in range(n_docs)]
    docs += [(n_docs + i, docs[3][1]) for i in range(25)] + [(None, docs[5][1]), (7, docs[7][1]), (-1, None), (-2, "?! "), (-3, "")]
    items = [(i, text(rng.integers(1, 15))) for i in range(n_items)]
    return docs, [*items, (n_items, None), (n_items + 1, "..."), (0, "w3 w59"), (None, "w1 w2"), (n_items + 2, "nowhere")]


@pytest.mark.parametrize("passes", [1, 3])
def test_ranks_like_a_plain_search(spark, monkeypatch, passes):
    docs, items = invented(1, 400, 30)
    monkeypatch.setattr(rs, "QUERY_BYTES", 10**6 if passes == 1 else sum(len((t or "").encode()) for _, t in items) // passes + 1)
    left = spark.createDataFrame([(*d, "other") for d in docs], "doc_id long, text string, item_id string").repartition(5)
    right = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int")
    found = [tuple(r) for r in rs.rank_documents(left, right).collect()]
    assert sorted(found, key=lambda r: (r[0] is None, r[0] or 0, r[1])) == expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rs.rank_documents(docs.limit(0), items).collect() == []
    assert rs.rank_documents(docs, items.limit(0)).collect() == []


def test_shared_sums_add_every_term_once():
    rng = np.random.default_rng(2)
    common = rng.permutation(40)[:12]
    lists = [np.unique(np.concatenate((common, rng.integers(0, 200, n)))) for n in rng.integers(0, 30, 50)] + [np.array([5])]
    rounds, sums = rs.share_sums(lists, 200)
    held = [Counter([t]) for t in range(200)]
    for a, b in rounds:
        held += [held[i] + held[j] for i, j in zip(a, b, strict=True)]
    assert [held[s] for s in sums] == [Counter(t.tolist()) for t in lists]
    apart = sum(len(t) - 1 for t in lists)
    assert len(held) - 200 < 0.8 * apart
