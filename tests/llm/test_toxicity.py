"""Toxicity on made-up texts whose bad sentences are known, and against a plain noisy-or."""

import re

import numpy as np
import pyarrow as pa
import pytest

from marginlens.llm import toxicity as tx
from marginlens.llm.text import blocks

BAD = ["blarg", "Zonkel", "quibbet"]


def invented(seed, n):
    """Made-up texts; half of them hold two sentences with an invented bad word."""
    rng = np.random.default_rng(seed)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st", "m")]
    rows = []
    for i in range(n):
        lines = [" ".join(rng.choice(words, rng.integers(2, 9))) + rng.choice([".", "!", "?\n"]) for _ in range(rng.integers(3, 30))]
        toxic = i % 2
        for at in rng.choice(len(lines), 2 * toxic, replace=False):
            lines[at] = f"{rng.choice(words)} {rng.choice(BAD)}{rng.choice(['', 's', 'ing'])}, {lines[at]}"
        rows.append((i, " ".join(lines), toxic))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = invented(1, 600)
    return tx.SentenceModel.fit(pa.array([r[1] for r in rows]), np.array([r[2] for r in rows], float))


def test_finds_held_out_texts_and_their_bad_sentences(spark, model):
    rows = invented(2, 300) + [(-1, None, 0), (-2, "", 0), (-3, " \n . !", 0)]
    docs = spark.createDataFrame([(*r, "extra", 0.0) for r in rows], "doc_id long, text string, toxic int, predicted string, SCORE double")
    judged = tx.score_toxicity(docs, model).collect()
    assert len(judged) == len(rows)
    assert np.mean([r.predicted == r.toxic for r in judged]) > 0.97
    assert {r.score for r in judged if r.doc_id < 0} == {0.0}
    texts, bad = {r[0]: r[1] for r in rows}, re.compile("|".join(BAD))
    found = tx.toxic_sentences(docs, model).collect()
    assert np.mean([bool(bad.search(r.text)) for r in found]) > 0.97
    assert len(found) > 0.9 * sum(bool(bad.search(s)) for t in texts.values() for s in re.split(r"(?<=[.!?])\s|\n", t or ""))
    for r in found:
        assert r.text in texts[r.doc_id] and r.score >= 0.5


def test_score_is_the_noisy_or_of_sentences(model):
    texts = [t for _, t, _ in invented(3, 20)] + ["", "one", "a.b c. d", None, "x\n\n\ny! "]
    scores = np.concatenate([model.score(b) for b in blocks(pa.array(texts))])
    for text, score in zip(texts, scores, strict=True):
        clean = 1.0
        for sentence in re.split(r"(?<=[.!?])(?=\s)|(?<=\n)", text or ""):
            if re.search(r"\w", sentence):
                (block,) = blocks(pa.array([sentence]))
                owner, slots = tx.features(tx.Block(block.data, block.offsets, tx.GAPS))
                clean *= 1 - 1 / (1 + np.exp(-(model.intercept + model.weights[slots].sum())))
        assert score == pytest.approx(1 - clean, abs=1e-6)


def test_tables_without_rows_or_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, None)], "doc_id long, quality int, toxic int")
    model = tx.fit_toxicity(docs, labels)
    assert [r.predicted for r in tx.score_toxicity(docs, model).collect()] == [0, 0]
    assert tx.score_toxicity(docs.limit(0), model).collect() == []
    assert tx.toxic_sentences(docs.limit(0), model).collect() == []
