"""Operators on single documents, compared with plain Python on small and odd rows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marginlens.llm.byte_bpe import Stream, Tokenizer, decode_ids, encode_texts, read_ranks, stitch
from marginlens.llm.personal_data import find_personal_data, fit_tagger, passes_luhn, pattern_spans, span_tags, windows
from marginlens.llm.quality_classifier import HashedLogistic, classify_quality
from marginlens.llm.quality_rules import MONOTONE, BoostedTrees, judge_quality
from marginlens.llm.sequence_tagger import SequenceTagger
from marginlens.llm.source_mixing import mix_sources
from marginlens.llm.url_filters import LANGUAGE_RULES, filter_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None, "", " \t\n", "one", "a b c a b c", "x\nx\n\nx \n# * $", "é 漢字 ß\x85y\u2028z", "A!! " * 80, "word " * 30_000,
    "the same line\nthe same line\nthe other line", "don't we'll  'r\n\n\n  end ", "n" * 5_000,
]


def documents(spark, texts=TEXTS, source="s"):
    rows = [(i, t, source, "kept as it is") for i, t in enumerate(texts)] + [(None, "no id", None, None), (3, "one", source, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, extra string")


def test_quality_counts_and_clashing_columns(spark):
    trees = BoostedTrees.fit(np.zeros((1, len(MONOTONE))), np.ones(1), np.array(list(MONOTONE.values())))
    docs = documents(spark).withColumnRenamed("extra", "Kept")
    found = judge_quality(docs, trees).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        text = row["text"] or ""
        words = WORD.findall(text)
        windows_ = list(zip(words, words[1:], words[2:]))
        counts, covered = Counter(windows_), set()
        for i, w in enumerate(windows_):
            covered |= {i, i + 1, i + 2} if counts[w] > 1 else set()
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(0)
    x = rng.random((4_000, 3))
    y = ((x[:, 0] > 0.6) | (x[:, 1] > 0.8)).astype(float)
    trees = BoostedTrees.fit(x[:3_000], y[:3_000], np.array([1, 0, -1]))
    assert ((trees.score(x[3_000:]) > 0.5) == y[3_000:]).mean() > 0.97
    for feature, sign in ((0, 1), (2, -1)):
        grid = np.repeat(x[:50], 30, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 30), 50)
        assert (sign * np.diff(trees.raw(grid).reshape(50, 30), axis=1) >= -1e-9).all()


def test_classifier_separates_held_out_texts(spark):
    rng = np.random.default_rng(1)
    good, bad = [f"g{i}" for i in range(30)], [f"b{i}" for i in range(30)]
    labels = rng.integers(0, 2, 400)
    texts = [" ".join(rng.choice(good if y else bad, 20)) for y in labels]
    model = HashedLogistic.fit(pa.array(texts[:300]), labels[:300].astype(float))
    rows = classify_quality(documents(spark, [*texts[300:], None, ""]), model).orderBy("doc_id").collect()
    right = [r["predicted"] == labels[300 + r["doc_id"]] for r in rows if r["doc_id"] is not None and 3 < r["doc_id"] < 100]
    assert np.mean(right) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_tokens_round_trip(spark):
    ranks = read_ranks()
    plain = Tokenizer(ranks).bpe
    texts = [*TEXTS, "many words, don't stop. " * 6_000]
    for row in decode_ids(encode_texts(documents(spark, texts), ranks), ranks).collect():
        text = row["text"] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(text)
        assert hashlib.sha256(row["decoded"]).digest() == hashlib.sha256(text.encode()).digest()


def test_chunks_of_any_size_are_stitched():
    bpe, rng = Tokenizer(read_ranks()), np.random.default_rng(3)
    parts = ["a", "b'll ", "'re", " ", "  ", "\n\n", "é", "漢", "22", "!", "'v", "x" * 50, " " * 40]
    for _ in range(500):
        text = "".join(rng.choice(parts, rng.integers(1, 50)))
        chunk, overlap = rng.integers(3, 20), rng.integers(1, 12)
        streams = [Stream.of(i, text[i : i + chunk + overlap], bpe) for i in range(0, len(text), int(chunk))]
        assert stitch(streams, bpe) == np.array(bpe.bpe.encode_ordinary(text), "<u4").tobytes()


def card(rng) -> str:
    """An invented number that passes the check."""
    digits = "4" + "".join(map(str, rng.integers(0, 10, 14)))
    return next(digits + str(d) for d in range(10) if passes_luhn(digits + str(d)))


def invented(rng) -> str:
    """A text with made-up personal data."""
    data = [
        f"u{rng.integers(99)}.x@mail{rng.integers(9)}.example.com", ".".join(map(str, rng.integers(1, 255, 4))),
        card(rng), f"+1 (555) 555-{rng.integers(1000, 9999)}",
    ]
    return " ".join("".join(rng.choice(list("aeinrst"), 5)) if rng.random() < 0.9 else rng.choice(data) for _ in range(60))


def test_tagger_finds_spans_in_held_out_texts(spark):
    rng = np.random.default_rng(4)
    tagger = fit_tagger([invented(rng) for _ in range(150)], steps=200)
    right = total = 0
    for _ in range(30):
        text = invented(rng)
        starts, rows = windows(text)
        tags = tagger.decode(rows)[:, 16:48].ravel()
        places = (starts[:, None] + np.arange(32)).ravel()
        truth = span_tags(len(text) + 64, pattern_spans(text)[0])[places]
        right, total = right + ((tags == truth) & (truth > 0)).sum(), total + (truth > 0).sum()
    assert right / total > 0.9
    texts = [None, "", "mail a.b@c.example.org or 10.0.0.1, 300.1.1.1", "call +44 20 7946 0000 now", "@" * 3_000, "1" * 3_000]
    found = {r["doc_id"]: r for r in find_personal_data(documents(spark, texts), tagger).filter("doc_id is not null").collect()}
    assert found[0]["pattern_spans"] == found[1]["spans"] == ""
    assert found[2]["pattern_spans"] == "email:5:22,ip:26:34"


def test_tagger_adds_numbers_in_other_spellings(spark):
    rng = np.random.default_rng(4)
    tagger = fit_tagger([invented(rng) for _ in range(150)])
    # Made-up numbers: phones without plus sign, a card with dots; then one that fails its check, and a date.
    texts = ["aein rstai (555) 555-1234 naeit", "sania 1 (555) 555-9876 etrin", "tarin 4111.1111.1111.1111 seian"]
    texts += ["aeits 4111 1111 1111 1112 niras", "ranit 2024-01-15 aesti"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in find_personal_data(docs, tagger).collect()}
    assert [found[i]["pattern_spans"] for i in range(5)] == [""] * 5
    assert [found[i]["spans"] for i in range(5)] == ["phone:11:25", "phone:6:22", "card:6:25", "", ""]


def test_tagger_gradients():
    tagger, rng = SequenceTagger(5, 3, 4), np.random.default_rng(0)
    rows, tags = rng.integers(0, 5, (3, 7)), rng.integers(0, 3, (3, 7))
    slopes = tagger.gradients(rows, tags)[1]
    for name, weights in tagger.parameters.items():
        at = tuple(rng.integers(0, s) for s in weights.shape)
        losses = []
        for step in (1e-5, -2e-5):
            weights[at] += step
            losses.append(tagger.gradients(rows, tags)[0])
        weights[at] += 1e-5
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6)


def test_url_rules(spark):
    urls = [
        None, "no scheme", "http://Example.NET/en/1", "http://a.example.net/de/", "https://x.org/fr/?a#b", "http://net", "http://net/",
        "http://example.com/de/x", "http://notexample.com/de/x", "a://b://c/", "http://internet/x",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    rules = spark.createDataFrame(LANGUAGE_RULES, "rule string, verdict string")
    rows = filter_urls(pages, rules).orderBy("page_id").collect()
    expected = [None, None, "example.net/en/", "net/", "org/fr/", None, "net/", "example.com/de/", None, None, None]
    assert [r["rule"] for r in rows[::2]] == expected == [r["rule"] for r in rows[1::2]]
    assert [r["verdict"] for r in rows[::2]] == ["block" if e in ("net/", "example.com/de/") else "allow" for e in expected]
    assert (rows[4]["host"], rows[4]["path"]) == ("example.net", "/en/1")


def test_mix_reaches_its_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "w " * int(rng.integers(0, 40)), s) for i, s in enumerate(rng.choice(["a", "b", "c", "d"], 2_000, p=[0.7, 0.1, 0.1, 0.1]))]
    docs = spark.createDataFrame([*rows, (None, None, None), (9_999, "", None)], "doc_id long, text string, source string")
    found = mix_sources(docs).toPandas()
    assert found["size"].sum() * 1.5 == pytest.approx(found.groupby("source")["target"].first().sum())
    for _, group in found.groupby("source"):
        assert abs((group["size"] * group["copies"]).sum() - group["target"].iloc[0]) <= 40
        assert group["target"].iloc[0] <= 2 * group["source_size"].iloc[0] + 1e-6
    assert found["copies"].between(0, 2).all() and len(found) == 2_002
    assert mix_sources(docs.limit(0)).count() == 0
