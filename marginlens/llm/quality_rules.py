"""Quality rules: gradient-boosted trees over document statistics.

`document_statistics` describes a whole text by numbers, `BoostedTrees` learns
from them which documents are worth keeping, and `judge_quality` applies fixed
limits and the trees.  Trees are stored as flat numpy arrays of nodes, so a
batch of documents goes down all trees together.  Features named in `MONOTONE`
can only lower (-1) or raise (+1) a score as they grow.

Null and blank texts have no words: they fail the fixed limits.  Copies get equal
verdicts.  An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.llm.text import Block, distinct, mix, window_hash, with_columns

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Labelled documents that a model learns from, at most.
TRAIN_ROWS = 6_000
#: A document is rejected below this chance of good quality.
KEEP_FROM = 0.3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares that the trees read, and the direction in which each may move a score.
MONOTONE = {
    "log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
    "upper_share": -1, "punctuation_share": -1, "digit_share": 0, "distinct_share": 0, "words_per_line": 0,
    "pipe_share": -1, "shout_share": -1,
}


def _mask(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS, DIGITS, SHOUT = _mask("#*$%&|<>"), _mask("0123456789"), _mask("!?")
UPPER = _mask("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
PUNCTUATION = _mask("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks the entries whose hash occurs twice or more in their own text."""
    key = mix(hashes + owner.astype(np.uint64))
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(key), bool)
    at = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
    return twice[at] == key


def _distinct(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each text has."""
    return np.bincount(distinct(owner, hashes)[0], minlength=n)


def document_statistics(block: Block) -> dict[str, np.ndarray]:
    """Exact counts (`COUNTS`) and the features in `MONOTONE`, for each text."""
    n, data, words = block.n, block.data, np.diff(block.words)
    whole = (data & 0xC0) != 0x80  # the first byte of each code point
    chars = block.count(whole & block.filled)
    symbols = block.count(SYMBOLS[data])
    hashes, owner = block.word_hashes(), np.repeat(np.arange(n), words)

    windows = window_hash(hashes, 3)
    inside = owner[: len(windows)] == owner[2:] if len(owner) > 2 else np.zeros(0, bool)
    found = np.flatnonzero(inside)[_repeats(owner[: len(windows)][inside], windows[inside])]
    covered = np.zeros(len(hashes), bool)
    for i in range(3):
        covered[found + i] = True
    repeated = np.bincount(owner[covered], minlength=n)

    cut = np.unique(np.concatenate((np.flatnonzero(data == 10) + 1, block.offsets))).astype(np.int64)
    starts, ends = cut[:-1], cut[1:].copy()
    ends -= data[ends - 1] == 10
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[filled], ends[filled]
    lines = block.owner(starts)
    n_lines = np.bincount(lines, minlength=n)
    duplicates = n_lines - _distinct(lines, block.hashes(starts, ends), n)

    some, size = np.maximum(words, 1), np.maximum(chars, 1)
    return {
        "n_words": words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": duplicates,
        "n_repeat_words": repeated, "log_words": np.log1p(words), "chars_per_word": chars / some,
        "symbols_per_word": symbols / some, "dup_line_share": duplicates / np.maximum(n_lines, 1),
        "repeat_share": repeated / some, "upper_share": block.count(UPPER[data]) / size,
        "punctuation_share": block.count(PUNCTUATION[data]) / size, "digit_share": block.count(DIGITS[data]) / size,
        "distinct_share": _distinct(owner, hashes, n) / some, "words_per_line": words / np.maximum(n_lines, 1),
        "pipe_share": block.count(data == ord("|")) / some, "shout_share": block.count(SHOUT[data]) / some,
    }


@dataclass
class BoostedTrees:
    """Trees of one depth as arrays of (tree, node); node i has the children 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality for each row of `x`."""
        trees, inner = self.feature.shape
        at = np.zeros((len(x), trees), np.int64)
        tree = np.arange(trees)
        for _ in range(int(np.log2(inner + 1))):
            right = x[np.arange(len(x))[:, None], self.feature[tree, at]] > self.threshold[tree, at]
            at = 2 * at + 1 + right
        return self.base + self.value[tree, at - inner].sum(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.raw(x)))

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, signs: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
        bins: int = 48, ridge: float = 1.0, least: float = 2.0,
    ) -> BoostedTrees:
        """Second-order boosting of the logistic loss on histograms.

        A split on a feature with a sign is allowed only if its sides are ordered
        that way; their midpoint then bounds all leaves below them.
        """
        inner, leaves = 2**depth - 1, 2**depth
        feature = np.zeros((trees, inner), np.int64)
        threshold = np.full((trees, inner), np.inf)
        value = np.zeros((trees, leaves))
        share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
        model = cls(feature, threshold, value, float(np.log(share / (1 - share))))
        if not len(y) or y.min() == y.max():
            return model
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T]
        codes = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)], axis=1)
        raw = np.full(len(y), model.base)
        for t in range(trees):
            p = 1 / (1 + np.exp(-raw))
            gradient, weight = p - y, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            bounds = {0: (-np.inf, np.inf)}
            for i in range(inner):
                rows = np.flatnonzero(node == i)
                low, high = bounds[i]
                best, middle = (1e-6, 0, np.inf, 0), None
                for f, edge in enumerate(edges):
                    g = np.cumsum(np.bincount(codes[rows, f], gradient[rows], len(edge) + 1))
                    h = np.cumsum(np.bincount(codes[rows, f], weight[rows], len(edge) + 1))
                    if not len(edge):
                        continue
                    gl, hl, gr, hr = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
                    left = np.clip(-gl / (hl + ridge), low, high)
                    right = np.clip(-gr / (hr + ridge), low, high)
                    gain = gl**2 / (hl + ridge) + gr**2 / (hr + ridge) - g[-1] ** 2 / (h[-1] + ridge)
                    gain[(hl < least) | (hr < least) | (signs[f] * (right - left) < 0)] = 0
                    k = int(gain.argmax())
                    if gain[k] > best[0]:
                        best, middle = (gain[k], f, edge[k], k), (left[k] + right[k]) / 2
                _, f, threshold[t, i], k = best
                feature[t, i] = f
                bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
                if middle is not None and signs[f]:
                    below, above = (low, middle), (middle, high)
                    bounds[2 * i + 1], bounds[2 * i + 2] = (below, above) if signs[f] > 0 else (above, below)
                right_side = codes[rows, f] > k if middle is not None else np.zeros(len(rows), bool)
                node[rows] = 2 * i + 1 + right_side
            leaf = node - inner
            g, h = np.bincount(leaf, gradient, leaves), np.bincount(leaf, weight, leaves)
            limits = np.array([bounds[inner + i] for i in range(leaves)])
            value[t] = rate * np.clip(-g / (h + ridge), limits[:, 0], limits[:, 1])
            raw += value[t][leaf]
        return model


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """doc_id, text and label of at most `rows` labelled documents, the same on every run.

    The choice goes by a hash of doc_id; of labels or texts that repeat an id, the
    smallest counts.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("label")).dropna()
        .groupBy("doc_id").agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return (
        docs.select("doc_id", "text").join(chosen, "doc_id")
        .groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def fit_quality_trees(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> BoostedTrees:
    """Trees that learn `labels.quality` from the statistics of at most `rows` documents.

    Without labels the trees keep every document that the fixed limits keep.
    """
    features = [T.StructField(f, T.DoubleType()) for f in MONOTONE]
    sample = with_columns(labelled_sample(docs, labels, rows), "text", features, document_statistics)
    table = sample.select("doc_id", "label", *MONOTONE).toPandas().sort_values("doc_id")
    y = table["label"].to_numpy(float)
    signs = np.array(list(MONOTONE.values()))
    if not len(y):
        y = np.ones(1)
    return BoostedTrees.fit(table[list(MONOTONE)].to_numpy(float), y, signs)


def judge_quality(docs: DataFrame, model: BoostedTrees, keep_from: float = KEEP_FROM) -> DataFrame:
    """`docs` with the counts of `document_statistics`, base_failed, quality and kept.

    base_failed: under 50 words, or over half of them in repeated three-word
    windows.  quality: the trees' chance of a good document.  kept: not failed, and
    quality is at least `keep_from`.  Columns of these names are replaced.
    """

    def judge(block: Block) -> dict[str, np.ndarray]:
        found = document_statistics(block)
        failed = (found["n_words"] < MIN_WORDS) | (
            100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"]
        )
        quality = model.score(np.stack([found[f] for f in MONOTONE], axis=1))
        return found | {"base_failed": failed, "quality": quality, "kept": ~failed & (quality >= keep_from)}

    fields = [T.StructField(c, T.LongType()) for c in COUNTS]
    fields += [T.StructField("base_failed", T.BooleanType()), T.StructField("quality", T.DoubleType())]
    fields += [T.StructField("kept", T.BooleanType())]
    return with_columns(docs, "text", fields, judge)


def quality_rules(spark, data_dir: str) -> DataFrame:
    """Every document with its counts and whether the rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_quality_trees(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge_quality(docs.select("doc_id", "text"), model).drop("text")
