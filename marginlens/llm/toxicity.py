"""Toxicity of texts by multiple-instance learning: document labels teach a model of sentences.

Labels say which documents are toxic, not where.  Each sentence gets a probability of
its own from its words and their beginnings, and a text is toxic if any of its sentences
is: the sentences' probabilities are joined by noisy-or, 1 - (1 - p1)(1 - p2)...  The
joined probability is fitted to the labels, so the weights settle on the sentences that
toxic documents have and others lack, and the same weights then point them out.

Sentences end with a line, or with `.`, `!` or `?` before white space.  Words are runs of
letters, digits and characters beyond ASCII, in lower case as far as A-Z goes.  Null
and empty texts have no sentences and score 0.  Copies get equal scores.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.llm.quality_classifier import held_out
from marginlens.llm.quality_rules import labelled_sample
from marginlens.llm.text import LOWER, SPACE, Block, blocks, with_columns

#: Bytes that separate words: all of ASCII but digits and letters.
GAPS = np.zeros(256, bool)
GAPS[:128] = [not chr(c).isalnum() for c in range(128)]
ENDS = np.zeros(256, bool)
ENDS[list(b".!?")] = True
#: Labelled documents that a model learns from, at most.
TRAIN_ROWS = 5_000
TOXIC_FROM = 0.5
#: log2 of the number of weights, and the lengths in bytes of the word beginnings that have one.
BITS, BEGINNINGS = 20, (4, 5, 6)
#: Size of the gradient steps.
RATE = 0.5


def sentences(block: Block) -> tuple[Block, np.ndarray]:
    """The block cut into sentences, and the text that each is from."""
    data = block.data
    cut = np.flatnonzero((data[:-1] == 10) | (ENDS[data[:-1]] & SPACE[data[1:]])) + 1
    bounds = np.union1d(block.offsets, cut)
    return Block(data, bounds, GAPS), block.owner(bounds[:-1])


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The different (sentence, weight slot) pairs of words and word beginnings, in order of sentences."""
    owner = np.repeat(np.arange(block.n), np.diff(block.words))
    found = [(owner, block.word_hashes(LOWER))]
    for size in BEGINNINGS:
        longer = block.ends - block.starts > size
        starts = block.starts[longer]
        found.append((owner[longer], block.hashes(starts, starts + size, LOWER) + np.uint64(size << 40)))
    keys = np.concatenate([o.astype(np.int64) << BITS | (h >> np.uint64(64 - BITS)).astype(np.int64) for o, h in found])
    keys = np.unique(keys)
    return keys >> BITS, keys & (2**BITS - 1)


def _log_clean(logits: np.ndarray) -> np.ndarray:
    """The logarithm of the chance that a sentence isn't toxic."""
    return -np.logaddexp(0, logits)


@dataclass
class SentenceModel:
    weights: np.ndarray
    intercept: float

    def logits(self, block: Block) -> np.ndarray:
        """How likely each sentence is toxic, as log odds; one without words never is."""
        owner, slots = features(block)
        total = self.intercept + np.bincount(owner, self.weights[slots], block.n)
        return np.where(np.diff(block.words) > 0, total, -np.inf)

    def score(self, block: Block) -> np.ndarray:
        """Noisy-or of each text's sentences."""
        parts, text = sentences(block)
        return -np.expm1(np.bincount(text, _log_clean(self.logits(parts)), block.n))

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, l1: float = 5e-4, choose: int = 60, settle: int = 300) -> SentenceModel:
        """Learn in two runs of gradient steps over all texts.

        The first, `choose` steps with the penalty `l1`, finds the few words that matter; the
        second, `settle` steps without it, gives these the weights that fit best.
        """
        owners, slots, text, n_sentences, n_texts = [], [], [], 0, 0
        for block in blocks(texts):
            parts, mine = sentences(block)
            owner, slot = features(parts)
            worded, renumbered = np.unique(owner, return_inverse=True)
            owners.append(n_sentences + renumbered)
            slots.append(slot)
            text.append(n_texts + mine[worded])
            n_sentences, n_texts = n_sentences + len(worded), n_texts + block.n
        weights = np.zeros(2**BITS, np.float32)
        if not n_sentences:
            return cls(weights, -50.0)
        owner, text, slots = np.concatenate(owners), np.concatenate(text), np.concatenate(slots)
        # What only one text has says nothing about others.
        known, texts_with = np.unique(np.unique(slots << 32 | text[owner]) >> 32, return_counts=True)
        known, w, b = known[texts_with > 1], np.zeros((texts_with > 1).sum()), -4.0
        for steps, penalty in ((choose, l1), (settle, l1 / 10)):
            shared = np.isin(slots, known)
            owner, slots = owner[shared], slots[shared]
            slot = np.searchsorted(known, slots)
            squares, b_squares = np.full(len(known), 1e-8), 1e-8
            for _ in range(steps):
                log_clean = _log_clean(b + np.bincount(owner, w[slot], n_sentences))
                clean = np.exp(np.bincount(text, log_clean, n_texts))
                pull = np.where(labels > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0) / n_texts
                slope = -np.expm1(log_clean) * pull[text]
                gradient, b_gradient = np.bincount(slot, slope[owner], len(known)), slope.sum()
                squares, b_squares = squares + gradient**2, b_squares + b_gradient**2
                step = RATE / np.sqrt(squares)
                w = w - step * gradient
                w = np.sign(w) * np.maximum(np.abs(w) - step * penalty, 0)
                b -= RATE * b_gradient / np.sqrt(b_squares)
            known, w = known[w != 0], w[w != 0]
        weights[known] = w
        return cls(weights, float(b))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> SentenceModel:
    """A model of `labels.toxic` from at most `rows` documents that aren't held out."""
    marked = labels.filter(~held_out()).select("doc_id", F.col("toxic").alias("quality"))
    table = labelled_sample(docs, marked, rows).toPandas().sort_values("doc_id")
    return SentenceModel.fit(pa.array(table["text"], pa.string()), table["label"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: SentenceModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """`docs` with score (0 to 1, the chance that the text is toxic) and predicted (1 from `toxic_from` on).

    Columns of these names are replaced.
    """

    def judge(block: Block) -> dict[str, np.ndarray]:
        score = model.score(block)
        return {"score": score, "predicted": score >= toxic_from}

    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return with_columns(docs, "text", fields, judge)


def toxic_sentences(docs: DataFrame, model: SentenceModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """doc_id, sentence (from 0), text and score of every sentence in `docs` that is toxic by itself."""
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("sentence long, text string, score double")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for block in blocks(batch.column("text")):
                parts, text = sentences(block)
                logits = model.logits(parts)
                found = np.flatnonzero(_log_clean(logits) <= np.log1p(-toxic_from))
                spans = zip(parts.offsets[found], parts.offsets[found + 1], strict=True)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(first + text[found])),
                    pa.array(found - np.searchsorted(text, text[found])),
                    pa.array([parts.data[i:j].tobytes().decode().strip() for i, j in spans], pa.string()),
                    pa.array(-np.expm1(_log_clean(logits[found]))),
                ], schema.names)
                first += block.n

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance to be toxic, and whether it was held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
