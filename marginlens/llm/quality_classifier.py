"""Quality classifier: logistic regression on hashed word n-grams.

Words, pairs of neighbouring words and pairs of word shapes (letters of a case,
digits and each mark count as one sign) are hashed into one weight vector.  The
follow-the-regularised-leader rule learns it document by document and keeps most
weights at zero; a score is the sparse dot product of a document's n-gram shares
with the weights.

A null or empty text has no n-grams and gets the score of the intercept alone.
Copies get equal scores.  An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.llm.quality_rules import labelled_sample
from marginlens.llm.text import LOWER, Block, blocks, window_hash, with_columns

#: log2 of the number of weights.
BITS = 20
#: Labelled documents that a model learns from, at most.
TRAIN_ROWS = 5_000
GOOD_FROM = 0.3
#: An n-gram's share of its document is multiplied by this, so that steps have a useful size.
SCALE = 20.0

#: The byte that stands for each byte in a word's shape.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[ord("A") : ord("Z") + 1] = ord("A")
SHAPE[ord("a") : ord("z") + 1] = ord("a")
SHAPE[128:] = ord("a")
SHAPE[ord("0") : ord("9") + 1] = ord("0")


def _shapes(block: Block) -> np.ndarray:
    """Hash of each word's shape, a run of one sign counting once."""
    shape = SHAPE[block.data]
    new = block.filled.copy()
    new[1:] &= shape[1:] != shape[:-1]
    new[block.starts] = True
    rank = np.concatenate(([0], np.cumsum(new)))
    short = Block(shape[new], np.array([0, int(new.sum())]))
    return short.hashes(rank[block.starts], rank[block.ends])


def ngram_slots(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Weight slots of all n-grams and, for each, the text it is from; texts come in order."""
    owner = np.repeat(np.arange(block.n), np.diff(block.words))
    words, shapes = block.word_hashes(LOWER), _shapes(block)
    pairs = owner[:-1] == owner[1:]
    hashes = np.concatenate((words, window_hash(words, 2)[pairs], window_hash(shapes, 2)[pairs] + np.uint64(1)))
    owners = np.concatenate((owner, owner[:-1][pairs], owner[:-1][pairs]))
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64), owners


@dataclass
class HashedLogistic:
    weights: np.ndarray
    intercept: float

    def score(self, block: Block) -> np.ndarray:
        slots, owners = ngram_slots(block)
        total = np.bincount(owners, self.weights[slots], block.n)
        size = np.maximum(np.bincount(owners, minlength=block.n), 1)
        return 1 / (1 + np.exp(-np.clip(self.intercept + SCALE * total / size, -500, 500)))

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, passes: int = 3, alpha: float = 0.5, beta: float = 1.0,
        l1: float = 0.02, l2: float = 0.1,
    ) -> HashedLogistic:
        """Learn from texts in the given order; slot 2**BITS holds the intercept."""
        rows = []
        for block in blocks(texts):
            slots, owners = ngram_slots(block)
            order = np.argsort(owners, kind="stable")
            for mine in np.split(slots[order], np.cumsum(np.bincount(owners, minlength=block.n))[:-1]):
                own, counts = np.unique(mine, return_counts=True)
                share = SCALE * counts / max(1, counts.sum())
                rows.append((np.append(own, 2**BITS).astype(np.int32), np.append(share, 1.0).astype(np.float32)))
        z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

        def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
            return -np.sign(zi) * np.maximum(np.abs(zi) - l1, 0) / ((beta + np.sqrt(ni)) / alpha + l2)

        for _ in range(passes):
            for (i, x), y in zip(rows, labels, strict=True):
                w = weights(z[i], n[i])
                gradient = (1 / (1 + np.exp(-np.clip(w @ x, -500, 500))) - y) * x
                z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / alpha * w
                n[i] += gradient**2
        w = weights(z, n)
        return cls(w[:-1].astype(np.float32), float(w[-1]))


def held_out(folds: int = 5) -> F.Column:
    """True for documents kept from training: crc32 of the id's digits divides by `folds`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> HashedLogistic:
    """A model of `labels.quality` from at most `rows` documents that aren't held out."""
    table = labelled_sample(docs, labels.filter(~held_out()), rows).toPandas().sort_values("doc_id")
    table = table.sample(frac=1, random_state=3) if len(table) else table
    return HashedLogistic.fit(pa.array(table["text"], pa.string()), table["label"].to_numpy(float))


def classify_quality(docs: DataFrame, model: HashedLogistic, good_from: float = GOOD_FROM) -> DataFrame:
    """`docs` with score (0 to 1, higher is better) and predicted (1 from `good_from` on).

    Columns of these names are replaced.
    """

    def judge(block: Block) -> dict[str, np.ndarray]:
        score = model.score(block)
        return {"score": score, "predicted": score >= good_from}

    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return with_columns(docs, "text", fields, judge)


def quality_classifier(spark, data_dir: str) -> DataFrame:
    """Every document with its quality score, and whether it was held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality_classifier(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return classify_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
