"""Language-model scores by deleted interpolation of word n-grams.

The chance of a word after another mixes three estimates: how often it followed that
word, how often it occurs at all, and one equal chance for all words.  The weights of
the mixture depend on how frequent the earlier word is.  Expectation-maximisation
learns them from counts of documents that were held out of the other counts.

Counts may be far larger than a machine.  Documents are dealt into slices; a slice
asks for the counts of its different n-grams, which are split by hash among the tasks
that add up those of all slices, and scores its documents with the answers.

A null or empty text is the end token alone.  Copies get equal scores.  An empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.text import LOWER, blocks, mix
from marginlens.session import ensure_checkpoint_dir

#: Bytes of text in a slice, about.
SLICE_BYTES = 12 << 20
#: One training document in so many is held out to learn the mixture.
HELD_FOLDS = 7
END = np.uint64(0x5DEECE66D1234567)
#: Context frequencies are grouped by powers of two, ratios of chances by quarters of one.
BUCKETS, STEPS = 40, 4
#: Bits of a pair's hash that are compared.
PAIR_BITS = 46


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), "zstd", asbytes=True)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(size, n).T).view(kind).ravel()


@dataclass
class Tokens:
    """The words of some texts, each followed by an end, and the pairs that they form."""

    words: np.ndarray
    pairs: np.ndarray
    owner: np.ndarray
    n: int

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words, owners, n = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for block in blocks(texts):
            counts = np.diff(block.words)
            owner = np.repeat(np.arange(block.n), counts + 1)
            row = np.full(len(owner), END)
            row[np.arange(len(block.starts)) + np.repeat(np.arange(block.n), counts)] = block.word_hashes(LOWER)
            words.append(row)
            owners.append(owner + n)
            n += block.n
        words = np.concatenate(words)
        pairs = mix(mix(np.concatenate(([END], words[:-1]))) + words) >> np.uint64(64 - PAIR_BITS) if len(words) else words
        return cls(words, pairs, np.concatenate(owners), n)

    def contexts(self) -> np.ndarray:
        return np.concatenate(([END], self.words[:-1])) if len(self.words) else self.words


def _counts(different: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How often each of the sorted `different` occurs in `values`."""
    own, counts = np.unique(values, return_counts=True)
    out = np.zeros(len(different), np.uint32)
    out[np.searchsorted(different, own)] = counts
    return out


def _texts(packs: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(p.as_py()).read_all() for p in packs["pack"]])


def _slices(docs: DataFrame, slices: int) -> DataFrame:
    """slice and pack: documents (doc_id, text, slice, ...) of one slice, compressed together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            places = batch.column("slice").to_numpy()
            for place in np.unique(places):
                sink = pa.BufferOutputStream()
                part = batch.take(pa.array(np.flatnonzero(places == place)))
                with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                    writer.write_batch(part)
                row = [pa.array([place], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(row, ["slice", "pack"])

    return docs.mapInArrow(run, "slice long, pack binary").repartition(slices, "slice")


ASKED = "kind int, part long, slice long, held boolean, n long, keys binary, own binary"
ANSWERED = "slice long, kind int, part long, n long, counts binary, others binary, tokens long, known long"


def _ask(packs: DataFrame, parts: int) -> DataFrame:
    """For every slice, its different words (kind 0) and pairs (1) with their counts in training texts."""

    def run(packed: pa.Table) -> pa.Table:
        docs, rows = _texts(packed), []
        tokens = Tokens.of(docs["text"].combine_chunks())
        train = docs["train"].to_numpy()[tokens.owner]
        for kind, (values, bits) in enumerate(((tokens.words, 64), (tokens.pairs, PAIR_BITS))):
            different = np.unique(values)
            own = _counts(different, values[train])
            limits = np.array([(p << bits) // parts for p in range(1, parts)], np.uint64)
            cuts = [0, *np.searchsorted(different, limits).tolist(), len(different)]
            for part, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if j > i:
                    steps = np.diff(different[i:j], prepend=np.uint64(0))
                    rows.append((kind, part, packed["slice"][0].as_py(), docs["held"][0].as_py(), j - i, pack(steps), pack(own[i:j])))
        names = [f.split()[0] for f in ASKED.split(", ")]
        return pa.Table.from_pylist([dict(zip(names, r, strict=True)) for r in rows], _schema(ASKED))

    return packs.groupBy("slice").applyInArrow(run, ASKED)


def _answer(asked: DataFrame) -> DataFrame:
    """Counts over all training texts (counts) and over those not held out (others), as each slice asked.

    tokens and known have the occurrences and the number of different words of a part; they stand in its first row.
    """

    def run(asked: pa.Table) -> pa.Table:
        rows = asked.drop(["keys", "own"]).to_pylist()
        keys = [np.cumsum(unpack(k.as_py(), r["n"], np.uint64), dtype=np.uint64) for k, r in zip(asked["keys"], rows, strict=True)]
        own = [unpack(o.as_py(), r["n"], np.uint32) for o, r in zip(asked["own"], rows, strict=True)]
        different, place = np.unique(np.concatenate(keys), return_inverse=True)
        weight = np.concatenate(own).astype(float)
        held = np.repeat([r["held"] for r in rows], [r["n"] for r in rows])
        total = np.bincount(place, weight, len(different)).astype(np.uint32)
        others = np.bincount(place, weight * ~held, len(different)).astype(np.uint32)
        out, first = [], 0
        for r in rows:
            at = place[first : first + r["n"]]
            out.append({
                "slice": r["slice"], "kind": r["kind"], "part": r["part"], "n": r["n"], "counts": pack(total[at]),
                "others": pack(others[at]) if r["held"] else None, "tokens": 0 if first else int(total.sum()),
                "known": 0 if first else int((total > 0).sum()),
            })
            first += r["n"]
        return pa.Table.from_pylist(out, _schema(ANSWERED))

    return asked.groupBy("kind", "part").applyInArrow(run, ANSWERED)


def _schema(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns.split(", ")])


def _looked_up(tokens: Tokens, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each token's context, pair and word."""
    rows = sorted(answers.select(["kind", "part", "n", column]).to_pylist(), key=lambda r: (r["kind"], r["part"]))
    found = []
    for kind in (0, 1):
        counts = [unpack(r[column], r["n"], np.uint32) for r in rows if r["kind"] == kind]
        found.append(np.concatenate(counts) if counts else np.zeros(0, np.uint32))
    different, pairs = np.unique(tokens.words), np.unique(tokens.pairs)
    return (
        found[0][np.searchsorted(different, tokens.contexts())].astype(float),
        found[1][np.searchsorted(pairs, tokens.pairs)].astype(float),
        found[0][np.searchsorted(different, tokens.words)].astype(float),
    )


def _bucket(context: np.ndarray) -> np.ndarray:
    """Bucket 0 has the contexts that training texts lack."""
    return np.minimum(np.ceil(np.log2(context + 1)).astype(int), BUCKETS - 1)


def learn_mixture(cells: pd.DataFrame, rounds: int = 60) -> np.ndarray:
    """Weights (bucket; after the context, at all, equal chance) from how often ratios of chances occur.

    Cells have a bucket, the ratios of the first two chances to the third as steps of a
    logarithm (-1: no chance), and the number of tokens.
    """
    ratios = np.column_stack([np.where(cells[c] < 0, 0.0, 2.0 ** (cells[c] / STEPS)) for c in ("pair", "word")] + [np.ones(len(cells))])
    bucket, n = cells["bucket"].to_numpy(int), cells["n"].to_numpy(float)

    def maximise(groups: np.ndarray, size: int, prior: np.ndarray) -> np.ndarray:
        weights = np.tile(prior, (size, 1))
        for _ in range(rounds):
            share = weights[groups] * ratios
            share *= (n / share.sum(axis=1))[:, None] if len(n) else 1
            sums = np.column_stack([np.bincount(groups, share[:, i], size) for i in range(3)]) + prior
            weights = sums / sums.sum(axis=1, keepdims=True)
        return weights

    overall = maximise(np.zeros(len(n), int), 1, np.full(3, 1 / 3))[0]
    weights = maximise(bucket, BUCKETS, np.maximum(overall, 1e-6))
    weights[0, 0] = 0
    return weights / weights.sum(axis=1, keepdims=True)


def score_texts(docs: DataFrame, train: F.Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row of `docs` (doc_id, text).

    `train` marks the documents that the model learns from.  Scores are logarithms to
    base 10: base_score of a model that adds one to each word's count, score of the mixture.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text") + F.lit(50))).first()[0] or 0
    slices = math.ceil((size + 1) / SLICE_BYTES)
    held_slices = math.ceil(slices / HELD_FOLDS)
    train = F.coalesce(train, F.lit(False))
    key = F.xxhash64("doc_id", "text")
    held = train & (F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(HELD_FOLDS)) == 0)
    place = F.when(held, slices + F.pmod(key, F.lit(held_slices))).otherwise(F.pmod(key, F.lit(slices)))
    docs = docs.select("doc_id", "text", train.alias("train"), held.alias("held"), place.cast("long").alias("slice"))

    answers = _answer(_ask(_slices(docs, slices), slices)).checkpoint()
    totals = answers.filter("kind = 0").agg(F.sum("tokens"), F.sum("known")).first()
    n, known = (int(x or 0) for x in totals)

    def ratios(packed: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens.of(_texts(packed)["text"].combine_chunks())
        context, pair, word = _looked_up(tokens, answers, "others")
        with np.errstate(divide="ignore", invalid="ignore"):
            logs = [np.log2(np.where(c > 0, c / t * (known + 1), 0)) * STEPS for c, t in ((pair, context), (word, n))]
        steps = [np.where(np.isfinite(x), np.maximum(np.rint(x), 0), -1).astype(np.int64) for x in logs]
        cells = pd.DataFrame({"bucket": _bucket(context), "pair": steps[0], "word": steps[1]}).value_counts().reset_index(name="n")
        return pa.Table.from_pandas(cells.astype("int64"), preserve_index=False)

    held_answers = answers.filter("others is not null")
    cells = (
        _slices(docs.filter("held"), held_slices).groupBy("slice").cogroup(held_answers.groupBy("slice"))
        .applyInArrow(ratios, "bucket long, pair long, word long, n long")
    )
    weights = learn_mixture(cells.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas())

    def score(packed: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _texts(packed)
        tokens = Tokens.of(docs["text"].combine_chunks())
        context, pair, word = _looked_up(tokens, answers, "counts")
        mixture = weights[_bucket(context)]
        chance = mixture[:, 0] * pair / np.maximum(context, 1) + mixture[:, 1] * word / max(n, 1) + mixture[:, 2] / (known + 1)
        base = np.log10((word + 1) / (n + known + 1))
        count = [np.bincount(tokens.owner, x, tokens.n) for x in (None, word > 0, base, np.log10(chance))]
        return pa.table({
            "doc_id": docs["doc_id"], "n_tokens": count[0].astype(np.int64), "n_known": count[1].astype(np.int64),
            "train_tokens": np.full(tokens.n, n), "base_score": count[2], "score": count[3],
        })

    result = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _slices(docs, slices).groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(score, result)


def held_out() -> F.Column:
    """True for documents that the model doesn't learn from: crc32 of the id's digits leaves 2 on division by 7."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def language_model(spark, data_dir: str) -> DataFrame:
    """The score of every document, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
