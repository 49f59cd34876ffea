"""Ranked lexical search: the best documents of many queries, evaluated together.

A document's score for a query is the sum of its scores for the query's terms, by a
rule like BM25 in whole numbers (`term_scores`).  Queries have terms in common, so the
sums are planned once for all of them (`share_sums`): the pair of neighbouring terms
that most queries share becomes one partial sum, then pairs of partial sums, until one
sum is left for each query.  The plan is a graph in which queries use the same parts.
Every task scores its documents along that graph, a block of documents at a time, and
keeps the best of each query; these few rows are then ranked.

Terms are runs of letters, digits and characters beyond ASCII; only A-Z is lower-cased.
Terms are compared by 64-bit hashes.  Null texts have no terms, and documents without
terms match nothing.  Every row of the documents counts, also one that repeats another.
Rows of the queries with the same id are one query.  Equal scores are ordered by
document id, null last.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.llm.text import LOWER, Block, blocks

#: Bytes that separate terms: all of ASCII but digits and letters.
GAPS = np.zeros(256, bool)
GAPS[:128] = [not chr(c).isalnum() for c in range(128)]
#: Bytes of query texts that are searched in one pass over the documents, about.
QUERY_BYTES = 1 << 19
#: Partial sums that a task holds at a time.
CELLS = 1 << 22
NO_ID = 2**63 - 1


def share_sums(lists: list[np.ndarray], n_terms: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Rounds of pairs to add, and the number of each list's sum.

    A list holds different terms, numbered below `n_terms`; none is empty.  Each pair of
    a round gets the next number, and later rounds may use it.
    """
    use = np.bincount(np.concatenate(lists), minlength=n_terms) if lists else np.zeros(n_terms, int)
    nodes = np.concatenate([t[np.lexsort((t, -use[t]))] for t in lists]) if lists else np.zeros(0, int)
    owner = np.repeat(np.arange(len(lists)), [len(t) for t in lists])
    rounds, n = [], n_terms
    while len(nodes) > len(lists):
        at = np.flatnonzero(owner[:-1] == owner[1:])
        pairs, which, counts = np.unique(nodes[at] * n + nodes[at + 1], return_inverse=True, return_counts=True)
        free, chosen = np.ones(len(nodes), bool), []
        for i in np.lexsort((at, which, -counts[which])).tolist():
            first = at[i]
            if free[first] and free[first + 1]:
                free[first] = free[first + 1] = False
                chosen.append(i)
        used, number = np.unique(which[chosen], return_inverse=True)
        rounds.append((pairs[used] // n, pairs[used] % n))
        nodes[at[chosen]] = n + number
        kept = np.ones(len(nodes), bool)
        kept[at[chosen] + 1] = False
        nodes, owner, n = nodes[kept], owner[kept], n + len(used)
    return rounds, nodes


def term_scores(tf: np.ndarray, length: np.ndarray, weight: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """Scores of terms that occur `tf` times in documents of `length` terms."""
    return weight * (10**9 * tf // (1000 * tf + 8 * (10 + 90 * length * documents // max(terms, 1))))


@dataclass
class Queries:
    """Queries that are searched together."""

    ids: pa.Array
    #: Sorted hashes of their terms.
    terms: np.ndarray
    rounds: list[tuple[np.ndarray, np.ndarray]]
    sums: np.ndarray
    #: Documents with terms, all their terms, and the weight of each query term.
    documents: int = 0
    length: int = 0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @classmethod
    def of(cls, table: pa.Table) -> Queries:
        """From the columns item_id and text; queries without terms are left out."""
        ids = table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        hashes, rows, first = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for block in blocks(table["text"].combine_chunks(), GAPS):
            hashes.append(block.word_hashes(LOWER))
            rows.append(first + np.repeat(np.arange(block.n), np.diff(block.words)))
            first += block.n
        terms, number = np.unique(np.concatenate(hashes), return_inverse=True)
        item = ids.indices.to_numpy()[np.concatenate(rows)].astype(np.int64)
        item, number = np.divmod(np.unique(item * max(len(terms), 1) + number), max(len(terms), 1))
        known, starts = np.unique(item, return_index=True)
        lists = np.split(number, starts[1:]) if len(known) else []
        return cls(ids.dictionary.take(pa.array(known)), terms, *share_sums(lists, len(terms)))

    def occurrences(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, query term and how often it occurs there, in order of texts."""
        hashes = block.word_hashes(LOWER)
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = self.terms[term] == hashes
        owner = np.repeat(np.arange(block.n), np.diff(block.words))[hit]
        keys, tf = np.unique(owner * len(self.terms) + term[hit], return_counts=True)
        return *np.divmod(keys, len(self.terms)), tf

    def scores(self, block: Block) -> Iterator[tuple[int, np.ndarray]]:
        """Scores by query and text, for some texts at a time, with the first text's number."""
        text, term, tf = self.occurrences(block)
        part = term_scores(tf, np.diff(block.words)[text], self.weights[term], self.documents, self.length)
        n = len(self.terms) + sum(len(a) for a, _ in self.rounds)
        width = min(max(1, CELLS // n), block.n)
        for first in range(0, block.n, width):
            i, j = np.searchsorted(text, (first, first + width))
            partial = np.zeros((n, width), np.int64)
            partial[term[i:j], text[i:j] - first] = part[i:j]
            done = len(self.terms)
            for a, b in self.rounds:
                np.add(partial[a], partial[b], out=partial[done : done + len(a)])
                done += len(a)
            yield first, partial[self.sums]


class Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.ones(queries, np.int64)
        self.rows, self.waiting, self.most = np.zeros((3, 0), np.int64), [], max(100_000, 2 * queries * top)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        query, i = np.nonzero(scores >= self.least[:, None])
        self.waiting.append(np.stack((query, scores[query, i], ids[i])))
        if sum(w.shape[1] for w in self.waiting) > self.most:
            self.settle()

    def settle(self) -> np.ndarray:
        """Query, score and document of the best ones."""
        rows = np.concatenate((self.rows, *self.waiting), axis=1)
        rows, self.waiting = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))], []
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, place == self.top - 1]
        self.least[last[0]] = last[1]
        self.rows = rows[:, place < self.top]
        return self.rows


def _count_terms(docs: DataFrame, queries: Queries) -> None:
    """Set the queries' counts and weights from all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(queries.terms) + 2, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text"), GAPS):
                lengths = np.diff(block.words)
                counts[:-2] += np.bincount(queries.occurrences(block)[1], minlength=len(queries.terms))
                counts[-2:] += np.count_nonzero(lengths), lengths.sum()
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["term", "n"])

    found = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(queries.terms) + 2, np.int64)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    queries.documents, queries.length = counts[-2:].tolist()
    weights = [math.floor(1000 * math.log((2 * queries.documents + 2) / (2 * df + 1))) for df in counts[:-2].tolist()]
    queries.weights = np.array(weights, np.int64)


def _search(docs: DataFrame, queries: Queries, top: int, id_type: T.DataType) -> DataFrame:
    """item_id, doc_id and score of the best documents of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.ids), top)
        for batch in batches:
            ids, first = batch.column("doc_id").fill_null(NO_ID).to_numpy(), 0
            for block in blocks(batch.column("text"), GAPS):
                for start, scores in queries.scores(block):
                    some = ids[first + start : first + min(start + scores.shape[1], block.n)]
                    best.add(some, scores[:, : len(some)])
                first += block.n
        query, score, doc = best.settle()
        yield pa.RecordBatch.from_arrays(
            [queries.ids.take(pa.array(query)), pa.array(doc, mask=doc == NO_ID), pa.array(score)], ["item_id", "doc_id", "score"]
        )

    schema = T.StructType().add("item_id", id_type).add("doc_id", "long").add("score", "long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the `top` documents for each item's text.

    Reads doc_id and text of `docs`, and item_id and text of `items`.  Items of more than
    `QUERY_BYTES` are searched in several passes, so the driver never holds more of them.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes, id_type = size // QUERY_BYTES + 1, items.schema["item_id"].dataType
    found = docs.sparkSession.createDataFrame([], T.StructType().add("item_id", id_type).add("doc_id", "long").add("score", "long"))
    for i in range(passes):
        mine = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i) if passes > 1 else items
        queries = Queries.of(mine.select("item_id", "text").toArrow())
        if len(queries.ids):
            _count_terms(docs, queries)
            found = found.union(_search(docs, queries, top, id_type))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score"
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item, to find texts that may give its answer away."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return rank_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
