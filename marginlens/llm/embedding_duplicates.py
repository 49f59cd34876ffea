"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations learned from a bounded sample turn vectors into balanced binary codes whose
bits seldom differ between close vectors.  Disjoint parts of the codes are the keys of
hash tables; vectors that share a key in any table are reranked by the cosine of the
original vectors, in double precision.  The number of tables follows from the bits of
a key and the angles after centring, which are wider if all vectors have a common part,
so that a pair at the threshold shares a key with a chance of `RECALL`.

Equal vectors form one class, which is compared once.  A task counts the links of a
vector and ties linked vectors together; it doesn't write out pairs.  A pair counts in
the first table in which it meets.  Buckets larger than `BLOCK` are compared in blocks.

Vectors of different lengths, as of different embedding models, don't compare: each length
has an index of its own.  Vectors that are null or zero or hold null or non-finite components
link with nothing.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.components import connected_components
from marginlens.llm.groups import whole_groups
from marginlens.session import ensure_checkpoint_dir

SIMILARITY, RECALL = 0.95, 0.995
#: Vectors that the rotations are learned from, at most.
SAMPLE = 5_000
#: Vectors in a bucket, about, and in a block of a larger bucket.
BUCKET, BLOCK = 64, 1_000
#: Tables at most; if more are needed, keys get fewer bits instead.
TABLES = 200


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as unit vectors in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """The rotation that brings centred vectors closest to the corners of a cube."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(sample @ rotation > 0, 1.0, -1.0).T @ sample)
        rotation = (left @ right).T
    return rotation


def centred_angles(sample: np.ndarray, mean: np.ndarray, similarity: float) -> np.ndarray:
    """The angle, after centring, between each unit vector and one at the threshold from it."""
    aside = np.random.default_rng(5).normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    a, b = sample - mean, similarity * sample + math.sqrt(1 - similarity**2) * aside - mean
    lengths = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    return np.arccos(np.clip((a * b).sum(axis=1) / np.maximum(lengths, 1e-12), -1, 1))


class HammingTables:
    """Keys of vectors in every table."""

    def __init__(self, sample: np.ndarray, vectors: int, similarity: float):
        self.bits = max(2, math.ceil(math.log2(max(vectors, 2) / BUCKET)))
        self.mean, self.tables = sample.mean(axis=0), 1
        same = np.maximum(1 - 1.15 * centred_angles(sample, self.mean, similarity) / math.pi, 0)
        while ((1 - same**self.bits) ** self.tables).mean() > 1 - RECALL:
            self.tables += 1
            if self.tables > TABLES:
                self.bits, self.tables = self.bits - 1, 1
        count = max(1, math.ceil(self.bits * self.tables / sample.shape[1]))
        self.rotation = np.hstack([fit_rotation(sample - self.mean, seed) for seed in range(count)])

    def keys(self, unit: np.ndarray) -> np.ndarray:
        code = (unit - self.mean) @ self.rotation[:, : self.bits * self.tables] > 0
        return code.reshape(len(unit), self.tables, self.bits) @ (1 << np.arange(self.bits))


def count_links(
    unit: np.ndarray, keys: np.ndarray, table: int, weight: np.ndarray, side: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that are new in this table, and the first vector it is tied to.

    If `side` has two values, only pairs across count.
    """
    close = unit @ unit.T >= similarity
    np.fill_diagonal(close, False)
    if side.min() != side.max():
        close &= side[:, None] != side
    i, j = np.nonzero(close)
    new = ~(keys[i, :table] == keys[j, :table]).any(axis=1)
    links = np.bincount(i[new], weight[j[new]], len(unit)).astype(np.int64)
    label = np.arange(len(unit))
    while len(i):
        lower = np.minimum(label, np.where(close, label, len(unit)).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    return links, label


def link_embeddings(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`vectors` (vec_id, embedding, ...) plus n_links, component_id and kept.

    n_links: other vectors with at least this cosine; component_id: the smallest vec_id
    that links reach; kept marks its vector.  Columns of these names are replaced.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.drop("n_links", "component_id", "kept")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Names that no column of `vectors` has by chance.
    keyed = vectors.withColumn("_link_class", F.when(fits, F.xxhash64("embedding")))
    classes = keyed.filter("_link_class is not null").groupBy(F.col("_link_class").alias("id")).agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("weight"), F.min("vec_id").alias("first_id")
    ).checkpoint()
    lengths = classes.groupBy(F.size("embedding").alias("n")).count().filter("count > 1").orderBy("n").collect()
    none = classes.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("root")).filter(F.lit(False))
    linked = reduce(
        DataFrame.union, [_link_classes(classes.filter(F.size("embedding") == r["n"]), similarity) for r in lengths], none
    )

    found = classes.drop("embedding").join(
        linked.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    ).join(connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b"))), F.col("id") == F.col("node"), "left")
    found = found.withColumn("root", F.coalesce("root", "id"))
    smallest = found.groupBy("root").agg(F.min("first_id").alias("smallest"))
    found = found.join(smallest, "root").select(
        F.col("id").alias("_link_id"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("_link_n"),
        F.col("smallest").alias("_link_first"),
    )
    component = F.when(F.col("_link_id").isNull(), F.col("vec_id")).otherwise(F.col("_link_first"))
    return keyed.join(found, F.col("_link_class") == F.col("_link_id"), "left").select(
        *[F.col(f"`{c}`") for c in vectors.columns], F.coalesce("_link_n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _link_classes(classes: DataFrame, similarity: float) -> DataFrame:
    """id, links and root for every class and bucket in which it has links."""
    sample = classes.select("embedding").orderBy(F.xxhash64("id", F.lit(1))).limit(SAMPLE).toArrow()
    index = HammingTables(unit_rows(sample["embedding"].combine_chunks()), classes.count(), similarity)

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = index.keys(unit_rows(batch.column("embedding")))
                buckets = keys + (np.arange(index.tables, dtype=np.int64) << index.bits)
                lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, index.tables, dtype=np.int32), buckets.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "buckets"])

    keyed = classes.select("id", "embedding").mapInArrow(with_keys, "id long, buckets array<long>").checkpoint()
    places = keyed.select("id", F.explode("buckets").alias("bucket"))
    sizes = places.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    # A member of a large bucket meets every block of it; a small bucket is one block.
    blocks = F.ceil(F.col("n") / BLOCK)
    cells = places.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("id"), blocks)).select(
        "id", "bucket", "own", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    ).withColumn("cell", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
    members = cells.join(keyed, "id").join(classes.select("id", "embedding", "weight"), "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "cell"):
            out = [[np.zeros(0, np.int64)] for _ in range(3)]
            for first, last in zip(bounds[:-1], bounds[1:], strict=True):
                if last - first < 2:
                    continue
                part = table.slice(first, last - first).combine_chunks()
                ids, side = part["id"].to_numpy(), part["own"].to_numpy()
                keys = part["buckets"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
                links, label = count_links(
                    unit_rows(part["embedding"].combine_chunks()), keys, int(part["bucket"][0].as_py() >> index.bits),
                    part["weight"].to_numpy(), side, similarity,
                )
                tied = (links > 0) | (label != np.arange(len(ids)))
                for column, values in zip(out, (ids[tied], links[tied], ids[label][tied]), strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["id", "links", "root"])

    members = members.select("cell", "id", "own", "bucket", "buckets", "embedding", "weight")
    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        compare, "id long, links long, root long"
    ).checkpoint()


def embedding_duplicates(spark, data_dir: str) -> DataFrame:
    """The links and the group of every vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return link_embeddings(vectors).drop("embedding")
