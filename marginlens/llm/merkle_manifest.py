"""Merkle manifest of a dataset: one digest that vouches for every record, and proofs for single ones.

Records of a group are the leaves of its binary hash tree, in key order; the trees'
roots are the leaves of one more tree, whose root vouches for the dataset.  A node is
the SHA-256 digest of its one or two children's hexadecimal digests.

Trees are stored as aligned blocks of `HEIGHT` levels, one row each.  The nodes of a
block lie in van Emde Boas order: cut at half height, first the upper part and then
the lower ones from left to right, each laid out in the same way.  A node's place
follows from its path by arithmetic (`places`), both to build a block and to find the
siblings that a proof needs.  Block roots are the leaves of the next level of blocks.

Every row is a record, so rows that repeat a key are leaves of their own, ordered by
digest; null groups and null keys come first.  An empty dataset has no root and no
proofs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.session import ensure_checkpoint_dir

#: Levels of a block above its leaves: a block has up to 1,024 leaves and 64 KB.
HEIGHT = 10


@lru_cache
def _cuts(height: int) -> list[tuple[int, int, int]]:
    """For the nodes at each depth that begin a lower part: depth of the upper part's root, and both parts' sizes."""
    cuts, trees = [(0, 0, 0)] * (height + 1), [(0, height + 1)]
    while trees:
        root, levels = trees.pop()
        if levels > 1:
            upper = levels // 2
            cuts[root + upper] = root, 2**upper - 1, 2 ** (levels - upper) - 1
            trees += [(root, upper), (root + upper, levels - upper)]
    return cuts


def places(height: int, leaves: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Places of the nodes from the root (depth 0) to each leaf of a block, and of these nodes' siblings."""
    own, beside = [np.zeros(len(leaves), np.int64)], [np.zeros(len(leaves), np.int64)]
    for depth, (root, upper, lower) in enumerate(_cuts(height)[1:], 1):
        index = leaves >> (height - depth)
        own.append(own[root] + upper + (index & upper) * lower)
        beside.append(own[root] + upper + ((index ^ 1) & upper) * lower)
    return own, beside


def _build_block(rows: pa.Table) -> pa.Table:
    """The stored block of the nodes (tree, block, position, n, digest) that are its leaves."""
    level = rows.sort_by("position")["digest"].to_pylist()
    first, total, held = rows.slice(0, 1), rows["n"][0].as_py(), len(level)
    height = min(HEIGHT, (total - 1).bit_length())
    own, _ = places(height, np.arange(held))
    nodes = np.zeros((2 ** (height + 1) - 1, 32), np.uint8)
    for depth in range(height, -1, -1):
        at = own[depth][:: 2 ** (height - depth)]
        nodes[at] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        if depth:
            level = [sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
    return pa.table({
        "tree": first["tree"], "block": first["block"], "n": [(total - 1 >> HEIGHT) + 1], "held": [held],
        "height": [height], "nodes": pa.array([nodes.tobytes()], pa.binary()), "digest": level,
    })


def _blocks(nodes: DataFrame) -> DataFrame:
    schema = "tree string, block long, n long, held long, height long, nodes binary, digest string"
    rows = nodes.select("tree", F.shiftright("position", HEIGHT).alias("block"), "position", "n", "digest")
    return rows.groupBy("tree", "block").applyInArrow(_build_block, schema).checkpoint()


def _levels(leaves: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Nodes and the blocks over them, from the leaves up to the level where each tree is one block."""
    most, levels = leaves.agg(F.max("n")).first()[0] or 0, []
    while True:
        levels.append((leaves, _blocks(leaves)))
        if most <= 2**HEIGHT:
            return levels
        most = (most - 1 >> HEIGHT) + 1
        leaves = levels[-1][1].select("tree", F.col("block").alias("position"), "n", "digest")


def _find_siblings(nodes: pa.Table, block: pa.Table) -> pa.Table:
    """`nodes` with their paths: siblings in their block, then those of the block itself."""
    b = block.to_pylist()[0]
    position, height, text = nodes["position"].to_numpy(), b["height"], b["nodes"].hex()
    within = position & (2**HEIGHT - 1)
    _, beside = places(height, within)
    columns = []
    for up in range(height):
        there = ((within >> up) ^ 1) << up < b["held"]
        at = np.where(there, beside[height - up] * 64, len(text))
        columns.append([text[i : i + 64] for i in at.tolist()])
    above = tuple(b["path"])
    paths = [path + above for path in zip(*columns, strict=True)] if columns else [above] * len(nodes)
    route = within | b["route"] << height
    kept = nodes.drop_columns(["block"])
    return kept.append_column("path", pa.array(paths, pa.list_(pa.string()))).append_column(
        "route", pa.array(route, pa.int64())
    ).append_column("subroot", pa.array([b["subroot"]] * len(nodes), pa.string()))


def _paths(levels: list[tuple[DataFrame, DataFrame]], above: DataFrame) -> DataFrame:
    """The leaves with path, route and subroot; `above` gives those of each tree's root."""
    above = above.withColumn("position", F.lit(0).cast("long"))
    for nodes, blocks in reversed(levels):
        block = blocks.select("tree", "block", "held", "height", "nodes").join(
            above.select("tree", F.col("position").alias("block"), "path", "route", "subroot"), ["tree", "block"]
        )
        nodes = nodes.drop("n", "digest").withColumn("block", F.shiftright("position", HEIGHT))
        found = [*nodes.drop("block").schema.fields, *T.StructType.fromDDL("path array<string>, route long, subroot string")]
        above = nodes.groupBy("tree", "block").cogroup(block.groupBy("tree", "block")).applyInArrow(
            _find_siblings, T.StructType(found)
        )
    return above


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with position, their place in their tree by `order`, and n, the tree's size."""
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    tree = Window.partitionBy("tree")
    # A partition's rows of a tree are numbered without gaps; all it takes is where each partition starts.
    parts = rows.groupBy("tree", F.shiftright("row", 33).alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("held"))
    before = F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("n")
    )
    return rows.withColumn("part", F.shiftright("row", 33)).join(parts, ["tree", "part"]).withColumn(
        "position", F.col("row") + F.col("shift")
    ).drop("row", "part", "shift")


@dataclass
class Manifest:
    """A dataset's root digest, the blocks of its trees, and the proofs of its records."""

    root: str | None
    #: tree (the group), block, held, height, nodes: one table per level of blocks; the last one holds the top tree.
    blocks: list[DataFrame]
    #: The records' columns with path (siblings from the leaf up, '' where there is none), route and subroot.
    proofs: DataFrame


def build_manifest(records: DataFrame, digest: str, group: str, key: str) -> Manifest:
    """The manifest of `records`, whose column `digest` holds each record's own digest (see `record_digest`).

    All columns are carried through, so select few and short ones.
    """
    ensure_checkpoint_dir(records.sparkSession)
    tree = F.coalesce(F.concat(F.lit(":"), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = records.select(
        tree.alias("tree"), F.col(f"`{key}`").alias("key"), F.col(f"`{digest}`").alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("record"),
    )
    levels = _levels(_numbered(leaves, "key", "digest").drop("key"))
    subroots = levels[-1][1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    top = _levels(_numbered(subroots, "group"))
    root = top[-1][1].select("digest").first()
    start = subroots.sparkSession.range(1).select(
        F.lit("").alias("tree"), F.array().cast("array<string>").alias("path"), F.lit(0).cast("long").alias("route"),
        F.lit("").alias("subroot"),
    )
    above = _paths(top, start).select(F.col("group").alias("tree"), "path", "route").join(
        levels[-1][1].select("tree", F.col("digest").alias("subroot")), "tree"
    )
    proofs = _paths(levels, above).select("record.*", "path", "route", "subroot")
    return Manifest(root[0] if root else None, [b for _, b in [*levels, *top]], proofs)


def record_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, or `-` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]).cast("binary"), 256)


def fold(digest: Column, path: Column, route: Column) -> Column:
    """The root that a record's digest and its siblings lead to."""
    steps = F.transform(path, lambda sibling, up: F.struct(sibling.alias("digest"), up.alias("up")))

    def parent(node: Column, sibling: Column) -> Column:
        right = F.getbit(route, sibling["up"]) == 1
        both = F.when(right, F.concat(sibling["digest"], node)).otherwise(F.concat(node, sibling["digest"]))
        return F.sha2(both.cast("binary"), 256)

    return F.aggregate(steps, digest, parent)


def merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof, and whether what the document holds now still leads to the root.

    To show that changes are found, n_chars counts one more in every seventh document
    (by the checksum of its id) after the manifest was made.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def digest(n_chars: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    records = docs.select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("leaf"),
        F.when(changed, digest(F.col("n_chars") + 1)).alias("changed"),
    )
    manifest = build_manifest(records, "leaf", "lang", "doc_id")
    root = F.lit(manifest.root).cast("string")
    found = manifest.proofs.withColumn("folded_root", fold(F.coalesce("changed", "leaf"), F.col("path"), F.col("route")))
    return found.select(
        "doc_id", "leaf", "subroot", root.alias("root"), F.sha2(F.concat_ws("", "path").cast("binary"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == root).alias("verified"),
    )
