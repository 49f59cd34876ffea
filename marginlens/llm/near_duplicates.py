"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles.  Texts with equal sets form one class;
classes are compared by MinHash signatures and, in the end, by their full sets:

* Trees: in each tree a class walks down from the root; at every node it takes the
  branch of its minwise token at a place that the node chooses.  Similar sets often
  take the same path, others seldom do.
* Small nodes are compared exhaustively.  In larger nodes all members are compared
  with a few leaders, which ties most groups of copies together.  Members outside the
  largest tied group are then compared with the whole node; if they are too many for
  that, the node's members first go further down, each on several branches.
* Trees and branches are as many as let a pair at the threshold meet with a chance of
  `RECALL` over all steps.  All pairs found are confirmed on the full sets.

Groups of similar documents are the connected components of the confirmed links.
Within a node, clearly similar members need only enough links to stay connected, so
links grow with the documents, not with the square of a group.

Null and blank texts have an empty set and link with nothing.  Rows that repeat a
document fall into its group.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.llm.components import connected_components
from marginlens.llm.groups import whole_groups
from marginlens.llm.text import LOWER, Block, distinct, mix, window_hash, with_columns
from marginlens.session import ensure_checkpoint_dir

SHINGLE_WORDS, SIMILARITY, RECALL = 5, 80, 0.995
#: Minwise tokens of a signature, a byte each.  Shares of equal ones differ from the similarity by 0.035 at most times.
PLACES = 128
POSSIBLE, CLEAR = 0.14, 0.10
#: Members of a node that is compared exhaustively, and leaders of a larger one.
NODE, LEADERS = 500, 2
#: Steps that members of large nodes go further down at a time, and how many times at most.
STEPS, TIMES = 4, 3
#: Times `NODE` members outside the largest tied group for which a node is compared at once.
BANDS = 8
#: Documents to confirm up to which their ids go to all tasks, so that texts needn't be shuffled.
BROADCAST_DOCS = 500_000

_factors = np.random.default_rng(11).integers(1, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles as (text, hash); a text of fewer words is one shingle."""
    words, counts = block.word_hashes(LOWER), np.diff(block.words)
    owner = np.repeat(np.arange(block.n), counts)
    windows = window_hash(words, size)
    inside = owner[: len(windows)] == owner[size - 1 :]
    owners, hashes = [owner[: len(windows)][inside]], [windows[inside]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        runs = words[block.words[short][:, None] + np.arange(n)]
        total = np.full(len(short), n, np.uint64)
        for i in range(n):
            total = mix(total + runs[:, i])
        owners.append(short)
        hashes.append(total)
    return distinct(np.concatenate(owners), np.concatenate(hashes))


def signatures(block: Block, size: int) -> dict[str, np.ndarray]:
    """Size, digest and minwise tokens of each text's set."""
    owner, hashes = shingles(block, size)
    counts = np.bincount(owner, minlength=block.n)
    some = np.flatnonzero(counts)
    digest, tokens = np.zeros(block.n, np.uint64), np.zeros((block.n, PLACES), np.uint8)
    if len(some):
        first = np.searchsorted(owner, some)
        digest[some] = mix(np.add.reduceat(mix(hashes + np.uint64(1)), first) + counts[some].astype(np.uint64))
        spread = mix(hashes)
        for place, factor in enumerate(_factors):
            tokens[some, place] = mix(np.minimum.reduceat(spread * factor, first)) >> np.uint64(56)
    rows = np.empty(block.n, object)
    rows[:] = [t.tobytes() for t in tokens]
    return {"n_shingles": counts, "set_id": digest.view(np.int64), "signature": rows}


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, PLACES)


def _descend(nodes: np.ndarray, tokens: np.ndarray, steps: int) -> np.ndarray:
    """Where each member of `nodes` comes to after some more steps."""
    rows = np.arange(len(nodes))
    for _ in range(steps):
        nodes = mix(nodes + tokens[rows, nodes % np.uint64(PLACES)])
    return nodes


def _roots(classes: DataFrame, trees: int, depth: int) -> DataFrame:
    """node and set_id: the node at `depth` of every tree that a class comes to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, ids = _tokens(batch.column("signature")), batch.column("set_id")
            for tree in range(trees):
                root = mix(np.full(len(ids), tree + 1, np.uint64))
                nodes = _descend(root, tokens, depth).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), ids], ["node", "set_id"])

    return classes.select("set_id", "signature").mapInArrow(run, "node long, set_id long")


def _further(members: DataFrame, branches: int) -> DataFrame:
    """Members (node, set_id, signature) of large nodes, `STEPS` further down on each branch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, tokens = batch.column("node").to_numpy().view(np.uint64), _tokens(batch.column("signature"))
            for branch in range(branches):
                ends = _descend(mix(nodes + np.uint64(branch + 1)), tokens, STEPS).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends), batch.column("set_id")], ["node", "set_id"])

    return members.select("node", "set_id", "signature").mapInArrow(run, "node long, set_id long")


def miss_chance(similarity: float, stages: list[tuple[int, int]]) -> float:
    """The chance that a pair meets in no node after all stages of (branches, steps)."""
    miss = 0.0
    for branches, steps in reversed(stages):
        miss = (1 - similarity**steps * (1 - miss)) ** branches
    return miss


def _branches(similarity: float, stages: list[tuple[int, int]]) -> int:
    """Branches of the next stage that use up half of what `stages` leave of the chance to miss a pair."""
    most = (miss_chance(similarity, stages) + 1 - RECALL) / 2
    branches = 1
    while miss_chance(similarity, [*stages, (branches, STEPS)]) > most:
        branches += 1
    return branches


def _outside(large: DataFrame, roots: DataFrame) -> DataFrame:
    """Members (node, set_id, n) with `outside`, whether they are outside the node's largest tied group, and their number."""
    tied = large.select("node", "set_id", "n").join(roots.toDF("_id", "root"), F.col("set_id") == F.col("_id"), "left")
    tied = tied.select("node", "set_id", "n", F.coalesce("root", "set_id").alias("root"))
    largest = tied.groupBy("node", "root").agg(F.count("*").alias("size")).groupBy("node").agg(
        F.max_by("root", F.struct("size", "root")).alias("largest"), (F.sum("size") - F.max("size")).alias("n_outside")
    )
    return tied.join(largest, "node").select(
        "node", "set_id", "n", "n_outside", (F.col("root") != F.col("largest")).alias("outside")
    )


def _parts(members: DataFrame) -> DataFrame:
    """node and set_id: small nodes in which every member outside the tied group meets all members of its large node."""
    parts = members.filter("n_outside > 0").select(
        "node", "set_id", "outside", F.ceil(F.col("n") / NODE).alias("parts"), F.ceil(F.col("n_outside") / NODE).alias("bands")
    ).withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")).withColumn("band", F.pmod(F.xxhash64("set_id", F.lit(1)), "bands"))
    zero = F.lit(0).cast("long")
    own = F.transform(F.sequence(zero, F.col("bands") - 1), lambda band: F.xxhash64("node", band, "part"))
    others = F.filter(F.sequence(zero, F.col("parts") - 1), lambda part: F.col("outside") & (part != F.col("part")))
    others = F.transform(others, lambda part: F.xxhash64("node", "band", part))
    return parts.select(F.explode(F.concat(own, others)).alias("node"), "set_id")


def links_within(tokens: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a small node to confirm, and its open members, by position.

    Members that are clearly similar are joined by a tree of such pairs.  A member is open
    if it may reach the similarity with one of another tree.
    """
    n = len(tokens)
    share = np.empty((n, n), np.float32)
    for i in range(n):
        share[i] = (tokens == tokens[i]).mean(axis=1)
    clear = share >= min(similarity + CLEAR, 1)
    label, parent = np.arange(n), np.arange(n)
    while True:
        seen = np.where(clear, label, n)
        best = seen.argmin(axis=1)
        lower = seen[np.arange(n), best] < label
        if not lower.any():
            break
        parent[lower] = best[lower]
        label = np.where(lower, seen[np.arange(n), best], label)
    children = np.flatnonzero(parent != np.arange(n))
    is_open = ((share >= similarity - POSSIBLE) & (label[:, None] != label)).any(axis=1)
    return children, parent[children], np.flatnonzero(is_open)


def _compare(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (node, a, b) to confirm from members (node, set_id, signature) of small nodes; b is null for open members."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "node"):
            nodes, ids, tokens = table["node"].to_numpy(), table["set_id"].to_numpy(), _tokens(table["signature"])
            found = []
            for first, last in zip(bounds[:-1], bounds[1:], strict=True):
                if last - first > 1:
                    i, j, is_open = links_within(tokens[first:last], similarity)
                    alone = np.full(len(is_open), -1)
                    found.append(np.stack((np.append(i, is_open) + first, np.append(j + first, alone))))
            a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            other = np.where(b < 0, ids[a], ids[b])
            yield pa.RecordBatch.from_arrays([
                pa.array(nodes[a]), pa.array(np.minimum(ids[a], other)), pa.array(np.maximum(ids[a], other), mask=b < 0)
            ], ["node", "a", "b"])

    members = members.select("node", "set_id", "signature").repartition("node").sortWithinPartitions("node", "set_id")
    return members.mapInArrow(run, "node long, a long, b long")


def _links(classes: DataFrame, similarity: float, confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links a, b that tie similar classes (set_id, signature) together; `confirm` keeps the similar ones of pairs (node, a, b), a < b."""
    n = classes.count()
    depth = max(0, math.ceil(math.log10(max(n, 1) / NODE)))
    trees = 1 if not depth else math.ceil(math.log(1 - RECALL) / math.log(1 - similarity**depth))
    tokens = classes.select("set_id", "signature")
    cells, stages = _roots(classes, trees, depth), [(trees, depth)]
    leaders = [F.min_by("set_id", F.xxhash64("set_id", F.lit(k))) for k in range(LEADERS)]
    pairs, links = [], []
    for time in range(TIMES + 1):
        sizes = cells.groupBy("node").agg(F.count("*").alias("n"), F.array(*leaders).alias("leaders")).filter("n > 1")
        members = cells.join(sizes, "node").checkpoint()
        large = members.filter(F.col("n") > NODE)
        pairs.append(_compare(members.filter(F.col("n") <= NODE).join(tokens, "set_id"), similarity))
        if large.isEmpty():
            break
        part = F.xxhash64("node", F.pmod(F.xxhash64("set_id"), F.ceil(F.col("n") / NODE)))
        led = large.select(part.alias("node"), "set_id", F.explode("leaders").alias("leader")).filter("set_id != leader")
        led = led.select("node", F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b"))
        links.append(confirm(led).checkpoint())
        large = _outside(large, connected_components(reduce(DataFrame.union, links))).checkpoint()
        at_once = F.lit(time == TIMES) | (F.col("n_outside") <= BANDS * NODE)
        pairs.append(_compare(_parts(large.filter(at_once)).join(tokens, "set_id"), similarity))
        large = large.filter(~at_once)
        if large.isEmpty():
            break
        stages.append((_branches(similarity, stages), STEPS))
        cells = _further(large.join(tokens, "set_id"), stages[-1][0])
    return reduce(DataFrame.union, [*links, confirm(reduce(DataFrame.union, pairs))])


class Sets:
    """Sets of whole numbers, compared one with all others at a time."""

    def __init__(self, sets: pa.ListArray, percent: int):
        self.sizes, self.percent = pc.list_value_length(sets).to_numpy().astype(np.int64), percent
        self.starts = np.cumsum(self.sizes) - self.sizes
        _, self.codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        self.marked = np.zeros(len(self.codes), bool)

    def similar(self, one: int) -> np.ndarray:
        """Which sets are similar to the one at a position."""
        own = self.codes[self.starts[one] :][: self.sizes[one]]
        self.marked[own] = True
        common = np.add.reduceat(self.marked[self.codes], self.starts, dtype=np.int64)
        self.marked[own] = False
        return 100 * common >= self.percent * (self.sizes + self.sizes[one] - common)

    def confirmed(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of the pairs a, b are similar."""
        order, found = np.argsort(a, kind="stable"), np.zeros(len(a), bool)
        for mine in np.split(order, np.flatnonzero(np.diff(a[order])) + 1) if len(a) else []:
            found[mine] = self.similar(a[mine[0]])[b[mine]]
        return found

    def tied(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of similar sets that tie all such pairs together."""
        group, a, b = np.arange(len(self.sizes)), [], []
        for one in range(len(group)):
            others = np.flatnonzero(self.similar(one) & (group != group[one]))
            joined, first = np.unique(group[others], return_index=True)
            a += [one] * len(joined)
            b += others[first].tolist()
            group[np.isin(group, joined)] = group[one]
        return np.array(a, int), np.array(b, int)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b of the pairs (node, a, b) whose full sets (node, set_id, shingles) are similar.

    Open members (without b) are compared with all others of their node.
    """
    held = sets.select("node", F.col("set_id").alias("a"), F.lit(None).cast("long").alias("b"), "shingles")
    rows = held.union(pairs.select("node", "a", "b", F.lit(None).cast("array<long>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "node"):
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                rows = table.slice(first, last - first)
                members, wanted = rows.filter(pc.is_valid(rows["shingles"])), rows.filter(pc.is_null(rows["shingles"]))
                ids, at = np.unique(members["a"].to_numpy(), return_index=True)
                shingles = members["shingles"].combine_chunks().take(pa.array(at))
                mine, is_open = wanted.filter(pc.is_valid(wanted["b"])), wanted.filter(pc.is_null(wanted["b"]))
                if len(mine):
                    i, j = (np.searchsorted(ids, mine[c].to_numpy()) for c in ("a", "b"))
                    found = Sets(shingles, percent).confirmed(i, j)
                    a.append(ids[i[found]])
                    b.append(ids[j[found]])
                if len(is_open):
                    own = np.searchsorted(ids, np.unique(is_open["a"].to_numpy()))
                    i, j = Sets(shingles.take(pa.array(own)), percent).tied()
                    a.append(ids[own[i]])
                    b.append(ids[own[j]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(run, "a long, b long")


def group_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """`docs` (doc_id, text, ...) plus n_shingles, component_id, kept and group_id.

    component_id is the smallest doc_id of the group, kept marks its document.  group_id
    is null for a text without words.  Columns of these names are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_shingles", "component_id", "kept", "group_id")
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType())]
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    described = with_columns(
        keyed, "text", [*fields, T.StructField("signature", T.BinaryType())], lambda block: signatures(block, size)
    ).drop("text").checkpoint()
    filled = described.filter("n_shingles > 0")
    classes = filled.groupBy("set_id").agg(
        F.min(F.struct("text_id", "doc_id")).alias("sample"), F.first("signature").alias("signature")
    ).select("set_id", "sample.*", "signature").checkpoint()

    def full(block: Block) -> dict[str, np.ndarray]:
        owner, hashes = shingles(block, size)
        rows = np.empty(block.n, object)
        rows[:] = np.split(hashes.view(np.int64), np.searchsorted(owner, np.arange(1, block.n)))
        return {"shingles": rows}

    def confirm(pairs: DataFrame) -> DataFrame:
        # A pair that met in several nodes is confirmed in one of them.
        pairs = pairs.groupBy("a", "b", F.when(F.col("b").isNull(), F.col("node")).alias("own")).agg(
            F.min("node").alias("node")
        ).select("node", "a", "b").checkpoint()
        # A set goes once to each node that has pairs with it, however many they are.
        involved = pairs.select("node", F.explode(F.array_compact(F.array("a", "b"))).alias("set_id"))
        involved = involved.groupBy("set_id").agg(F.collect_set("node").alias("nodes")).join(classes, "set_id")
        involved = involved.select("set_id", "nodes", F.col("text_id").alias("_id"), F.col("doc_id").alias("_doc")).checkpoint()
        if involved.count() <= BROADCAST_DOCS:
            involved = F.broadcast(involved)
        texts = keyed.join(involved, (F.col("text_id") == F.col("_id")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
        sets = with_columns(
            texts.select("set_id", "nodes", "text"), "text", [T.StructField("shingles", T.ArrayType(T.LongType()))], full
        )
        return _confirm(pairs, sets.select(F.explode("nodes").alias("node"), "set_id", "shingles"), percent)

    roots = connected_components(_links(classes, percent / 100, confirm))

    texts = described.groupBy("text_id").agg(
        F.first("set_id").alias("set_id"), F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("first_id")
    )
    texts = texts.join(roots, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = texts.filter("n_shingles > 0").groupBy("root").agg(F.min("first_id").alias("smallest"))
    # Names that no column of `docs` has by chance.
    groups = texts.join(smallest, "root", "left").select(
        F.col("text_id").alias("_near_text"), F.col("n_shingles").alias("_near_n"), F.col("smallest").alias("_near_first"),
        F.when(F.col("n_shingles") > 0, F.col("root")).alias("_near_group"),
    )
    component = F.when(F.col("_near_n") > 0, F.col("_near_first")).otherwise(F.col("doc_id"))
    return docs.withColumn("_near_key", F.xxhash64("text")).join(groups, F.col("_near_key") == F.col("_near_text")).select(
        *[F.col(f"`{c}`") for c in docs.columns], F.col("_near_n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"), F.col("_near_group").alias("group_id"),
    )


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """The group of every document by pairs of words, and whether it is the group's first."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs, size=2).drop("text", "group_id")
