"""The dataset manifest against a plain recursive computation."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from marginlens.llm import merkle_manifest as mm

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        last = out[-1]
        out.append([digest(*last[i : i + 2]) for i in range(0, len(last), 2)])
    return out


def siblings(tree, at):
    out = []
    for level in tree[:-1]:
        out.append(level[at ^ 1] if at ^ 1 < len(level) else "")
        at //= 2
    return out


def expected(rows):
    """doc_id to leaf, subroot, root and digest of the proof."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {v: levels([x for _, x in sorted((r[0], leaf(r)) for r in rows if r[2] == v)]) for v in langs}
    top = levels([trees[v][-1][0] for v in langs])
    out = []
    for i, v in enumerate(langs):
        for j, x in enumerate(trees[v][0]):
            proof = digest(*siblings(trees[v], j), *siblings(top, i))
            out.append((x, trees[v][-1][0], top[-1][0], proof))
    return sorted(out)


def rows_of(*sizes):
    """Documents of some languages, with odd values; the texts are made up for the test."""
    langs, rows = [None, "", "de", "zz", "é", "en"], []
    for lang, size in zip(langs, sizes, strict=False):
        for i in range(size):
            text = [None, "", "ä b\nc", "x" * 50][i % 4]
            rows.append((len(rows) * 3 - 5, [None, "web"][i % 2], lang, [None, i][i % 5 > 0], text))
    return rows[::-1]


@pytest.mark.parametrize("sizes", [(1,), (1, 2, 3), (5, 1, 7, 0, 16), (3, 0, 2500, 1024, 1025, 1)])
def test_manifest_matches_plain_trees(spark, tmp_path, sizes):
    rows = rows_of(*sizes)
    rows += rows[:1] * 2  # a repeated row
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    found = mm.merkle_manifest(spark, str(tmp_path)).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == expected(rows)
    by_id = {r[0]: r for r in rows}
    for r in found:
        same = crc32(str(r.doc_id).encode()) % 7 != 0 or by_id[r.doc_id][3] is None
        assert r.verified == same == (r.folded_root == r.root)


def test_empty_dataset(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert mm.merkle_manifest(spark, str(tmp_path)).collect() == []


def test_columns_with_names_of_its_own(spark):
    records = spark.createDataFrame([(1, "a", "0" * 64, 7), (2, None, "1" * 64, 8)], "position long, tree string, digest string, path long")
    manifest = mm.build_manifest(records.withColumnRenamed("path", "block"), "digest", "tree", "position")
    assert {r.block for r in manifest.proofs.collect()} == {7, 8}
    assert manifest.root == digest("1" * 64, "0" * 64)


@pytest.mark.parametrize("height", [0, 1, 2, 3, 6, 10])
def test_places_fill_a_block_and_keep_subtrees_together(height):
    leaves = np.arange(2**height)
    own, beside = mm.places(height, leaves)
    assert sorted(set(np.concatenate(own).tolist())) == list(range(2 ** (height + 1) - 1))
    for depth in range(1, height + 1):
        assert (beside[depth] == own[depth][leaves ^ (1 << (height - depth))]).all()
    lower = (height + 1) - (height + 1) // 2
    if height:  # the first lower part stands in one piece after the upper one
        part = np.concatenate([own[d][: 2 ** (lower - 1)] for d in range(height + 1 - lower, height + 1)])
        assert part.max() - part.min() == 2**lower - 2
