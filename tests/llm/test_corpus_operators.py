"""Operators that compare documents with each other, checked by brute force on small rows."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from marginlens.llm.embedding_duplicates import HammingTables, link_embeddings
from marginlens.llm.language_model import held_out, score_texts
from marginlens.llm.line_dedup import drop_recurring_lines
from marginlens.llm.near_duplicates import group_near_duplicates

SCHEMA = "doc_id long, text string, kept string"


def components(n, links):
    root = list(range(n))
    for a, b in links * n:
        root[a] = root[b] = min(root[a], root[b])
        if all(root[x] == root[y] for x, y in links):
            break
    return root


def edited_texts(rng, groups=25, members=6):
    """Texts of invented words, most of them edited copies of each other."""
    texts = []
    for _ in range(groups):
        words = [f"w{i}" for i in rng.integers(0, 500, rng.integers(1, 80))]
        for _ in range(members):
            copy = list(words)
            for _ in range(rng.integers(0, 4)):
                copy[rng.integers(len(copy))] = f"e{rng.integers(9_999)}"
            texts.append(" ".join(copy))
    return texts


def test_near_duplicates_match_brute_force(spark):
    texts = [*edited_texts(np.random.default_rng(6)), None, "", "  ", "One", "one", "one two", "x " * 9_000]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    root = components(len(texts), links)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)
    for row in group_near_duplicates(docs, size=2).collect():
        i = row["doc_id"]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), root[i], root[i] == i)
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_beyond_one_node(spark):
    """More texts than a node holds: trees are walked, and a large group of copies stays together."""
    base = [f"w{i}" for i in range(120)]
    copies = [" ".join([*base[: i % 100], f"new{i}", *base[i % 100 :]]) for i in range(1_300)]
    others = [" ".join(f"o{i}x{j}" for j in range(30)) for i in range(5_000)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(copies + others)], SCHEMA)
    found = group_near_duplicates(docs).toPandas()
    assert (found.loc[found.doc_id < 1_300, "component_id"] == 0).all()
    assert (found.loc[found.doc_id >= 1_300, "kept"]).all()


def test_an_original_meets_copies_that_differ_from_each_other(spark):
    rng = np.random.default_rng(12)
    texts = [" ".join(f"w{i}" for i in range(91))]
    for copy in range(2_000):
        edited = set(rng.choice(91, 9, replace=False).tolist())
        texts.append(" ".join(f"c{copy}x{i}" if i in edited else f"w{i}" for i in range(91)))
    texts += [f"o{i} p{i} q{i}" for i in range(4_000)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    found = group_near_duplicates(docs, size=1).toPandas()
    assert (found.loc[found.doc_id <= 2_000, "component_id"] == 0).mean() > 0.99
    assert found.loc[found.doc_id > 2_000, "kept"].all()


def test_recurring_lines_go_from_all_but_one_text(spark):
    notice, passage = "All rights reserved 2019", " ".join(f"p{'abcdefghij'[i % 10]}{'klmno'[i % 5]}" for i in range(60))
    texts = [f"own line of text {'abcdefgh'[i]}\n{notice.replace('2019', str(2010 + i))}\nhm\n" for i in range(5)]
    texts += [f"{passage} {'xyz'[i]}\nanother line here {'uvw'[i]}" for i in range(3)] + [None, "", "a copied line here"] + ["a copied line here"] * 4
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in drop_recurring_lines(docs).collect()}
    assert found[0]["text"] == texts[0]
    # Numbers are variable fields; the line's own last word isn't the same in three texts.
    assert found[1]["text"] == "own line of text b\nhm\n"
    assert found[5]["text"] == texts[5] and found[6]["text"] == "another line here v"
    assert found[8]["text"] is None and found[9]["text"] == ""
    assert all(found[i]["text"] == "a copied line here" for i in range(10, 15))
    assert len(found) == len(texts) and found[7]["kept"] == "own"


def test_shared_passages_go_from_the_second_text_on(spark):
    rng = np.random.default_rng(13)

    def sentences(n):
        return [" ".join("".join(rng.choice(list("aeinrst"), 6)) for _ in range(8)) + "." for _ in range(n)]

    passage, own = sentences(8), [sentences(20) for _ in range(6)]
    texts = [" ".join([*o[:9], "own words", *passage, *o[9:]]) for o in own[:2]]  # made-up texts with one passage
    texts.append("\n".join([*own[2][:5], *passage, *own[2][5:]]))
    texts += [" ".join(own[3]), " ".join([*own[3], "a near copy"]), " ".join([*own[4], *passage[:2]]), " ".join(own[5]), None, ""]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs).collect()}
    # In the third text no own words precede the passage's first sentence, so only this sentence differs and stays.
    assert found[1] == " ".join(own[1])
    assert found[2].split("\n") == [*own[2][:5], passage[0], *[""] * 7, *own[2][5:]]
    assert all(found[i] == texts[i] for i in (0, 3, 4, 5, 6, 7, 8))


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 16))
    vectors = np.repeat(centres, 8, axis=0) + rng.normal(size=(480, 16)) * 0.22
    vectors[5] = vectors[4]
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0, 3.0], []]
    rarer = [[1.0, 2.0], [1.0, 2.0], [1.0, 2.1], [-1.0, 2.0]]
    rows = [(i, v.tolist() if i < 480 else v, "own") for i, v in enumerate([*vectors, *odd, *rarer])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    found = link_embeddings(table).toPandas().set_index("vec_id").sort_index()
    assert found["n_links"].loc[486:].tolist() == [2, 2, 2, 0] and found["component_id"].loc[486:].tolist() == [486] * 3 + [489]
    root = components(480, list(zip(*np.nonzero(np.triu(close, 1)), strict=True)))
    assert np.mean([found.loc[i, "component_id"] == root[i] for i in range(480)]) > 0.98
    links = close.sum(axis=1) - 1
    got = found["n_links"].loc[:479].to_numpy()
    assert (got <= links).all() and got.sum() >= 0.98 * links.sum() > 0
    assert (found["n_links"].loc[480:485] == 0).all() and found["kept"].loc[480:485].all()


def test_close_vectors_with_a_common_part_share_a_key():
    rng = np.random.default_rng(10)
    common = np.zeros(64)
    common[0] = np.sqrt(0.7 / 0.3)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    a = unit(common + rng.normal(size=(3_000, 64)) / 8)
    aside = rng.normal(size=a.shape)
    aside = unit(aside - (aside * a).sum(axis=1, keepdims=True) * a)
    b = 0.952 * a + np.sqrt(1 - 0.952**2) * aside
    tables = HammingTables(a, 10_000_000, 0.95)
    assert (tables.keys(a) == tables.keys(b)).any(axis=1).mean() > 0.985


def test_language_model_counts_and_gain(spark):
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{(k * 7 + s) % 50}" for k in range(30)) for s in rng.integers(0, 50, 200)] + [None, "", "Unseen words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = score_texts(docs, ~held_out()).toPandas().set_index("doc_id").sort_index()
    counts, known = {}, 0
    for i, text in enumerate(texts):
        if zlib.crc32(str(i).encode()) % 7 != 2:
            for token in [*(text or "").lower().split(), None]:
                counts[token] = counts.get(token, 0) + 1
    n, known = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), None]
        base = sum(np.log10((counts.get(t, 0) + 1) / (n + known + 1)) for t in tokens)
        assert abs(found.loc[i, "base_score"] - base) < 1e-6
        assert (found.loc[i, "n_tokens"], found.loc[i, "n_known"]) == (len(tokens), sum(t in counts for t in tokens))
    unseen = [i for i in range(200) if zlib.crc32(str(i).encode()) % 7 == 2]
    assert found.loc[unseen, "score"].sum() > 0.6 * found.loc[unseen, "base_score"].sum()
    assert score_texts(docs.filter(F.lit(False)), ~held_out()).count() == 0


def test_filters_on_deduplicated_texts_do_not_rebuild_them(spark):
    docs = spark.createDataFrame([(1, "One sentence of some length. Another one of the kind.")], "doc_id long, text string")
    found = drop_recurring_lines(docs)
    filtered = found.filter("text rlike '[a-z]' and length(text) > 5")

    def splits(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("split(")

    assert 0 < splits(filtered) <= splits(found)
