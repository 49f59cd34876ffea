"""The corpus pipeline and its stages on small tables; all texts are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_id long, kept string"
NOTICE = "All of this may be copied freely"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("lor", "em", "ips", "dol", "sit", "am") for b in ("a", "er", "um", "is", "on", "et")]

    def text(n):
        return ". ".join(" ".join(rng.choice(words, 9)) for _ in range(n))

    texts = [f"{text(12)}\n{NOTICE}\n{text(3)}" for _ in range(60)]
    texts += texts[:5] + [texts[0] + " added"] + [None, "", "too short", "same same same " * 40]
    rows = [(i, t, None, ["web", "book", None][i % 3], len(t or ""), 1, "x") for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_take_effect(spark, folder, tmp_path):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in cp.STAGES:
        result = stage(spark, docs, folder)
        assert name == "byte_bpe" or result.columns == docs.columns
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = docs.toPandas()
    assert set(kept["quality_rules"].doc_id) == set(range(66))
    lines = kept["line_dedup"].set_index("doc_id")
    assert set(lines.index[lines.text.str.contains(NOTICE)]) == {0, 60}  # the first text and its copy
    assert (lines.text.str.len() == lines.n_chars).all()
    assert set(kept["near_dedup"].doc_id) == set(range(60))
    assert set(kept["source_mixing"].doc_id) <= set(range(60)) and len(kept["source_mixing"])
    assert kept["byte_bpe"].round_trip.all() and len(kept["byte_bpe"]) == len(kept["source_mixing"])


def test_run_chains_all_stages(spark, folder):
    found = cp.run(spark, folder)
    assert found.columns == ["doc_id", "source", "n_tokens", "ids", "round_trip"]
    assert found.filter("round_trip and n_tokens > 0").count() == found.count() > 0


@pytest.mark.parametrize("stage", [s for _, s in cp.STAGES])
def test_stages_take_empty_tables(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter(F.lit(False))
    assert stage(spark, docs, folder).count() == 0
