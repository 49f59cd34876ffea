"""From raw documents to the token ids of a training corpus.

Each stage takes the documents that the one before it kept:

1. quality_rules drops documents that are too short, repetitive or of poor quality.
2. line_dedup takes out lines that recur across documents, and documents that
   consist of nothing else.
3. near_dedup keeps one document of each group of near duplicates.
4. source_mixing drops and repeats documents so that sources reach their weights.
5. byte_bpe encodes the texts and checks that they decode to the same bytes.

Null columns pass through.  Stages before the last return the columns of their
documents; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.byte_bpe import encode_texts, read_ranks
from marginlens.llm.line_dedup import drop_recurring_lines
from marginlens.llm.near_duplicates import group_near_duplicates
from marginlens.llm.quality_rules import fit_quality_trees, judge_quality
from marginlens.llm.source_mixing import mix_sources
from marginlens.session import ensure_checkpoint_dir


READ = ("doc_id", "text", "source")


def _packed(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and all others in one, so that no operator replaces them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*READ, F.struct(F.lit(True).alias("_"), *others).alias("document"))


def _unpacked(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs`, from a result that was made of them."""
    return result.select(*[F.col(c) if c in READ else F.col(f"document.`{c}`").alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    model = fit_quality_trees(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _unpacked(judge_quality(_packed(docs), model).filter("kept"), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without recurring lines; those that lose their last word so go.  n_chars follows the text."""
    result = drop_recurring_lines(_packed(docs))
    emptied = (F.col("n_dropped_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    result = _unpacked(result.filter(~F.coalesce(emptied, F.lit(False))), docs)
    return result.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else result


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all documents without words."""
    groups = group_near_duplicates(_packed(docs)).filter("kept")
    # Rows that repeat a document count once; different documents without words all stay.
    apart = F.struct("group_id", F.when(F.col("group_id").isNull(), F.xxhash64(*groups.columns)).alias("row"))
    return _unpacked(groups.withColumn("_group", apart).dropDuplicates(["_group"]), docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    mixed = mix_sources(_packed(docs)).filter("copies > 0")
    return _unpacked(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))), docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, source, n_tokens and ids (little-endian unsigned 32-bit integers), and whether they give back the text."""
    encoded = encode_texts(docs.select(*READ), read_ranks(), round_trip=True)
    same = F.coalesce(F.col("text").cast("binary"), F.lit(b"")) == F.col("decoded")
    return encoded.select(
        "doc_id", "source", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "ids", same.alias("round_trip")
    )


STAGES = [
    ("quality_rules", keep_good), ("line_dedup", drop_lines), ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix), ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the corpus in `data_dir`; what stages return is kept in the shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
