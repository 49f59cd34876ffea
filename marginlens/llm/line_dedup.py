"""Line dedup with a tree of line templates, in Spark expressions only.

Lines go down a tree of fixed depth: by their number of words, then by their
leading words.  In a leaf that lines of several texts reach, a template is the line
with its variable fields generalised: every word with a digit, and in longer lines
also one of three stretches behind the leading words.  A template that recurs in
`min_texts` different texts is boilerplate: the text of the smallest doc_id keeps
its lines, all others lose them.  Copies of a document count as one text, so a
document isn't emptied because it was copied.

Passages may also recur within lines, between a text's own words.  So sentences are
templates too: a run of neighbouring sentences that another text holds, with
`passage_words` words or more, goes from the second text on.  Its line breaks stay.
The first and last sentence of a passage often hold words of the text around it and
then don't recur, which is why runs count from half the length of 50 words.
A text that would lose nearly all of itself so is a near copy; it keeps its passages,
for near-duplicate removal to judge it whole.

Lines of fewer than `min_words` words always stay.  Null and empty texts stay as
they are.  Different texts under one doc_id all keep a passage that they share first.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.session import stored

MIN_TEXTS, MIN_WORDS, PASSAGE_BYTES = 3, 3, 150
#: A text of which less than this share would be left is a near copy.
NEAR_COPY = 0.2
#: Leading words on the way to a leaf, and the least words of a line with a generalised stretch.
LEADING, GENERALISED_FROM = 3, 12
WORD_WITH_DIGIT = r"[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
SPACES = r"[\x20\x09-\x0D]+"
#: Sentences of fewer bytes go with those around them.
SHORT = 20


def _words_apart(line: Column) -> Column:
    """The line with one space between words, words with digits as one sign."""
    uneven = line.startswith(" ") | line.endswith(" ")
    for space in ("  ", "\t", "\r", "\x0b", "\x0c"):
        uneven = uneven | line.contains(space)
    even = F.when(uneven, F.trim(F.regexp_replace(line, SPACES, " "))).otherwise(line)
    return F.when(line.rlike("[0-9]"), F.regexp_replace(even, WORD_WITH_DIGIT, "<*>")).otherwise(even)


def _templates(line: str, n: str) -> Column:
    """Hashes of the templates that stand for a line of n words."""
    whole = F.xxhash64(F.lit(-1), line)
    stretches = []
    for i in range(3):
        first = f"int({LEADING} + ceil(({n} - {LEADING}) / 3) * {i})"
        after = f"int({n} - least({first} + ceil(({n} - {LEADING}) / 3), {n}))"
        rest = F.expr(f"if({after} > 0, substring_index({line}, ' ', -{after}), '')")
        stretches.append(F.xxhash64(F.col(n), F.lit(i), F.expr(f"substring_index({line}, ' ', {first})"), rest))
    return F.when(F.col(n) >= GENERALISED_FROM, F.array(whole, *stretches)).otherwise(F.array(whole))


def _recurring_lines(texts: DataFrame, min_texts: int, min_words: int) -> DataFrame:
    """text_id and line_no of the lines to drop."""
    lines = stored(
        texts.select("text_id", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select("text_id", "doc_id", "line_no", _words_apart(F.col("line")).alias("line"))
        .withColumn("n", F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
        .filter(F.col("n") >= min_words)
        .select(
            "text_id", "doc_id", "line_no", _templates("line", "n").alias("templates"),
            F.xxhash64("n", F.substring_index("line", " ", LEADING)).alias("leaf"),
        )
    )
    shared = lines.groupBy("leaf").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b")).filter("a < b")
    candidates = lines.join(shared.select("leaf"), "leaf").select(
        "text_id", "doc_id", "line_no", F.explode("templates").alias("template")
    )
    earliest = F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")
    recurring = (
        candidates.groupBy("template", "text_id").agg(F.min("doc_id").alias("doc_id"))
        .groupBy("template").agg(F.count("*").alias("texts"), F.min_by("text_id", earliest).alias("keeper"))
        .filter(F.col("texts") >= min_texts).select("template", "keeper")
    )
    return candidates.join(recurring, "template").filter("text_id != keeper").select("text_id", "line_no")


def _shared_passages(texts: DataFrame, passage_bytes: int) -> DataFrame:
    """text_id and position, among sentences that aren't short, of those in passages that an earlier text holds."""
    long = F.filter(F.split("text", r"\."), lambda s: F.octet_length(s) >= SHORT)
    sentences = (
        texts.select("text_id", "doc_id", F.posexplode(long).alias("position", "sentence"))
        .select(
            "text_id", "doc_id", "position", F.octet_length("sentence").alias("bytes"),
            F.xxhash64(F.trim("sentence", F.lit(" \n"))).alias("template"),
        )
    )
    shared = (
        sentences.groupBy("template")
        .agg(F.min("text_id").alias("a"), F.max("text_id").alias("b"), F.min("doc_id").alias("first"))
        .filter("a < b").select("template", "first")
    )
    later = (
        sentences.join(shared, "template")
        .groupBy("text_id", "position", "first").agg(F.min("doc_id").alias("doc_id"), F.max("bytes").alias("bytes"))
        .filter(~F.col("doc_id").eqNullSafe(F.col("first")))
    )
    in_text = Window.partitionBy("text_id")
    return (
        later.withColumn("run", F.col("position") - F.row_number().over(in_text.orderBy("position")))
        .withColumn("length", F.sum("bytes").over(Window.partitionBy("text_id", "run")))
        .filter(F.col("length") >= passage_bytes).select("text_id", "position")
    )


def _between(parts: str, places: str, place: Column, i: Column) -> Column:
    """The parts behind `place`, which comes before the i-th of the sorted `places`, and up to that one."""
    return F.slice(parts, place + 2, F.coalesce(F.get(places, i), F.size(parts)) - place - 1)


def _without_lines(parts: str, places: str) -> Column:
    """The text without the lines at `places`."""
    kept = F.transform(F.concat(F.array(F.lit(-1)), places), lambda place, i: _between(parts, places, place, i))
    return F.array_join(F.flatten(kept), "\n")


def _dropped_places(long: str, dropped: str) -> Column:
    """Places of the dropped sentences and of short ones between two of them; `long` holds those that aren't short."""

    def places(position: Column, i: Column) -> Column:
        place = F.get(long, position)
        until = F.when(F.get(dropped, i + 1) == position + 1, F.get(long, position + 1) - 1).otherwise(place)
        return F.sequence(place, until)

    return F.flatten(F.transform(dropped, places))


def _without_sentences(parts: str, places: str) -> Column:
    """The text without the sentences at `places` and the full stops behind them; line breaks stay."""

    def from_place(place: Column, i: Column) -> Column:
        kept = _between(parts, places, place, i)
        breaks = F.regexp_replace(F.coalesce(F.get(parts, place), F.lit("")), r"[^\n]+", "")
        stop = F.when((F.size(kept) > 0) & F.get(places, i).isNotNull(), ".").otherwise("")
        return F.concat(breaks, F.array_join(kept, "."), stop)

    return F.array_join(F.transform(F.concat(F.array(F.lit(-1)), places), from_place), "")


def drop_recurring_lines(
    docs: DataFrame, min_texts: int = MIN_TEXTS, min_words: int = MIN_WORDS, passage_bytes: int = PASSAGE_BYTES
) -> DataFrame:
    """`docs` (doc_id, text, ...) without recurring lines and passages, plus n_dropped_lines, which replaces such a column."""
    docs = docs.drop("n_dropped_lines")
    texts = docs.filter("text is not null").select(F.xxhash64("text").alias("text_id"), "doc_id", "text")
    dropped = (
        _recurring_lines(texts, min_texts, min_words)
        .unionByName(_shared_passages(texts, passage_bytes), allowMissingColumns=True)
        .groupBy(F.col("text_id").alias("_dropped_from"))
        .agg(*[F.sort_array(F.collect_set(c)).alias(name) for c, name in (("line_no", "_lines"), ("position", "_sentences"))])
    )
    found = docs.withColumn("_text_id", F.xxhash64("text")).join(dropped, F.col("_text_id") == F.col("_dropped_from"), "left")
    # Parts are columns of their own, so that each text is split once.
    found = found.withColumn("_parts", F.when(F.size("_sentences") > 0, F.split("text", r"\.")))
    found = found.withColumn("_long", F.filter(
        F.transform("_parts", lambda s, i: F.when(F.octet_length(s) >= SHORT, i)), lambda i: i.isNotNull()
    ))
    found = found.withColumn("_places", _dropped_places("_long", "_sentences"))
    found = found.withColumn("_rest", _without_sentences("_parts", "_places"))
    near_copy = F.octet_length("_rest") < NEAR_COPY * F.octet_length("text")
    found = found.withColumn("_rest", F.when(near_copy | F.col("_rest").isNull(), F.col("text")).otherwise(F.col("_rest")))
    found = found.withColumn("_parts", F.when(F.size("_lines") > 0, F.split("_rest", "\n")))
    text = F.coalesce(_without_lines("_parts", "_lines"), "_rest")
    # A generator's row: filters on the text then read it, instead of rebuilding the text for every part of it.
    rebuilt = F.stack(F.lit(1), text, F.coalesce(F.size("_lines"), F.lit(0))).alias("_rebuilt", "n_dropped_lines")
    return found.select(*[F.col(f"`{c}`") for c in docs.columns if c != "text"], rebuilt).select(
        *[F.col("_rebuilt").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns], "n_dropped_lines"
    )


def line_dedup(spark, data_dir: str) -> DataFrame:
    """Every document without recurring lines."""
    return drop_recurring_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
