"""Operators carry columns of their input through, whatever their names."""

from marginlens.llm.line_dedup import drop_recurring_lines
from marginlens.llm.near_duplicates import group_near_duplicates
from marginlens.llm.source_mixing import mix_sources
from marginlens.llm.url_filters import filter_urls

NAMES = ["best", "whole", "cut", "id", "_id", "smallest", "text_id", "bucket", "node", "root", "line", "ruling", "digest", "n"]


def test_extra_columns_stay(spark):
    columns = "".join(f", `{n}` string" for n in NAMES)
    rows = [(i, t, "web", "http://example.net/a", *NAMES) for i, t in enumerate(["one two three", "one two three", "", None])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, url string{columns}")
    rules = spark.createDataFrame([("net/", "block")], "rule string, verdict string")
    for result in (filter_urls(docs, rules), mix_sources(docs), drop_recurring_lines(docs), group_near_duplicates(docs)):
        found = result.select(*NAMES).collect()
        assert len(found) == len(rows) and all(list(r) == NAMES for r in found)


def test_no_words_no_copies_beyond_the_whole(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "", "x"), (3, None, "x")], "doc_id long, text string, source string")
    assert {r.copies for r in mix_sources(docs, total=2.0).collect()} == {2}
