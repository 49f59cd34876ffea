"""URL filters: rules for hosts and path prefixes, matched by an equi-join on hashes.

A rule is a string such as `example.net/en/`: a host, which stands for itself and
all its subdomains, and the start of a path.  Each URL is expanded into the host
suffixes and path prefixes that rules can have, the first bits of their digests
are joined with those of the rules, and whole digests confirm a match.  The
longest matching rule decides; between equally long ones the longer host, then
`block`.

A URL that is null or has no `://` has an empty host and path, which no rule fits.
Repeated pages get equal verdicts; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Country and language pages to leave out or to let through.
LANGUAGE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What stands between `://` and the path, query or fragment, with A-Z in lower case."""
    host = F.regexp_extract(_rest(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to a query or fragment."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url)))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """`pages` (with a column url) plus host, path, rule and verdict.

    `rules` has the columns rule and verdict (`allow` or `block`).  Where no rule
    fits, rule is null and verdict is `default`.  Columns of these names are replaced.
    """
    slash = F.instr("rule", "/")
    rules = rules.filter(slash > 0).select(
        "rule", F.col("verdict").alias("ruling"), F.sha2("rule", 256).alias("rule_digest"),
        F.substring_index("rule", "/", 1).alias("rule_host"), (F.length("rule") - slash + 1).alias("path_length"),
    )
    # The numbers of host labels and the path lengths in use are few, however many rules there are.
    labels = [r[0] for r in rules.select(F.size(F.split("rule_host", r"\."))).distinct().collect()]
    lengths = [r[0] for r in rules.select("path_length").distinct().collect()]

    pages = pages.drop("host", "path", "rule", "verdict")
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    expressions = [
        F.when(
            (F.size(F.split("host", r"\.")) >= k) & (F.length("path") >= n),
            F.concat(F.substring_index("host", ".", -k), F.substring("path", 1, n)),
        )
        for k in labels for n in lengths
    ]
    sites = pages.select("host", "path").distinct()
    expanded = sites.select(
        "host", "path", F.explode(F.array_compact(F.array(*expressions)) if expressions else F.array(F.lit("")))
        .alias("expression"),
    ).withColumn("digest", F.sha2("expression", 256))
    matched = expanded.join(
        rules, F.substring("digest", 1, PREFIX_DIGITS) == F.substring("rule_digest", 1, PREFIX_DIGITS)
    ).filter(F.col("digest") == F.col("rule_digest"))
    order = F.struct(F.length("rule"), F.length("rule_host"), F.col("ruling") == "block")
    judged = matched.groupBy("host", "path").agg(F.max_by(F.struct("rule", "ruling"), order).alias("_best_rule"))
    return pages.join(judged, ["host", "path"], "left").select(
        *[F.col(f"`{c}`") for c in pages.columns], F.col("_best_rule.rule").alias("rule"),
        F.coalesce("_best_rule.ruling", F.lit(default)).alias("verdict"),
    )


def url_filters(spark, data_dir: str) -> DataFrame:
    """The verdict of the language rules on every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(LANGUAGE_RULES, "rule string, verdict string")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
