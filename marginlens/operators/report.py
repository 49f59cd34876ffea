"""Report inputs read from the rounded package tables: rankings, audits and chart data.

Top-k selections use `row_number() <= k` per run, which Spark executes as a
per-partition group limit before the exchange; ties are broken by SKU so the
result does not depend on input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.config import AUDITED_COMPONENTS, KNOWN_DQ_CODES, SCHEMA_VERSION

RUN = ["marketplace", "period"]


def _top(df: DataFrame, keys: list[str], order: list[F.Column], n: int, name: str = "place") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)


def winners_losers(comparisons: DataFrame, n: int = 8) -> DataFrame:
    """Per run and lens: the n highest and n lowest profit changes among material rows."""
    rows = comparisons.where(F.coalesce(F.col("materiality") == "material", F.lit(True)))
    keys = [*RUN, "lens"]
    win = _top(rows, keys, [F.col("profit_delta").desc(), F.col("sku").asc()], n).withColumn("side", F.lit("winner"))
    lose = _top(rows, keys, [F.col("profit_delta").asc(), F.col("sku").asc()], n).withColumn("side", F.lit("loser"))
    cols = [*RUN, "lens", "side", "place", "sku", "profit_delta"]
    return win.select(*cols).unionByName(lose.select(*cols))


def top_profit_skus(export: DataFrame, n: int = 10) -> DataFrame:
    """Per run: the n SKUs with the highest current profit."""
    return _top(export, RUN, [F.col("profit").desc(), F.col("sku").asc()], n).select(*RUN, "place", "sku", "profit")


def loss_makers(export: DataFrame) -> DataFrame:
    """Per run: every active SKU with a negative (rounded) current profit."""
    return export.where(F.col("profit") < 0).select(*RUN, "sku", "profit", "gross", "segment")


def ranked_lens_disagreements(comparisons: DataFrame, n: int = 8) -> DataFrame:
    """SKUs whose mom and yoy changes disagree in sign (zero counts as up), largest yoy first."""
    mom = comparisons.where(F.col("lens") == "mom").select(*RUN, "sku", F.col("profit_delta").alias("mom_profit_delta"))
    yoy = comparisons.where(F.col("lens") == "yoy").select(*RUN, "sku", F.col("profit_delta").alias("yoy_profit_delta"))
    both = mom.join(yoy, [*RUN, "sku"]).where(
        (F.col("mom_profit_delta") < 0) != (F.col("yoy_profit_delta") < 0))
    return _top(both, RUN, [F.abs("yoy_profit_delta").desc(), F.col("sku").asc()], n).select(
        *RUN, "place", "sku", "mom_profit_delta", "yoy_profit_delta")


def consistency_audit(kpis: DataFrame, changes: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Recheck stored percent changes and margin points from the package's own rounded figures."""
    j = changes.join(kpis.select(*RUN, "gross", "profit", F.col("profit_margin_pct").alias("cur_margin")), RUN)

    def pct_check(name: str, cur: str, base: str, stored: str) -> F.Column:
        b = F.col(base)
        implied = (F.col(cur) - b) / F.abs(b) * 100
        ok = b.isNotNull() & (b != 0) & F.col(stored).isNotNull() & F.col(cur).isNotNull()
        return F.when(ok, F.struct(F.lit(name).alias("check"), F.col(stored).alias("stored"), implied.alias("implied")))

    margin_ok = F.col("cur_margin").isNotNull() & F.col("baseline_margin_pct").isNotNull() & F.col("margin_pts").isNotNull()
    margin = F.when(margin_ok, F.struct(
        F.lit("margin").alias("check"), F.col("margin_pts").alias("stored"),
        (F.col("cur_margin") - F.col("baseline_margin_pct")).alias("implied")))
    checks = F.array_compact(F.array(
        pct_check("gross", "gross", "baseline_gross", "gross_pct"),
        pct_check("profit", "profit", "baseline_profit", "profit_pct"),
        margin,
    ))
    return (
        j.select(*RUN, "lens", F.inline(checks))
        .where(F.abs(F.col("implied") - F.col("stored")) > tolerance)
        .select(*RUN, "lens", "check", "stored", "implied",
                F.lit("internal_inconsistency").alias("code"), F.lit("warn").alias("severity"))
    )


def package_audit(components: DataFrame, metadata: DataFrame, has_context: bool = False) -> DataFrame:
    """Per written run: optional components missing or empty, and schema-version problems."""
    runs = components.select(*RUN).distinct()
    expected = runs.select(*RUN, F.explode(F.array(*[F.lit(c) for c in AUDITED_COMPONENTS])).alias("affects"))
    present = components.where(F.col("rows") > 0).select(*RUN, F.col("component").alias("affects"))
    if has_context:
        present = present.unionByName(runs.select(*RUN, F.lit("report_context").alias("affects")))
    missing = expected.join(present, [*RUN, "affects"], "left_anti").select(
        *RUN, F.lit("missing_component").alias("code"), F.lit("info").alias("severity"), "affects")
    version = F.col("schema_version")
    bad_version = (
        metadata.join(runs, RUN, "left_semi")
        .where(version.isNull() | (version != SCHEMA_VERSION))
        .select(*RUN, F.when(version.isNull(), "schema_version_missing").otherwise("schema_version_unsupported").alias("code"),
                F.lit("warn").alias("severity"), F.lit("contract").alias("affects"))
    )
    return missing.unionByName(bad_version)


def annotate_findings(dq: DataFrame, anomalies: DataFrame, known_codes: tuple[str, ...] = KNOWN_DQ_CODES) -> DataFrame:
    """Known or unknown warning codes, and the kind of evidence each anomaly carries."""
    known = F.col("code").isin(*known_codes)
    warnings = dq.select(
        *RUN, F.lit("warning").alias("kind"), F.col("code").alias("subject"), known.alias("known"),
        F.lit(None).cast("string").alias("evidence_kind"),
        F.when(~known, F.lit("unknown_dq_code")).alias("note"),
    )
    flags = anomalies.select(
        *RUN, F.lit("anomaly").alias("kind"), F.col("sku").alias("subject"), F.lit(None).cast("boolean").alias("known"),
        F.lit("structured").alias("evidence_kind"), F.lit(None).cast("string").alias("note"),
    )
    return warnings.unionByName(flags)


def short_label(line: F.Column) -> F.Column:
    """Chart label of a bridge line: drop 'Total ', ' Cost', ' Sale'; COGS; 18 characters."""
    s = F.regexp_replace(line, "Cost of Goods Sold", "COGS")
    for part in ("Total ", " Cost", " Sale"):
        s = F.replace(s, F.lit(part), F.lit(""))
    return F.substring(s, 1, 18)


def waterfall_steps(shares: DataFrame, changes: DataFrame, kpis: DataFrame) -> DataFrame:
    """Bars of the profit bridge chart per run and lens, with running totals, peak and trough."""
    start = changes.select(*RUN, "lens", "baseline_profit").join(kpis.select(*RUN, "profit"), RUN)
    lines = shares.where(F.col("line_item").contains("Gross") | ~F.col("line_item").contains("Profit"))
    order_key = F.when(F.col("line_item").contains("Gross"), F.lit(0)).otherwise(F.col("line_ord"))
    keys = [*RUN, "lens"]
    steps = (
        lines.join(start, keys)
        .withColumn("step", F.row_number().over(Window.partitionBy(*keys).orderBy(order_key, "line_ord")).cast("int"))
        .withColumn("after", F.col("baseline_profit") + F.sum("delta").over(
            Window.partitionBy(*keys).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("before", F.col("after") - F.col("delta"))
        .select(
            *keys, "step",
            F.when(F.col("line_item").contains("Gross"), F.lit("Gross")).otherwise(short_label(F.col("line_item"))).alias("label"),
            "delta", F.col("after").alias("running_total"),
            F.least("before", "after").alias("bottom"), F.abs("delta").alias("height"),
        )
    )
    start_bar = start.select(
        *keys, F.lit(0).alias("step"),
        F.date_format(F.add_months("period", F.when(F.col("lens") == "mom", -1).otherwise(-12)), "MMMM yyyy").alias("label"),
        F.lit(None).cast("double").alias("delta"), F.col("baseline_profit").alias("running_total"),
        F.lit(0.0).alias("bottom"), F.col("baseline_profit").alias("height"),
    )
    n_steps = steps.groupBy(*keys).agg(F.max("step").alias("n"))
    end_bar = start.join(n_steps, keys, "left").select(
        *keys, (F.coalesce("n", F.lit(0)) + 1).cast("int").alias("step"),
        F.date_format("period", "MMMM yyyy").alias("label"),
        F.lit(None).cast("double").alias("delta"), F.col("profit").alias("running_total"),
        F.lit(0.0).alias("bottom"), F.col("profit").alias("height"),
    )
    bars = start_bar.unionByName(steps)
    extremes = bars.groupBy(*keys).agg(F.max("running_total").alias("peak"), F.min("running_total").alias("trough"))
    return bars.unionByName(end_bar).join(extremes, keys)
