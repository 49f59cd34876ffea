"""Tables of the per-run analysis package, rounded for publication.

Values are computed unrounded and rounded once, at the end: money and
percentages to 2 places half away from zero, counts to whole numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.config import (
    RULE_KIND, SCHEMA_VERSION, SEGMENT_DISPLAY, TOTAL_AD_COST, TOTAL_AFFILIATE, TOTAL_COGS,
    TOTAL_GROSS, TOTAL_ORDERS, TOTAL_PROFIT, TOTAL_REFUND, TOTAL_SHIPPING, TOTAL_UNITS,
)
from marginlens.functions.parsing import round_half_up

RUN = ["marketplace", "period"]


def _r2(c: F.Column) -> F.Column:
    return round_half_up(c, 2)


def _whole(c: F.Column) -> F.Column:
    return F.round(c.cast("decimal(38,10)"), 0).cast("long")


def _pct(a: F.Column, b: F.Column) -> F.Column:
    return F.when((b != 0) & a.isNotNull(), a / b * 100)


def _lines_wide(by_role: DataFrame, value_col: str, labels: dict[str, str]) -> DataFrame:
    return by_role.groupBy(*RUN).agg(*[
        F.max(F.when(F.col("line_item") == label, F.col(value_col))).alias(name)
        for name, label in labels.items()
    ])


KPI_LINES = {
    "gross": TOTAL_GROSS, "profit": TOTAL_PROFIT, "units": TOTAL_UNITS, "orders": TOTAL_ORDERS,
    "ad_cost": TOTAL_AD_COST, "affiliate": TOTAL_AFFILIATE, "shipping": TOTAL_SHIPPING,
    "cogs": TOTAL_COGS, "refund": TOTAL_REFUND,
}


def channel_kpis(by_role: DataFrame) -> DataFrame:
    """Current-month headline figures of the channel; runs without gross or profit get none."""
    w = _lines_wide(by_role, "current_value", KPI_LINES).where(
        F.col("gross").isNotNull() & F.col("profit").isNotNull())
    g = F.col("gross")
    absolute = {c: F.abs(F.col(c)) for c in ("ad_cost", "affiliate", "shipping", "cogs", "refund")}
    return w.select(
        *RUN,
        _r2(g).alias("gross"), _r2(F.col("profit")).alias("profit"),
        _whole(F.col("units")).alias("units"), _whole(F.col("orders")).alias("orders"),
        *[_r2(v).alias(k) for k, v in absolute.items()],
        _r2(_pct(F.col("profit"), g)).alias("profit_margin_pct"),
        _r2(_pct(absolute["ad_cost"], g)).alias("ad_pct_of_gross"),
        _r2(_pct(absolute["affiliate"], g)).alias("affiliate_pct_of_gross"),
        _r2(_pct(absolute["refund"], g)).alias("refund_rate_pct"),
    )


def channel_lens_changes(by_role: DataFrame, lenses: DataFrame) -> DataFrame:
    """Per present lens: percent changes over the signed baseline, margin points, baseline block."""
    labels = {"gross": TOTAL_GROSS, "profit": TOTAL_PROFIT, "units": TOTAL_UNITS}
    cur = _lines_wide(by_role, "current_value", labels)
    mom = _lines_wide(by_role, "mom_value", labels)
    yoy = _lines_wide(by_role, "yoy_value", labels)

    def base_cols(df: DataFrame, p: str) -> DataFrame:
        return df.select(*RUN, *[F.col(k).alias(f"{p}_{k}") for k in labels])

    j = (
        lenses.join(base_cols(cur, "c"), RUN, "left")
        .join(base_cols(mom, "m"), RUN, "left")
        .join(base_cols(yoy, "y"), RUN, "left")
    )
    b = {k: F.when(F.col("lens") == "mom", F.col(f"m_{k}")).otherwise(F.col(f"y_{k}")) for k in labels}
    c = {k: F.col(f"c_{k}") for k in labels}

    def chg(k: str) -> F.Column:
        return _r2(_pct(c[k] - b[k], b[k]))

    cur_margin = _r2(_pct(c["profit"], c["gross"]))
    base_margin = _r2(_pct(b["profit"], b["gross"]))
    return j.where(b["gross"].isNotNull() & b["profit"].isNotNull()).select(
        *RUN, "lens",
        chg("gross").alias("gross_pct"), chg("profit").alias("profit_pct"), chg("units").alias("units_pct"),
        _r2(cur_margin - base_margin).alias("margin_pts"),
        _r2(b["gross"]).alias("baseline_gross"), _r2(b["profit"]).alias("baseline_profit"),
        _whole(b["units"]).alias("baseline_units"), base_margin.alias("baseline_margin_pct"),
    )


def bridge_shares(bridge_lines: DataFrame, reconcile: DataFrame) -> DataFrame:
    """Bridge lines for the package; share of the profit change on the mom lens only."""
    j = bridge_lines.join(reconcile.select(*RUN, "lens", "profit_change"), [*RUN, "lens"])
    share = F.when((F.col("lens") == "mom") & (F.col("profit_change") != 0),
                   F.col("delta") / F.col("profit_change") * 100)
    return j.select(*RUN, "lens", "line_ord", "line_item", _r2(F.col("delta")).alias("delta"),
                    _r2(share).alias("pct_of_profit_change"))


def channel_metrics(kpis: DataFrame, changes: DataFrame, shares: DataFrame) -> DataFrame:
    """The channel's figures of each run, with its changes and cost bridge per lens as arrays.

    A run has at most two lenses and 17 bridge lines for each.
    """
    def nested(df: DataFrame, name: str) -> DataFrame:
        cols = [c for c in df.columns if c not in RUN]
        return df.groupBy(*RUN).agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(name))

    return kpis.join(nested(changes, "lens_changes"), RUN, "left").join(nested(shares, "bridge"), RUN, "left")


def channel_figures(metrics: DataFrame) -> DataFrame:
    """One row per figure of the written channel metrics; null figures have none.

    Blocks: current, the changes per lens (mom, yoy) and the cost bridges (bridge_mom, bridge_yoy).
    """
    def figures(df: DataFrame, block: F.Column) -> DataFrame:
        names = [c for c in df.columns if c not in (*RUN, "lens")]
        values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in names])
        return df.select(*RUN, block.alias("block"), F.inline(values), F.lit(None).cast("double").alias("pct"))

    bridge = metrics.select(*RUN, F.inline("bridge")).select(
        *RUN, F.concat(F.lit("bridge_"), "lens").alias("block"), F.col("line_item").alias("name"),
        F.col("delta").alias("value"), F.col("pct_of_profit_change").alias("pct"))
    current = figures(metrics.drop("lens_changes", "bridge"), F.lit("current"))
    changes = figures(metrics.select(*RUN, F.inline("lens_changes")), F.col("lens"))
    return current.unionByName(changes).unionByName(bridge).where("value is not null")


def anomaly_evidence(flags: DataFrame) -> DataFrame:
    """One row per figure that proves a written anomaly flag; channel flags have no SKU."""
    return flags.select(
        *RUN, "flag", F.when(~F.col("is_channel"), F.col("sku")).alias("sku"), "lens", "component", "kind", "severity",
        F.inline("figures"),
    ).select(*RUN, "flag", "sku", "lens", "component", "field", "kind", "severity", "value")


def display_segment(col: F.Column) -> F.Column:
    m = F.create_map(*[x for k, v in SEGMENT_DISPLAY.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[col], col)


def sku_metrics_export(economics: DataFrame) -> DataFrame:
    """The package's eleven-column SKU metrics table of the current month.

    `economics` has each SKU's segment and break-even return too.
    """
    return economics.select(
        *RUN, "sku", "product_name", "theme", _whole(F.col("units")).alias("units"),
        _r2(F.col("gross")).alias("gross"), _r2(F.col("profit")).alias("profit"),
        _r2(F.col("profit_margin_pct")).alias("profit_margin_pct"),
        _r2(F.col("ad_spend")).alias("ad_cost"),
        _r2(F.col("profit_before_ads")).alias("profit_before_ads"),
        _r2(F.col("break_even_roas")).alias("break_even_roas"),
        display_segment(F.col("segment")).alias("segment"),
    )


def sku_comparisons(deltas: DataFrame, gate: DataFrame, economics: DataFrame) -> DataFrame:
    """Per present lens: current, baseline and change of profit per SKU, and its materiality."""
    per_lens = F.array(*[
        F.struct(F.lit(lens).alias("lens"), F.col(f"{lens}_status").alias("status"),
                 F.col(f"{lens}_profit_delta").alias("profit_delta"),
                 F.col(f"{lens}_units_delta").alias("units_delta"))
        for lens in ("mom", "yoy")
    ])
    rows = (
        deltas.select(*RUN, "sku", "current_profit", F.inline(per_lens))
        .where(F.col("status").isNotNull())
        .join(gate.select(*RUN, "gate"), RUN)
        .join(economics.select(*RUN, "sku", "theme"), [*RUN, "sku"], "left")
    )
    cur = F.coalesce(F.col("current_profit"), F.lit(0.0))
    base = cur - F.col("profit_delta")
    return rows.select(
        *RUN, "lens", "sku", "theme",
        _r2(cur).alias("profit_current"), _r2(base).alias("profit_baseline"),
        _r2(F.col("profit_delta")).alias("profit_delta"),
        _r2(F.when(base != 0, F.col("profit_delta") / base * 100)).alias("profit_delta_pct"),
        _whole(F.col("units_delta")).alias("units_delta"),
        F.when(F.abs(F.col("profit_delta")) >= F.col("gate"), "material").otherwise("noise").alias("materiality"),
    )


def anomaly_export(anomalies: DataFrame, economics: DataFrame, has_context: bool = False) -> DataFrame:
    """The package's anomaly list with kinds, themes, lenses and a context pointer."""
    kind = F.create_map(*[x for k, v in RULE_KIND.items() for x in (F.lit(k), F.lit(v))])
    theme = economics.select(*RUN, "sku", F.col("theme").alias("sku_theme"))
    lenses = (
        F.when(F.col("is_channel"), F.array().cast("array<string>"))
        .when(F.col("rule").isin("A", "B", "C"), F.array(F.lit("mom"), F.lit("yoy")))
        .when((F.col("rule") == "D") & F.col("lens").isNotNull(), F.array(F.col("lens")))
        .otherwise(F.array().cast("array<string>"))
    )
    return anomalies.join(theme, [*RUN, "sku"], "left").select(
        *RUN,
        F.when(F.col("is_channel"), F.lit("channel")).otherwise(F.col("sku")).alias("sku"),
        "is_channel",
        F.when(F.col("is_channel"), F.lit(None).cast("string")).otherwise(F.col("sku_theme")).alias("theme"),
        kind[F.col("rule")].alias("kind"), "rule", "severity", lenses.alias("lenses"),
        F.lit("see report_context.md" if has_context else "no logged event").alias("suggested_context"),
        "component", "direction", F.col("reason").alias("evidence"), "flag", "lens", "figures",
    )


def run_metadata(runs: DataFrame, shops: DataFrame) -> DataFrame:
    """One metadata row per run: month labels and bounds, run type, versions, currency, sources."""
    mom = F.add_months("period", -1)
    yoy = F.add_months("period", -12)
    return runs.join(shops.select("marketplace", "currency"), "marketplace", "left").select(
        *RUN,
        F.date_format("period", "MMMM yyyy").alias("current_label"),
        F.col("period").alias("current_start"), F.last_day("period").alias("current_end"),
        F.when(F.col("has_mom"), mom).alias("mom_start"), F.when(F.col("has_mom"), F.last_day(mom)).alias("mom_end"),
        F.when(F.col("has_yoy"), yoy).alias("yoy_start"), F.when(F.col("has_yoy"), F.last_day(yoy)).alias("yoy_end"),
        F.when(F.col("has_yoy"), "MoM+YoY").otherwise("MoM").alias("run_type"),
        "has_mom", "has_yoy",
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        "currency",
        F.concat_ws(" + ", "mom_source", "yoy_source").alias("source_file"),
    )


def trend_rows_through(trend: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: the shop's trend rows with period_end up to the run's month (a running count)."""
    per_month = trend.groupBy("marketplace", F.trunc("period_end", "month").alias("t")).agg(
        F.count(F.lit(1)).alias("cnt"))
    stream = (
        per_month.select("marketplace", "t", "cnt", F.lit(0).alias("is_probe"))
        .unionByName(runs.select("marketplace", F.col("period").alias("t"), F.lit(0).cast("long").alias("cnt"),
                                 F.lit(1).alias("is_probe")))
    )
    w = Window.partitionBy("marketplace").orderBy("t", "is_probe").rowsBetween(Window.unboundedPreceding, 0)
    return (
        stream.withColumn("rows", F.sum("cnt").over(w)).where("is_probe = 1")
        .select("marketplace", F.col("t").alias("period"), F.col("rows").cast("long"))
    )


def package_components(kpis: DataFrame, runs: DataFrame, parts: dict[str, DataFrame], trend_counts: DataFrame) -> DataFrame:
    """Row count of every component a run's package holds; runs without KPIs have none."""
    written = kpis.select(*RUN).join(runs.select(*RUN, "has_mom", "has_yoy"), RUN)
    counts = written
    for name, df in parts.items():
        counts = counts.join(df.groupBy(*RUN).agg(F.count(F.lit(1)).alias(name)), RUN, "left")
    counts = counts.join(trend_counts.withColumnRenamed("rows", "sku_historical_trends"), RUN, "left")

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    comps = F.array(
        F.struct(F.lit("channel_metrics").alias("component"), F.lit(1).cast("long").alias("rows")),
        F.struct(F.lit("sku_metrics_current").alias("component"), z("sku_metrics_current").alias("rows")),
        F.when(F.col("has_mom"), F.struct(F.lit("sku_comparisons_mom").alias("component"), z("sku_comparisons_mom").alias("rows"))),
        F.when(F.col("has_yoy"), F.struct(F.lit("sku_comparisons_yoy").alias("component"), z("sku_comparisons_yoy").alias("rows"))),
        F.struct(F.lit("anomaly_flags").alias("component"), z("anomaly_flags").alias("rows")),
        F.struct(F.lit("data_quality_warnings").alias("component"), z("data_quality_warnings").alias("rows")),
        F.when(z("sku_historical_trends") > 0,
               F.struct(F.lit("sku_historical_trends").alias("component"), z("sku_historical_trends").alias("rows"))),
        F.struct(F.lit("run_metadata").alias("component"), F.lit(1).cast("long").alias("rows")),
    )
    return counts.select(*RUN, F.inline(F.array_compact(comps)))
