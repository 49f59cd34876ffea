"""Rule-based anomaly flags of every run, and their roll-up.

Each rule is a filter over tables that are already keyed by run (and SKU): the
SKU deltas, the run's materiality gate, the segments, thresholds and trailing
means.  Per-run tables (gate, thresholds) are one row per run and are joined
on the run key; Spark's adaptive execution broadcasts them when they are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marginlens.config import COST_SETUP_COMPONENTS, FLAG_CATEGORIES, RULE_ORDER

RUN = ["marketplace", "period"]


def _tag(rule: str, category: str, severity: str | F.Column, direction: str | None) -> list[F.Column]:
    sev = severity if isinstance(severity, F.Column) else F.lit(severity)
    return [
        F.lit(rule).alias("rule"), F.lit(category).alias("category"), sev.alias("severity"),
        F.lit(direction).cast("string").alias("direction"),
    ]


def with_gate(df: DataFrame, gate: DataFrame) -> DataFrame:
    return df.join(gate.select(*RUN, "gate"), RUN)


def flag_confirmed_decline(deltas_gate: DataFrame) -> DataFrame:
    """Rule A: profit down by at least the gate on both lenses."""
    g = F.col("gate")
    return deltas_gate.where(
        F.col("mom_profit_delta").isNotNull() & F.col("yoy_profit_delta").isNotNull()
        & (F.col("mom_profit_delta") <= -g) & (F.col("yoy_profit_delta") <= -g)
    ).select(*RUN, "sku", *_tag("A", "trend", "high", "down"), "mom_profit_delta", "yoy_profit_delta", "gate")


def flag_lens_divergence(movers: DataFrame) -> DataFrame:
    """Rule B: every structural mover."""
    return movers.select(
        *RUN, "sku", *_tag("B", "trend", "medium", "diverging"),
        "mom_profit_delta", "yoy_profit_delta", "divergence",
    )


def flag_quiet_yoy_decline(deltas_gate: DataFrame) -> DataFrame:
    """Rule C: flat or up month over month, down by the gate year over year."""
    g = F.col("gate")
    return deltas_gate.where(
        F.col("mom_profit_delta").isNotNull() & F.col("yoy_profit_delta").isNotNull()
        & (F.col("mom_profit_delta") > -g) & (F.col("yoy_profit_delta") <= -g)
    ).select(*RUN, "sku", *_tag("C", "trend", "high", "down"), "mom_profit_delta", "yoy_profit_delta", "gate")


def flag_channel_erosion(reconcile: DataFrame, revenue: DataFrame, gate: DataFrame) -> DataFrame:
    """Rule D, channel scope: summary profit fell by the gate while active gross held up."""
    j = (
        reconcile.select(*RUN, "lens", "profit_change")
        .join(revenue.select(*RUN, "lens", F.col("total_change").alias("gross_change")), [*RUN, "lens"])
        .join(gate.select(*RUN, "gate"), RUN)
    )
    return j.where(
        (F.col("profit_change") <= -F.col("gate")) & (F.col("gross_change") >= -F.col("gate"))
    ).select(*RUN, "lens", *_tag("D", "margin", "medium", "down"), "profit_change", "gross_change", "gate")


def flag_sku_erosion(deltas_gate: DataFrame) -> DataFrame:
    """Rule D, SKU scope: profit fell by the gate on a lens, gross by less."""
    per_lens = F.array(*[
        F.struct(F.lit(lens).alias("lens"), F.col(f"{lens}_profit_delta").alias("profit_delta"),
                 F.col(f"{lens}_gross_delta").alias("gross_delta"))
        for lens in ("mom", "yoy")
    ])
    rows = deltas_gate.select(*RUN, "sku", "gate", F.inline(per_lens))
    return rows.where(
        F.col("profit_delta").isNotNull()
        & (F.col("profit_delta") <= -F.col("gate")) & (F.col("gross_delta") >= -F.col("gate"))
    ).select(*RUN, "sku", "lens", *_tag("D", "margin", "medium", "down"), "profit_delta", "gross_delta", "gate")


def flag_channel_ad_efficiency(bridge_lines: DataFrame, reconcile: DataFrame, gate: DataFrame,
                               ad_line: str = "Total AD Cost") -> DataFrame:
    """Rule E1: ad spend rose by the gate (ad cost delta <= -gate) and profit fell by the gate."""
    ad = bridge_lines.where(F.col("line_item") == ad_line).select(*RUN, "lens", F.col("delta").alias("ad_cost_delta"))
    j = (
        ad.join(reconcile.select(*RUN, "lens", "profit_change"), [*RUN, "lens"])
        .join(gate.select(*RUN, "gate"), RUN)
    )
    return j.where(
        (F.col("ad_cost_delta") <= -F.col("gate")) & (F.col("profit_change") <= -F.col("gate"))
    ).select(*RUN, "lens", *_tag("E", "ad", "medium", "down"), "ad_cost_delta", "profit_change", "gate")


def flag_pause_ads(economics: DataFrame) -> DataFrame:
    """Rule E2: every SKU in the PauseAds segment; `economics` has the segments too."""
    return economics.where(F.col("segment") == "PauseAds").select(
        *RUN, "sku", *_tag("E", "ad", "high", "down"), "profit_before_ads", "profit", "ad_spend")


def flag_ad_concentration(economics: DataFrame, deltas_gate: DataFrame, runs: DataFrame,
                          share: float = 0.20) -> DataFrame:
    """Rule E3: a SKU takes at least `share` of the run's ad spend and is down on every lens."""
    totals = economics.groupBy(*RUN).agg(F.sum("ad_spend").alias("total_ad_spend")).where(F.col("total_ad_spend") > 0)
    g = F.col("gate")
    down_all = (
        (~F.col("has_mom") | F.coalesce(F.col("mom_profit_delta") <= -g, F.lit(False)))
        & (~F.col("has_yoy") | F.coalesce(F.col("yoy_profit_delta") <= -g, F.lit(False)))
    )
    return (
        economics.select(*RUN, "sku", "ad_spend")
        .join(totals, RUN)
        .withColumn("ad_share", F.col("ad_spend") / F.col("total_ad_spend"))
        .where(F.col("ad_share") >= share)
        .join(deltas_gate.select(*RUN, "sku", "mom_profit_delta", "yoy_profit_delta", "gate"), [*RUN, "sku"])
        .join(runs.select(*RUN, "has_mom", "has_yoy"), RUN)
        .where(down_all)
        .select(*RUN, "sku", *_tag("E", "ad", "high", "down"), "ad_spend", "ad_share", "total_ad_spend", "gate")
    )


def flag_high_gross_low_margin(economics_with_thresholds: DataFrame) -> DataFrame:
    """Rule F: top gross quartile with a bottom-quartile margin, whatever the segment."""
    m = F.col("profit_margin_pct")
    sev = F.when((m < 0) | (F.col("profit") <= 0), "high").otherwise("medium")
    return economics_with_thresholds.where(
        (F.col("gross") >= F.col("gross_p75")) & m.isNotNull() & (m < F.col("margin_p25"))
    ).select(
        *RUN, "sku", *_tag("F", "margin", sev, None),
        "gross", m.alias("margin_pct"), "profit", "gross_p75", "margin_p25",
    )


def flag_cost_setup_error(current_rows: DataFrame) -> DataFrame:
    """Rule G: a freight, customs or shipping cost larger than the SKU's gross (full catalog)."""
    parts = F.array(*[F.struct(F.lit(c).alias("component"), F.col(c).alias("cost")) for c in COST_SETUP_COMPONENTS])
    rows = current_rows.where(F.col("gross") > 0).select(*RUN, "sku", "gross", F.inline(parts))
    return rows.where(F.abs(F.col("cost")) > F.col("gross")).select(
        *RUN, "sku", "component", *_tag("G", "data_integrity", "medium", None),
        "cost", "gross", (F.abs(F.col("cost")) / F.col("gross")).alias("ratio_to_gross"),
    )


def _with_trailing(economics: DataFrame, trailing: DataFrame, gate: DataFrame) -> DataFrame:
    return (
        economics.join(trailing.select(*RUN, "sku", "trailing_margin_pct", "trailing_ad_pct"), [*RUN, "sku"])
        .join(gate.select(*RUN, "gate"), RUN)
        .where(F.col("gross") >= F.col("gate"))
    )


def flag_margin_below_trailing(economics: DataFrame, trailing: DataFrame, gate: DataFrame) -> DataFrame:
    """Rule I: a material SKU's margin is below its own trailing mean margin."""
    j = _with_trailing(economics, trailing, gate)
    return j.where(F.col("profit_margin_pct") < F.col("trailing_margin_pct")).select(
        *RUN, "sku", *_tag("I", "margin", "medium", "down"),
        F.col("profit_margin_pct").alias("margin_pct"), "trailing_margin_pct",
    )


def flag_ad_above_trailing(economics: DataFrame, trailing: DataFrame, gate: DataFrame) -> DataFrame:
    """Rule I: a material SKU's ad spend share of gross is above its trailing mean."""
    j = _with_trailing(economics, trailing, gate)
    ad_pct = F.when(F.col("gross") != 0, F.col("ad_spend") / F.col("gross") * 100)
    return j.withColumn("ad_pct", ad_pct).where(F.col("ad_pct") > F.col("trailing_ad_pct")).select(
        *RUN, "sku", *_tag("I", "ad", "medium", "up"), "ad_pct", "trailing_ad_pct",
    )


def flag_low_volume(sku_flags: DataFrame, economics: DataFrame, threshold: int = 10) -> DataFrame:
    """Rule H: a small-sample caution on flagged SKUs that sold fewer than `threshold` units.

    `sku_flags` holds (marketplace, period, sku) of the SKU-scope flags A-G and I.
    """
    flagged = sku_flags.select(*RUN, "sku").distinct()
    units = F.coalesce(F.col("units"), F.lit(0.0))
    return (
        flagged.join(economics.select(*RUN, "sku", "units"), [*RUN, "sku"], "left")
        .where((units > 0) & (units < threshold))
        .select(*RUN, "sku", *_tag("H", "caution", "low", None), units.alias("units"),
                F.lit(threshold).cast("int").alias("threshold"))
    )


def _fmt(x: str) -> F.Column:
    return F.format_number(F.col(x), 2)


def reasons() -> dict[str, F.Column]:
    """Reason sentence of each rule (and scope), built from the flag's own evidence."""
    return {
        "A": F.format_string("Profit down on both lenses: MoM %s, YoY %s (gate %s).",
                             _fmt("mom_profit_delta"), _fmt("yoy_profit_delta"), _fmt("gate")),
        "B": F.format_string("Lenses disagree: MoM %s vs YoY %s, divergence %s.",
                             _fmt("mom_profit_delta"), _fmt("yoy_profit_delta"), _fmt("divergence")),
        "C": F.format_string("Quiet year-over-year decline: YoY %s while MoM %s (gate %s).",
                             _fmt("yoy_profit_delta"), _fmt("mom_profit_delta"), _fmt("gate")),
        "D_channel": F.format_string("Channel profit fell %s on %s while active gross changed %s.",
                                     _fmt("profit_change"), F.col("lens"), _fmt("gross_change")),
        "D_sku": F.format_string("Profit fell %s on %s while gross changed only %s.",
                                 _fmt("profit_delta"), F.col("lens"), _fmt("gross_delta")),
        "E_channel": F.format_string("Ad spend rose %s on %s while profit fell %s.",
                                     F.format_number(-F.col("ad_cost_delta"), 2), F.col("lens"), _fmt("profit_change")),
        "E_pause": F.format_string("Profitable before ads (%s) but not after (%s); ad spend %s.",
                                   _fmt("profit_before_ads"), _fmt("profit"), _fmt("ad_spend")),
        "E_share": F.format_string("Takes %s%% of ad spend (%s of %s) while down on every lens.",
                                   F.format_number(F.col("ad_share") * 100, 1), _fmt("ad_spend"), _fmt("total_ad_spend")),
        "F": F.format_string("High gross %s (p75 %s) with low margin %s%% (p25 %s%%).",
                             _fmt("gross"), _fmt("gross_p75"), _fmt("margin_pct"), _fmt("margin_p25")),
        "G": F.format_string("%s cost %s exceeds gross %s (%sx).",
                             F.col("component"), _fmt("cost"), _fmt("gross"), _fmt("ratio_to_gross")),
        "I_margin": F.format_string("Margin %s%% below its trailing mean %s%%.",
                                    _fmt("margin_pct"), _fmt("trailing_margin_pct")),
        "I_ad": F.format_string("Ad spend %s%% of gross above its trailing mean %s%%.",
                                _fmt("ad_pct"), _fmt("trailing_ad_pct")),
        "H": F.format_string("Only %s units sold: treat the other flags as a small sample.",
                             F.format_number(F.col("units"), 0)),
    }

FLAG_COLUMNS = [
    "marketplace", "period", "rule_ord", "rule", "is_channel", "sku", "lens", "component",
    "category", "severity", "direction", "reason",
]
# Columns of a flag that tell which one it is; its other numbers are the evidence.
KEYS = {*RUN, "sku", "lens", "component"}


def _common(flags: dict[str, DataFrame], flag: str, reason: F.Column, channel: bool = False) -> DataFrame:
    df = flags[f"flag_{flag}"]
    cols = set(df.columns)
    return df.select(
        *RUN,
        F.lit(None).cast("int").alias("rule_ord"),
        "rule",
        F.lit(channel).alias("is_channel"),
        (F.lit(None).cast("string") if channel else F.col("sku")).alias("sku"),
        (F.col("lens") if "lens" in cols else F.lit(None).cast("string")).alias("lens"),
        (F.col("component") if "component" in cols else F.lit(None).cast("string")).alias("component"),
        "category", "severity", "direction",
        reason.alias("reason"),
        F.lit(flag).alias("flag"),
        F.array_compact(F.array(*[
            F.when(F.col(f.name).isNotNull(), F.struct(F.lit(f.name).alias("field"), F.col(f.name).cast("double").alias("value")))
            for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in KEYS
        ])).alias("figures"),
    )


def detect_anomalies(flags: dict[str, DataFrame]) -> DataFrame:
    """All given flags of every run in one table, overlaps kept, with rule order, a reason and the figures behind it.

    flag is the rule's name without `flag_`.
    """
    named = {
        "confirmed_decline": "A", "lens_divergence": "B", "quiet_yoy_decline": "C", "channel_erosion": "D_channel",
        "sku_erosion": "D_sku", "channel_ad_efficiency": "E_channel", "pause_ads": "E_pause", "ad_concentration": "E_share",
        "high_gross_low_margin": "F", "cost_setup_error": "G", "margin_below_trailing": "I_margin",
        "ad_above_trailing": "I_ad", "low_volume": "H",
    }
    texts = reasons()
    out = reduce(DataFrame.unionByName, [
        _common(flags, name, texts[reason], channel=reason.endswith("_channel"))
        for name, reason in named.items() if f"flag_{name}" in flags
    ])
    order = F.create_map(*[x for k, v in RULE_ORDER.items() for x in (F.lit(k), F.lit(v))])
    return out.withColumn("rule_ord", order[F.col("rule")].cast("int")).select(*FLAG_COLUMNS, "flag", "figures")


def sku_scope_flags(flags: dict[str, DataFrame]) -> DataFrame:
    """(run, sku) of the SKU-scope flags that rule H builds on (A-G and I)."""
    names = [
        "flag_confirmed_decline", "flag_lens_divergence", "flag_quiet_yoy_decline", "flag_sku_erosion",
        "flag_pause_ads", "flag_ad_concentration", "flag_high_gross_low_margin", "flag_cost_setup_error",
        "flag_margin_below_trailing", "flag_ad_above_trailing",
    ]
    out = flags[names[0]].select(*RUN, "sku")
    for n in names[1:]:
        out = out.unionByName(flags[n].select(*RUN, "sku"))
    return out


def anomaly_rollup(anomalies: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: flags by category (all five, zero-filled) and by severity present."""
    by_cat = anomalies.groupBy(*RUN).agg(*[F.count_if(F.col("category") == c).alias(c) for c in FLAG_CATEGORIES])
    cats = F.array(*[
        F.struct(F.lit("category").alias("dimension"), F.lit(c).alias("value"),
                 F.coalesce(F.col(c), F.lit(0)).cast("long").alias("flag_count"))
        for c in FLAG_CATEGORIES
    ])
    category_rows = runs.select(*RUN).join(by_cat, RUN, "left").select(*RUN, F.inline(cats))
    severity_rows = (
        anomalies.join(runs.select(*RUN), RUN, "left_semi")
        .groupBy(*RUN, F.col("severity").alias("value")).agg(F.count(F.lit(1)).alias("flag_count"))
        .select(*RUN, F.lit("severity").alias("dimension"), "value", "flag_count")
    )
    return category_rows.unionByName(severity_rows)


def grouped_anomalies(anomalies: DataFrame) -> DataFrame:
    """Each run's flags as lists by SKU and by category; every flag is in one list of each grouping.

    Flags of the whole channel share the group without a value.
    """
    flag = F.struct("rule_ord", "rule", "sku", "lens", "component", "category", "severity", "direction")
    groups = F.array(
        F.struct(F.lit("sku").alias("grouping"), F.when(~F.col("is_channel"), F.col("sku")).alias("value")),
        F.struct(F.lit("category").alias("grouping"), F.col("category").alias("value")),
    )
    return anomalies.select(*RUN, flag.alias("flag"), F.inline(groups)).groupBy(*RUN, "grouping", "value").agg(
        F.count("*").alias("flag_count"), F.sort_array(F.collect_list("flag")).alias("flags"))
