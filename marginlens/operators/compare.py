"""Comparisons of a run's current month with its baselines.

Months are aligned by run and SKU with one conditional aggregation over the
role rows (no three-way outer join, and no `lag`: months can be missing).
Per-lens results are produced by fanning each aligned row out to its present
lenses with `inline`, never by joining a table with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.config import BRIDGE_LINES, LENS_MONTHS, TOTAL_PROFIT

RUN = ["marketplace", "period"]
MEASURES = ("units", "gross", "profit")
ROLE_PREFIX = {"current": "current", "mom_baseline": "mom", "yoy_baseline": "yoy"}
STATUSES = ("continuing", "new", "lapsed", "absent")


def file_month_totals(normalized: DataFrame) -> DataFrame:
    """Catalog and active sums per (file, month)."""
    active = F.col("units") > 0
    return normalized.groupBy("file_id", "period").agg(
        F.sum("gross").alias("gross"),
        F.sum("profit").alias("profit"),
        F.sum("units").alias("units"),
        F.sum(F.when(active, F.col("gross")).otherwise(0.0)).alias("active_gross"),
        F.sum(F.when(active, F.col("profit")).otherwise(0.0)).alias("active_profit"),
        F.sum(F.when(active, F.col("units")).otherwise(0.0)).alias("active_units"),
    )


def _both_files(runs: DataFrame, totals: DataFrame) -> DataFrame:
    both = runs.where(F.col("has_mom") & F.col("has_yoy"))
    t = totals.withColumnRenamed("period", "t_period")
    mom = t.select([F.col(c).alias(f"mom_{c}") for c in t.columns])
    yoy = t.select([F.col(c).alias(f"yoy_{c}") for c in t.columns])
    return (
        both.join(mom, (both["mom_file_id"] == mom["mom_file_id"]) & (both["period"] == mom["mom_t_period"]), "left")
        .join(yoy, (both["yoy_file_id"] == yoy["yoy_file_id"]) & (both["period"] == yoy["yoy_t_period"]), "left")
    )


def anchor_check_catalog(runs: DataFrame, totals: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """For runs with both files: do they agree on the current month's catalog gross and profit?"""
    j = _both_files(runs, totals)
    mg, yg = F.coalesce(F.col("mom_gross"), F.lit(0.0)), F.coalesce(F.col("yoy_gross"), F.lit(0.0))
    mp, yp = F.coalesce(F.col("mom_profit"), F.lit(0.0)), F.coalesce(F.col("yoy_profit"), F.lit(0.0))
    return j.select(
        "marketplace", "period",
        mg.alias("mom_gross"), yg.alias("yoy_gross"), F.abs(mg - yg).alias("gross_gap"),
        mp.alias("mom_profit"), yp.alias("yoy_profit"), F.abs(mp - yp).alias("profit_gap"),
    ).withColumn("ok", (F.col("gross_gap") <= tolerance) & (F.col("profit_gap") <= tolerance))


def anchor_check_active(runs: DataFrame, totals: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """For runs with both files: do the current month's active sums agree, per measure?"""
    j = _both_files(runs, totals)
    rows = F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            F.coalesce(F.col(f"mom_active_{m}"), F.lit(0.0)).alias("canonical"),
            F.coalesce(F.col(f"yoy_active_{m}"), F.lit(0.0)).alias("other"),
        )
        for m in ("gross", "profit", "units")
    ])
    return (
        j.select("marketplace", "period", F.inline(rows))
        .withColumn("gap", F.abs(F.col("canonical") - F.col("other")))
        .withColumn("ok", F.col("gap") <= tolerance)
    )


def anchor_failures(catalog: DataFrame, active: DataFrame) -> DataFrame:
    """Runs stopped by either anchor check."""
    return (
        catalog.where(~F.col("ok")).select(*RUN)
        .unionByName(active.where(~F.col("ok")).select(*RUN))
        .distinct()
    )


def align_roles(active: DataFrame) -> DataFrame:
    """One row per run and SKU active in any role, with each role's units, gross, profit."""
    cols = [
        F.max(F.when(F.col("role") == role, F.col(m))).alias(f"{prefix}_{m}")
        for role, prefix in ROLE_PREFIX.items()
        for m in MEASURES
    ]
    return active.groupBy(*RUN, "sku").agg(*cols)


def _lens_columns(lens: str) -> list[F.Column]:
    present = F.col(f"has_{lens}")
    cur = {m: F.col(f"current_{m}") for m in MEASURES}
    base = {m: F.col(f"{lens}_{m}") for m in MEASURES}
    now, before = cur["units"].isNotNull(), base["units"].isNotNull()
    status = (
        F.when(now & before, "continuing").when(now, "new").when(before, "lapsed").otherwise("absent")
    )
    out = [F.when(present, status).alias(f"{lens}_status")]
    for m in ("profit", "gross", "units"):
        delta = F.coalesce(cur[m], F.lit(0.0)) - F.coalesce(base[m], F.lit(0.0))
        out.append(F.when(present, delta).alias(f"{lens}_{m}_delta"))
    return out


DELTA_COLUMNS = [
    "marketplace", "period", "sku", "current_units", "current_gross", "current_profit",
    "mom_status", "mom_profit_delta", "mom_gross_delta", "mom_units_delta",
    "yoy_status", "yoy_profit_delta", "yoy_gross_delta", "yoy_units_delta",
]


def sku_deltas(aligned_flags: DataFrame) -> DataFrame:
    """Per-lens profit, gross and units changes and status of every aligned SKU.

    `aligned_flags` is `align_roles` joined with the run's `has_mom` / `has_yoy`.
    """
    return aligned_flags.select(
        *RUN, "sku", "current_units", "current_gross", "current_profit",
        *_lens_columns("mom"), *_lens_columns("yoy"),
    )


def lens_rows(aligned_flags: DataFrame) -> DataFrame:
    """Aligned rows fanned out to each present lens, with baseline values as `base_*`."""
    per_lens = F.array(*[
        F.struct(
            F.lit(lens).alias("lens"),
            F.col(f"has_{lens}").alias("present"),
            *[F.col(f"{lens}_{m}").alias(f"base_{m}") for m in MEASURES],
        )
        for lens in LENS_MONTHS
    ])
    return (
        aligned_flags.select(*RUN, "sku", *[F.col(f"current_{m}") for m in MEASURES], F.inline(per_lens))
        .where("present").drop("present")
    )


def revenue_bridge(lens_aligned: DataFrame, lenses: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Volume, price, new and lapsed effects of each present lens's active gross change."""
    u1, g1, u2, g2 = F.col("base_units"), F.col("base_gross"), F.col("current_units"), F.col("current_gross")
    both = u1.isNotNull() & u2.isNotNull()
    p1, p2 = g1 / u1, g2 / u2
    sums = lens_aligned.groupBy(*RUN, "lens").agg(
        F.sum(F.when(both, (u2 - u1) * p1)).alias("volume_effect"),
        F.sum(F.when(both, (p2 - p1) * u2)).alias("price_effect"),
        F.sum(F.when(u1.isNull() & u2.isNotNull(), g2)).alias("new_effect"),
        F.sum(F.when(u1.isNotNull() & u2.isNull(), -g1)).alias("lapsed_effect"),
        (F.sum(F.coalesce(g2, F.lit(0.0))) - F.sum(F.coalesce(g1, F.lit(0.0)))).alias("total_change"),
    )
    parts = ["volume_effect", "price_effect", "new_effect", "lapsed_effect"]
    out = lenses.join(sums, [*RUN, "lens"], "left").select(
        *RUN, "lens", "baseline_period",
        F.coalesce("total_change", F.lit(0.0)).alias("total_change"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in parts],
    )
    residual = F.col("total_change") - sum((F.col(c) for c in parts[1:]), F.col(parts[0]))
    return out.withColumn("residual", residual).withColumn("reconciles", F.abs(residual) <= tolerance)


def summary_by_role(role_lines: DataFrame) -> DataFrame:
    """Per run and line item: the value in the current, mom and yoy baseline roles."""
    return role_lines.groupBy(*RUN, "line_item").agg(*[
        F.max(F.when(F.col("role") == role, F.col("value"))).alias(f"{prefix}_value")
        for role, prefix in ROLE_PREFIX.items()
    ])


def cost_bridge_lines(lenses: DataFrame, by_role: DataFrame) -> DataFrame:
    """Current-minus-baseline change of the 17 bridge lines, per run and present lens."""
    lines = F.array(*[
        F.struct(F.lit(i + 1).alias("line_ord"), F.lit(name).alias("line_item"))
        for i, name in enumerate(BRIDGE_LINES)
    ])
    grid = lenses.select(*RUN, "lens", F.inline(lines))
    base = F.when(F.col("lens") == "mom", F.col("mom_value")).otherwise(F.col("yoy_value"))
    return (
        grid.join(by_role, [*RUN, "line_item"], "left")
        .select(
            *RUN, "lens", F.col("line_ord").cast("int").alias("line_ord"), "line_item",
            F.coalesce(F.col("current_value"), F.lit(0.0)).alias("current_value"),
            F.coalesce(base, F.lit(0.0)).alias("baseline_value"),
        )
        .withColumn("delta", F.col("current_value") - F.col("baseline_value"))
    )


def cost_bridge_reconcile(
    lenses: DataFrame, bridge_lines: DataFrame, by_role: DataFrame, threshold: float = 1.0,
) -> DataFrame:
    """Summary profit change against the sum of the 17 line changes; the residual is kept."""
    line_sum = bridge_lines.groupBy(*RUN, "lens").agg(F.sum("delta").alias("line_sum"))
    profit = by_role.where(F.col("line_item") == TOTAL_PROFIT).select(
        *RUN, "current_value", "mom_value", "yoy_value",
    )
    base = F.when(F.col("lens") == "mom", F.col("mom_value")).otherwise(F.col("yoy_value"))
    change = F.coalesce(F.col("current_value"), F.lit(0.0)) - F.coalesce(base, F.lit(0.0))
    out = (
        lenses.join(line_sum, [*RUN, "lens"], "left")
        .join(profit, RUN, "left")
        .select(
            *RUN, "lens", "baseline_period", change.alias("profit_change"),
            F.coalesce("line_sum", F.lit(0.0)).alias("line_sum"),
        )
    )
    residual = F.col("profit_change") - F.col("line_sum")
    return out.withColumn("residual", residual).withColumn("reconciles", F.abs(residual) <= threshold)


def materiality_gate(runs: DataFrame, by_role: DataFrame, aligned: DataFrame,
                     floor: float = 100.0, share: float = 0.01) -> DataFrame:
    """The smallest change that matters in a run: max(floor, share * |current profit|)."""
    summary = by_role.where(F.col("line_item") == TOTAL_PROFIT).select(*RUN, F.col("current_value").alias("summary_profit"))
    sku_sum = aligned.groupBy(*RUN).agg(F.sum("current_profit").alias("sku_profit"))
    base = F.coalesce(F.col("summary_profit"), F.col("sku_profit"), F.lit(0.0))
    return (
        runs.select(*RUN)
        .join(summary, RUN, "left")
        .join(sku_sum, RUN, "left")
        .select(*RUN, base.alias("base_profit"))
        .withColumn("gate", F.greatest(F.lit(floor), F.abs(F.col("base_profit")) * share))
    )


def structural_movers(deltas: DataFrame, gate: DataFrame) -> DataFrame:
    """SKUs whose two lenses point in strictly opposite directions, one past the gate."""
    m, y = F.col("mom_profit_delta"), F.col("yoy_profit_delta")
    opposite = ((m > 0) & (y < 0)) | ((m < 0) & (y > 0))
    movers = (
        deltas.join(gate.select(*RUN, "gate"), RUN)
        .where(m.isNotNull() & y.isNotNull() & opposite & ((F.abs(m) >= F.col("gate")) | (F.abs(y) >= F.col("gate"))))
        .select(*RUN, "sku", "mom_profit_delta", "yoy_profit_delta", F.abs(y - m).alias("divergence"))
    )
    order = Window.partitionBy(*RUN).orderBy(F.col("divergence").desc(), F.col("sku").asc())
    return movers.withColumn("mover_rank", F.row_number().over(order).cast("int"))


def lifecycle_counts(deltas: DataFrame, lenses: DataFrame) -> DataFrame:
    """Per run, present lens and status: SKU count and the total profit change."""
    per_lens = F.array(*[
        F.struct(F.lit(lens).alias("lens"), F.col(f"{lens}_status").alias("status"),
                 F.col(f"{lens}_profit_delta").alias("profit_delta"))
        for lens in LENS_MONTHS
    ])
    sums = (
        deltas.select(*RUN, F.inline(per_lens)).where(F.col("status").isNotNull())
        .groupBy(*RUN, "lens").agg(*[
            c for s in STATUSES for c in (
                F.count_if(F.col("status") == s).alias(f"n_{s}"),
                F.sum(F.when(F.col("status") == s, F.col("profit_delta")).otherwise(0.0)).alias(f"d_{s}"),
            )
        ])
    )
    stacked = F.array(*[
        F.struct(F.lit(s).alias("status"),
                 F.coalesce(F.col(f"n_{s}"), F.lit(0)).cast("long").alias("sku_count"),
                 F.coalesce(F.col(f"d_{s}"), F.lit(0.0)).alias("profit_delta"))
        for s in STATUSES
    ])
    return lenses.join(sums, [*RUN, "lens"], "left").select(*RUN, "lens", F.inline(stacked))


def compare_all_months(month_data: DataFrame) -> DataFrame:
    """Every shop month against the month before and a year before, from canonical month data.

    `month_data` holds (marketplace, period, sku, units, gross, profit) of active
    SKUs.  Baselines are the same table shifted forward by 1 and 12 months.
    """
    months = month_data.select(*RUN).distinct()
    shifted = [
        month_data.select(*RUN, "sku", *MEASURES, F.lit("current").alias("role")),
        *[
            month_data.select(
                "marketplace", F.add_months("period", n).alias("period"), "sku", *MEASURES,
                F.lit(f"{lens}_baseline").alias("role"),
            )
            for lens, n in LENS_MONTHS.items()
        ],
    ]
    stacked = shifted[0].unionByName(shifted[1]).unionByName(shifted[2]).join(months, RUN, "left_semi")
    present = months
    for lens, n in LENS_MONTHS.items():
        earlier = months.select("marketplace", F.add_months("period", n).alias("period"), F.lit(True).alias(f"has_{lens}"))
        present = present.join(earlier, RUN, "left")
    present = present.select(*RUN, *[F.coalesce(F.col(f"has_{lens}"), F.lit(False)).alias(f"has_{lens}") for lens in LENS_MONTHS])
    aligned = align_roles(stacked).join(present, RUN)
    return sku_deltas(aligned)
