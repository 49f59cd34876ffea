"""Per-SKU economics, ranks, exact percentiles and action segments of each run.

Everything is keyed by the run (marketplace, period).  Run-level windows are
bounded: a run's current month comes from one workbook sheet, so a window
partition never holds more than one sheet's rows, however large a shop is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.config import SEGMENTS
from marginlens.functions.parsing import safe_ratio

RUN = ["marketplace", "period"]


def sku_economics(current_rows: DataFrame) -> DataFrame:
    """Ad spend, profit before ads, margin and pre-ad contribution of active current SKUs.

    `current_rows` are the catalog rows of each run's current role.
    """
    active = current_rows.where(F.col("units") > 0)
    ad_spend = -F.col("ad_cost")
    before_ads = F.col("profit") - F.col("ad_cost")
    return active.select(
        *RUN, "sku", "theme", "product_name", "units", "gross", "profit",
        ad_spend.alias("ad_spend"),
        before_ads.alias("profit_before_ads"),
        (safe_ratio(F.col("profit"), F.col("gross")) * 100).alias("profit_margin_pct"),
        safe_ratio(before_ads, F.col("gross")).alias("pread_cm"),
    )


def with_breakeven_roas(economics: DataFrame) -> DataFrame:
    """SKU economics with 1 / pre-ad contribution, only for SKUs that spend on ads at a positive pre-ad margin."""
    ok = (F.col("ad_spend") > 0) & (F.col("gross") != 0) & (F.col("pread_cm") > 0)
    return economics.withColumn("break_even_roas", F.when(ok, 1.0 / F.col("pread_cm")))


def breakeven_roas(economics: DataFrame) -> DataFrame:
    """The break-even return on ad spend of every active SKU of a run."""
    return with_breakeven_roas(economics).select(*RUN, "sku", "break_even_roas")


def sku_ranks(economics: DataFrame) -> DataFrame:
    """Competition ranks (1, 1, 3) by gross, profit and margin, highest first."""
    run = Window.partitionBy(*RUN)
    margin_rank = F.rank().over(run.orderBy(F.col("profit_margin_pct").desc_nulls_last()))
    return economics.select(
        *RUN, "sku",
        F.rank().over(run.orderBy(F.col("gross").desc())).cast("long").alias("gross_rank"),
        F.rank().over(run.orderBy(F.col("profit").desc())).cast("long").alias("profit_rank"),
        F.when(F.col("profit_margin_pct").isNotNull(), margin_rank).cast("long").alias("margin_rank"),
    )


def _quantiles(values: DataFrame, col: str, prefix: str) -> DataFrame:
    """Exact linear-interpolation quartiles of `col` per run, skipping nulls.

    Values are numbered in descending order within the run; the q-quantile sits
    at ascending position (n-1)*q, interpolated as lo + (hi - lo) * fraction, so
    equal neighbours give that value exactly.
    """
    ordered = (
        values.where(F.col(col).isNotNull())
        .select(*RUN, F.col(col).alias("v"))
        .withColumn("desc_pos", F.row_number().over(Window.partitionBy(*RUN).orderBy(F.col("v").desc())))
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*RUN)))
        .withColumn("asc_pos", F.col("n") - F.col("desc_pos"))  # 0-based ascending position
    )
    aggs = []
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        pos = (F.col("n") - 1) * q
        lo_pos, hi_pos = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when(F.col("asc_pos") == lo_pos, F.col("v"))).alias(f"{name}_lo"),
            F.max(F.when(F.col("asc_pos") == hi_pos, F.col("v"))).alias(f"{name}_hi"),
            F.max(pos - lo_pos).alias(f"{name}_frac"),
        ]
    per_run = ordered.groupBy(*RUN).agg(*aggs)
    return per_run.select(
        *RUN,
        *[
            (F.col(f"{n}_lo") + (F.col(f"{n}_hi") - F.col(f"{n}_lo")) * F.col(f"{n}_frac")).alias(f"{prefix}_{n}")
            for n in ("p25", "p50", "p75")
        ],
    )


def segment_thresholds(economics: DataFrame) -> DataFrame:
    """Exact 25th, 50th and 75th percentiles of active SKUs' gross and margin per run."""
    runs = economics.select(*RUN).distinct()
    return (
        runs.join(_quantiles(economics, "gross", "gross"), RUN, "left")
        .join(_quantiles(economics, "profit_margin_pct", "margin"), RUN, "left")
        .select(*RUN, "gross_p25", "gross_p50", "gross_p75", "margin_p25", "margin_p50", "margin_p75")
    )


def segment_expr() -> F.Column:
    """First matching action rule; a comparison with a null margin or threshold is false."""
    g, m, p = F.col("gross"), F.col("profit_margin_pct"), F.col("profit")

    def true(c: F.Column) -> F.Column:
        return F.coalesce(c, F.lit(False))

    return (
        F.when(true((F.col("profit_before_ads") > 0) & (p <= 0)), "PauseAds")
        .when(true((g >= F.col("gross_p75")) & (m >= F.col("margin_p50")) & (p > 0)), "Scale")
        .when(true((m >= F.col("margin_p75")) & (g < F.col("gross_p50"))), "TestMore")
        .when(true((g >= F.col("gross_p75")) & (m < F.col("margin_p25"))), "Fix")
        .when(true((g <= F.col("gross_p25")) & (p <= 0)), "Deprioritize")
        .otherwise("Steady")
    )


def with_thresholds(economics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """SKU economics with the run's percentiles attached (one row per run on the right)."""
    return economics.join(thresholds, RUN)


def sku_segments(economics_with_thresholds: DataFrame) -> DataFrame:
    """One action segment per active SKU of a run."""
    return economics_with_thresholds.select(*RUN, "sku", segment_expr().alias("segment"))


def segment_counts(segments: DataFrame) -> DataFrame:
    """SKUs per segment of each run, all six labels listed, zero-filled."""
    counts = segments.groupBy(*RUN).agg(
        *[F.count_if(F.col("segment") == s).alias(s) for s in SEGMENTS]
    )
    stacked = F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).alias("sku_count")) for s in SEGMENTS])
    return counts.select(*RUN, F.inline(stacked))
