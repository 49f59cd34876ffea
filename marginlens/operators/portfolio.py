"""Views across runs and shops: portfolio totals, segment moves, standing flags, restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.parsing import round_half_up

RUN = ["marketplace", "period"]
MEASURES = ["gross", "profit", "units"]


def portfolio_kpis(channel_totals: DataFrame, shops: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Monthly totals by platform, country and currency; amounts never cross currencies.

    `channel_totals` holds the unrounded current gross and profit of runs that
    have channel KPIs.
    """
    flags = anomalies.groupBy(*RUN).agg(F.count(F.lit(1)).alias("n_flags"))
    j = (
        channel_totals.join(shops.select("marketplace", "platform", "country", "currency"), "marketplace")
        .join(flags, RUN, "left")
    )
    out = j.groupBy("platform", "country", "currency", "period").agg(
        F.countDistinct("marketplace").alias("shops"),
        F.sum("gross").alias("gross"),
        F.sum("profit").alias("profit"),
        F.sum(F.coalesce("n_flags", F.lit(0))).cast("long").alias("flags"),
    )
    return out.select(
        "platform", "country", "currency", "period", "shops", "gross", "profit",
        F.when(F.col("gross") != 0, F.col("profit") / F.col("gross") * 100).alias("margin_pct"), "flags",
    )


def segment_migration(segments: DataFrame) -> DataFrame:
    """SKU moves between segments from each run to the shop's previous run ('none' = not active)."""
    runs = segments.select(*RUN).distinct()
    # One row per run and shop month: the window holds a shop's months, not its SKUs.
    nxt = runs.withColumn("next_period", F.lead("period").over(Window.partitionBy("marketplace").orderBy("period")))
    prior = nxt.where(F.col("next_period").isNotNull()).select(
        "marketplace", F.col("next_period").alias("period"), F.col("period").alias("prior_period"))
    later = segments.join(prior, RUN).select(*RUN, "prior_period", "sku", F.lit(None).cast("string").alias("from_seg"),
                                            F.col("segment").alias("to_seg"))
    earlier = (
        segments.join(nxt.where(F.col("next_period").isNotNull()), RUN)
        .select("marketplace", F.col("next_period").alias("period"), F.col("period").alias("prior_period"), "sku",
                F.col("segment").alias("from_seg"), F.lit(None).cast("string").alias("to_seg"))
    )
    moves = later.unionByName(earlier).groupBy(*RUN, "prior_period", "sku").agg(
        F.coalesce(F.max("from_seg"), F.lit("none")).alias("from_segment"),
        F.coalesce(F.max("to_seg"), F.lit("none")).alias("to_segment"),
    )
    return moves.groupBy(*RUN, "prior_period", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("sku_count"))


def persistent_flags(anomalies: DataFrame, runs: DataFrame) -> DataFrame:
    """Per shop, SKU and rule: how often, since when, and for how many latest runs in a row."""
    idx = runs.select(*RUN).distinct().withColumn(
        "run_idx", F.row_number().over(Window.partitionBy("marketplace").orderBy("period")))
    latest = idx.groupBy("marketplace").agg(F.max("run_idx").alias("latest_idx"))
    flagged = (
        anomalies.where(~F.col("is_channel")).select("marketplace", "sku", "rule", "period").distinct()
        .join(idx, RUN)
    )
    w = Window.partitionBy("marketplace", "sku", "rule").orderBy("run_idx")
    blocks = flagged.withColumn("block", F.col("run_idx") - F.row_number().over(w))
    summary = blocks.groupBy("marketplace", "sku", "rule").agg(
        F.count(F.lit(1)).alias("runs_flagged"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.max("run_idx").alias("last_idx"),
        F.max_by("block", "run_idx").alias("last_block"),
    )
    tail = blocks.groupBy("marketplace", "sku", "rule", "block").agg(F.count(F.lit(1)).alias("block_len"))
    return (
        summary.join(latest, "marketplace")
        .join(tail, (summary["marketplace"] == tail["marketplace"]) & (summary["sku"] == tail["sku"])
              & (summary["rule"] == tail["rule"]) & (summary["last_block"] == tail["block"]))
        .select(
            summary["marketplace"], summary["sku"], summary["rule"], "runs_flagged", "first_period", "last_period",
            F.when(F.col("last_idx") == F.col("latest_idx"), F.col("block_len")).otherwise(0).cast("long").alias("streak"),
        )
    )


def restatement_changes(validated: DataFrame, pairs: DataFrame, normalized: DataFrame) -> DataFrame:
    """SKU amounts that a restated copy of a chosen workbook changes, per month."""
    slots = pairs.select("marketplace", F.col("period").alias("current_period"), "lens",
                         F.col("file_id").alias("original_file_id"))
    restated = (
        validated.where("valid")
        .join(slots, ["marketplace", "current_period", "lens"])
        .where(F.col("file_id") != F.col("original_file_id"))
        .select("marketplace", F.col("current_period").alias("period"), "lens", "original_file_id",
                F.col("file_id").alias("restated_file_id"))
    )
    rows = normalized.select("file_id", F.col("period").alias("month"), "sku", *MEASURES)
    new = rows.join(restated, rows["file_id"] == restated["restated_file_id"]).select(
        "marketplace", "period", "lens", "original_file_id", "restated_file_id", "month", "sku", *MEASURES)
    old = rows.join(restated, rows["file_id"] == restated["original_file_id"]).select(
        "marketplace", "period", "lens", "original_file_id", "restated_file_id", "month", "sku",
        *[(-F.col(m)).alias(m) for m in MEASURES])
    diffs = new.unionByName(old).groupBy(
        "marketplace", "period", "lens", "original_file_id", "restated_file_id", "month", "sku",
    ).agg(*[F.sum(m).alias(f"{m}_diff") for m in MEASURES])
    return diffs.where((F.col("gross_diff") != 0) | (F.col("profit_diff") != 0) | (F.col("units_diff") != 0))


def month_revisions(validated: DataFrame, files: DataFrame, totals: DataFrame) -> DataFrame:
    """What each valid workbook reported for a shop's month, in the order of the files, and how it changed.

    A window holds the workbooks that report one month of one shop.
    """
    reported = (
        validated.where("valid")
        .select("marketplace", "file_id", F.explode(F.array("current_period", "baseline_period")).alias("period"))
        .join(totals.select("file_id", "period", *MEASURES), ["file_id", "period"])
        .join(files.select("file_id", F.col("modified_at").alias("reported_at")), "file_id")
        .withColumns({m: round_half_up(F.col(m), 2) for m in MEASURES})
    )
    in_order = Window.partitionBy("marketplace", "period").orderBy("reported_at", "file_id")
    return reported.select(
        "marketplace", F.col("period").alias("month"), F.row_number().over(in_order).alias("revision"), "file_id",
        "reported_at", *MEASURES,
        *[round_half_up(F.col(m) - F.lag(m).over(in_order), 2).alias(f"{m}_change") for m in MEASURES],
    )
