"""Data-quality warnings from the diagnostic sheets and summary note lines.

Diagnostic sheets count periods relative to their workbook (1 = the file's
baseline month, 2 = its current month); totals are mapped to real months by a
join to the file's periods.  An absent sheet (or one without a `Period`
header) says nothing, while a listed sheet without usable rows says "zero",
so sheet presence comes from `sheet_list`, never from row counts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.config import (
    AD_COST_MAPPED, CANCELED_SHIPPING, DIAGNOSTIC_SHEETS, DQ_AFFECTS, DQ_PUBLIC_CODE,
    DQ_PUBLIC_SEVERITY, ORDERS_WITHOUT_PAYOUT, TOTAL_AD_COST, TOTAL_GROSS, UNALLOCATED_CREDIT,
    UNMAPPED_ADS, UNMAPPED_PAYOUT, UNSETTLED_REFERRAL_FEE,
)
from marginlens.functions.parsing import exact_sum, number_or_null, number_or_zero, round_half_up

RUN = ["marketplace", "period"]
DQ_COLUMNS = ["marketplace", "period", "code", "subject_period", "severity", "amount", "row_count"]


def period_sheets(sheet_list: DataFrame) -> DataFrame:
    """(file_id, sheet_name) of diagnostic sheets whose header includes `Period`."""
    return sheet_list.where(
        F.col("sheet_name").isin(*DIAGNOSTIC_SHEETS)
        & F.coalesce(F.array_contains("columns", "Period"), F.lit(False))
    ).select("file_id", "sheet_name")


def usable_rows(diagnostic_rows: DataFrame) -> DataFrame:
    """Diagnostic rows with a numeric period code (truncated toward zero) and an amount."""
    code = number_or_null(F.col("period_code")).try_cast("long")
    amount = F.when(F.col("sheet_name") == UNMAPPED_PAYOUT, F.lit(0.0)).otherwise(
        number_or_zero(F.col("amount")))
    return (
        diagnostic_rows.where(F.col("sheet_name").isin(*DIAGNOSTIC_SHEETS))
        .select("file_id", "sheet_name", "row_idx", code.alias("code"), amount.alias("amount"))
        .where(F.col("code").isNotNull())
    )


def diagnostic_totals(pairs: DataFrame, sheets: DataFrame, usable: DataFrame) -> DataFrame:
    """Amount sum and row count per run file, diagnostic sheet and mapped month."""
    files = pairs.select("file_id", "period", "baseline_period").distinct()
    month = (
        F.when(F.col("code") == 1, F.col("baseline_period"))
        .when(F.col("code") == 2, F.col("period"))
    )
    return (
        usable.join(sheets, ["file_id", "sheet_name"], "left_semi")
        .join(files, "file_id")
        .select("file_id", "sheet_name", month.alias("month"), "amount")
        .where(F.col("month").isNotNull())
        .groupBy("file_id", "sheet_name", "month")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("row_count"))
    )


def _first_per_subject(rows: DataFrame) -> DataFrame:
    """Keep the row of the highest-priority source per (run, code, subject month)."""
    best = F.min(F.struct("priority", "severity", "amount", "row_count"))
    return (
        rows.groupBy(*RUN, "code", "subject_period").agg(best.alias("b"))
        .select(*RUN, "code", "subject_period", "b.priority", "b.severity", "b.amount", "b.row_count")
    )


def sheet_warnings(pairs: DataFrame, sheets: DataFrame, usable: DataFrame, totals: DataFrame,
                   sheet: str, code: str, count_only: bool = False) -> DataFrame:
    """One warning per run and subject month from one diagnostic sheet, mom file first."""
    run_files = pairs.select(*RUN, "file_id", F.when(F.col("lens") == "mom", 0).otherwise(1).alias("priority"))
    listed = sheets.where(F.col("sheet_name") == sheet).select("file_id")
    n_usable = usable.where(F.col("sheet_name") == sheet).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_usable"))
    per_file = run_files.join(listed, "file_id", "left_semi").join(n_usable, "file_id", "left")
    zero = per_file.where(F.col("n_usable").isNull()).select(
        *RUN, "priority", F.col("period").alias("subject_period"),
        F.lit(0.0).alias("amount"), F.lit(0).cast("long").alias("row_count"),
    )
    months = per_file.where(F.col("n_usable").isNotNull()).join(
        totals.where(F.col("sheet_name") == sheet).select("file_id", "month", "amount", "row_count"), "file_id",
    ).select(*RUN, "priority", F.col("month").alias("subject_period"), "amount", "row_count")
    rows = zero.unionByName(months).select(
        *RUN, F.lit(code).alias("code"), "subject_period", "priority",
        F.lit("info").alias("severity"),
        (F.lit(None).cast("double") if count_only else F.col("amount")).alias("amount"),
        "row_count",
    )
    return _first_per_subject(rows).select(*DQ_COLUMNS)


def dq_unmapped_ads(pairs, sheets, usable, totals) -> DataFrame:
    return sheet_warnings(pairs, sheets, usable, totals, UNMAPPED_ADS, "unmapped_ads")


def dq_canceled_shipping(pairs, sheets, usable, totals) -> DataFrame:
    return sheet_warnings(pairs, sheets, usable, totals, CANCELED_SHIPPING, "canceled_shipping")


def dq_unmapped_payout(pairs, sheets, usable, totals) -> DataFrame:
    return sheet_warnings(pairs, sheets, usable, totals, UNMAPPED_PAYOUT, "unmapped_payout", count_only=True)


def dq_orders_without_payout(pairs, sheets, usable, totals, role_summary: DataFrame,
                             share_threshold: float = 0.10) -> DataFrame:
    """Unpaid orders per run and month; caution when they reach a share of that month's gross."""
    base = sheet_warnings(pairs, sheets, usable, totals, ORDERS_WITHOUT_PAYOUT, "orders_without_payout")
    gross = role_summary.where(F.col("line_item") == TOTAL_GROSS).select(
        *RUN, F.col("month").alias("subject_period"), F.col("value").alias("period_gross"))
    share = F.when(F.col("period_gross") > 0, F.col("amount") / F.col("period_gross"))
    return (
        base.join(gross, [*RUN, "subject_period"], "left")
        .withColumn("share", share)
        .withColumn("severity", F.when(F.col("share") >= share_threshold, "caution").otherwise("info"))
        .select(*DQ_COLUMNS, "period_gross", "share")
    )


def dq_ad_mapping_gap(by_role: DataFrame) -> DataFrame:
    """Current-month ad cost not mapped to products, when both summary lines exist."""
    cur = by_role.groupBy(*RUN).agg(
        F.max(F.when(F.col("line_item") == TOTAL_AD_COST, F.col("current_value"))).alias("ad"),
        F.max(F.when(F.col("line_item") == AD_COST_MAPPED, F.col("current_value"))).alias("mapped"),
    ).where(F.col("ad").isNotNull() & F.col("mapped").isNotNull())
    return cur.select(
        *RUN, F.lit("ad_cost_mapping_gap").alias("code"), F.col("period").alias("subject_period"),
        F.lit("caution").alias("severity"),
        (F.abs("ad") - F.abs("mapped")).alias("amount"),
        F.abs("ad").alias("total_ad_cost"), F.abs("mapped").alias("mapped_ad_cost"),
    )


def dq_unsettled_referral_fee(by_role: DataFrame, unpaid: DataFrame) -> DataFrame:
    """The current month's estimated referral fee on unsettled sales."""
    fee = by_role.where(
        (F.col("line_item") == UNSETTLED_REFERRAL_FEE) & F.col("current_value").isNotNull()
    ).select(*RUN, F.col("current_value").alias("amount"))
    unpaid_now = unpaid.where(F.col("subject_period") == F.col("period")).select(*RUN, F.col("amount").alias("unpaid_amount"))
    return fee.join(unpaid_now, RUN, "left").select(
        *RUN, F.lit("unsettled_referral_fee").alias("code"), F.col("period").alias("subject_period"),
        F.lit("caution").alias("severity"), "amount", "unpaid_amount",
    )


def dq_unallocated_credit(by_role: DataFrame, runs: DataFrame) -> DataFrame:
    """Marketplace credit not allocated to any SKU in the year-back baseline month."""
    credit = by_role.where(
        (F.col("line_item") == UNALLOCATED_CREDIT) & F.col("yoy_value").isNotNull()
    ).select(*RUN, F.col("yoy_value").alias("amount"))
    return credit.join(runs.where("has_yoy").select(*RUN), RUN, "left_semi").select(
        *RUN, F.lit("yoy_unallocated_credit").alias("code"),
        F.add_months("period", -12).alias("subject_period"), F.lit("info").alias("severity"), "amount",
    )


def dq_bridge_residual(reconcile: DataFrame) -> DataFrame:
    """A year-over-year cost bridge that does not reconcile (month-over-month is never reported)."""
    return reconcile.where((F.col("lens") == "yoy") & ~F.col("reconciles")).select(
        *RUN, F.lit("yoy_bridge_residual").alias("code"), F.lit(None).cast("date").alias("subject_period"),
        F.lit("caution").alias("severity"), F.col("residual").alias("amount"),
    )


def dq_report(sheet_parts: list[DataFrame], summary_parts: list[DataFrame]) -> DataFrame:
    """All warnings of a run, one per (code, subject month), with counts per code.

    Sheet codes come before summary codes; each sheet part already lets the
    mom file win over the yoy file.
    """
    rows = None
    for i, part in enumerate(sheet_parts + summary_parts):
        p = part.select(
            *RUN, "code", "subject_period", "severity", "amount",
            (F.col("row_count") if "row_count" in part.columns else F.lit(None).cast("long")).alias("row_count"),
            F.lit(i).alias("priority"),
        )
        rows = p if rows is None else rows.unionByName(p)
    first = _first_per_subject(rows)
    return first.withColumn(
        "code_count", F.count(F.lit(1)).over(Window.partitionBy(*RUN, "code")),
    ).select(*DQ_COLUMNS, "code_count")


def dq_export(report: DataFrame) -> DataFrame:
    """Package warnings: public codes and severities, what each affects, and a message."""
    code_map = F.create_map(*[x for k, v in DQ_PUBLIC_CODE.items() for x in (F.lit(k), F.lit(v))])
    sev_map = F.create_map(*[x for k, v in DQ_PUBLIC_SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    affects = F.create_map(*[x for k, v in DQ_AFFECTS.items() for x in (F.lit(k), F.lit(v))])
    code = F.coalesce(code_map[F.col("code")], F.col("code"))
    amount = F.coalesce(F.format_number("amount", 2), F.lit("n/a"))
    message = F.format_string(
        "%s for %s: amount %s%s", F.col("code"),
        F.coalesce(F.date_format("subject_period", "yyyy-MM"), F.lit("the run")), amount,
        F.when(F.col("row_count").isNotNull(), F.format_string(", %d rows", F.col("row_count"))).otherwise(F.lit("")),
    )
    return report.select(
        *RUN, code.alias("code"), "subject_period",
        F.coalesce(sev_map[F.col("severity")], F.col("severity")).alias("severity"),
        message.alias("message"),
    ).withColumn("affects", F.coalesce(affects[F.col("code")], F.lit("")))


#: Package totals and how the SKU column of the same name compares: costs are positive in packages.
PACKAGE_TOTALS = {
    "gross": False, "profit": False, "units": False, "orders": False, "ad_cost": True, "affiliate": True,
    "shipping": True, "cogs": True, "refund": True,
}


def raw_package_conflicts(kpis: DataFrame, current_rows: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per run and headline total: the package's figure next to the sum over all SKU rows of its workbook.

    They conflict if they differ by more than `tolerance`.  Totals that the package lacks are left out.
    """
    raw = current_rows.groupBy(*RUN).agg(*[exact_sum(F.col(c)).alias(f"raw_{c}") for c in PACKAGE_TOTALS])
    totals = F.array(*[
        F.struct(
            F.lit(c).alias("total"), F.col(c).cast("double").alias("package_value"),
            round_half_up(F.abs(f"raw_{c}") if is_cost else F.col(f"raw_{c}"), 2).alias("raw_value"),
        ) for c, is_cost in PACKAGE_TOTALS.items()
    ])
    difference = round_half_up(F.col("raw_value") - F.col("package_value"), 2)
    return kpis.join(raw, RUN).select(*RUN, F.inline(totals)).where("package_value is not null").withColumn(
        "difference", difference).withColumn("conflict", F.abs("difference") > tolerance)


def conflict_warnings(conflicts: DataFrame) -> DataFrame:
    """A package warning for each conflict, shaped like `dq_export`; the package's figures stay as they are."""
    message = F.format_string(
        "%s is %s in the summary, %s over the SKU rows", "total", F.format_number("package_value", 2), F.format_number("raw_value", 2))
    return conflicts.where("conflict").select(
        *RUN, F.lit("raw_vs_package_conflict").alias("code"), F.col("period").alias("subject_period"),
        F.lit("warn").alias("severity"), message.alias("message"), F.concat(F.lit("headline "), "total").alias("affects"),
    )
