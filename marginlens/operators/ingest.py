"""File discovery and validation: which uploaded workbooks define which runs.

A run is one (marketplace, period): a shop's month, compared with the month
before (lens `mom`) and the same month a year before (lens `yoy`).  Each lens
is backed by one workbook whose file name carries the two compared months.
All steps are per-file projections, joins and small aggregations; nothing here
gathers a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.config import (
    DIAGNOSTIC_SHEETS, EXPECTED_SHEETS, KNOWN_SKU_HEADERS, LENS_MONTHS,
    REQUIRED_SHEETS, REQUIRED_SKU_HEADERS, SKU_SHEET, SUMMARY_SHEET,
)
from marginlens.functions.parsing import FILE_MONTHS_PATTERN, date_range_periods, month_start


def workbook_catalog(pl_files: DataFrame) -> DataFrame:
    """Workbook files (`.xlsm` in any case), skipping lock files and hidden files."""
    name = F.col("file_name")
    keep = (
        F.lower(name).endswith(".xlsm")
        & ~name.startswith("~$")
        & ~name.startswith(".")
    )
    return pl_files.where(keep).select(
        "file_id", "marketplace", F.concat(F.col("folder"), F.lit("/"), name).alias("path"),
    )


def file_periods(catalog: DataFrame, pl_files: DataFrame) -> DataFrame:
    """The two months a workbook's name compares; the later one is current."""
    names = catalog.join(pl_files.select("file_id", "file_name"), "file_id")
    matched = F.col("file_name").rlike(FILE_MONTHS_PATTERN)
    first = month_start(F.regexp_extract("file_name", FILE_MONTHS_PATTERN, 1),
                        F.regexp_extract("file_name", FILE_MONTHS_PATTERN, 2))
    second = month_start(F.regexp_extract("file_name", FILE_MONTHS_PATTERN, 3),
                         F.regexp_extract("file_name", FILE_MONTHS_PATTERN, 4))
    reason = (
        F.when(~matched, "no_pattern")
        .when(first.isNull() | second.isNull(), "bad_month")
    )
    return names.select(
        "file_id", "marketplace", "path",
        F.when(reason.isNull(), F.greatest(first, second)).alias("current_period"),
        F.when(reason.isNull(), F.least(first, second)).alias("baseline_period"),
        reason.alias("reject_reason"),
    )


def classify_lens(periods: DataFrame) -> DataFrame:
    """Month gap 1 is a month-over-month workbook, 12 year-over-year; others are rejected."""
    gap = F.months_between("current_period", "baseline_period").cast("int")
    lens = F.when(gap == LENS_MONTHS["mom"], "mom").when(gap == LENS_MONTHS["yoy"], "yoy")
    ok = F.col("reject_reason").isNull()
    return periods.select(
        "file_id", "marketplace", "path", "current_period", "baseline_period",
        F.when(ok, lens).alias("lens"),
        F.when(ok & lens.isNull(), "bad_gap").otherwise(F.col("reject_reason")).alias("reject_reason"),
    )


def sheet_inventory(
    lenses: DataFrame,
    sheet_list: DataFrame,
    sku_sheet: DataFrame,
    summary_cells: DataFrame,
    diagnostic_rows: DataFrame,
) -> DataFrame:
    """State (absent, empty, filled) of each of the six expected sheets of a named workbook."""
    files = lenses.where(F.col("reject_reason").isNull()).select("file_id")
    per_file = files.select(
        "file_id", F.explode(F.array(*[F.lit(s) for s in EXPECTED_SHEETS])).alias("sheet_name"),
    )
    listed = sheet_list.select("file_id", "sheet_name", F.lit(True).alias("listed"))
    filled = (
        sku_sheet.select("file_id").distinct().withColumn("sheet_name", F.lit(SKU_SHEET))
        .unionByName(
            summary_cells.where(F.col("row_idx") > 0).select("file_id").distinct()
            .withColumn("sheet_name", F.lit(SUMMARY_SHEET)))
        .unionByName(
            diagnostic_rows.where(F.col("sheet_name").isin(*DIAGNOSTIC_SHEETS))
            .select("file_id", "sheet_name").distinct())
        .withColumn("has_rows", F.lit(True))
    )
    state = (
        per_file.join(listed, ["file_id", "sheet_name"], "left")
        .join(filled, ["file_id", "sheet_name"], "left")
        .select(
            "file_id", "sheet_name",
            F.when(F.col("listed").isNull(), "absent")
            .when(F.col("has_rows").isNull(), "empty")
            .otherwise("filled").alias("state"),
            F.col("sheet_name").isin(*REQUIRED_SHEETS).alias("required"),
        )
    )
    # A file is usable when neither required sheet is absent; the flag is a
    # per-file aggregate over six rows, so the window stays tiny.
    missing_required = F.max((F.col("required") & (F.col("state") == "absent")).cast("int"))
    return state.withColumn(
        "file_ok", missing_required.over(Window.partitionBy("file_id")) == 0,
    )


def usable_files(sheet_list: DataFrame) -> DataFrame:
    """Files that list every required sheet; the sheets' rows aren't read."""
    required = sheet_list.where(F.col("sheet_name").isin(*REQUIRED_SHEETS))
    listed = required.groupBy("file_id").agg(F.countDistinct("sheet_name").alias("n"))
    return listed.where(F.col("n") == len(REQUIRED_SHEETS)).select("file_id")


def validate_file_periods(lenses: DataFrame, ok_files: DataFrame, summary_cells: DataFrame) -> DataFrame:
    """Both months of the file name must appear as date ranges in the summary of a usable workbook."""
    candidates = lenses.where(F.col("reject_reason").isNull()).join(ok_files, "file_id", "left_semi")
    months = (
        summary_cells.join(ok_files, "file_id", "left_semi")
        .select("file_id", F.explode("cells").alias("cell"))
        .select("file_id", F.explode(date_range_periods(F.col("cell"))).alias("month"))
        .distinct()
    )
    hits = (
        candidates.select("file_id", "current_period", "baseline_period")
        .join(months, "file_id")
        .groupBy("file_id")
        .agg(
            F.max((F.col("month") == F.col("current_period")).cast("int")).alias("has_current"),
            F.max((F.col("month") == F.col("baseline_period")).cast("int")).alias("has_baseline"),
        )
    )
    return candidates.join(hits, "file_id", "left").select(
        "file_id", "marketplace", "path", "current_period", "baseline_period", "lens",
        F.coalesce((F.col("has_current") == 1) & (F.col("has_baseline") == 1), F.lit(False)).alias("valid"),
    )


def column_audit(sheet_list: DataFrame) -> DataFrame:
    """Missing required SKU-sheet columns (an error) and unknown headers (a warning)."""
    known = F.array(*[F.lit(c) for c in KNOWN_SKU_HEADERS])
    required = F.array(*[F.lit(c) for c in REQUIRED_SKU_HEADERS])
    cols = F.coalesce(F.col("columns"), F.array().cast("array<string>"))
    return (
        sheet_list.where(F.col("sheet_name") == SKU_SHEET)
        .select(
            "file_id",
            F.filter(required, lambda r: ~F.array_contains(cols, r)).alias("missing_required"),
            F.filter(cols, lambda c: ~F.coalesce(F.array_contains(known, c), F.lit(False))).alias("unknown_columns"),
        )
        .withColumn("ok", F.size("missing_required") == 0)
    )


def pair_lenses(validated: DataFrame, target: str | None = None) -> DataFrame:
    """At most one valid workbook per (shop, current month, lens): the smallest path wins.

    `target` is a month (`YYYY-MM` or `YYYY-MM-DD`), `'latest'` for each shop's
    newest valid month, or None for every month.
    """
    valid = validated.where("valid")
    if target == "latest":
        newest = valid.groupBy("marketplace").agg(F.max("current_period").alias("current_period"))
        valid = valid.join(newest, ["marketplace", "current_period"], "left_semi")
    elif target:
        month = F.trunc(F.to_date(F.lit(target if len(target) > 7 else target + "-01")), "month")
        valid = valid.where(F.col("current_period") == month)
    # Smallest path per slot, as a min over a struct: a partial aggregate, no sort.
    best = F.min(F.struct("path", "file_id", "baseline_period"))
    return (
        valid.groupBy("marketplace", "current_period", "lens").agg(best.alias("b"))
        .select(
            "marketplace", F.col("current_period").alias("period"), "lens",
            "b.file_id", "b.path", "b.baseline_period",
        )
    )


def run_lenses(pairs: DataFrame) -> DataFrame:
    """One row per run with its lens flags and source paths."""
    return pairs.groupBy("marketplace", "period").agg(
        F.max((F.col("lens") == "mom").cast("int")).cast("boolean").alias("has_mom"),
        F.max((F.col("lens") == "yoy").cast("int")).cast("boolean").alias("has_yoy"),
        F.max(F.when(F.col("lens") == "mom", F.col("path"))).alias("mom_source"),
        F.max(F.when(F.col("lens") == "yoy", F.col("path"))).alias("yoy_source"),
        F.max(F.when(F.col("lens") == "mom", F.col("file_id"))).alias("mom_file_id"),
        F.max(F.when(F.col("lens") == "yoy", F.col("file_id"))).alias("yoy_file_id"),
    )


def pending_runs(pairs: DataFrame, run_ledger: DataFrame, force: bool = False) -> DataFrame:
    """Runs still to do: those without a `complete` ledger record, or all when forced."""
    runs = run_lenses(pairs).select("marketplace", "period", "has_mom", "has_yoy")
    if force:
        return runs
    done = run_ledger.where(F.col("status") == "complete").select("marketplace", "period")
    return runs.join(done, ["marketplace", "period"], "left_anti")
