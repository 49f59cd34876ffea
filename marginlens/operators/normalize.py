"""From raw sheet rows to clean month data: one row per (file, month, SKU).

The SKU sheet is the largest table.  Its cells are parsed where they are read, and
then its rows are clustered by `file_id`.  Dropping copies and collapsing lines group
by keys that start with `file_id`, so both share that one shuffle.  Amounts are added as exact whole millionths and only turned
into doubles at the end, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.config import ADDITIVE_COLUMNS, COST_SETUP_COMPONENTS, TEXT_COLUMNS
from marginlens.functions.parsing import (
    date_range_period, exact_sum, number_or_null, number_or_zero, strip_ws,
)
from marginlens.sources.tables import each_line_once

#: Columns of the month data that metrics, comparisons and anomaly rules read.
SHARED_COLUMNS = ("theme", "product_name", "profit", "gross", "units", "ad_cost", *COST_SETUP_COMPONENTS)


def _sheet_lines(parsed: DataFrame) -> DataFrame:
    """Parsed rows of the SKU sheet, clustered by file and without copies."""
    return each_line_once(parsed.repartition("file_id"), "sku_sheet")


def parse_period(sku_sheet: DataFrame) -> DataFrame:
    """Month of every SKU-sheet row: start month of the first date range in `date_range`."""
    return _sheet_lines(sku_sheet.select("file_id", "row_idx", date_range_period(F.col("date_range")).alias("period")))


def clean_sku_rows(sku_sheet: DataFrame) -> DataFrame:
    """Rows with a SKU, with the 24 additive cells as numbers (junk and blanks are 0), without per-unit columns."""
    return _sheet_lines(sku_sheet.where(F.col("sku").isNotNull()).select(
        "file_id", "row_idx",
        date_range_period(F.col("date_range")).alias("period"),
        "sku", *TEXT_COLUMNS,
        *[number_or_zero(F.col(c)).alias(c) for c in ADDITIVE_COLUMNS],
    ))


def collapse_skus(sku_sheet: DataFrame, audit: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """One row per (file, month, SKU) of files with all required columns, with `n_rows`.

    Additive columns are summed; each text column comes from the group's first
    row (smallest `row_idx`) where it is not null.  Files in which a kept row
    has no readable month are dropped whole; `rejected` names them if the caller knows them
    (see `rejected_sku_files`).
    """
    if rejected is None:
        rejected = rejected_sku_files(sku_sheet)
    ok_files = audit.where("ok").select("file_id")
    rows = clean_sku_rows(sku_sheet).join(ok_files, "file_id", "left_semi").join(rejected, "file_id", "left_anti")
    # min_by skips rows whose ordering is null, so each text column comes from
    # the first row where it is present.
    first_text = [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("row_idx"))).alias(c)
        for c in TEXT_COLUMNS
    ]
    return rows.groupBy("file_id", "period", "sku").agg(
        *first_text,
        *[exact_sum(F.col(c)).alias(c) for c in ADDITIVE_COLUMNS],
        F.count(F.lit(1)).alias("n_rows"),
    )


def normalize_skus(collapsed: DataFrame) -> DataFrame:
    """The full catalog of each accepted workbook month, one row per SKU."""
    return collapsed.drop("n_rows")


def duplicate_key_stats(collapsed: DataFrame) -> DataFrame:
    """Per accepted workbook: rows read, rows after collapsing, keys that had several rows."""
    return collapsed.groupBy("file_id").agg(
        F.sum("n_rows").cast("long").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col("n_rows") >= 2).alias("collapsed_keys"),
    )


def rejected_sku_files(sku_sheet: DataFrame) -> DataFrame:
    """Files in which a row with a SKU has no readable month."""
    # An aggregate, not a filter: Spark would search a row's text again for each part of a filter.
    unreadable = date_range_period(F.col("date_range")).isNull()
    return (
        sku_sheet.where(F.col("sku").isNotNull()).select("file_id", unreadable.alias("unreadable"))
        .groupBy("file_id").agg(F.max("unreadable").alias("unreadable"))
        .where("unreadable").select("file_id")
    )


def unpivot_summary(summary_cells: DataFrame) -> DataFrame:
    """Summary grids as long (file, month, line item, value) rows.

    Month columns are the header cells holding a date range.  Labels are
    trimmed; blank labels are skipped; values that are not numbers are null;
    when a label repeats, its last row wins.
    """
    header = (
        summary_cells.where(F.col("row_idx") == 0)
        .select("file_id", F.posexplode("cells").alias("pos", "cell"))
        .select("file_id", "pos", date_range_period(F.col("cell")).alias("period"))
        .where(F.col("period").isNotNull())
        .groupBy("file_id", "period").agg(F.max("pos").alias("pos"))
    )
    label = strip_ws(F.get(F.col("cells"), 0))
    latest = (
        summary_cells.where(F.col("row_idx") > 0)
        .select("file_id", "row_idx", label.alias("line_item"), "cells")
        .where(F.col("line_item").isNotNull() & (F.col("line_item") != ""))
        .groupBy("file_id", "line_item")
        .agg(F.max(F.struct("row_idx", "cells")).getField("cells").alias("cells"))
    )
    return latest.join(header, "file_id").select(
        "file_id", "period", "line_item",
        number_or_null(F.get(F.col("cells"), F.col("pos"))).alias("value"),
    )


def summary_period_files(summary_cells: DataFrame) -> DataFrame:
    """Files whose summary header row has at least one month column."""
    return (
        summary_cells.where(F.col("row_idx") == 0)
        .select("file_id", F.explode("cells").alias("cell"))
        .where(date_range_period(F.col("cell")).isNotNull())
        .select("file_id").distinct()
    )


def period_totals(normalized: DataFrame) -> DataFrame:
    """Per workbook and month: catalog and active SKU counts, total units, gross, profit."""
    return normalized.groupBy("file_id", "period").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.count_if(F.col("units") > 0).alias("active_count"),
        F.sum("units").alias("units"),
        F.sum("gross").alias("gross"),
        F.sum("profit").alias("profit"),
    )


def resolve_sources(runs: DataFrame) -> DataFrame:
    """Which file supplies each role's month of a run; the mom file wins the current month.

    `runs` is `ingest.run_lenses(pair_lenses)`.
    """
    current = runs.select(
        "marketplace", "period", F.lit("current").alias("role"), F.col("period").alias("month"),
        F.coalesce("mom_file_id", "yoy_file_id").alias("file_id"),
    )
    mom = runs.where("has_mom").select(
        "marketplace", "period", F.lit("mom_baseline").alias("role"),
        F.add_months("period", -1).alias("month"), F.col("mom_file_id").alias("file_id"),
    )
    yoy = runs.where("has_yoy").select(
        "marketplace", "period", F.lit("yoy_baseline").alias("role"),
        F.add_months("period", -12).alias("month"), F.col("yoy_file_id").alias("file_id"),
    )
    return current.unionByName(mom).unionByName(yoy)


def role_rows(sources: DataFrame, normalized: DataFrame) -> DataFrame:
    """The catalog rows each run role reads: that role's file at that role's month."""
    # Join on the file only, so the month data keeps its file clustering; a
    # file serves at most two roles, so the month filter drops at most one match.
    rows = normalized.withColumnRenamed("period", "row_month")
    value_cols = [c for c in normalized.columns if c not in ("file_id", "period")]
    return (
        rows.join(sources, "file_id")
        .where(F.col("row_month") == F.col("month"))
        .select("marketplace", "period", "role", "month", "file_id", *value_cols)
    )


def active_skus(roles: DataFrame) -> DataFrame:
    """Active SKUs (units above zero) of every run role."""
    return roles.where(F.col("units") > 0).select(
        "marketplace", "period", "role", "sku", "units", "gross", "profit",
    )


def role_summary(sources: DataFrame, lines: DataFrame) -> DataFrame:
    """Summary lines each run role reads."""
    return (
        lines.withColumnRenamed("period", "line_month")
        .join(sources, "file_id")
        .where(F.col("line_month") == F.col("month"))
        .select("marketplace", "period", "role", "month", "line_item", "value")
    )
