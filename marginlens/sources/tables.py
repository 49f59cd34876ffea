"""Declared schemas of the input tables and their readers.

Every table is read with an explicit schema, so a missing or retyped column
fails at the scan instead of deep inside a plan.  Tables whose rows carry a
natural key may hold exact copies of a row (a file exported twice).  Readers
drop those copies on the key so that sums never count a line twice; only the SKU
sheet keeps them until its cells are parsed (see `operators.normalize`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.config import KNOWN_SKU_HEADERS, PER_UNIT_COLUMNS

S, L, D = T.StringType(), T.LongType(), T.DoubleType()

SHOPS = T.StructType([
    T.StructField("marketplace", S),
    T.StructField("display_name", S),
    T.StructField("platform", S),
    T.StructField("country", S),
    T.StructField("currency", S),
    T.StructField("opened_on", T.DateType()),
])

PL_FILES = T.StructType([
    T.StructField("file_id", L),
    T.StructField("marketplace", S),
    T.StructField("folder", S),
    T.StructField("file_name", S),
    T.StructField("size_bytes", L),
    T.StructField("modified_at", T.TimestampType()),
])

SHEET_LIST = T.StructType([
    T.StructField("file_id", L),
    T.StructField("sheet_name", S),
    T.StructField("header_row", L),
    T.StructField("columns", T.ArrayType(S)),
])

SKU_SHEET = T.StructType(
    [T.StructField("file_id", L), T.StructField("row_idx", L)]
    + [T.StructField(c, D if c in PER_UNIT_COLUMNS else S) for c in KNOWN_SKU_HEADERS]
)

SUMMARY_CELLS = T.StructType([
    T.StructField("file_id", L),
    T.StructField("row_idx", L),
    T.StructField("cells", T.ArrayType(S)),
])

DIAGNOSTIC_ROWS = T.StructType([
    T.StructField("file_id", L),
    T.StructField("sheet_name", S),
    T.StructField("row_idx", L),
    T.StructField("period_code", S),
    T.StructField("order_id", S),
    T.StructField("seller_sku", S),
    T.StructField("campaign", S),
    T.StructField("amount", S),
])

RUN_LEDGER = T.StructType([
    T.StructField("marketplace", S),
    T.StructField("period", T.DateType()),
    T.StructField("status", S),
    T.StructField("generated_at", T.TimestampType()),
    T.StructField("mom_source", S),
    T.StructField("yoy_source", S),
    T.StructField("schema_version", S),
])

SCHEMAS = {
    "shops": SHOPS,
    "pl_files": PL_FILES,
    "sheet_list": SHEET_LIST,
    "sku_sheet": SKU_SHEET,
    "summary_cells": SUMMARY_CELLS,
    "diagnostic_rows": DIAGNOSTIC_ROWS,
    "run_ledger": RUN_LEDGER,
}

# Natural keys: rows equal on these columns are copies of one sheet line.
ROW_KEYS = {
    "shops": ("marketplace",),
    "pl_files": ("file_id",),
    "sheet_list": ("file_id", "sheet_name"),
    "sku_sheet": ("file_id", "row_idx"),
    "summary_cells": ("file_id", "row_idx"),
    "diagnostic_rows": ("file_id", "sheet_name", "row_idx"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table `<data_dir>/<name>.parquet` with its declared schema.

    Copies of a line (equal on the table's key) are dropped, except those of the SKU sheet:
    the largest table is shuffled once, after parsing, and not at all to look for files in it.
    Its ten per-unit columns are never used and are not read.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if name == "sku_sheet":
        return df.select(*[c for c in df.columns if c not in PER_UNIT_COLUMNS])
    return each_line_once(df, name) if name in ROW_KEYS else df


def each_line_once(rows: DataFrame, name: str) -> DataFrame:
    """`rows` of table `name` without copies of a line: rows that are equal on the table's key."""
    keys = ROW_KEYS[name]
    first = Window.partitionBy(*keys).orderBy(*keys)
    return rows.withColumn("_copy", F.row_number().over(first)).where(F.col("_copy") == 1).drop("_copy")


@dataclass
class Tables:
    """The seven input tables of one data folder."""

    shops: DataFrame
    pl_files: DataFrame
    sheet_list: DataFrame
    sku_sheet: DataFrame
    summary_cells: DataFrame
    diagnostic_rows: DataFrame
    run_ledger: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Tables":
        return cls(**{name: read_table(spark, data_dir, name) for name in SCHEMAS})
