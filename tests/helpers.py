"""Builders of small input tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginlens.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with the declared schema of input table `name`; missing fields are null."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def sku_row(file_id, row_idx, sku, profit, gross, units, date_range="04/01/2026 - 04/30/2026", **extra):
    row = {"file_id": file_id, "row_idx": row_idx, "sku": sku, "date_range": date_range,
           "profit": profit, "gross": gross, "units": units}
    row.update(extra)
    return row
