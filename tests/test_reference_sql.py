"""Each query with reference SQL gives the same rows in Spark and in DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from marginlens import queries
from marginlens.sql import reference_sql

TABLES = ("shops", "pl_files", "sheet_list", "sku_sheet", "summary_cells", "diagnostic_rows", "run_ledger")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


FOLDERS = ("sf0.01", "odd")


def _expected(data_root, folder, name):
    data = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    return con.execute(reference_sql()[name]).fetchall()


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("folder", FOLDERS)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    expected = _expected(data_root, folder, name)
    got = getattr(queries, name)(spark, os.path.join(data_root, folder)).collect()
    assert _rows(got) == _rows(expected)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_reference_sql_is_not_vacuous(data_root, name):
    assert any(_expected(data_root, folder, name) for folder in FOLDERS)
