import datetime as dt

from pyspark.sql import functions as F

from marginlens.functions.parsing import date_range_period
from marginlens.operators import ingest, normalize
from marginlens.sources.tables import Tables
from tests.helpers import sku_row, table

APR = dt.date(2026, 4, 1)
MAR = dt.date(2026, 3, 1)


def _audit_ok(spark, file_ids):
    return spark.createDataFrame([(f, [], [], True) for f in file_ids],
                                 "file_id long, missing_required array<string>, unknown_columns array<string>, ok boolean")


def test_collapse_sums_duplicates_and_keeps_first_text(spark):
    # Made-up SKU lines: a split line for A, two months, an inactive SKU and a total line.
    rows = [
        sku_row(1, 1, "A", "2", "10", "1", theme=None),
        sku_row(1, 2, "A", "3", "20", "2", theme="T2"),
        sku_row(1, 3, "B", "5", "50", "5", theme="TB"),
        sku_row(1, 4, "C", "0", "0", "0"),
        sku_row(1, 5, "A", "4", "40", "4", date_range="03/01/2026 - 03/31/2026"),
        sku_row(1, 6, "B", "6", "60", "6", date_range="Date Range: 03/01/2026 - 03/31/2026"),
        sku_row(1, 7, None, "999", "999", "9"),  # a total line without SKU is dropped
    ]
    sheet = table(spark, "sku_sheet", rows)
    out = normalize.normalize_skus(normalize.collapse_skus(sheet, _audit_ok(spark, [1])))
    got = {(r.period, r.sku): (r.profit, r.gross, r.units, r.theme) for r in out.collect()}
    assert got[(APR, "A")] == (5.0, 30.0, 3.0, "T2")
    assert got[(APR, "B")] == (5.0, 50.0, 5.0, "TB")
    assert got[(APR, "C")] == (0.0, 0.0, 0.0, None)
    totals = {r.period: (r.gross, r.active_count) for r in normalize.period_totals(out).collect()}
    assert totals[APR] == (80.0, 2)
    assert totals[MAR] == (100.0, 2)


def test_junk_cells_are_zero_and_case_matters(spark):
    # Made-up sheet lines with deliberately broken cells, as spreadsheet exports produce them.
    rows = [
        sku_row(2, 1, "X", "-", "N/A", "TBD", ad_cost="#REF!"),
        sku_row(2, 2, "x", " 1.5e1 ", "  ", None),
        sku_row(2, 3, "x ", "-3.25", "7", "1"),
    ]
    out = normalize.collapse_skus(table(spark, "sku_sheet", rows), _audit_ok(spark, [2]))
    got = {r.sku: (r.profit, r.gross, r.units, r.ad_cost) for r in out.collect()}
    assert got == {"X": (0.0, 0.0, 0.0, 0.0), "x": (15.0, 0.0, 0.0, 0.0), "x ": (-3.25, 7.0, 1.0, 0.0)}


def test_file_with_unreadable_month_is_rejected_whole(spark):
    rows = [sku_row(3, 1, "A", "1", "1", "1"), sku_row(3, 2, "B", "1", "1", "1", date_range="13/01/2026 - 13/31/2026"),
            sku_row(4, 1, "A", "1", "1", "1")]
    out = normalize.collapse_skus(table(spark, "sku_sheet", rows), _audit_ok(spark, [3, 4]))
    assert {r.file_id for r in out.collect()} == {4}


def test_column_audit_orders_missing_and_keeps_unknown(spark):
    sl = table(spark, "sheet_list", [
        {"file_id": 1, "sheet_name": "Profit Margin", "header_row": 0,
         "columns": ["sku", "Extra", "gross", "Extra", "date_range"]},
    ])
    r = ingest.column_audit(sl).collect()[0]
    assert r.missing_required == ["profit", "units"]
    assert r.unknown_columns == ["Extra", "Extra"]
    assert r.ok is False


def test_file_names_periods_and_lens(spark):
    # Made-up upload names covering each naming style and each way a name is rejected.
    names = [
        (1, "Shop_2026_03_vs_2026_04.xlsm"), (2, "Shop 2026.04 vs 2026.03.xlsm"),
        (3, "Shop 2025-04 vs 2026-04.XLSM"), (4, "Shop 2026_13_vs_2026_04.xlsm"),
        (5, "Shop report.xlsm"), (6, "Shop 2026.02 vs 2026.04.xlsm"), (7, "Shop 2026.04 vs 2026.04.xlsm"),
        (8, "~$Shop 2026.03 vs 2026.04.xlsm"), (9, ".hidden 2026.03 vs 2026.04.xlsm"), (10, "notes.txt"),
    ]
    files = table(spark, "pl_files", [
        {"file_id": i, "marketplace": "m", "folder": "/up", "file_name": n, "size_bytes": 1,
         "modified_at": dt.datetime(2026, 5, 1)} for i, n in names])
    catalog = ingest.workbook_catalog(files)
    assert sorted(r.file_id for r in catalog.collect()) == [1, 2, 3, 4, 5, 6, 7]
    lens = {r.file_id: (r.current_period, r.lens, r.reject_reason)
            for r in ingest.classify_lens(ingest.file_periods(catalog, files)).collect()}
    assert lens[1] == (APR, "mom", None)
    assert lens[2] == (APR, "mom", None)
    assert lens[3] == (APR, "yoy", None)
    assert lens[4] == (None, None, "bad_month")
    assert lens[5] == (None, None, "no_pattern")
    assert lens[6][1:] == (None, "bad_gap")
    assert lens[7][1:] == (None, "bad_gap")


def test_unpivot_summary_last_label_wins_and_junk_is_null(spark):
    cells = table(spark, "summary_cells", [
        {"file_id": 1, "row_idx": 0, "cells": ["", "03/01/2026 - 03/31/2026", "04/01/2026 - 04/30/2026", "Note"]},
        {"file_id": 1, "row_idx": 1, "cells": [" Total Profit ", "10", "-", "n"]},
        {"file_id": 1, "row_idx": 2, "cells": ["", "1", "2", ""]},
        {"file_id": 1, "row_idx": 3, "cells": ["Total Gross Sale", "n/a", "500.5"]},
        {"file_id": 1, "row_idx": 4, "cells": ["Total Profit", "12", "350"]},
        {"file_id": 2, "row_idx": 0, "cells": ["label", "no dates"]},
        {"file_id": 2, "row_idx": 1, "cells": ["Total Profit", "1"]},
    ])
    got = {(r.period, r.line_item): r.value for r in normalize.unpivot_summary(cells).collect()}
    assert got == {
        (MAR, "Total Profit"): 12.0, (APR, "Total Profit"): 350.0,
        (MAR, "Total Gross Sale"): None, (APR, "Total Gross Sale"): 500.5,
    }


def test_pair_lenses_smallest_path_wins(spark):
    v = spark.createDataFrame([
        (1, "m", "/a/x (1).xlsm", APR, MAR, "mom", True),
        (2, "m", "/a/x.xlsm", APR, MAR, "mom", True),
        (3, "m", "/a/y.xlsm", APR, dt.date(2025, 4, 1), "yoy", False),
    ], "file_id long, marketplace string, path string, current_period date, baseline_period date, lens string, valid boolean")
    rows = ingest.pair_lenses(v).collect()
    assert [(r.lens, r.file_id) for r in rows] == [("mom", 1)]


def test_pending_runs_skip_complete_unless_forced(spark):
    pairs = spark.createDataFrame([("m", APR, "mom", 1, "/p", MAR), ("m", MAR, "mom", 2, "/q", dt.date(2026, 2, 1))],
                                  "marketplace string, period date, lens string, file_id long, path string, baseline_period date")
    ledger = table(spark, "run_ledger", [
        {"marketplace": "m", "period": MAR, "status": "complete", "generated_at": dt.datetime(2026, 4, 2)},
        {"marketplace": "m", "period": MAR, "status": "complete", "generated_at": dt.datetime(2026, 4, 3)},
    ])
    assert [r.period for r in ingest.pending_runs(pairs, ledger).collect()] == [APR]
    assert ingest.pending_runs(pairs, ledger, force=True).count() == 2


def test_sheet_inventory_absent_empty_filled(spark):
    lens = spark.createDataFrame([(1, None), (2, None)], "file_id long, reject_reason string")
    sheet_list = table(spark, "sheet_list", [
        {"file_id": 1, "sheet_name": "Profit Margin", "header_row": 0},
        {"file_id": 1, "sheet_name": "Summary", "header_row": 0},
        {"file_id": 1, "sheet_name": "Unmapped Ads", "header_row": 0},
        {"file_id": 2, "sheet_name": "Profit Margin", "header_row": 0},
    ])
    sku = table(spark, "sku_sheet", [sku_row(1, 1, "A", "1", "1", "1")])
    summary = table(spark, "summary_cells", [{"file_id": 1, "row_idx": 0, "cells": ["x"]}])
    diag = table(spark, "diagnostic_rows", [])
    inv = {(r.file_id, r.sheet_name): (r.state, r.file_ok) for r in
           ingest.sheet_inventory(lens, sheet_list, sku, summary, diag).collect()}
    assert inv[(1, "Profit Margin")] == ("filled", True)
    assert inv[(1, "Summary")] == ("empty", True)
    assert inv[(1, "Unmapped Ads")] == ("empty", True)
    assert inv[(1, "Unmapped Payout")] == ("absent", True)
    assert inv[(2, "Summary")] == ("absent", False)


def test_month_of_a_date_range_has_no_conditional_part(spark):
    texts = ["x 02/31/2026 - 03/01/2026", "01/05/2026-02/05/2026 03/01/2026 - 03/31/2026", "13/01/2026 - 13/31/2026", "2026-05-01", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    months = df.select("i", date_range_period(F.col("t")).alias("month"))
    found = [str(r.month) for r in months.orderBy("i").collect()]
    assert found == ["2026-02-01", "2026-01-01", "None", "None", "None", "None"]
    assert "CASE" not in months._jdf.queryExecution().analyzed().toString()


def test_copied_sku_lines_count_once_after_parsing(spark):
    # Made-up sheet lines; the first one was exported twice.
    rows = table(spark, "sku_sheet", [sku_row(5, 1, "A", "2", "10", "1")] * 2 + [sku_row(5, 2, "A", "3", "20", "2")])
    assert sorted(r.profit for r in normalize.clean_sku_rows(rows).collect()) == [2.0, 3.0]
    assert normalize.parse_period(rows).count() == 2
    assert [(r.profit, r.n_rows) for r in normalize.collapse_skus(rows, _audit_ok(spark, [5])).collect()] == [(5.0, 2)]


def test_finding_rejected_files_sorts_no_sheet_rows(spark, sf001):
    files = normalize.rejected_sku_files(Tables.load(spark, sf001).sku_sheet)
    assert "Window" not in files._jdf.queryExecution().toString()
