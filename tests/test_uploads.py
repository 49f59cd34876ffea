"""Uploaded workbooks, all made up, go to packages and into the table of latest figures."""

import datetime as dt

from marginlens import queries
from marginlens.operators import quality
from tests.test_imports import HEADER, workbook

MARCH, APRIL = "03/01/2026 - 03/31/2026", "04/01/2026 - 04/30/2026"
SHOPS = "marketplace string, display_name string, platform string, country string, currency string, opened_on date"
UPLOADS = "upload_id long, marketplace string, file_name string, uploaded_at timestamp, content string"


def report(gross, ads=None, months=(MARCH, APRIL)):
    """A workbook whose second month has the given gross; its summary says 10 less."""
    rows = [[sku, month, value, value / 2, 3, None, "Toys"] for month, value in zip(months, (100, gross), strict=True) for sku in "ab"]
    summary = [["Line", *months, "Note"], ["Total Gross Sale", 200, 2 * gross - 10, None], ["Total Profit", 100, gross, None]]
    sheets = {"Read Me": [["hello"]], "Summary": summary, "Profit Margin": [["A title"], HEADER, *rows]}
    return workbook(sheets | ({"Unmapped Ads": [["Campaign", " Cost", "Period"], ["x", ads, 2], ["y", 1, 1]]} if ads else {}))


def table(spark, rows):
    return spark.createDataFrame(rows, UPLOADS)


def test_one_cent_is_no_conflict(spark):
    names = list(quality.PACKAGE_TOTALS)
    kpis = spark.createDataFrame([("us", dt.date(2026, 4, 1), 10.0, 5.0, 3, 2, 1.0, 0.0, 4.0, None, 0.0)],
                                 "marketplace string, period date, " + ", ".join(f"{c} {'long' if c in ('units', 'orders') else 'double'}" for c in names))
    rows = spark.createDataFrame(
        [("us", dt.date(2026, 4, 1), 10.01, 4.0, 3.0, 2.0, -1.0, 0.0, -4.02, -9.0, 0.0), ("us", dt.date(2026, 4, 1), 0.0, 1.0, *[0.0] * 7)],
        "marketplace string, period date, " + ", ".join(f"{c} double" for c in names))
    found = quality.raw_package_conflicts(kpis, rows)
    assert {r.total: (r.difference, r.conflict) for r in found.collect()} == {
        "gross": (0.01, False), "profit": (0.0, False), "units": (0.0, False), "orders": (0.0, False), "ad_cost": (0.0, False),
        "affiliate": (0.0, False), "shipping": (0.02, True), "refund": (0.0, False),
    }
    assert [(w.code, w.affects) for w in quality.conflict_warnings(found).collect()] == [("raw_vs_package_conflict", "headline shipping")]
