"""Causes of profit changes, renamed SKUs, trend figures and grouped flags, computed by hand."""

import datetime as dt

from marginlens.config import MONEY_COLUMNS
from marginlens.operators import anomalies, causes, history
from marginlens.plans.pipeline import Pipeline

DAY = dt.date(2026, 4, 1)


def test_main_cause_of_a_profit_change(spark):
    def row(role, sku, units, profit, **money):
        return ("us", DAY, role, sku, float(units), *[float(({"profit": profit} | money).get(c, 0)) for c in MONEY_COLUMNS])

    rows = [
        # Twice the units at the same profit each: volume explains all 50.
        row("current", "a", 10, 100, gross=200, cogs=-100), row("mom_baseline", "a", 5, 50, gross=100, cogs=-50),
        # The same units, 2 less gross each and 1 more cost each.
        row("current", "b", 10, 20, gross=80, cogs=-60), row("mom_baseline", "b", 10, 50, gross=100, cogs=-50),
        # Nothing but profit moved, and no change at all.
        row("current", "c", 1, 5), row("mom_baseline", "c", 1, 3), row("current", "d", 1, 5), row("yoy_baseline", "d", 1, 5),
        # Fees of the same size: the earlier column counts.  New and inactive SKUs have no row.
        row("current", "e", 2, -8, promo_fee=-4, customs=-4), row("yoy_baseline", "e", 2, 0),
        row("current", "f", 2, 8), row("mom_baseline", "f", 0, 8),
    ]
    schema = "marketplace string, period date, role string, sku string, units double, " + ", ".join(f"{c} double" for c in MONEY_COLUMNS)
    found = {(r.sku, r.lens): tuple(r)[4:] for r in causes.sku_profit_causes(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        ("a", "mom"): (50.0, 50.0, "volume", 50.0), ("b", "mom"): (-30.0, 0.0, "gross", -20.0),
        ("c", "mom"): (2.0, 0.0, "unexplained", 2.0), ("d", "yoy"): (0.0, 0.0, None, None),
        ("e", "yoy"): (-8.0, 0.0, "promo_fee", -4.0),
    }


def test_skus_that_share_inventory_are_one_item(spark):
    carried = [("us", "b", "1"), ("us", "c", "1"), ("us", "c", "2"), ("us", "d", "2"), ("us", "d", "3"), ("us", "A", "3"),
               ("us", "x", None), ("us", "y", " "), ("us", "z", " "), ("de", "b", "1"), ("de", "q", "9")]
    items = causes.same_items(spark.createDataFrame(carried, "marketplace string, sku string, inventory_id string"))
    assert {(r.marketplace, r.sku): r.item for r in items.collect()} == {
        ("us", "b"): "A", ("us", "c"): "A", ("us", "d"): "A", ("us", "A"): "A", ("de", "b"): "b", ("de", "q"): "q"}
    deltas = [("us", DAY, sku, status, p, p, 1.0, None, None, None, None)
              for sku, status, p in (("b", "new", 5.0), ("c", "lapsed", -3.0), ("d", "continuing", 1.111), ("x", "new", 9.0))]
    names = ", ".join(f"{lens}_status string, {lens}_gross_delta double, {lens}_profit_delta double, {lens}_units_delta double" for lens in ("mom", "yoy"))
    found = causes.renamed_skus(spark.createDataFrame(deltas, f"marketplace string, period date, sku string, {names}"), items)
    assert [tuple(r)[2:] for r in found.collect()] == [("mom", "A", ["b"], ["c"], 3.11, 3.11, 3.0)]


def test_trend_figures_skip_missing_months(spark):
    months = [(1, 10), (2, 20), (5, 50), (6, 60), (7, 0), (8, 0), (9, 0)]
    rows = [("us", "a", dt.date(2026, m, 1), p, m) for m, p in months] + [("us", "b", dt.date(2026, 1, 1), 5, 1)]
    records = spark.createDataFrame(rows, "marketplace string, sku string, period_start date, profit int, units int")
    records = records.withColumn("profit", records.profit.cast("decimal(18,2)"))
    gates = spark.createDataFrame([("us", dt.date(2026, m, 1), 40.0) for m in range(1, 10)], "marketplace string, period date, gate double")
    found = {(r.sku, r.period.month): tuple(r)[3:] for r in history.sku_trend_figures(records, gates).collect()}
    assert found["b", 1] == (5, 1.0, None, None)
    # 10 a month, gaps included: from January to May the line rises by 40, the gate.
    assert found["a", 2] == (30, 1.5, 10.0, "flat") and found["a", 5] == (80, 8 / 3, 40.0, "rising")
    # Six months, February to September: the slope is -910 / 185 a month, over seven months.
    assert found["a", 9] == (0, 37 / 6, -34.4324, "flat")


def test_each_grouping_holds_every_flag(spark):
    names = "marketplace string, period date, rule_ord int, rule string, is_channel boolean, sku string, lens string, component string, category string, severity string, direction string"
    rows = [("us", DAY, 3, "D", True, None, "mom", None, "margin", "high", "down"), ("us", DAY, 1, "A", False, "channel", None, None, "trend", "high", "down"),
            ("us", DAY, 2, "B", False, "a", None, None, "trend", "low", None), ("us", DAY, 1, "A", False, "a", None, None, "trend", "high", "down")]
    rows.append(rows[-1])
    found = {(r.grouping, r.value): r for r in anomalies.grouped_anomalies(spark.createDataFrame(rows, names)).collect()}
    assert {k: r.flag_count for k, r in found.items()} == {
        ("sku", None): 1, ("sku", "channel"): 1, ("sku", "a"): 3, ("category", "margin"): 1, ("category", "trend"): 4}
    assert [f.rule for f in found["sku", "a"].flags] == ["A", "A", "B"]


def test_inventory_links_skus_within_a_shop_only(spark):
    p = Pipeline(spark, None)
    p.normalize_skus = spark.createDataFrame([(1, "a", "7"), (1, "b", "7"), (2, "c", "7"), (3, "d", "7")], "file_id int, sku string, inventory_id string")
    p.pair_lenses = spark.createDataFrame([(1, "us"), (2, "de")], "file_id int, marketplace string")
    names = ", ".join(f"{lens}_status string, {lens}_gross_delta double, {lens}_profit_delta double, {lens}_units_delta double" for lens in ("mom", "yoy"))
    deltas = [(shop, DAY, sku, status, 1.0, 2.0, 3.0, None, None, None, None)
              for shop, sku, status in (("us", "a", "new"), ("us", "b", "lapsed"), ("de", "c", "new"), ("us", "d", "lapsed"))]
    p.sku_deltas = spark.createDataFrame(deltas, f"marketplace string, period date, sku string, {names}")
    assert [tuple(r) for r in p.renamed_skus.collect()] == [("us", DAY, "mom", "a", ["a"], ["b"], 2.0, 4.0, 6.0)]
