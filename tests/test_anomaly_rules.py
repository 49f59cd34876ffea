"""Each anomaly rule on a few SKUs with figures worked out by hand, at and just past its limit."""

import datetime as dt

from marginlens.config import COST_SETUP_COMPONENTS
from marginlens.operators import anomalies, history, package, portfolio

APR = dt.date(2026, 4, 1)
RUN = ("m", APR)
KEY = "marketplace string, period date"


def rows(spark, columns, *values):
    return spark.createDataFrame([(*RUN, *v) for v in values], f"{KEY}, {columns}")


def skus(df):
    return sorted(r.sku for r in df.collect())


def gate(spark):
    return rows(spark, "gate double", (100.0,))


def deltas(spark):
    """SKU, profit and gross changes on both lenses."""
    return rows(
        spark, "sku string, mom_profit_delta double, mom_gross_delta double, yoy_profit_delta double, yoy_gross_delta double, gate double",
        ("both", -100.0, -500.0, -100.0, -500.0, 100.0),
        ("year", -99.99, 0.0, -100.0, -100.0, 100.0),
        ("month", -100.0, -99.0, -99.99, 0.0, 100.0),
        ("no year", -900.0, -900.0, None, None, 100.0),
    )


def test_declines_on_one_or_both_lenses(spark):
    assert skus(anomalies.flag_confirmed_decline(deltas(spark))) == ["both"]
    assert skus(anomalies.flag_quiet_yoy_decline(deltas(spark))) == ["year"]


def test_erosion_needs_gross_that_held_up(spark):
    found = anomalies.flag_sku_erosion(deltas(spark)).collect()
    assert sorted((r.sku, r.lens) for r in found) == [("month", "mom"), ("year", "yoy")]

    changes = rows(spark, "lens string, profit_change double", ("mom", -100.0), ("yoy", -100.0))
    gross = rows(spark, "lens string, total_change double", ("mom", -100.0), ("yoy", -100.01))
    assert [r.lens for r in anomalies.flag_channel_erosion(changes, gross, gate(spark)).collect()] == ["mom"]


def test_ad_spend_that_rose_while_profit_fell(spark):
    lines = rows(spark, "lens string, line_item string, delta double", ("mom", "Total AD Cost", -100.0),
                 ("yoy", "Total AD Cost", -99.0), ("yoy", "Total Refund", -900.0))
    changes = rows(spark, "lens string, profit_change double", ("mom", -100.0), ("yoy", -500.0))
    assert [r.lens for r in anomalies.flag_channel_ad_efficiency(lines, changes, gate(spark)).collect()] == ["mom"]


def test_ad_concentration_counts_only_lenses_that_exist(spark):
    economics = rows(spark, "sku string, ad_spend double", ("both", 20.0), ("year", 20.0), ("no year", 41.0), ("month", 19.0))
    runs = rows(spark, "has_mom boolean, has_yoy boolean", (True, True))
    assert skus(anomalies.flag_ad_concentration(economics, deltas(spark), runs)) == ["both"]
    runs = rows(spark, "has_mom boolean, has_yoy boolean", (True, False))
    assert skus(anomalies.flag_ad_concentration(economics, deltas(spark), runs)) == ["both", "no year"]


def test_high_gross_with_low_margin(spark):
    found = anomalies.flag_high_gross_low_margin(rows(
        spark, "sku string, gross double, profit double, profit_margin_pct double, gross_p75 double, margin_p25 double",
        ("thin", 500.0, 20.0, 4.0, 500.0, 5.0), ("loss", 600.0, -6.0, -1.0, 500.0, 5.0),
        ("at the quartile", 500.0, 25.0, 5.0, 500.0, 5.0), ("small", 499.0, 0.0, 0.0, 500.0, 5.0),
    )).collect()
    assert sorted((r.sku, r.severity) for r in found) == [("loss", "high"), ("thin", "medium")]


def test_costs_above_gross(spark):
    table = rows(spark, "sku string, gross double, " + ", ".join(f"{c} double" for c in COST_SETUP_COMPONENTS),
                 ("over", 10.0, *[-10.01] * len(COST_SETUP_COMPONENTS)), ("equal", 10.0, *[-10.0] * len(COST_SETUP_COMPONENTS)),
                 ("no sales", 0.0, *[-5.0] * len(COST_SETUP_COMPONENTS)))
    assert skus(anomalies.flag_cost_setup_error(table)) == ["over"] * len(COST_SETUP_COMPONENTS)


def test_worse_than_the_trailing_months(spark):
    economics = rows(spark, "sku string, gross double, ad_spend double, profit_margin_pct double",
                     ("worse", 100.0, 11.0, 9.9), ("same", 100.0, 10.0, 10.0), ("small", 99.0, 90.0, 1.0))
    trailing = rows(spark, "sku string, trailing_margin_pct double, trailing_ad_pct double",
                    ("worse", 10.0, 10.0), ("same", 10.0, 10.0), ("small", 10.0, 10.0))
    assert skus(anomalies.flag_margin_below_trailing(economics, trailing, gate(spark))) == ["worse"]
    assert skus(anomalies.flag_ad_above_trailing(economics, trailing, gate(spark))) == ["worse"]


def test_small_samples_among_flagged_skus(spark):
    flagged = rows(spark, "sku string", ("nine",), ("nine",), ("ten",), ("lapsed",))
    economics = rows(spark, "sku string, units double", ("nine", 9.0), ("ten", 10.0), ("unflagged", 1.0))
    assert skus(anomalies.flag_low_volume(flagged, economics)) == ["nine"]


def test_evidence_has_a_row_for_each_figure(spark):
    flags = spark.createDataFrame(
        [(*RUN, "low_volume", "channel", False, None, None, "low_volume_caution", "low", [("units", 9.0), ("threshold", 10.0)]),
         (*RUN, "channel_erosion", "channel", True, "mom", None, "profit_margin_drop", "medium", [("gate", 100.0)])],
        f"{KEY}, flag string, sku string, is_channel boolean, lens string, component string, kind string, severity string, "
        "figures array<struct<field string, value double>>")
    found = {(r.flag, r.sku, r.field, r.value) for r in package.anomaly_evidence(flags).collect()}
    assert found == {("low_volume", "channel", "units", 9.0), ("low_volume", "channel", "threshold", 10.0),
                     ("channel_erosion", None, "gate", 100.0)}


def test_seasons_count_months_without_sales(spark):
    def month(year, number):
        return dt.date(year, number, 1)
    records = spark.createDataFrame(
        [("m", month(2024, 12), "gifts", 90.0), ("m", month(2025, 12), "gifts", 30.0), ("m", month(2025, 5), "garden", 40.0),
         ("m", month(2025, 5), None, 5.0)], "marketplace string, period_start date, theme string, gross double")
    found = {(r.theme, r.calendar_month): (r.years, r.avg_gross, r.seasonal_index) for r in history.theme_seasonality(records).collect()}
    assert found["gifts", 12] == (2, 60.0, 1.5) and found["gifts", 5] == (1, 0.0, 0.0)
    assert found["garden", 5] == (1, 40.0, 3.0) and found[None, 12] == (2, 0.0, 0.0) and len(found) == 6


def test_revisions_follow_the_upload_time(spark):
    first, later = dt.datetime(2026, 5, 2), dt.datetime(2026, 6, 2)
    valid = spark.createDataFrame([("m", 7, APR, dt.date(2026, 3, 1), True), ("m", 3, dt.date(2026, 5, 1), APR, True),
                                   ("m", 4, APR, dt.date(2026, 3, 1), False)],
                                  "marketplace string, file_id long, current_period date, baseline_period date, valid boolean")
    files = spark.createDataFrame([(7, first), (3, later), (4, first)], "file_id long, modified_at timestamp")
    totals = spark.createDataFrame([(7, APR, 10.004, 1.0, 2.0), (3, APR, 12.5, 1.0, 1.0), (4, APR, 99.0, 9.0, 9.0)],
                                   "file_id long, period date, gross double, profit double, units double")
    found = portfolio.month_revisions(valid, files, totals).orderBy("revision").collect()
    assert [(r.file_id, r.revision, r.gross, r.gross_change, r.units_change) for r in found] == [
        (7, 1, 10.0, None, None), (3, 2, 12.5, 2.5, -1.0)]


def test_flags_of_some_rules_make_a_table_for_the_caution_to_build_on(spark):
    found = anomalies.detect_anomalies({"flag_sku_erosion": anomalies.flag_sku_erosion(deltas(spark))})
    assert {r.rule for r in found.collect()} == {"D"}
    economics = rows(spark, "sku string, units double", *[(r.sku, 3.0) for r in found.select("sku").distinct().collect()])
    low = anomalies.flag_low_volume(found.where("not is_channel"), economics)
    caution = anomalies.detect_anomalies({"flag_low_volume": low}).collect()
    assert len(caution) == economics.count() > 0 and {(r.rule, r.flag) for r in caution} == {("H", "low_volume")}
