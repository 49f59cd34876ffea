import datetime as dt

import pytest

from marginlens.operators import compare, history, metrics

APR = dt.date(2026, 4, 1)
RUN = ("m", APR)


def _current(spark, rows):
    """Current-role catalog rows: (sku, gross, profit, ad_cost, units)."""
    return spark.createDataFrame(
        [(*RUN, s, "t", "n", float(u), float(g), float(p), float(a)) for s, g, p, a, u in rows],
        "marketplace string, period date, sku string, theme string, product_name string, units double, "
        "gross double, profit double, ad_cost double",
    )


def test_economics_and_breakeven(spark):
    econ = metrics.sku_economics(_current(spark, [("a", 200, 40, -50, 1), ("b", 100, 20, 0, 1),
                                                  ("c", 100, -80, -10, 1), ("z", 0, -5, -1, 2)]))
    e = {r.sku: r for r in econ.collect()}
    assert e["a"].profit_margin_pct == pytest.approx(20.0)
    assert e["a"].ad_spend == 50 and e["a"].profit_before_ads == 90
    assert e["a"].pread_cm == pytest.approx(0.45)
    assert e["z"].profit_margin_pct is None and e["z"].pread_cm is None
    roas = {r.sku: r.break_even_roas for r in metrics.breakeven_roas(econ).collect()}
    assert roas["a"] == pytest.approx(1 / 0.45)
    assert roas["b"] is None and roas["c"] is None and roas["z"] is None


def test_ranks_share_lowest(spark):
    econ = metrics.sku_economics(_current(spark, [("a", 300, 1, 0, 1), ("b", 100, 1, 0, 1), ("c", 100, 1, 0, 1),
                                                  ("d", 0, 1, 0, 1)]))
    ranks = {r.sku: (r.gross_rank, r.margin_rank) for r in metrics.sku_ranks(econ).collect()}
    assert ranks["a"][0] == 1 and ranks["b"][0] == 2 and ranks["c"][0] == 2 and ranks["d"][0] == 4
    assert ranks["d"][1] is None and ranks["a"][1] == 3


def test_thresholds_and_segments(spark):
    rows = [("scale", 1000, 400, -10), ("pause", 500, -5, -50), ("test", 20, 18, -1), ("fix", 900, -90, -1),
            ("dep", 10, -2, -1), ("s1", 200, 30, -5), ("s2", 210, 31.5, -5), ("s3", 220, 33, -5)]
    econ = metrics.sku_economics(_current(spark, [(s, g, p, a, 1) for s, g, p, a in rows]))
    t = metrics.segment_thresholds(econ).collect()[0]
    assert (t.gross_p25, t.gross_p50, t.gross_p75) == pytest.approx((155, 215, 600))
    assert (t.margin_p25, t.margin_p50, t.margin_p75) == pytest.approx((-3.25, 15, 21.25))
    seg = {r.sku: r.segment for r in metrics.sku_segments(metrics.with_thresholds(econ, metrics.segment_thresholds(econ))).collect()}
    assert seg == {"scale": "Scale", "pause": "PauseAds", "test": "TestMore", "fix": "Fix", "dep": "Deprioritize",
                   "s1": "Steady", "s2": "Steady", "s3": "Steady"}
    counts = metrics.segment_counts(metrics.sku_segments(metrics.with_thresholds(econ, metrics.segment_thresholds(econ))))
    assert sum(r.sku_count for r in counts.collect()) == 8 and counts.count() == 6


def _aligned(spark, rows, has_mom=True, has_yoy=True):
    schema = ("marketplace string, period date, sku string, "
              + ", ".join(f"{p}_{m} double" for p in ("current", "mom", "yoy") for m in ("units", "gross", "profit"))
              + ", has_mom boolean, has_yoy boolean")
    return spark.createDataFrame([(*RUN, *r, has_mom, has_yoy) for r in rows], schema)


def test_revenue_bridge_parts(spark):
    aligned = _aligned(spark, [
        ("keep", 15.0, 180.0, 1.0, 10.0, 100.0, 1.0, None, None, None),
        ("new", 3.0, 40.0, 1.0, None, None, None, None, None, None),
        ("gone", None, None, None, 4.0, 25.0, 1.0, None, None, None),
    ], has_yoy=False)
    lenses = spark.createDataFrame([(*RUN, "mom", dt.date(2026, 3, 1))],
                                   "marketplace string, period date, lens string, baseline_period date")
    r = compare.revenue_bridge(compare.lens_rows(aligned), lenses).collect()[0]
    assert (r.volume_effect, r.price_effect, r.new_effect, r.lapsed_effect) == pytest.approx((50, 30, 40, -25))
    assert r.total_change == pytest.approx(95) and r.reconciles


def test_delta_statuses_and_missing_lens(spark):
    rows = [
        ("c", 1.0, 1.0, 200.0, 1.0, 1.0, 150.0, 1.0, 1.0, 120.0),
        ("n", 1.0, 1.0, 100.0, None, None, None, None, None, None),
        ("l", None, None, None, 1.0, 1.0, 80.0, None, None, None),
    ]
    d = {r.sku: r for r in compare.sku_deltas(_aligned(spark, rows)).collect()}
    assert (d["c"].mom_profit_delta, d["c"].yoy_profit_delta, d["c"].mom_status) == (50, 80, "continuing")
    assert (d["n"].mom_status, d["n"].yoy_status, d["n"].mom_profit_delta) == ("new", "new", 100)
    assert (d["l"].mom_status, d["l"].yoy_status, d["l"].mom_profit_delta) == ("lapsed", "absent", -80)
    no_yoy = {r.sku: r for r in compare.sku_deltas(_aligned(spark, rows, has_yoy=False)).collect()}
    assert no_yoy["c"].yoy_status is None and no_yoy["c"].yoy_profit_delta is None


def test_structural_movers_rank_by_divergence(spark):
    deltas = spark.createDataFrame([
        (*RUN, "a", -500.0, 400.0), (*RUN, "b", -300.0, -200.0), (*RUN, "c", -50.0, 50.0),
        (*RUN, "d", -800.0, 700.0), (*RUN, "e", 0.0, -900.0),
    ], "marketplace string, period date, sku string, mom_profit_delta double, yoy_profit_delta double")
    gate = spark.createDataFrame([(*RUN, 0.0, 100.0)], "marketplace string, period date, base_profit double, gate double")
    got = [(r.sku, r.mover_rank, r.divergence) for r in compare.structural_movers(deltas, gate).orderBy("mover_rank").collect()]
    assert got == [("d", 1, 1500.0), ("a", 2, 900.0)]


def test_gate_floor_and_share(spark):
    runs = spark.createDataFrame([("m", APR), ("n", APR), ("o", APR)], "marketplace string, period date")
    by_role = spark.createDataFrame([
        ("m", APR, "Total Profit", 7595.09, None, None), ("n", APR, "Total Profit", 50000.0, None, None),
        ("o", APR, "Total Profit", 0.0, None, None)],
        "marketplace string, period date, line_item string, current_value double, mom_value double, yoy_value double")
    aligned = _aligned(spark, [("x", 1.0, 1.0, 99999.0, None, None, None, None, None, None)])
    g = {r.marketplace: r.gate for r in compare.materiality_gate(runs, by_role, aligned).collect()}
    assert g == {"m": 100.0, "n": 500.0, "o": 100.0}


def test_trailing_periods_skip_gaps(spark):
    recs = spark.createDataFrame([("m", dt.date(2025, 12, 1)), ("m", dt.date(2026, 2, 1)), ("m", dt.date(2026, 3, 1)),
                                  ("m", APR)], "marketplace string, period_start date")
    runs = spark.createDataFrame([("m", APR), ("m", dt.date(2026, 1, 1))], "marketplace string, period date")
    out = {r.period: (r.months, r.available, r.sufficient) for r in history.trailing_periods(recs, runs, 2).collect()}
    assert out[APR] == ([dt.date(2026, 2, 1), dt.date(2026, 3, 1)], 2, True)
    assert out[dt.date(2026, 1, 1)] == ([dt.date(2025, 12, 1)], 1, False)
