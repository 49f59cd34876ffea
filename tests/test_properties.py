"""Laws the results must keep on the sample tables (sf0.01)."""

from pyspark.sql import functions as F

from marginlens import queries
from marginlens.plans.pipeline import Pipeline


def test_segments_partition_the_active_set(spark, sf001):
    counts = queries.segment_counts(spark, sf001).groupBy("marketplace", "period").agg(F.sum("sku_count").alias("n"))
    active = queries.sku_economics(spark, sf001).groupBy("marketplace", "period").agg(F.count("*").alias("n"))
    assert counts.exceptAll(active).count() == 0 and active.exceptAll(counts).count() == 0


def test_every_revenue_bridge_reconciles(spark, sf001):
    bridge = queries.revenue_bridge(spark, sf001)
    assert bridge.count() > 0
    assert bridge.where(~F.col("reconciles")).count() == 0


def test_duplicate_key_laws(spark, sf001):
    stats = queries.duplicate_key_stats(spark, sf001)
    bad = stats.where((F.col("rows_out") > F.col("rows_in")) | (F.col("collapsed_keys") > F.col("rows_out"))
                      | (F.col("rows_in") - F.col("rows_out") < F.col("collapsed_keys")))
    assert stats.count() > 0 and bad.count() == 0


def test_flag_table_counts_every_rule(spark, sf001):
    total = sum(getattr(queries, name)(spark, sf001).count() for name in dir(queries) if name.startswith("flag_"))
    assert queries.detect_anomalies(spark, sf001).count() == total


def test_rollup_dimensions_agree(spark, sf001):
    roll = queries.anomaly_rollup(spark, sf001)
    sums = roll.groupBy("marketplace", "period").pivot("dimension", ["category", "severity"]).agg(F.sum("flag_count"))
    assert sums.where(F.coalesce(F.col("severity"), F.lit(0)) != F.col("category")).count() == 0


def test_quality_report_keys_are_unique(spark, sf001):
    report = queries.dq_report(spark, sf001)
    keys = report.groupBy("marketplace", "period", "code", F.coalesce(F.col("subject_period").cast("string"), F.lit("-")))
    assert report.count() > 0 and keys.count().where(F.col("count") > 1).count() == 0


def test_gate_never_below_floor(spark, sf001):
    assert queries.materiality_gate(spark, sf001).where(F.col("gate") < 100).count() == 0


def test_lifecycle_counts_cover_all_deltas(spark, sf001):
    life = queries.lifecycle_counts(spark, sf001).groupBy("marketplace", "period", "lens").agg(F.sum("sku_count").alias("n"))
    deltas = queries.sku_deltas(spark, sf001).groupBy("marketplace", "period").agg(F.count("*").alias("d"))
    assert life.join(deltas, ["marketplace", "period"]).where(F.col("n") != F.col("d")).count() == 0


def test_arrival_outcomes_have_one_row_per_run(spark, sf001):
    out = queries.file_arrival_stream(spark, sf001)
    assert out.count() == out.select("marketplace", "period").distinct().count() > 0


def test_each_output_reads_only_its_columns_of_the_sheet(spark, sf001):
    p = Pipeline.from_dir(spark, sf001)
    plan = p.duplicate_key_stats._jdf.queryExecution().sparkPlan().toString()
    assert "sku#" in plan and "product_name" not in plan and "profit" not in plan


def test_shared_month_data_leaves_out_columns_that_few_outputs_need(spark, sf001):
    p = Pipeline.from_dir(spark, sf001, materialize=False)
    assert {"units", "gross", "profit"} <= set(p.role_rows.columns)
    assert not {"listing_id", "cogs", "returned_orders"} & set(p.role_rows.columns)
    assert "cogs" in p.full_role_rows.columns


def test_small_stored_tables_are_joined_without_a_shuffle(spark, sf001):
    p = queries.pipeline(spark, sf001)
    plan = p.sku_economics.join(p.materiality_gate, ["marketplace", "period"])._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_history_of_a_sku_takes_no_join(spark, sf001):
    plan = queries.sku_history(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Join" not in plan
