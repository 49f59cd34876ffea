"""The monthly job driven by file arrivals.

Files are taken in upload order (modified_at, then file_id).  After each
arrival, a run it serves is evaluated over the files arrived so far: per lens
the smallest path wins, and the outcome follows the same checks as the monthly
job.  A run stops changing once it is complete.

All of a run's evaluations depend only on per-file facts (is the SKU sheet
usable, does the summary name its months, the file's totals for the run's
month, does its summary carry gross and profit), so the whole arrival history
is one windowed DataFrame job per run instead of a loop over arrivals.
`run_arrival_stream` feeds the same logic from a Structured Streaming source
with `foreachBatch`, keeping completed runs in a table so that a restart never
re-runs them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.plans.jobs import append_ledger, ledger_records, read_ledger
from marginlens.plans.pipeline import Pipeline
from marginlens.sources.tables import PL_FILES

RUN = ["marketplace", "period"]


def file_facts(p: Pipeline) -> DataFrame:
    """Per valid workbook: the facts its runs' checks need, at its own current month."""
    valid = p.validate_file_periods.where("valid").select(
        "file_id", "marketplace", "path", "lens", F.col("current_period").alias("period"))
    sku_ok = p.accepted_sku_files.withColumn("sku_ok", F.lit(True))
    summary_ok = p.summary_period_files.withColumn("summary_ok", F.lit(True))
    totals = p.file_month_totals
    kpis = (
        p.unpivot_summary.where(F.col("line_item").isin("Total Gross Sale", "Total Profit") & F.col("value").isNotNull())
        .groupBy("file_id", "period").agg(F.countDistinct("line_item").alias("n_kpi"))
    )
    return (
        valid.join(sku_ok, "file_id", "left").join(summary_ok, "file_id", "left")
        .join(totals, ["file_id", "period"], "left")
        .join(kpis, ["file_id", "period"], "left")
        .select(
            "file_id", "marketplace", "path", "lens", "period",
            F.coalesce("sku_ok", F.lit(False)).alias("sku_ok"),
            F.coalesce("summary_ok", F.lit(False)).alias("summary_ok"),
            *[F.coalesce(c, F.lit(0.0)).alias(c) for c in
              ("gross", "profit", "active_gross", "active_profit", "active_units")],
            (F.coalesce("n_kpi", F.lit(0)) == 2).alias("kpi_ok"),
        )
    )


def arrival_evaluations(facts: DataFrame, arrivals: DataFrame, complete_before: DataFrame,
                        tolerance: float = 0.01) -> DataFrame:
    """Every evaluation of every run, one per usable arrival, in arrival order.

    `arrivals` holds (file_id, modified_at) of the files that arrived;
    `complete_before` the runs already complete when the stream started.
    """
    seq = facts.join(arrivals.select("file_id", "modified_at"), "file_id")
    w = Window.partitionBy(*RUN).orderBy("modified_at", "file_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = {
        lens: F.min(F.when(F.col("lens") == lens, F.struct("path", "file_id"))).over(upto)
        for lens in ("mom", "yoy")
    }
    evals = seq.select(*RUN, F.row_number().over(w).alias("step"),
                       best["mom"].alias("mom"), best["yoy"].alias("yoy"))
    f = facts.drop("marketplace", "path", "lens", "period")
    mom = f.select(*[F.col(c).alias(f"m_{c}") for c in f.columns])
    yoy = f.select(*[F.col(c).alias(f"y_{c}") for c in f.columns])
    j = (
        evals.join(mom, F.col("mom.file_id") == F.col("m_file_id"), "left")
        .join(yoy, F.col("yoy.file_id") == F.col("y_file_id"), "left")
        .join(complete_before.select(*RUN).withColumn("done", F.lit(True)), RUN, "left")
    )
    has_m, has_y = F.col("mom").isNotNull(), F.col("yoy").isNotNull()

    def all_ok(fact: str) -> F.Column:
        return (~has_m | F.col(f"m_{fact}")) & (~has_y | F.col(f"y_{fact}"))

    gaps = [
        F.abs(F.col(f"m_{c}") - F.col(f"y_{c}")) > tolerance
        for c in ("gross", "profit", "active_gross", "active_profit", "active_units")
    ]
    anchor_fail = has_m & has_y & (gaps[0] | gaps[1] | gaps[2] | gaps[3] | gaps[4])
    kpi = F.when(has_m, F.col("m_kpi_ok")).otherwise(F.col("y_kpi_ok"))
    outcome = (
        F.when(F.coalesce("done", F.lit(False)), "skipped")
        .when(~all_ok("sku_ok"), "bad_sku_sheet")
        .when(~all_ok("summary_ok"), "bad_summary")
        .when(anchor_fail, "anchor_mismatch")
        .when(~kpi, "no_channel_metrics")
        .otherwise("complete")
    )
    return j.select(*RUN, "step", outcome.alias("outcome"),
                    F.col("mom.path").alias("mom_source"), F.col("yoy.path").alias("yoy_source"),
                    F.col("mom.file_id").alias("mom_file_id"), F.col("yoy.file_id").alias("yoy_file_id"))


def settle(evaluations: DataFrame) -> DataFrame:
    """Per run: its first complete evaluation, or else its last one."""
    first_done = F.min(F.when(F.col("outcome") == "complete", F.col("step")))
    pick = evaluations.groupBy(*RUN).agg(F.coalesce(first_done, F.max("step")).alias("step"))
    return evaluations.join(pick, [*RUN, "step"]).select(*RUN, "outcome", "mom_source", "yoy_source")


def file_arrival_outcomes(p: Pipeline) -> DataFrame:
    """Final outcome of every run that ever had a usable file, after all files arrived."""
    arrivals = p.t.pl_files.select("file_id", "modified_at")
    done = p.t.run_ledger.where(F.col("status") == "complete").select(*RUN).distinct()
    return settle(arrival_evaluations(file_facts(p), arrivals, done, p.s.anchor_tolerance))


def run_arrival_stream(p: Pipeline, data_dir: str, state_dir: str) -> DataFrame:
    """Process `pl_files` of `data_dir` as a stream, with the other tables of `p`, keeping state in `state_dir`.

    Each micro-batch adds its files to the arrived set and evaluates the runs
    they touch that are not yet complete; completed runs are appended to the
    ledger at `state_dir/ledger`, and each run's latest evaluation to
    `state_dir/outcomes`.  Restarting with the same `state_dir` resumes from
    the stream checkpoint and never re-runs a complete run.
    """
    spark = p.spark
    facts = p._hub(file_facts(p))
    arrived_path = os.path.join(state_dir, "arrived")
    outcomes_path = os.path.join(state_dir, "outcomes")

    def handle(batch: DataFrame, epoch: int) -> None:
        new = batch.select("file_id", "modified_at", F.lit(epoch).alias("epoch"))
        new.write.mode("append").parquet(arrived_path)
        arrived = spark.read.parquet(arrived_path).dropDuplicates(["file_id"])
        done_before = p.t.run_ledger.where(F.col("status") == "complete").select(*RUN).distinct()
        done_here = read_ledger(spark, state_dir).select(*RUN).distinct()
        touched = (
            facts.join(new, "file_id", "left_semi").select(*RUN).distinct()
            .join(done_here, RUN, "left_anti")
        )
        evals = arrival_evaluations(facts.join(touched, RUN, "left_semi"), arrived, done_before)
        latest = settle(evals).withColumn("epoch", F.lit(epoch)).checkpoint(eager=True)
        latest.write.mode("append").parquet(outcomes_path)
        append_ledger(state_dir, ledger_records(latest.where(F.col("outcome") == "complete")))

    stream = (
        # As a pattern, the path may be one file or a folder of files.
        spark.readStream.schema(PL_FILES).parquet(f"{data_dir.rstrip('/')}/pl_files.parque[t]")
    )
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(state_dir, "stream"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    rec = F.struct("epoch", "outcome", "mom_source", "yoy_source")
    return (
        spark.read.parquet(outcomes_path).groupBy(*RUN).agg(F.max(rec).alias("r"))
        .select(*RUN, "r.outcome", "r.mom_source", "r.yoy_source")
    )
