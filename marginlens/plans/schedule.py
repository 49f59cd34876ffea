"""Monthly jobs replayed over past uploads, as if each had run on its own date.

A job runs on the first of every month and sees the workbooks uploaded before it, and
the ledger and history that earlier jobs left.  What a job finds out about a run depends
only on facts of single files, and what it may read of the history only on the dates on
which months were recorded.  So the replay is one distributed pass over all shops and
jobs: it settles in which job each run completed and with which files, publishes these
runs, and reads from the stored history what each run's job could see.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.operators import history
from marginlens.plans import jobs
from marginlens.plans.pipeline import Pipeline
from marginlens.streaming.arrival import arrival_evaluations, file_facts

RUN = ["marketplace", "period"]


def first_job(modified_at: F.Column) -> F.Column:
    """The first job after an upload: midnight of the next month's first day."""
    return F.add_months(F.trunc(modified_at, "month"), 1)


def settled_runs(p: Pipeline) -> DataFrame:
    """Per run: its last job (`job_date`), the number of jobs that evaluated it, and what the last one found.

    A run is evaluated in every job from the first one that sees a file of it, until it
    is complete.
    """
    files = p.t.pl_files.select("file_id", first_job(F.col("modified_at")).alias("job"))
    last = files.agg(F.max("job")).first()[0]
    facts = p._hub(file_facts(p))
    arrivals = files.select("file_id", F.col("job").cast("timestamp").alias("modified_at"))
    nothing_done = p.t.run_ledger.where(F.lit(False))
    steps = arrival_evaluations(facts, arrivals, nothing_done, p.s.anchor_tolerance)
    # A job sees all files of its month at once: the step after the last of them counts.
    upto = Window.partitionBy(*RUN).orderBy("job").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = facts.join(files, "file_id").groupBy(*RUN, "job").agg(F.count("*").alias("n"))
    found = steps.join(seen.select(*RUN, "job", F.sum("n").over(upto).alias("step")), [*RUN, "step"])
    completed = F.min(F.when(F.col("outcome") == "complete", F.col("job")))
    final = found.groupBy(*RUN).agg(F.min("job").alias("first"), F.coalesce(completed, F.max("job")).alias("job"))
    job_date = F.when(F.col("outcome") == "complete", F.col("job")).otherwise(F.lit(last))
    return found.join(final, [*RUN, "job"]).withColumn("job_date", job_date).select(
        *RUN, "job_date", (F.months_between("job_date", "first") + 1).cast("int").alias("jobs"),
        "outcome", "mom_source", "yoy_source", "mom_file_id", "yoy_file_id",
    )


def scheduled_monthly_runs(p: Pipeline, root: str) -> DataFrame:
    """Replay all monthly jobs from an empty ledger and history, and publish under `root`.

    Returns each run's last job with the months of history that it could see, three at most.
    """
    settled = settled_runs(p).checkpoint()
    complete = settled.where(F.col("outcome") == "complete")
    ids = complete.select(F.explode(F.array_compact(F.array("mom_file_id", "yoy_file_id"))).alias("file_id"))
    pairs = p.validate_file_periods.join(ids, "file_id", "left_semi").select(
        "marketplace", F.col("current_period").alias("period"), "lens", "file_id", "path", "baseline_period"
    )
    now = p.variant(pairs, tables=replace(p.t, run_ledger=p.t.run_ledger.where(F.lit(False))), history_scope="complete")
    dates = complete.select(*RUN, "job_date")
    now.recorded_runs = now.recorded_runs.join(dates, RUN)
    known = now.record_periods.join(
        dates.select("marketplace", F.col("period").alias("period_start"), F.col("job_date").alias("known_on")),
        ["marketplace", "period_start"],
    )
    asked = now.sku_economics.select(*RUN, "sku").join(dates, RUN)
    latest = history.known_months(known, asked, ["marketplace", "sku"], p.s.trailing_n)
    now.sku_history = latest.select(*RUN, "sku", F.posexplode("latest").alias("lag", "r")).select(
        *RUN, "sku", (F.col("lag") + 1).alias("lag"),
        *[f"r.{c}" for c in ("period_start", "units", "gross", "profit", "profit_margin_pct", "ad_cost")],
    )
    at = F.col("job_date").cast("timestamp")
    jobs.publish(now, root, complete, generated_at=at, ingested_at=at)

    stored = jobs.read_history(p.spark, root).run_records.select(
        "marketplace", "period_start", F.to_date("ingested_at").alias("known_on"))
    months = history.known_months(stored, settled, ["marketplace"])
    trailing = F.reverse(F.transform("latest", lambda r: r["period_start"]))
    return months.select(
        *RUN, "job_date", "jobs", "outcome", "mom_source", "yoy_source",
        F.coalesce(trailing, F.array().cast("array<date>")).alias("trailing_months"),
    )
