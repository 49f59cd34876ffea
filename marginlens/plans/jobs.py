"""The monthly job and its companions: outcomes, package files, history, ledger.

Every step is a DataFrame job.  Outputs are appended to Parquet / JSON / CSV
tables of all runs (marketplace, period) under a root folder the caller
names, normally inside the cluster's shared checkpoint folder.  A folder per run
would make as many small files as there are runs.  Every written row carries
the id of its write, and the manifest and the run records, written after the rows,
number the writes: a run's latest one replaces what earlier ones say of it.
The ledger is appended last.
"""

from __future__ import annotations

import logging
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.config import DEFAULTS, SCHEMA_VERSION, Settings
from marginlens.operators import history, quality, report
from marginlens.plans.pipeline import Pipeline
from marginlens.session import stored

log = logging.getLogger(__name__)
RUN = ["marketplace", "period"]

OUTCOME_COLUMNS = ["marketplace", "period", "outcome", "mom_source", "yoy_source"]
# Tabular components are written as CSV; the others as JSON records.
CSV_COMPONENTS = ("sku_metrics_current", "sku_comparisons_mom", "sku_comparisons_yoy")


TRENDS = "sku_historical_trends"
COMPONENTS = (
    "channel_metrics", *CSV_COMPONENTS, "anomaly_flags", "data_quality_warnings", TRENDS, "run_metadata",
)
LEDGER = (
    "marketplace string, period date, status string, generated_at timestamp, mom_source string, yoy_source string, "
    "schema_version string"
)


WRITES = "write_id string, write_no bigint"

#: A null is an empty cell and empty text a quoted one; line breaks, quotes and surrounding spaces stay.
CSV_FORMAT = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
#: What the reader takes for an empty cell must differ from empty text, or both would be null.
CSV_READ = CSV_FORMAT | {"nullValue": "\\N", "emptyValue": "", "multiLine": "true"}


def _stamp(df: DataFrame, write_id: str) -> DataFrame:
    return df.withColumn("write_id", F.lit(write_id))


def _types(root: str, component: str) -> str:
    return os.path.join(root, "types", SCHEMA_VERSION, component)


def replace_partitions(rows: DataFrame, keys: list[str], path: str) -> None:
    """Write `rows` as Parquet, replacing only the partitions that they are in."""
    writer = rows.repartition(*keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*keys).parquet(path)


def append_write(rows: DataFrame, write_id: str, path: str) -> None:
    """Append `rows`, which name the runs of a write, under the next number."""
    writes = read_table(rows.sparkSession, WRITES, path)
    number = (writes.agg(F.max("write_no")).first()[0] or 0) + 1
    _stamp(rows, write_id).withColumn("write_no", F.lit(number).cast("bigint")).write.mode("append").parquet(path)


def latest_writes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The id of the latest write for each of `keys`."""
    latest = rows.groupBy(*keys).agg(F.max(F.struct("write_no", "write_id")).alias("latest"))
    return latest.select(*keys, "latest.write_id")


def read_table(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """A table that earlier jobs wrote, or an empty one if this is the first."""
    empty = spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")
    try:
        return spark.read.schema(schema).parquet(path).select(*empty.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


def write_package(p: Pipeline, root: str, runs: DataFrame | None = None, write_id: str | None = None,
                  has_context: bool = False) -> DataFrame:
    """Write every component of each run's package; return the component row counts.

    Only runs with channel KPIs are written (the KPIs are validated first, in
    the same plan); `runs` narrows the set further.  JSON keeps nulls out of
    records, CSV has empty cells for them.  A shop's trends are
    stored once; those with period_end up to a run's month belong to the run.
    """
    write_id = write_id or uuid.uuid4().hex
    written = p.channel_kpis.select(*RUN)
    if runs is not None:
        written = written.join(runs.select(*RUN), RUN, "left_semi")
    manifest = p.package_components.join(written, RUN, "left_semi")
    trends = p.package_trends.join(written.select("marketplace").distinct(), "marketplace", "left_semi")

    def component_writer(name: str, df: DataFrame):
        stamped = _stamp(df, write_id)
        # The CSV reader takes a file whole, so files have a limit.
        writer = stamped.write.mode("append").option("maxRecordsPerFile", 1_000_000)

        def write() -> None:
            # An empty table beside the files keeps the component's types for readers.
            stamped.where(F.lit(False)).write.mode("ignore").parquet(_types(root, name))
            if name in CSV_COMPONENTS:
                writer.options(**CSV_FORMAT).csv(os.path.join(root, "csv", name))
            elif name == TRENDS:
                writer.parquet(os.path.join(root, "parquet", name))
            else:
                writer.option("ignoreNullFields", "true").json(os.path.join(root, "json", name))
        return write

    parts = {name: df.join(written, RUN, "left_semi") for name, df in p.package_parts(has_context).items()}
    run_concurrently([component_writer(name, df) for name, df in (parts | {TRENDS: trends}).items()])
    # The manifest names the write only after every component of it is in place.
    append_write(manifest, write_id, os.path.join(root, "manifest"))
    return manifest


def write_checked_package(p: Pipeline, root: str) -> DataFrame:
    """Write every run's package with a warning for each total that its SKU rows contradict; return all comparisons."""
    checked = p.variant(history_from=p)
    checked.detect_anomalies = p.detect_anomalies
    checked.dq_export = p.dq_export.unionByName(quality.conflict_warnings(p.raw_package_conflicts))
    write_package(checked, root)
    return p.raw_package_conflicts


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The components of each run's latest write, with their row counts and the id of the write."""
    rows = _manifest_rows(spark, root)
    return rows.join(latest_writes(rows, RUN), [*RUN, "write_id"], "left_semi").select("component", "rows", "write_id", *RUN)


def _manifest_rows(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of every write."""
    return read_table(spark, f"component string, rows bigint, marketplace string, period date, {WRITES}",
                      os.path.join(root, "manifest"))


def read_package(spark: SparkSession, root: str, component: str) -> DataFrame:
    """One package component of all runs, with the types and columns that it was written from.

    Of each run, the rows of its latest write count; of trends, those of the shop's latest one.
    """
    schema = spark.read.parquet(_types(root, component)).schema
    if component in CSV_COMPONENTS:
        df = spark.read.options(**CSV_READ).schema(schema).csv(os.path.join(root, "csv", component))
    elif component == TRENDS:
        df = spark.read.schema(schema).parquet(os.path.join(root, "parquet", component))
    else:
        df = spark.read.schema(schema).json(os.path.join(root, "json", component))
    keys = ["marketplace"] if component == TRENDS else RUN
    current = latest_writes(_manifest_rows(spark, root), keys)
    return df.join(current, [*keys, "write_id"], "left_semi").select(*[c for c in schema.names if c != "write_id"])


def package_records(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every component of all runs: run, component and the row as JSON.

    Trend rows stand under the month that they describe.
    """
    def records(component: str) -> DataFrame:
        df = read_package(spark, root, component)
        period = F.trunc("period_end", "month") if component == TRENDS else F.col("period")
        values = F.struct(*[c for c in df.columns if c not in RUN])
        return df.select("marketplace", period.alias("period"), F.lit(component).alias("component"),
                         F.to_json(values).alias("record"))

    return reduce(DataFrame.unionByName, [records(c) for c in COMPONENTS])


def run_concurrently(actions: list, workers: int = 4) -> None:
    """Run independent Spark actions (writes) as concurrent jobs and wait for all of them.

    Each action is a separate job; submitting them together lets the
    scheduler overlap their stages instead of paying each job's start-up in
    turn.  The first failure is raised after every action has finished.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()


def record_history(p: Pipeline, root: str, runs: DataFrame, ingested_at: F.Column | None = None) -> None:
    """Write SKU, channel-line and run history of `runs`, replacing earlier records of them.

    As with packages, a run's latest record names the write whose rows count.
    """
    write_id = uuid.uuid4().hex

    def store(df: DataFrame, month: str, name: str) -> None:
        mine = df.join(runs.select("marketplace", F.col("period").alias(month)), ["marketplace", month], "left_semi")
        _stamp(mine, write_id).write.mode("append").parquet(os.path.join(root, "history", name))

    run_concurrently([
        lambda: store(p.record_periods, "period_start", "sku"),
        lambda: store(p.channel_line_history, "month", "channel"),
    ])
    written = runs.select("marketplace", F.col("period").alias("period_start"))
    records = history.run_history_rows(p.recorded_runs, ingested_at).join(written, ["marketplace", "period_start"], "left_semi")
    append_write(records, write_id, os.path.join(root, "history", "runs"))


def read_history(spark: SparkSession, root: str) -> history.StoredHistory:
    """The history that jobs have recorded under `root`; empty before the first job."""
    def read(schema: str, name: str) -> DataFrame:
        return read_table(spark, f"{schema}, write_id string", os.path.join(root, "history", name))

    run = ["marketplace", "period_start"]
    runs = read_table(spark, f"{history.RUN_HISTORY}, {WRITES}", os.path.join(root, "history", "runs"))
    runs = runs.join(latest_writes(runs, run), [*run, "write_id"], "left_semi")

    def current(table: DataFrame, month: str) -> DataFrame:
        writes = runs.select("marketplace", F.col("period_start").alias(month), "write_id")
        return table.join(writes, ["marketplace", month, "write_id"], "left_semi").drop("write_id")

    return history.StoredHistory(
        current(read(history.SKU_HISTORY, "sku"), "period_start"),
        current(read(history.CHANNEL_HISTORY, "channel"), "month"),
        runs.drop("write_id", "write_no"),
    )


def ledger_records(written_runs: DataFrame, generated_at: F.Column | None = None) -> DataFrame:
    """A record for each run whose package was written."""
    ts = generated_at if generated_at is not None else F.current_timestamp()
    return written_runs.select(
        *RUN, F.lit("complete").alias("status"), ts.cast("timestamp").alias("generated_at"),
        "mom_source", "yoy_source", F.lit(SCHEMA_VERSION).alias("schema_version"),
    )


def latest_records(ledger: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """One record per run: the one in `new`, whatever its clock says, or else the latest of `ledger`."""
    rec = F.struct("is_new", "generated_at", "status", "mom_source", "yoy_source", "schema_version")
    both = ledger.withColumn("is_new", F.lit(0))
    if new is not None:
        both = both.unionByName(new.withColumn("is_new", F.lit(1)))
    return both.groupBy(*RUN).agg(F.max(rec).alias("r")).select(
        *RUN, "r.status", "r.generated_at", "r.mom_source", "r.yoy_source", "r.schema_version")


def append_ledger(root: str, records: DataFrame) -> None:
    """Append ledger records; the ledger is never rewritten."""
    records.write.mode("append").parquet(os.path.join(root, "ledger"))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every record that jobs have appended under `root`."""
    return read_table(spark, LEDGER, os.path.join(root, "ledger"))


def resume(p: Pipeline, root: str) -> Pipeline:
    """The pipeline, aware of the runs and the history that earlier jobs left under `root`.

    Trailing rules and trends see the stored months and the runs of this job.
    """
    earlier = read_history(p.spark, root)
    known = p.t.run_ledger.unionByName(read_ledger(p.spark, root))
    now = p.variant(tables=replace(p.t, run_ledger=known), history_scope="complete")
    runs = now.recorded_runs.select("marketplace", F.col("period").alias("period_start"))

    def merged(old: DataFrame, new: DataFrame, month: str) -> DataFrame:
        again = runs.withColumnRenamed("period_start", month)
        # Stored rows stay when this job later replaces the ones that they came from.
        return stored(old.join(again, ["marketplace", month], "left_anti").unionByName(new))

    now.history_from = history.StoredHistory(
        merged(earlier.record_periods, now.record_periods, "period_start"),
        merged(earlier.channel_line_history, now.channel_line_history, "month"),
        merged(earlier.run_records, history.run_history_rows(now.recorded_runs), "period_start"),
    )
    return now


def publish(p: Pipeline, root: str, complete: DataFrame, generated_at: F.Column | None = None,
            ingested_at: F.Column | None = None) -> None:
    """Write packages and history of the runs in `complete`, then their ledger records.

    The times default to now; they may use columns of `complete` and of `p.recorded_runs`.

    A failure to record history is logged and doesn't keep the runs from completing.
    """
    if complete.isEmpty():
        return
    write_package(p, root, complete)
    try:
        record_history(p, root, complete, ingested_at)
    except Exception:
        log.warning("history was not recorded; the packages are complete", exc_info=True)
    append_ledger(root, ledger_records(complete, generated_at))


def monthly_package_run(p: Pipeline, root: str, generated_at: F.Column | None = None) -> DataFrame:
    """The whole job for the pipeline's runs: outcomes, packages, history, then the ledger.

    Runs that an earlier job under `root` completed are skipped unless the
    pipeline is forced.  Rejected files are added to `root`/quarantine.
    """
    p = resume(p, root)
    rejected = ingest_quarantine(p).where(F.col("status") == "rejected")
    rejected.withColumn("checked_at", F.current_timestamp()).write.mode("append").parquet(os.path.join(root, "quarantine"))
    publish(p, root, p.outcomes.where(F.col("outcome") == "complete"), generated_at)
    return p.outcomes.select(*OUTCOME_COLUMNS)


def backfill_all_months(p: Pipeline, root: str, generated_at: F.Column | None = None) -> DataFrame:
    """The monthly job for every month of every shop.

    The history of all complete runs is recorded first, those of earlier jobs
    too, so trailing rules find the same months as jobs run month by month.
    """
    every = p.variant(force=True, history_scope="complete")
    record_history(every, root, every.recorded_runs)
    return monthly_package_run(p, root, generated_at)


def ingest_quarantine(p: Pipeline) -> DataFrame:
    """Every uploaded file accepted or rejected with the first reason it fails."""
    files = p.t.pl_files.select("file_id", "marketplace", F.concat(F.col("folder"), F.lit("/"), F.col("file_name")).alias("path"))
    lens = p.classify_lens.select("file_id", "current_period", "lens", F.col("reject_reason").alias("name_reason"))
    ok = p.sheet_inventory.select("file_id", "file_ok").distinct()
    valid = p.validate_file_periods.select("file_id", "valid")
    audit = p.column_audit.select("file_id", F.col("ok").alias("columns_ok"))
    bad_dates = p.bad_date_files.withColumn("bad_dates", F.lit(True))
    summary = p.summary_period_files.withColumn("has_summary_period", F.lit(True))
    chosen = p.pair_lenses.select("file_id").withColumn("chosen", F.lit(True))
    j = (
        files.join(lens, "file_id", "left").join(ok, "file_id", "left").join(valid, "file_id", "left")
        .join(audit, "file_id", "left").join(bad_dates, "file_id", "left").join(summary, "file_id", "left")
        .join(chosen, "file_id", "left")
    )
    reason = (
        F.when(F.col("name_reason").isNotNull(), F.col("name_reason"))
        .when(~F.coalesce("file_ok", F.lit(False)), "missing_sheet")
        .when(~F.coalesce("valid", F.lit(False)), "period_mismatch")
        .when(~F.coalesce("columns_ok", F.lit(False)), "missing_column")
        .when(F.coalesce("bad_dates", F.lit(False)), "bad_date_range")
        .when(~F.coalesce("has_summary_period", F.lit(False)), "no_summary_period")
        .when(~F.coalesce("chosen", F.lit(False)), "not_chosen")
    )
    catalog = p.workbook_catalog.select("file_id").withColumn("in_catalog", F.lit(True))
    j = j.join(catalog, "file_id", "left")
    reason = F.when(F.col("in_catalog").isNull(), "not_workbook").otherwise(reason)
    return j.select(
        "file_id", "marketplace", "path", "current_period", "lens",
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"), reason.alias("reason"),
    )


def write_staging(p: Pipeline, quarantine: DataFrame, root: str) -> DataFrame:
    """Accepted files' month data and summary lines to staging; rejected files to quarantine.

    Returns the stored rows of `quarantine`, so that the files are judged once.
    """
    quarantine = stored(quarantine)
    accepted = quarantine.where(F.col("status") == "accepted").select("file_id")
    p.normalize_skus.join(accepted, "file_id", "left_semi").write.mode("overwrite").parquet(
        os.path.join(root, "staging", "sku_month"))
    p.unpivot_summary.join(accepted, "file_id", "left_semi").write.mode("overwrite").parquet(
        os.path.join(root, "staging", "summary_lines"))
    quarantine.where(F.col("status") == "rejected").write.mode("overwrite").parquet(os.path.join(root, "quarantine"))
    unknown = p.column_audit.where(F.size("unknown_columns") > 0).join(accepted, "file_id", "left_semi")
    n_unknown = unknown.count()
    if n_unknown:
        log.warning("%d accepted workbooks carry SKU columns with no known role", n_unknown)
    return quarantine


def restated_runs(p: Pipeline) -> DataFrame:
    """Completed runs whose chosen workbooks changed since the ledger recorded them."""
    rec = F.struct("generated_at", "mom_source", "yoy_source")
    ledger = (
        p.t.run_ledger.where(F.col("status") == "complete")
        .groupBy(*RUN).agg(F.max(rec).alias("r"))
        .select(*RUN, F.col("r.generated_at").alias("ledger_generated_at"),
                F.col("r.mom_source").alias("ledger_mom"), F.col("r.yoy_source").alias("ledger_yoy"))
    )
    modified = (
        p.pair_lenses.join(p.t.pl_files.select("file_id", "modified_at"), "file_id")
        .groupBy(*RUN).agg(F.max("modified_at").alias("newest_file"))
    )
    j = p.runs.join(ledger, RUN).join(modified, RUN)
    changed = ~F.col("mom_source").eqNullSafe(F.col("ledger_mom")) | ~F.col("yoy_source").eqNullSafe(F.col("ledger_yoy"))
    reason = (
        F.when(changed, "source_changed")
        .when(F.col("newest_file") > F.col("ledger_generated_at"), "file_modified")
    )
    return j.select(*RUN, reason.alias("reason"), "ledger_generated_at", "mom_source", "yoy_source").where(
        F.col("reason").isNotNull())


def rerun_restated(p: Pipeline, root: str, generated_at: F.Column | None = None) -> DataFrame:
    """Run the restated runs again, replacing their package, history and ledger record; return them.

    Runs that now fail a check are listed too, but keep what they had.
    """
    restated = stored(restated_runs(p.variant(tables=replace(p.t, run_ledger=p.t.run_ledger.unionByName(
        read_ledger(p.spark, root))))))
    forced = resume(p.variant(force=True), root)
    complete = forced.outcomes.where(F.col("outcome") == "complete").join(restated.select(*RUN), RUN, "left_semi")
    publish(forced, root, complete, generated_at)
    return restated


def report_inputs(spark: SparkSession, root: str, s: Settings = DEFAULTS) -> DataFrame:
    """One report-input document per written package: audits, rankings, loss makers and chart data.

    Everything comes from the packages under `root`.  Lists of a run are bounded by
    the SKUs of its one workbook sheet.
    """
    # Components are stored once read.  Straight from their partitioned files, every join on
    # the run would repeat the plan of its other side to prune partitions.
    part = {c: stored(read_package(spark, root, c)) for c in COMPONENTS}
    manifest = stored(read_manifest(spark, root))
    channel, metadata, export = part["channel_metrics"], part["run_metadata"], part["sku_metrics_current"]
    kpis = channel.drop("lens_changes", "bridge")
    changes, shares = channel.select(*RUN, F.inline("lens_changes")), channel.select(*RUN, F.inline("bridge"))
    comparisons = part["sku_comparisons_mom"].unionByName(part["sku_comparisons_yoy"])
    single = {"kpis": kpis, "metadata": metadata.drop("has_mom", "has_yoy")}
    lists = {
        "consistency_audit": report.consistency_audit(kpis, changes, s.audit_tolerance),
        "package_audit": report.package_audit(manifest, metadata),
        "winners_losers": report.winners_losers(comparisons, s.winners_n),
        "top_profit_skus": report.top_profit_skus(export, s.top_profit_n),
        "loss_makers": report.loss_makers(export),
        "lens_disagreements": report.ranked_lens_disagreements(comparisons, s.disagreements_n),
        "waterfall": report.waterfall_steps(shares, changes, kpis),
        "findings": report.annotate_findings(part["data_quality_warnings"], part["anomaly_flags"]),
    }

    def entries(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        return df.select(*keys, F.struct(*[c for c in df.columns if c not in keys]).alias(name))

    def listed(name: str) -> F.Column:
        return F.sort_array(F.collect_list(name)).alias(name)

    rows = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [entries(df, name, RUN) for name, df in (single | lists).items()],
    )
    docs = rows.groupBy(*RUN).agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in single], *[listed(name) for name in lists]
    ).where("kpis is not null")
    trends = entries(history.top_trend_series(part[TRENDS], s.trend_top_n), "trend_lines", ["marketplace"])
    trends = trends.groupBy("marketplace").agg(listed("trend_lines"))
    return docs.select(*RUN, "kpis.*", "metadata.*", *lists).join(trends, "marketplace", "left")
