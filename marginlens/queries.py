"""Named queries: one function per result, each taking (spark, data_dir).

`data_dir` is a folder holding the seven input tables as `<name>.parquet`.
Queries of one folder share one `Pipeline`, so the tables they have in common
(month data, summary lines, run pairing) are computed and stored once.
Job-style queries write their tables under a fresh folder inside the session's
shared checkpoint folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import anomalies, compare, package
from marginlens.plans import jobs, schedule
from marginlens.plans.pipeline import Pipeline
from marginlens.session import ensure_checkpoint_dir
from marginlens.streaming import arrival

_PIPELINES: dict[tuple, Pipeline] = {}


def pipeline(spark: SparkSession, data_dir: str, **options) -> Pipeline:
    """The shared pipeline of a data folder (one per session, folder and options)."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), tuple(sorted(options.items())))
    if key not in _PIPELINES:
        if options:
            _PIPELINES[key] = pipeline(spark, data_dir).variant(**options)
        else:
            _PIPELINES[key] = Pipeline.from_dir(spark, data_dir)
    return _PIPELINES[key]


def job_root(spark: SparkSession, name: str) -> str:
    """A new output folder for one job run, inside the shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), "marginlens-jobs", f"{name}-{uuid.uuid4().hex[:12]}")


def _cols(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols)


# -- files and runs ---------------------------------------------------------------
def workbook_catalog(spark, data_dir):
    return pipeline(spark, data_dir).workbook_catalog


def file_periods(spark, data_dir):
    return pipeline(spark, data_dir).file_periods


def classify_lens(spark, data_dir):
    return pipeline(spark, data_dir).classify_lens


def sheet_inventory(spark, data_dir):
    return _cols(pipeline(spark, data_dir).sheet_inventory, "file_id", "sheet_name", "state", "required", "file_ok")


def validate_file_periods(spark, data_dir):
    return pipeline(spark, data_dir).validate_file_periods


def column_audit(spark, data_dir):
    return pipeline(spark, data_dir).column_audit


def pair_lenses(spark, data_dir):
    return pipeline(spark, data_dir).pair_lenses


def pending_runs(spark, data_dir):
    return pipeline(spark, data_dir).pending_runs()


def resolve_sources(spark, data_dir):
    return _cols(pipeline(spark, data_dir).resolve_sources, "marketplace", "period", "role", "month", "file_id")


def ingest_quarantine(spark, data_dir):
    p = pipeline(spark, data_dir)
    return jobs.write_staging(p, jobs.ingest_quarantine(p), job_root(spark, "ingest"))


# -- month data -----------------------------------------------------------------
def parse_period(spark, data_dir):
    return pipeline(spark, data_dir).parse_period


def clean_sku_rows(spark, data_dir):
    return pipeline(spark, data_dir).clean_sku_rows


def normalize_skus(spark, data_dir):
    return pipeline(spark, data_dir).normalize_skus


def duplicate_key_stats(spark, data_dir):
    return pipeline(spark, data_dir).duplicate_key_stats


def unpivot_summary(spark, data_dir):
    return pipeline(spark, data_dir).unpivot_summary


def period_totals(spark, data_dir):
    return pipeline(spark, data_dir).period_totals


def active_skus(spark, data_dir):
    return pipeline(spark, data_dir).active_skus


# -- metrics --------------------------------------------------------------------
def sku_economics(spark, data_dir):
    return _cols(pipeline(spark, data_dir).sku_economics, "marketplace", "period", "sku", "theme", "units", "gross",
                 "profit", "ad_spend", "profit_before_ads", "profit_margin_pct", "pread_cm")


def breakeven_roas(spark, data_dir):
    return pipeline(spark, data_dir).breakeven_roas


def sku_ranks(spark, data_dir):
    return pipeline(spark, data_dir).sku_ranks


def segment_thresholds(spark, data_dir):
    return pipeline(spark, data_dir).segment_thresholds


def sku_segments(spark, data_dir):
    return pipeline(spark, data_dir).sku_segments


def segment_counts(spark, data_dir):
    return pipeline(spark, data_dir).segment_counts


# -- comparisons ------------------------------------------------------------------
def anchor_check_catalog(spark, data_dir):
    return pipeline(spark, data_dir).anchor_check_catalog


def anchor_check_active(spark, data_dir):
    return pipeline(spark, data_dir).anchor_check_active


def sku_deltas(spark, data_dir):
    return _cols(pipeline(spark, data_dir).sku_deltas, *compare.DELTA_COLUMNS)


def revenue_bridge(spark, data_dir):
    return pipeline(spark, data_dir).revenue_bridge


def cost_bridge_lines(spark, data_dir):
    return pipeline(spark, data_dir).cost_bridge_lines


def cost_bridge_reconcile(spark, data_dir):
    return pipeline(spark, data_dir).cost_bridge_reconcile


def materiality_gate(spark, data_dir):
    return pipeline(spark, data_dir).materiality_gate


def structural_movers(spark, data_dir):
    return pipeline(spark, data_dir).structural_movers


def lifecycle_counts(spark, data_dir):
    return pipeline(spark, data_dir).lifecycle_counts


def compare_all_months(spark, data_dir):
    return _cols(pipeline(spark, data_dir).compare_all_months, *compare.DELTA_COLUMNS)


# -- anomaly rules ------------------------------------------------------------------
def _flag(name: str):
    def query(spark, data_dir):
        return pipeline(spark, data_dir).flags[name]
    query.__name__ = name
    query.__doc__ = f"Rows of the `{name}` rule."
    return query


flag_confirmed_decline = _flag("flag_confirmed_decline")
flag_lens_divergence = _flag("flag_lens_divergence")
flag_quiet_yoy_decline = _flag("flag_quiet_yoy_decline")
flag_channel_erosion = _flag("flag_channel_erosion")
flag_sku_erosion = _flag("flag_sku_erosion")
flag_channel_ad_efficiency = _flag("flag_channel_ad_efficiency")
flag_pause_ads = _flag("flag_pause_ads")
flag_ad_concentration = _flag("flag_ad_concentration")
flag_high_gross_low_margin = _flag("flag_high_gross_low_margin")
flag_cost_setup_error = _flag("flag_cost_setup_error")
flag_margin_below_trailing = _flag("flag_margin_below_trailing")
flag_ad_above_trailing = _flag("flag_ad_above_trailing")
flag_low_volume = _flag("flag_low_volume")


def detect_anomalies(spark, data_dir):
    return _cols(pipeline(spark, data_dir).detect_anomalies, *anomalies.FLAG_COLUMNS)


def anomaly_rollup(spark, data_dir):
    return _cols(pipeline(spark, data_dir).anomaly_rollup, "marketplace", "period", "dimension", "value", "flag_count")


# -- data quality -----------------------------------------------------------------
def diagnostic_totals(spark, data_dir):
    return pipeline(spark, data_dir).diagnostic_totals


def dq_unmapped_ads(spark, data_dir):
    return pipeline(spark, data_dir).dq_unmapped_ads


def dq_canceled_shipping(spark, data_dir):
    return pipeline(spark, data_dir).dq_canceled_shipping


def dq_orders_without_payout(spark, data_dir):
    return pipeline(spark, data_dir).dq_orders_without_payout


def dq_unmapped_payout(spark, data_dir):
    return pipeline(spark, data_dir).dq_unmapped_payout


def dq_ad_mapping_gap(spark, data_dir):
    return pipeline(spark, data_dir).dq_ad_mapping_gap


def dq_unsettled_referral_fee(spark, data_dir):
    return pipeline(spark, data_dir).dq_unsettled_referral_fee


def dq_unallocated_credit(spark, data_dir):
    return pipeline(spark, data_dir).dq_unallocated_credit


def dq_bridge_residual(spark, data_dir):
    return pipeline(spark, data_dir).dq_bridge_residual


def dq_report(spark, data_dir):
    return pipeline(spark, data_dir).dq_report


def dq_export(spark, data_dir):
    return pipeline(spark, data_dir).dq_export


# -- history ----------------------------------------------------------------------
def record_periods(spark, data_dir):
    """Record the history of every run that passes its anchor checks and return the stored SKU rows."""
    p = pipeline(spark, data_dir)
    root = job_root(spark, "history")
    jobs.record_history(p, root, p.recorded_runs)
    return jobs.read_history(spark, root).record_periods


def trailing_periods(spark, data_dir):
    return pipeline(spark, data_dir).trailing_periods


def sku_history(spark, data_dir):
    return pipeline(spark, data_dir).sku_history


def channel_history(spark, data_dir):
    return pipeline(spark, data_dir).channel_history()


def trailing_means(spark, data_dir):
    return pipeline(spark, data_dir).trailing_means


def sku_trend_series(spark, data_dir):
    return pipeline(spark, data_dir).sku_trend_series


def top_trend_series(spark, data_dir):
    return pipeline(spark, data_dir).top_trend_series


def theme_seasonality(spark, data_dir):
    return pipeline(spark, data_dir).theme_seasonality


# -- package ----------------------------------------------------------------------
def channel_kpis(spark, data_dir):
    return pipeline(spark, data_dir).channel_kpis


def channel_lens_changes(spark, data_dir):
    return pipeline(spark, data_dir).channel_lens_changes


def bridge_shares(spark, data_dir):
    return pipeline(spark, data_dir).bridge_shares


def sku_metrics_export(spark, data_dir):
    return pipeline(spark, data_dir).sku_metrics_export


def sku_comparisons(spark, data_dir):
    return pipeline(spark, data_dir).sku_comparisons


def anomaly_export(spark, data_dir):
    return _cols(pipeline(spark, data_dir).anomaly_export(), "marketplace", "period", "sku", "is_channel", "theme",
                 "kind", "rule", "severity", "lenses", "suggested_context")


def run_metadata(spark, data_dir):
    return pipeline(spark, data_dir).run_metadata


def write_package(spark, data_dir):
    """Write every run's package under a fresh folder and return its component row counts."""
    return jobs.write_package(pipeline(spark, data_dir), job_root(spark, "package"))


def raw_package_conflicts(spark, data_dir):
    """Write packages that warn where SKU rows contradict their totals, and return all totals compared."""
    return jobs.write_checked_package(pipeline(spark, data_dir), job_root(spark, "package"))


def sku_profit_causes(spark, data_dir):
    return pipeline(spark, data_dir).sku_profit_causes


def renamed_skus(spark, data_dir):
    return pipeline(spark, data_dir).renamed_skus


def grouped_anomalies(spark, data_dir):
    return pipeline(spark, data_dir).grouped_anomalies


def sku_trend_figures(spark, data_dir):
    return pipeline(spark, data_dir).sku_trend_figures


def read_package(spark, data_dir):
    """Every row of every component of the written packages, read back."""
    root = job_root(spark, "package")
    jobs.write_package(pipeline(spark, data_dir), root)
    return jobs.package_records(spark, root)


def package_channel_metrics(spark, data_dir):
    """Write every run's package and return the figures of its channel metrics, read back."""
    root = job_root(spark, "package")
    jobs.write_package(pipeline(spark, data_dir), root)
    return package.channel_figures(jobs.read_package(spark, root, "channel_metrics"))


def package_anomaly_evidence(spark, data_dir):
    """Write every run's package and return the figures behind its anomaly flags, read back."""
    root = job_root(spark, "package")
    jobs.write_package(pipeline(spark, data_dir), root)
    return package.anomaly_evidence(jobs.read_package(spark, root, "anomaly_flags"))


def commit_run_ledger(spark, data_dir):
    """Write every run's package, record the written runs, and return the ledger."""
    p = pipeline(spark, data_dir)
    root = job_root(spark, "ledger")
    written = jobs.write_package(p, root).select("marketplace", "period").distinct()
    jobs.append_ledger(root, jobs.ledger_records(written.join(p.runs, ["marketplace", "period"])))
    return jobs.latest_records(p.t.run_ledger, jobs.read_ledger(spark, root))


# -- report -----------------------------------------------------------------------
def winners_losers(spark, data_dir):
    return pipeline(spark, data_dir).winners_losers


def top_profit_skus(spark, data_dir):
    return pipeline(spark, data_dir).top_profit_skus


def loss_makers(spark, data_dir):
    return pipeline(spark, data_dir).loss_makers


def ranked_lens_disagreements(spark, data_dir):
    return pipeline(spark, data_dir).ranked_lens_disagreements


def consistency_audit(spark, data_dir):
    return pipeline(spark, data_dir).consistency_audit


def package_audit(spark, data_dir):
    return pipeline(spark, data_dir).package_audit()


def annotate_findings(spark, data_dir):
    return pipeline(spark, data_dir).annotate_findings


def waterfall_steps(spark, data_dir):
    return pipeline(spark, data_dir).waterfall_steps


def report_inputs(spark, data_dir):
    """Write every run's package and assemble the report inputs from the files."""
    root = job_root(spark, "report")
    jobs.write_package(pipeline(spark, data_dir), root)
    return jobs.report_inputs(spark, root)


# -- jobs ---------------------------------------------------------------------------
def monthly_package_run(spark, data_dir):
    """The monthly job for each shop's latest month.  In its fresh folder, history starts with these runs."""
    return jobs.monthly_package_run(Pipeline.from_dir(spark, data_dir, target="latest"), job_root(spark, "monthly"))


def backfill_all_months(spark, data_dir):
    """The monthly job for every month; trailing rules see all earlier complete months."""
    return jobs.backfill_all_months(pipeline(spark, data_dir), job_root(spark, "backfill"))


def scheduled_monthly_runs(spark, data_dir):
    """Replay the job of every first of a month over the workbooks uploaded by then."""
    return schedule.scheduled_monthly_runs(pipeline(spark, data_dir), job_root(spark, "scheduled"))


def rerun_restated(spark, data_dir):
    """Run again the completed runs whose workbooks changed, and list them."""
    return jobs.rerun_restated(pipeline(spark, data_dir), job_root(spark, "restated"))


def file_arrival_stream(spark, data_dir):
    """Process the uploaded files as a stream and return the last outcome of every run."""
    return arrival.run_arrival_stream(pipeline(spark, data_dir), data_dir, job_root(spark, "arrivals"))


# -- portfolio ----------------------------------------------------------------------
def portfolio_kpis(spark, data_dir):
    return pipeline(spark, data_dir).portfolio_kpis


def segment_migration(spark, data_dir):
    return pipeline(spark, data_dir).segment_migration


def persistent_flags(spark, data_dir):
    return pipeline(spark, data_dir).persistent_flags


def restatement_changes(spark, data_dir):
    return pipeline(spark, data_dir).restatement_changes


def month_revisions(spark, data_dir):
    return pipeline(spark, data_dir).month_revisions
