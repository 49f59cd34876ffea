"""The analysis as one lazy plan per data folder.

`Pipeline` wires the pure operators of `marginlens.operators` together.  Each
derived DataFrame is built once per pipeline and shared by everything that
uses it, so Spark sees one plan in which shared scans and exchanges are reused.
Nothing is collected to the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.config import DEFAULTS, Settings
from marginlens.operators import (
    anomalies, causes, compare, history, ingest, metrics, normalize, package, portfolio, quality, report,
)
from marginlens.session import ensure_checkpoint_dir, stored
from marginlens.sources.tables import Tables

RUN = ["marketplace", "period"]


class Pipeline:
    """All derived tables of one set of input tables.

    `target` limits the runs to one month or each shop's latest (see
    `ingest.pair_lenses`); `force` re-does runs already in the ledger.
    """

    def __init__(self, spark: SparkSession, tables: Tables, settings: Settings = DEFAULTS,
                 target: str | None = None, force: bool = False, materialize: bool = True,
                 history_scope: str = "checked", history_from: "Pipeline | history.StoredHistory | None" = None):
        self.spark = spark
        self.t = tables
        self.s = settings
        self.target = target
        self.force = force
        self.materialize = materialize
        # "checked": every run that passes both anchor checks enters history;
        # "complete": only runs whose package the job writes (the monthly job).
        self.history_scope = history_scope
        # Where trailing rules read history from; a month-targeted job reads the
        # history of all months (it only ever looks strictly backwards).
        self.history_from = history_from
        if materialize:
            ensure_checkpoint_dir(spark)

    def _hub(self, df: DataFrame) -> DataFrame:
        """Store a table that many outputs share (see `session.stored`)."""
        return stored(df) if self.materialize else df

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kw) -> "Pipeline":
        return cls(spark, Tables.load(spark, data_dir), **kw)

    # Tables that depend only on the input, not on target, force or history scope.
    SHARED = (
        "workbook_catalog", "file_periods", "classify_lens", "sheet_inventory", "validate_file_periods",
        "column_audit", "collapsed", "month_data", "unpivot_summary", "file_month_totals", "summary_period_files",
        "bad_date_files", "accepted_sku_files",
    )

    # Those of them that hold only the chosen files once a target is set.
    CHOSEN = ("collapsed", "month_data", "unpivot_summary", "file_month_totals")

    # Tables that depend on the run set (target) but not on force or history.
    SAME_RUNS = (
        "pair_lenses", "runs", "role_rows", "summary_by_role", "sku_economics", "segment_thresholds",
        "economics_with_thresholds", "aligned", "materiality_gate", "deltas_gate", "structural_movers",
        "cost_bridge_lines", "cost_bridge_reconcile", "revenue_bridge", "channel_kpis", "anchor_check_catalog",
        "anchor_check_active", "anchor_failures", "run_status", "diagnostic_totals", "dq_report", "sku_comparisons",
    )

    def variant(self, pairs: DataFrame | None = None, **options) -> "Pipeline":
        """The same input with other run options, reusing the tables that do not depend on them.

        `tables` may bring another run ledger.  `pairs`, rows like those of `pair_lenses`, sets
        which files make up which runs.
        """
        kw = dict(settings=self.s, target=self.target, force=self.force, materialize=self.materialize,
                  history_scope=self.history_scope, history_from=self.history_from)
        kw.update(options)
        other = Pipeline(self.spark, kw.pop("tables", self.t), **kw)
        shared = self.SHARED + (self.SAME_RUNS if pairs is None and other.target == self.target else ())
        if self.target and other.target != self.target:
            shared = tuple(name for name in shared if name not in self.CHOSEN)
        for name in shared:
            other.__dict__[name] = getattr(self, name)
        if pairs is not None:
            other.pair_lenses = other._hub(pairs)
        return other

    # -- files -----------------------------------------------------------------
    @cached_property
    def workbook_catalog(self) -> DataFrame:
        return ingest.workbook_catalog(self.t.pl_files)

    @cached_property
    def file_periods(self) -> DataFrame:
        return ingest.file_periods(self.workbook_catalog, self.t.pl_files)

    @cached_property
    def classify_lens(self) -> DataFrame:
        return self._hub(ingest.classify_lens(self.file_periods))

    @cached_property
    def sheet_inventory(self) -> DataFrame:
        t = self.t
        return ingest.sheet_inventory(self.classify_lens, t.sheet_list, t.sku_sheet, t.summary_cells, t.diagnostic_rows)

    @cached_property
    def validate_file_periods(self) -> DataFrame:
        return self._hub(ingest.validate_file_periods(
            self.classify_lens, ingest.usable_files(self.t.sheet_list), self.t.summary_cells))

    @cached_property
    def column_audit(self) -> DataFrame:
        return self._hub(ingest.column_audit(self.t.sheet_list))

    @cached_property
    def pair_lenses(self) -> DataFrame:
        return self._hub(ingest.pair_lenses(self.validate_file_periods, self.target))

    @cached_property
    def runs(self) -> DataFrame:
        """One row per run: lens flags, source paths and file ids."""
        return self._hub(ingest.run_lenses(self.pair_lenses))

    @cached_property
    def lenses(self) -> DataFrame:
        """One row per run and present lens."""
        return self.pair_lenses.select(*RUN, "lens", "baseline_period")

    def pending_runs(self, force: bool | None = None) -> DataFrame:
        return ingest.pending_runs(self.pair_lenses, self.t.run_ledger, self.force if force is None else force)

    def _chosen(self, rows: DataFrame) -> DataFrame:
        """Rows of the files that a job for one month needs; all rows if it does every month."""
        return rows.join(self.pair_lenses.select("file_id"), "file_id", "left_semi") if self.target else rows

    # -- month data ------------------------------------------------------------
    @cached_property
    def parse_period(self) -> DataFrame:
        return normalize.parse_period(self.t.sku_sheet)

    @cached_property
    def clean_sku_rows(self) -> DataFrame:
        return normalize.clean_sku_rows(self.t.sku_sheet)

    @cached_property
    def collapsed(self) -> DataFrame:
        """Not stored: each use reads and parses only the columns of the sheet that it needs."""
        return normalize.collapse_skus(self._chosen(self.t.sku_sheet), self.column_audit, self.bad_date_files)

    @cached_property
    def normalize_skus(self) -> DataFrame:
        return normalize.normalize_skus(self.collapsed)

    @cached_property
    def month_data(self) -> DataFrame:
        """The columns of the month data that most outputs share."""
        return self._hub(self.normalize_skus.select("file_id", "period", "sku", *normalize.SHARED_COLUMNS))

    @cached_property
    def duplicate_key_stats(self) -> DataFrame:
        return normalize.duplicate_key_stats(self.collapsed)

    @cached_property
    def unpivot_summary(self) -> DataFrame:
        return self._hub(normalize.unpivot_summary(self._chosen(self.t.summary_cells)))

    @cached_property
    def period_totals(self) -> DataFrame:
        return normalize.period_totals(self.normalize_skus)

    @cached_property
    def file_month_totals(self) -> DataFrame:
        return self._hub(compare.file_month_totals(self.month_data))

    @cached_property
    def resolve_sources(self) -> DataFrame:
        return normalize.resolve_sources(self.runs)

    @cached_property
    def role_rows(self) -> DataFrame:
        return self._hub(normalize.role_rows(self.resolve_sources, self.month_data))

    @cached_property
    def full_role_rows(self) -> DataFrame:
        """`role_rows` with every column of the month data."""
        return normalize.role_rows(self.resolve_sources, self.normalize_skus)

    @cached_property
    def current_rows(self) -> DataFrame:
        return self.role_rows.where(F.col("role") == "current")

    @cached_property
    def active_skus(self) -> DataFrame:
        return normalize.active_skus(self.role_rows)

    @cached_property
    def role_summary(self) -> DataFrame:
        return normalize.role_summary(self.resolve_sources, self.unpivot_summary)

    @cached_property
    def summary_by_role(self) -> DataFrame:
        return self._hub(compare.summary_by_role(self.role_summary))

    # -- metrics ---------------------------------------------------------------
    @cached_property
    def sku_economics(self) -> DataFrame:
        return self._hub(metrics.sku_economics(self.current_rows))

    @cached_property
    def breakeven_roas(self) -> DataFrame:
        return metrics.breakeven_roas(self.sku_economics)

    @cached_property
    def sku_ranks(self) -> DataFrame:
        return metrics.sku_ranks(self.sku_economics)

    @cached_property
    def segment_thresholds(self) -> DataFrame:
        return self._hub(metrics.segment_thresholds(self.sku_economics))

    @cached_property
    def economics_with_thresholds(self) -> DataFrame:
        return self._hub(metrics.with_thresholds(self.sku_economics, self.segment_thresholds)
                         .withColumn("segment", metrics.segment_expr()))

    @cached_property
    def sku_segments(self) -> DataFrame:
        return self.economics_with_thresholds.select(*RUN, "sku", "segment")

    @cached_property
    def segment_counts(self) -> DataFrame:
        return metrics.segment_counts(self.sku_segments)

    # -- comparisons -----------------------------------------------------------
    @cached_property
    def anchor_check_catalog(self) -> DataFrame:
        return compare.anchor_check_catalog(self.runs, self.file_month_totals, self.s.anchor_tolerance)

    @cached_property
    def anchor_check_active(self) -> DataFrame:
        return compare.anchor_check_active(self.runs, self.file_month_totals, self.s.anchor_tolerance)

    @cached_property
    def anchor_failures(self) -> DataFrame:
        return compare.anchor_failures(self.anchor_check_catalog, self.anchor_check_active)

    @cached_property
    def aligned(self) -> DataFrame:
        flags = self.runs.select(*RUN, "has_mom", "has_yoy")
        return self._hub(compare.align_roles(self.active_skus).join(flags, RUN))

    @cached_property
    def sku_deltas(self) -> DataFrame:
        return compare.sku_deltas(self.aligned)

    @cached_property
    def lens_aligned(self) -> DataFrame:
        return compare.lens_rows(self.aligned)

    @cached_property
    def revenue_bridge(self) -> DataFrame:
        return self._hub(compare.revenue_bridge(self.lens_aligned, self.lenses, self.s.revenue_tolerance))

    @cached_property
    def cost_bridge_lines(self) -> DataFrame:
        return self._hub(compare.cost_bridge_lines(self.lenses, self.summary_by_role))

    @cached_property
    def cost_bridge_reconcile(self) -> DataFrame:
        return self._hub(compare.cost_bridge_reconcile(
            self.lenses, self.cost_bridge_lines, self.summary_by_role, self.s.cost_bridge_threshold))

    @cached_property
    def materiality_gate(self) -> DataFrame:
        return self._hub(compare.materiality_gate(
            self.runs, self.summary_by_role, self.aligned, self.s.gate_floor, self.s.gate_share))

    @cached_property
    def structural_movers(self) -> DataFrame:
        return self._hub(compare.structural_movers(self.sku_deltas, self.materiality_gate))

    @cached_property
    def sku_profit_causes(self) -> DataFrame:
        return causes.sku_profit_causes(self.full_role_rows)

    @cached_property
    def renamed_skus(self) -> DataFrame:
        chosen = self.normalize_skus.join(self.pair_lenses.select("file_id", "marketplace").distinct(), "file_id")
        return causes.renamed_skus(self.sku_deltas, causes.same_items(chosen))

    @cached_property
    def lifecycle_counts(self) -> DataFrame:
        return compare.lifecycle_counts(self.sku_deltas, self.lenses)

    @cached_property
    def compare_all_months(self) -> DataFrame:
        month_data = self.active_skus.where(F.col("role") == "current").select(
            *RUN, "sku", "units", "gross", "profit")
        return compare.compare_all_months(month_data)

    # -- anomaly rules ---------------------------------------------------------
    @cached_property
    def deltas_gate(self) -> DataFrame:
        return self._hub(anomalies.with_gate(self.sku_deltas, self.materiality_gate))

    @cached_property
    def flags(self) -> dict[str, DataFrame]:
        """Every rule's flags, keyed by the rule's query name."""
        s = self.s
        f = {
            "flag_confirmed_decline": anomalies.flag_confirmed_decline(self.deltas_gate),
            "flag_lens_divergence": anomalies.flag_lens_divergence(self.structural_movers),
            "flag_quiet_yoy_decline": anomalies.flag_quiet_yoy_decline(self.deltas_gate),
            "flag_channel_erosion": anomalies.flag_channel_erosion(
                self.cost_bridge_reconcile, self.revenue_bridge, self.materiality_gate),
            "flag_sku_erosion": anomalies.flag_sku_erosion(self.deltas_gate),
            "flag_channel_ad_efficiency": anomalies.flag_channel_ad_efficiency(
                self.cost_bridge_lines, self.cost_bridge_reconcile, self.materiality_gate),
            "flag_pause_ads": anomalies.flag_pause_ads(self.economics_with_thresholds),
            "flag_ad_concentration": anomalies.flag_ad_concentration(
                self.sku_economics, self.deltas_gate, self.runs, s.ad_share_threshold),
            "flag_high_gross_low_margin": anomalies.flag_high_gross_low_margin(self.economics_with_thresholds),
            "flag_cost_setup_error": anomalies.flag_cost_setup_error(self.current_rows),
            "flag_margin_below_trailing": anomalies.flag_margin_below_trailing(
                self.sku_economics, self.trailing_means, self.materiality_gate),
            "flag_ad_above_trailing": anomalies.flag_ad_above_trailing(
                self.sku_economics, self.trailing_means, self.materiality_gate),
        }
        f["flag_low_volume"] = anomalies.flag_low_volume(
            anomalies.sku_scope_flags(f), self.sku_economics, s.low_volume_units)
        return f

    @cached_property
    def detect_anomalies(self) -> DataFrame:
        """All flags; the small-sample caution (rule H) builds on the stored ones of the other rules."""
        others = {name: df for name, df in self.flags.items() if name != "flag_low_volume"}
        found = self._hub(anomalies.detect_anomalies(others))
        low = anomalies.flag_low_volume(found.where("not is_channel"), self.sku_economics, self.s.low_volume_units)
        return found.unionByName(self._hub(anomalies.detect_anomalies({"flag_low_volume": low})))

    @cached_property
    def anomaly_rollup(self) -> DataFrame:
        return anomalies.anomaly_rollup(self.detect_anomalies, self.resolve_sources.select(*RUN).distinct())

    @cached_property
    def grouped_anomalies(self) -> DataFrame:
        return anomalies.grouped_anomalies(self.detect_anomalies)

    # -- run outcome and history -------------------------------------------------
    @cached_property
    def run_status(self) -> DataFrame:
        """Per run: which check, if any, stops it before its package is written."""
        files = self.pair_lenses.select(*RUN, "file_id")
        accepted = self.accepted_sku_files.withColumn("sku_ok", F.lit(True))
        summary = self.summary_period_files.withColumn("summary_ok", F.lit(True))
        per_run = (
            files.join(accepted, "file_id", "left").join(summary, "file_id", "left")
            .groupBy(*RUN).agg(
                F.min(F.coalesce("sku_ok", F.lit(False)).cast("int")).alias("sku_ok"),
                F.min(F.coalesce("summary_ok", F.lit(False)).cast("int")).alias("summary_ok"),
            )
        )
        failed = self.anchor_failures.withColumn("anchor_fail", F.lit(True))
        kpis = self.channel_kpis.select(*RUN).withColumn("has_kpis", F.lit(True))
        return self._hub(
            self.runs.join(per_run, RUN).join(failed, RUN, "left").join(kpis, RUN, "left")
            .select(
                *RUN, "has_mom", "has_yoy", "mom_source", "yoy_source",
                (F.col("sku_ok") == 1).alias("sku_ok"), (F.col("summary_ok") == 1).alias("summary_ok"),
                F.coalesce("anchor_fail", F.lit(False)).alias("anchor_fail"),
                F.coalesce("has_kpis", F.lit(False)).alias("has_kpis"),
            )
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """Outcome of every run: the first check that stops it, else complete."""
        done = (self.t.run_ledger.where(F.col("status") == "complete").select(*RUN).distinct()
                .withColumn("done", F.lit(True)))
        outcome = (
            F.when(F.lit(not self.force) & F.coalesce(F.col("done"), F.lit(False)), "skipped")
            .when(~F.col("sku_ok"), "bad_sku_sheet")
            .when(~F.col("summary_ok"), "bad_summary")
            .when(F.col("anchor_fail"), "anchor_mismatch")
            .when(~F.col("has_kpis"), "no_channel_metrics")
            .otherwise("complete")
        )
        return self._hub(self.run_status.join(done, RUN, "left").select(
            *RUN, outcome.alias("outcome"), "mom_source", "yoy_source"))

    @cached_property
    def recorded_runs(self) -> DataFrame:
        """Runs that enter history (see `history_scope`)."""
        if self.history_scope == "complete":
            return self.run_status.join(self.outcomes.where(F.col("outcome") == "complete").select(*RUN), RUN, "left_semi")
        return self.run_status.where(~F.col("anchor_fail"))

    @cached_property
    def accepted_sku_files(self) -> DataFrame:
        """Files whose SKU sheet has every required column and no unreadable date range, with or without SKUs."""
        return self.column_audit.where("ok").select("file_id").join(self.bad_date_files, "file_id", "left_anti")

    @cached_property
    def bad_date_files(self) -> DataFrame:
        return self._hub(normalize.rejected_sku_files(self.t.sku_sheet))

    @cached_property
    def summary_period_files(self) -> DataFrame:
        return normalize.summary_period_files(self.t.summary_cells)

    @cached_property
    def record_periods(self) -> DataFrame:
        return self._hub(history.sku_history_rows(self.sku_economics, self.recorded_runs))

    @cached_property
    def channel_line_history(self) -> DataFrame:
        return history.channel_history_rows(self.role_summary, self.recorded_runs)

    def run_history(self, ingested_at=None) -> DataFrame:
        return history.run_history_rows(self.recorded_runs, ingested_at)

    @cached_property
    def _history(self) -> "Pipeline | history.StoredHistory":
        return self.history_from if self.history_from is not None else self

    @cached_property
    def trailing_periods(self) -> DataFrame:
        return history.trailing_periods(self._history.run_history(), self.runs, self.s.trailing_n)

    @cached_property
    def sku_history(self) -> DataFrame:
        return history.sku_history(self._history.record_periods, self.sku_economics, self.s.trailing_n)

    def channel_history(self, line_item: str | None = None) -> DataFrame:
        return history.channel_history(self._history.channel_line_history, self.trailing_periods, line_item)

    @cached_property
    def trailing_means(self) -> DataFrame:
        return self._hub(history.trailing_means(self.sku_economics, self.sku_history))

    @cached_property
    def sku_trend_series(self) -> DataFrame:
        return history.sku_trend_series(self._history.record_periods)

    @cached_property
    def sku_trend_figures(self) -> DataFrame:
        return history.sku_trend_figures(self._history.record_periods, self.materiality_gate)

    @cached_property
    def package_trends(self) -> DataFrame:
        """The package's trend table: the series with the figures of each month, all from history."""
        past = self._history
        figures = history.sku_trend_figures(
            past.record_periods, history.recorded_gates(past.channel_line_history, past.record_periods),
            "period_start", "period_end", "theme", "units", "gross", "profit", "profit_margin_pct")
        trends = history.sku_trend_series(figures, "trailing_3m_profit", "trailing_6m_avg_units", "trend_direction")
        keys = ["marketplace", "sku", "period_end"]
        return trends.select(*keys, *[c for c in trends.columns if c not in keys])

    @cached_property
    def top_trend_series(self) -> DataFrame:
        return history.top_trend_series(self.sku_trend_series, self.s.trend_top_n)

    @cached_property
    def theme_seasonality(self) -> DataFrame:
        return history.theme_seasonality(self._history.record_periods)

    # -- data quality ------------------------------------------------------------
    @cached_property
    def diagnostic_sheets(self) -> DataFrame:
        return quality.period_sheets(self.t.sheet_list)

    @cached_property
    def usable_diagnostics(self) -> DataFrame:
        return quality.usable_rows(self.t.diagnostic_rows)

    @cached_property
    def diagnostic_totals(self) -> DataFrame:
        return self._hub(quality.diagnostic_totals(self.pair_lenses, self.diagnostic_sheets, self.usable_diagnostics))

    def _sheet_args(self):
        return self.pair_lenses, self.diagnostic_sheets, self.usable_diagnostics, self.diagnostic_totals

    @cached_property
    def dq_unmapped_ads(self) -> DataFrame:
        return quality.dq_unmapped_ads(*self._sheet_args())

    @cached_property
    def dq_canceled_shipping(self) -> DataFrame:
        return quality.dq_canceled_shipping(*self._sheet_args())

    @cached_property
    def dq_orders_without_payout(self) -> DataFrame:
        return quality.dq_orders_without_payout(*self._sheet_args(), self.role_summary, self.s.unsettled_share)

    @cached_property
    def dq_unmapped_payout(self) -> DataFrame:
        return quality.dq_unmapped_payout(*self._sheet_args())

    @cached_property
    def dq_ad_mapping_gap(self) -> DataFrame:
        return quality.dq_ad_mapping_gap(self.summary_by_role)

    @cached_property
    def dq_unsettled_referral_fee(self) -> DataFrame:
        return quality.dq_unsettled_referral_fee(self.summary_by_role, self.dq_orders_without_payout)

    @cached_property
    def dq_unallocated_credit(self) -> DataFrame:
        return quality.dq_unallocated_credit(self.summary_by_role, self.runs)

    @cached_property
    def dq_bridge_residual(self) -> DataFrame:
        return quality.dq_bridge_residual(self.cost_bridge_reconcile)

    @cached_property
    def dq_report(self) -> DataFrame:
        return self._hub(quality.dq_report(
            [self.dq_unmapped_ads, self.dq_canceled_shipping, self.dq_orders_without_payout, self.dq_unmapped_payout],
            [self.dq_ad_mapping_gap, self.dq_unsettled_referral_fee, self.dq_unallocated_credit, self.dq_bridge_residual],
        ))

    @cached_property
    def dq_export(self) -> DataFrame:
        return quality.dq_export(self.dq_report)

    @cached_property
    def raw_package_conflicts(self) -> DataFrame:
        return self._hub(quality.raw_package_conflicts(
            self.channel_kpis, self.full_role_rows.where(F.col("role") == "current")))

    # -- package -----------------------------------------------------------------
    @cached_property
    def channel_kpis(self) -> DataFrame:
        return self._hub(package.channel_kpis(self.summary_by_role))

    @cached_property
    def channel_lens_changes(self) -> DataFrame:
        return package.channel_lens_changes(self.summary_by_role, self.lenses)

    @cached_property
    def bridge_shares(self) -> DataFrame:
        return package.bridge_shares(self.cost_bridge_lines, self.cost_bridge_reconcile)

    @cached_property
    def sku_metrics_export(self) -> DataFrame:
        return package.sku_metrics_export(metrics.with_breakeven_roas(self.economics_with_thresholds))

    @cached_property
    def sku_comparisons(self) -> DataFrame:
        return self._hub(package.sku_comparisons(self.sku_deltas, self.materiality_gate, self.sku_economics))

    def anomaly_export(self, has_context: bool = False) -> DataFrame:
        return package.anomaly_export(self.detect_anomalies, self.sku_economics, has_context)

    @cached_property
    def run_metadata(self) -> DataFrame:
        return package.run_metadata(self.runs, self.t.shops)

    def package_parts(self, has_context: bool = False) -> dict[str, DataFrame]:
        """Every per-run component of the package, keyed by component name."""
        return {
            "channel_metrics": package.channel_metrics(self.channel_kpis, self.channel_lens_changes, self.bridge_shares),
            "sku_metrics_current": self.sku_metrics_export,
            "sku_comparisons_mom": self.sku_comparisons.where(F.col("lens") == "mom"),
            "sku_comparisons_yoy": self.sku_comparisons.where(F.col("lens") == "yoy"),
            "anomaly_flags": self.anomaly_export(has_context),
            "data_quality_warnings": self.dq_export,
            "run_metadata": self.run_metadata,
        }

    @cached_property
    def package_components(self) -> DataFrame:
        parts = self.package_parts()
        counted = {k: parts[k] for k in ("sku_metrics_current", "sku_comparisons_mom", "sku_comparisons_yoy",
                                         "anomaly_flags", "data_quality_warnings")}
        trend_counts = package.trend_rows_through(self.sku_trend_series, self.runs)
        return self._hub(package.package_components(self.channel_kpis, self.runs, counted, trend_counts))

    # -- report ------------------------------------------------------------------
    @cached_property
    def winners_losers(self) -> DataFrame:
        return report.winners_losers(self.sku_comparisons, self.s.winners_n)

    @cached_property
    def top_profit_skus(self) -> DataFrame:
        return report.top_profit_skus(self.sku_metrics_export, self.s.top_profit_n)

    @cached_property
    def loss_makers(self) -> DataFrame:
        return report.loss_makers(self.sku_metrics_export)

    @cached_property
    def ranked_lens_disagreements(self) -> DataFrame:
        return report.ranked_lens_disagreements(self.sku_comparisons, self.s.disagreements_n)

    @cached_property
    def consistency_audit(self) -> DataFrame:
        return report.consistency_audit(self.channel_kpis, self.channel_lens_changes, self.s.audit_tolerance)

    def package_audit(self, has_context: bool = False) -> DataFrame:
        return report.package_audit(self.package_components, self.run_metadata, has_context)

    @cached_property
    def annotate_findings(self) -> DataFrame:
        return report.annotate_findings(self.dq_export, self.anomaly_export())

    @cached_property
    def waterfall_steps(self) -> DataFrame:
        return report.waterfall_steps(self.bridge_shares, self.channel_lens_changes, self.channel_kpis)

    # -- portfolio ---------------------------------------------------------------
    @cached_property
    def portfolio_kpis(self) -> DataFrame:
        totals = (
            self.summary_by_role.join(self.channel_kpis.select(*RUN), RUN, "left_semi")
            .groupBy(*RUN).agg(
                F.max(F.when(F.col("line_item") == "Total Gross Sale", F.col("current_value"))).alias("gross"),
                F.max(F.when(F.col("line_item") == "Total Profit", F.col("current_value"))).alias("profit"),
            )
        )
        return portfolio.portfolio_kpis(totals, self.t.shops, self.detect_anomalies)

    @cached_property
    def segment_migration(self) -> DataFrame:
        return portfolio.segment_migration(self.sku_segments)

    @cached_property
    def persistent_flags(self) -> DataFrame:
        return portfolio.persistent_flags(self.detect_anomalies, self.runs)

    @cached_property
    def restatement_changes(self) -> DataFrame:
        return portfolio.restatement_changes(self.validate_file_periods, self.pair_lenses, self.normalize_skus)

    @cached_property
    def month_revisions(self) -> DataFrame:
        return portfolio.month_revisions(self.validate_file_periods, self.t.pl_files, self.period_totals)
