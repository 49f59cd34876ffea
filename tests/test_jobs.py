"""What jobs write is what later jobs and reports read back."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marginlens import queries
from marginlens.plans import jobs
from marginlens.plans.pipeline import Pipeline

RUN = ["marketplace", "period"]
LEDGER_ROW = ("US", dt.date(2026, 4, 1), "complete", dt.datetime(2026, 5, 9), "old", None, "1.0.0")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def package(spark, sf001):
    p = queries.pipeline(spark, sf001)
    root = queries.job_root(spark, "package-test")
    jobs.write_package(p, root)
    return p, root


def test_every_component_reads_back_as_written(spark, package):
    p, root = package
    for name, written in p.package_parts().items():
        expected = written.join(p.channel_kpis.select(*RUN), RUN, "left_semi")
        back = jobs.read_package(spark, root, name)
        assert not back.isEmpty(), name
        assert same(back.select(*expected.columns), expected), name


def test_trends_are_stored_once(spark, package):
    p, root = package
    shops = p.channel_kpis.select("marketplace").distinct()
    expected = p.sku_trend_series.join(shops, "marketplace", "left_semi")
    assert same(jobs.read_package(spark, root, jobs.TRENDS).select(*expected.columns), expected)


def test_report_inputs_have_one_document_per_written_run(spark, package):
    p, root = package
    assert same(jobs.report_inputs(spark, root).select(*RUN), p.channel_kpis.select(*RUN))


def test_files_do_not_grow_with_the_number_of_runs(package):
    _, root = package
    tables = [os.path.join(root, kind, name) for kind in ("csv", "json", "parquet") for name in os.listdir(os.path.join(root, kind))]
    assert len(tables) == len(jobs.COMPONENTS)
    for table in [*tables, os.path.join(root, "manifest")]:
        assert not [entry.name for entry in os.scandir(table) if entry.is_dir()], table


def test_a_later_write_replaces_a_run_in_the_package(spark, package):
    p, _ = package
    root = queries.job_root(spark, "package-twice")
    jobs.write_package(p, root)
    before = jobs.read_manifest(spark, root).checkpoint()
    again = p.channel_kpis.select(*RUN).orderBy(*RUN).limit(1).checkpoint()
    jobs.write_package(p, root, again)
    after = jobs.read_manifest(spark, root)
    assert same(after.drop("write_id"), before.drop("write_id"))
    assert same(after.join(before, [*RUN, "write_id"], "left_anti").select(*RUN).distinct(), again)
    assert jobs.read_package(spark, root, "channel_metrics").count() == p.channel_kpis.count()


def test_recording_again_replaces_history(spark, sf001):
    p = queries.pipeline(spark, sf001)
    root = queries.job_root(spark, "history-test")
    jobs.record_history(p, root, p.recorded_runs)
    jobs.record_history(p, root, p.recorded_runs.limit(2))
    stored = jobs.read_history(spark, root)
    assert same(stored.record_periods, p.record_periods)
    assert same(stored.channel_line_history, p.channel_line_history)
    assert stored.run_history().count() == p.recorded_runs.count()


def test_second_job_skips_what_the_first_completed(spark, data_root):
    data, root = f"{data_root}/sf0.001", queries.job_root(spark, "twice")

    def outcomes():
        done = jobs.monthly_package_run(Pipeline.from_dir(spark, data, target="latest"), root)
        return {(r.marketplace, r.period): r.outcome for r in done.collect()}

    first, second = outcomes(), outcomes()
    assert "complete" in first.values()
    assert second == {k: "skipped" if v == "complete" else v for k, v in first.items()}
    assert jobs.read_ledger(spark, root).count() == list(first.values()).count("complete")


def test_record_written_now_wins_over_a_later_clock(spark):
    ledger = spark.createDataFrame([LEDGER_ROW], jobs.LEDGER)
    written = ledger.select(*RUN, F.lit("new").alias("mom_source"), "yoy_source")
    new = jobs.ledger_records(written, F.lit("2026-05-01 00:00:00"))
    assert [r.mom_source for r in jobs.latest_records(ledger, new).collect()] == ["new"]


def test_staging_judges_files_once(spark, sf001):
    p = queries.pipeline(spark, sf001)
    judged = jobs.ingest_quarantine(p)
    kept = jobs.write_staging(p, judged, queries.job_root(spark, "staging-test"))
    assert same(kept, judged)
    shared = spark.conf.get("spark.checkpoint.dir")
    assert all(shared in path for path in kept.inputFiles())
