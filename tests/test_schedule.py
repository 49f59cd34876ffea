"""Replayed monthly jobs against a plain loop over job dates; what they store agrees with it."""

import datetime as dt

from marginlens import queries
from marginlens.plans import jobs
from marginlens.plans.pipeline import Pipeline
from marginlens.plans.schedule import scheduled_monthly_runs
from marginlens.streaming.arrival import file_facts


def next_month(day):
    return dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)


def outcome(files):
    """What the checks say about the chosen files of a run, by lens."""
    if not all(f.sku_ok for f in files.values()):
        return "bad_sku_sheet"
    if not all(f.summary_ok for f in files.values()):
        return "bad_summary"
    if len(files) == 2:
        a, b = files.values()
        if any(abs(a[c] - b[c]) > 0.01 for c in ("gross", "profit", "active_gross", "active_profit", "active_units")):
            return "anchor_mismatch"
    return "complete" if files.get("mom", files.get("yoy")).kpi_ok else "no_channel_metrics"


def replay(facts, modified):
    """One job after the other, each with the ledger and history that earlier ones left."""
    done, rows, day = {}, {}, next_month(min(modified.values()))
    while day <= next_month(max(modified.values())):
        seen = [f for f in facts if modified[f.file_id] < dt.datetime(day.year, day.month, 1)]
        for shop, period in sorted({(f.marketplace, f.period) for f in seen} - set(done)):
            files = {}
            for f in sorted((f for f in seen if (f.marketplace, f.period) == (shop, period)), key=lambda f: f.path):
                files.setdefault(f.lens, f)
            months = sorted(m for s, m in done if s == shop and m < period)[-3:]
            found = outcome(files)
            jobs_so_far = rows[shop, period][1] + 1 if (shop, period) in rows else 1
            paths = [files[lens].path if lens in files else None for lens in ("mom", "yoy")]
            rows[shop, period] = (day, jobs_so_far, found, *paths, months)
            if found == "complete":
                done[shop, period] = day
        day = next_month(day)
    return rows, done


def test_replay_matches_a_loop_over_jobs(spark, data_root):
    p = Pipeline.from_dir(spark, f"{data_root}/sf0.001")
    # Invented delays: every fifth workbook comes months late, so later months complete first.
    late = "if(file_id % 5 = 0, modified_at + make_interval(0, int(file_id % 4) + 2), modified_at)"
    p.t.pl_files = p.t.pl_files.selectExpr("* except (modified_at)", f"{late} as modified_at").checkpoint()
    root = queries.job_root(spark, "schedule-test")
    found = {(r[0], r[1]): tuple(r)[2:] for r in scheduled_monthly_runs(p, root).collect()}
    expected, done = replay(file_facts(p).collect(), {r.file_id: r.modified_at for r in p.t.pl_files.collect()})
    assert found == expected and any(r[1] > 1 for r in found.values())
    ledger = jobs.read_ledger(spark, root).collect()
    assert {(r.marketplace, r.period): r.generated_at.date() for r in ledger} == done
    assert {(r.marketplace, r.period_start) for r in jobs.read_history(spark, root).run_records.collect()} == set(done)
    assert {(r.marketplace, r.period) for r in jobs.read_package(spark, root, "run_metadata").collect()} == set(done)
