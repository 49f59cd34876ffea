"""Recorded history and trailing windows over it.

"Last n" always means the last n *recorded* months strictly before a run, not
n calendar months.  Instead of joining every run with every earlier record
(all pairs per shop), records and the runs that ask for them are put in one
stream per key, numbered by a running count, and each run joins exactly the n
record numbers it needs.  Windows are keyed by (marketplace, sku) for SKU
history, which holds one row per recorded month, so no window grows with a
shop's size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.config import DEFAULTS, SCHEMA_VERSION, TOTAL_PROFIT
from marginlens.functions.parsing import round_half_even, round_half_up

RUN = ["marketplace", "period"]
MONEY = "decimal(18,2)"
RATIO = "decimal(18,4)"

SKU_HISTORY = (
    "marketplace string, period_start date, period_end date, sku string, theme string, units bigint, "
    f"gross {MONEY}, profit {MONEY}, profit_margin_pct {RATIO}, ad_cost {MONEY}"
)
CHANNEL_HISTORY = f"marketplace string, month date, line_item string, value {MONEY}"
RUN_HISTORY = (
    "marketplace string, period_start date, period_end date, source_file string, ingested_at timestamp, "
    "package_schema_version string"
)


@dataclass
class StoredHistory:
    """What earlier jobs recorded: SKU metrics, summary lines and one record per run."""

    record_periods: DataFrame
    channel_line_history: DataFrame
    run_records: DataFrame

    def run_history(self) -> DataFrame:
        return self.run_records


def sku_history_rows(economics: DataFrame, recorded_runs: DataFrame) -> DataFrame:
    """SKU history of recorded runs: rounded half to even, costs signed as costs."""
    return economics.join(recorded_runs.select(*RUN), RUN, "left_semi").select(
        "marketplace",
        F.col("period").alias("period_start"),
        F.last_day("period").alias("period_end"),
        "sku", "theme",
        F.bround("units", 0).cast("long").alias("units"),
        round_half_even(F.col("gross"), 2, MONEY).alias("gross"),
        round_half_even(F.col("profit"), 2, MONEY).alias("profit"),
        round_half_even(F.col("profit_margin_pct"), 4, RATIO).alias("profit_margin_pct"),
        round_half_even(-F.col("ad_spend"), 2, MONEY).alias("ad_cost"),
    )


def channel_history_rows(role_summary: DataFrame, recorded_runs: DataFrame) -> DataFrame:
    """Current-month summary lines of recorded runs, at 2 decimals, nulls kept."""
    return (
        role_summary.where(F.col("role") == "current")
        .join(recorded_runs.select(*RUN), RUN, "left_semi")
        .select(
            "marketplace", F.col("period").alias("month"), "line_item",
            round_half_even(F.col("value"), 2, MONEY).alias("value"),
        )
    )


def run_history_rows(recorded_runs: DataFrame, ingested_at: F.Column | None = None) -> DataFrame:
    """One record per recorded run: month bounds, source files, ingest time, schema version."""
    ts = ingested_at if ingested_at is not None else F.current_timestamp()
    return recorded_runs.select(
        "marketplace",
        F.col("period").alias("period_start"),
        F.last_day("period").alias("period_end"),
        F.concat_ws(" + ", "mom_source", "yoy_source").alias("source_file"),
        ts.alias("ingested_at"),
        F.lit(SCHEMA_VERSION).alias("package_schema_version"),
    )


def _numbered(records: DataFrame, probes: DataFrame, key: list[str], n: int) -> tuple[DataFrame, DataFrame]:
    """Number records per key by time, and give each probe the record numbers it needs.

    `records` and `probes` both carry `key` and a `t` date.  A probe at time t
    needs the n latest records with time < t: numbers k-n+1 .. k, where k is
    the count of records before it.  Returns (records with `seq`, probe wants
    with `seq` and `lag`).
    """
    stream = (
        records.select(*key, "t", F.lit(1).alias("is_rec"))
        .unionByName(probes.select(*key, "t", F.lit(0).alias("is_rec")))
    )
    # Probes sort before records of the same time, so a record of the probe's
    # own month is never counted as earlier.
    w = Window.partitionBy(*key).orderBy("t", "is_rec").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = stream.withColumn("k", F.sum("is_rec").over(w))
    numbered = counted.where("is_rec = 1").select(*key, "t", F.col("k").alias("seq"))
    wants = (
        counted.where("is_rec = 0")
        .where(F.col("k") >= 1)
        .select(*key, F.col("t").alias("probe_t"), "k",
                F.explode(F.sequence(F.greatest(F.lit(1), F.col("k") - (n - 1)), F.col("k"))).alias("seq"))
        .withColumn("lag", (F.col("k") - F.col("seq") + 1).cast("int"))
    )
    return numbered, wants


def trailing_periods(run_records: DataFrame, runs: DataFrame, n: int = 3) -> DataFrame:
    """Per run: the last n recorded months of its shop strictly before it, oldest first."""
    recs = run_records.select("marketplace", F.col("period_start").alias("t")).distinct()
    probes = runs.select("marketplace", F.col("period").alias("t")).distinct()
    numbered, wants = _numbered(recs, probes, ["marketplace"], n)
    got = (
        wants.join(numbered, ["marketplace", "seq"])
        .groupBy("marketplace", F.col("probe_t").alias("period"))
        .agg(F.sort_array(F.collect_list("t")).alias("months"))
    )
    return (
        runs.select(*RUN).distinct()
        .join(got, RUN, "left")
        .select(
            *RUN,
            F.coalesce("months", F.array().cast("array<date>")).alias("months"),
            F.lit(n).cast("int").alias("requested"),
        )
        .withColumn("available", F.size("months").cast("int"))
        .withColumn("sufficient", F.col("available") >= F.col("requested"))
    )


def sku_history(history: DataFrame, probes: DataFrame, n: int = 3) -> DataFrame:
    """Per run and SKU: that SKU's own n latest history rows before the run (lag 1 = latest)."""
    key, values = ["marketplace", "sku"], ["period_start", "units", "gross", "profit", "profit_margin_pct", "ad_cost"]
    asks = probes.select(*key, F.col("period").alias("t")).distinct()
    stream = history.select(*key, F.col("period_start").alias("t"), F.struct(*values).alias("record")).unionByName(
        asks, allowMissingColumns=True)
    # Probes sort before records of the same time, so a record of the probe's own month is never an earlier one.
    earlier = "ignore nulls over (partition by marketplace, sku order by t, record is not null)"
    latest = stream.select(*key, "t", "record", *[F.expr(f"lag(record, {i}) {earlier}").alias(f"lag_{i}") for i in range(1, n + 1)])
    rows = F.array(*[F.struct(F.lit(i).alias("lag"), F.col(f"lag_{i}").alias("record")) for i in range(n, 0, -1)])
    return latest.where("record is null").select("marketplace", F.col("t").alias("period"), "sku", F.inline(rows)).where(
        "record is not null").select("marketplace", "period", "sku", "lag", "record.*")


def known_months(records: DataFrame, probes: DataFrame, key: list[str], n: int = 3) -> DataFrame:
    """`probes` (key, period, job_date) with `latest`: their n latest records before the month, latest first.

    Only records (key, period_start, known_on, ...) that were known on the job's date count,
    so months that are completed late stay unseen by earlier jobs.  A key has one record a
    month, which bounds its list.
    """
    values = F.struct("period_start", *[c for c in records.columns if c not in [*key, "period_start"]])
    lists = records.groupBy(*key).agg(F.sort_array(F.collect_list(values), asc=False).alias("records"))
    seen = F.filter("records", lambda r: (r["period_start"] < F.col("period")) & (r["known_on"] <= F.col("job_date")))
    return probes.join(lists, key, "left").withColumn("latest", F.slice(seen, 1, n)).drop("records")


def trailing_means(economics: DataFrame, history_rows: DataFrame) -> DataFrame:
    """Per run and active SKU: plain means of its last n history rows, nulls ignored."""
    gross = F.col("gross").cast("double")
    ad_pct = F.when(gross != 0, -F.col("ad_cost").cast("double") / gross * 100)
    means = history_rows.groupBy(*RUN, "sku").agg(
        F.count(F.lit(1)).cast("int").alias("history_rows"),
        F.avg(F.col("profit_margin_pct").cast("double")).alias("trailing_margin_pct"),
        F.avg(ad_pct).alias("trailing_ad_pct"),
        F.avg(F.col("profit").cast("double")).alias("trailing_profit"),
        F.avg(F.col("units").cast("double")).alias("trailing_units"),
    )
    return economics.select(*RUN, "sku").join(means, [*RUN, "sku"], "left").select(
        *RUN, "sku", F.coalesce("history_rows", F.lit(0)).alias("history_rows"),
        "trailing_margin_pct", "trailing_ad_pct", "trailing_profit", "trailing_units",
    )


def channel_history(channel_rows: DataFrame, trailing: DataFrame, line_item: str | None = None) -> DataFrame:
    """Recorded channel lines of each run's trailing months, optionally one line item."""
    months = trailing.select(*RUN, F.explode("months").alias("month"))
    lines = channel_rows if line_item is None else channel_rows.where(F.col("line_item") == line_item)
    return months.join(lines, ["marketplace", "month"]).select(*RUN, "month", "line_item", "value")


def sku_trend_series(history: DataFrame, *more: str) -> DataFrame:
    """Every recorded SKU's monthly series, with series lengths, a thin-history mark and `more` columns of `history`."""
    per_sku = history.groupBy("marketplace", "sku").agg(F.count(F.lit(1)).cast("int").alias("series_len"))
    own = Window.partitionBy("marketplace", "sku")
    per_shop = (
        per_sku.groupBy("marketplace").agg(F.max("series_len").alias("max_series_len"))
        .join(
            history.select("marketplace", "period_start").distinct()
            .groupBy("marketplace").agg(F.count(F.lit(1)).alias("n_months")),
            "marketplace",
        )
        .select("marketplace", "max_series_len", (F.col("n_months") < 2).alias("thin"))
    )
    return (
        history.withColumn("series_len", F.count(F.lit(1)).over(own).cast("int")).join(per_shop, "marketplace")
        .select(
            "marketplace", "sku", F.date_format("period_start", "yyyy-MM").alias("period_label"),
            "period_end", "theme", "units", "gross", "profit", "profit_margin_pct",
            "series_len", F.col("max_series_len").cast("int").alias("max_series_len"), "thin", *more,
        )
    )


def recorded_gates(channel_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Each recorded month's materiality gate, from what history holds of it."""
    profit = records.groupBy("marketplace", F.col("period_start").alias("month")).agg(F.sum("profit").alias("skus"))
    total = channel_rows.where(F.col("line_item") == TOTAL_PROFIT).select("marketplace", "month", "value")
    base = F.coalesce(F.col("value"), F.col("skus")).cast("double")
    return profit.join(total, ["marketplace", "month"], "left").select(
        "marketplace", F.col("month").alias("period"), F.greatest(F.lit(DEFAULTS.gate_floor), DEFAULTS.gate_share * F.abs(base)).alias("gate"))


def sku_trend_figures(records: DataFrame, gates: DataFrame, *more: str) -> DataFrame:
    """Per recorded SKU month: profit of three months, mean units of six, and where profit is heading.

    Only recorded months up to this one count.  trend_change is how far a least-squares line
    through the profit of the latest six rises from the first of them to the last; a trend is one
    if that reaches the month's gate.  Sums are whole cents and months, so they are exact.
    `more` names columns of `records` to keep.
    """
    own = Window.partitionBy("marketplace", "sku").orderBy("period_start")
    three, six = own.rowsBetween(-2, 0), own.rowsBetween(-5, 0)
    x = (F.year("period_start") * 12 + F.month("period_start")).cast("long")
    y = (F.col("profit") * 100).cast("long")
    n, sx, sy = F.count("*").over(six), F.sum(x).over(six), F.sum(y).over(six)
    rise = n * F.sum(x * y).over(six) - sx * sy
    spread = n * F.sum(x * x).over(six) - sx * sx
    change = rise.cast("double") * (x - F.min(x).over(six)) / F.when(n > 1, spread) / 100
    figures = records.select(
        "marketplace", "sku", F.col("period_start").alias("period"),
        F.sum("profit").over(three).cast("decimal(18,2)").alias("trailing_3m_profit"),
        F.avg(F.col("units").cast("double")).over(six).alias("trailing_6m_avg_units"),
        round_half_up(change, 4).alias("trend_change"), *more,
    )
    gate = round_half_up(F.col("gate"), 4)
    direction = F.when(F.col("trend_change") >= gate, "rising").when(F.col("trend_change") <= -gate, "declining")
    return figures.join(gates.select("marketplace", "period", "gate"), ["marketplace", "period"], "left").select(
        "marketplace", "sku", "period", "trailing_3m_profit", "trailing_6m_avg_units", "trend_change",
        F.when(F.col("trend_change").isNotNull(), direction.otherwise("flat")).alias("trend_direction"), *more,
    )


def top_trend_series(trend: DataFrame, topn: int = 5, metric: str = "profit") -> DataFrame:
    """Full series of each shop's `topn` SKUs by their own latest recorded `metric`."""
    latest = trend.groupBy("marketplace", "sku").agg(
        F.coalesce(F.max_by(F.col(metric), F.col("period_end")).cast("double"), F.lit(0.0)).alias("latest"))
    # row_number <= topn lets Spark cut each partition to topn rows per shop
    # before the exchange, so a large shop costs no large window.
    w = Window.partitionBy("marketplace").orderBy(F.col("latest").desc(), F.col("sku").asc())
    top = latest.withColumn("place", F.row_number().over(w)).where(F.col("place") <= topn)
    return trend.join(top.select("marketplace", "sku", F.col("place").cast("int")), ["marketplace", "sku"]).select(
        "marketplace", "place", "sku", "period_label", "theme", F.col(metric).alias(metric),
    )


def theme_seasonality(records: DataFrame) -> DataFrame:
    """Each theme's mean gross per calendar month, against its mean over all recorded months of the shop.

    A recorded month in which a theme sold nothing counts as 0.
    """
    calendar = range(1, 13)
    month = F.month("period_start")
    shops = records.select("marketplace", "period_start").distinct().groupBy("marketplace").agg(
        F.count("*").alias("months"), F.array(*[F.count_if(month == m) for m in calendar]).alias("years"))
    themes = records.groupBy("marketplace", "theme").agg(
        F.sum("gross").cast("double").alias("total"),
        F.array(*[F.coalesce(F.sum(F.when(month == m, F.col("gross"))).cast("double"), F.lit(0.0)) for m in calendar]).alias("gross"),
    )
    rows = themes.join(shops, "marketplace").select(
        "marketplace", "theme", "total", "months", F.inline(F.arrays_zip(
            F.array(*[F.lit(m) for m in calendar]).alias("calendar_month"), "years", "gross")),
    ).where("years > 0")
    average = F.col("gross") / F.col("years")
    return rows.select(
        "marketplace", "theme", "calendar_month", F.col("years").cast("int").alias("years"), average.alias("avg_gross"),
        F.when(F.col("total") != 0, average / (F.col("total") / F.col("months"))).alias("seasonal_index"),
    )
