"""Why a SKU's figures moved: its volume, a price or cost per unit, or only a new SKU for the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.config import LENS_MONTHS, MONEY_COLUMNS
from marginlens.functions.parsing import round_half_up

RUN = ["marketplace", "period"]
PER_UNIT = [c for c in MONEY_COLUMNS if c != "profit"]


def sku_profit_causes(role_rows: DataFrame) -> DataFrame:
    """Per run, lens and SKU active in both months: the effect that moved its profit most.

    Volume moves profit by the units gained or lost at the old profit per unit; every money
    column by its change per unit times the units now.  What these leave is `unexplained`.
    The largest effect in the direction of the change is its main cause; of equal ones the
    first, in that order.
    """
    active = role_rows.where("units > 0")
    side = F.struct("units", *MONEY_COLUMNS)
    roles = ["current", *[f"{lens}_baseline" for lens in LENS_MONTHS]]
    wide = active.groupBy(*RUN, "sku").agg(*[
        F.first(F.when(F.col("role") == role, side), ignorenulls=True).alias(role) for role in roles])
    lenses = F.array(*[F.struct(F.lit(lens).alias("lens"), F.col(f"{lens}_baseline").alias("old")) for lens in LENS_MONTHS])
    pairs = wide.select(*RUN, "sku", F.col("current").alias("new"), F.inline(lenses)).where("old is not null and new is not null")
    u1, u2 = F.col("old.units"), F.col("new.units")
    effects = {c: (F.col(f"new.{c}") / u2 - F.col(f"old.{c}") / u1) * u2 for c in PER_UNIT}
    sized = pairs.withColumns({
        "profit_delta": round_half_up(F.col("new.profit") - F.col("old.profit"), 2),
        "volume_effect": (u2 - u1) * F.col("old.profit") / u1,
        "by_column": F.array(*effects.values()),
    })
    explained = F.aggregate("by_column", F.col("volume_effect"), lambda total, effect: total + effect)
    every = F.concat(F.array("volume_effect"), F.col("by_column"), F.array(F.col("profit_delta") - explained))
    names = F.array(*map(F.lit, ["volume", *PER_UNIT, "unexplained"]))
    ranked = F.transform(every, lambda effect, i: F.struct(
        round_half_up(effect * F.signum("profit_delta"), 4).alias("size"), (-i).alias("order"), effect.alias("effect")))
    main = F.when(F.col("profit_delta") != 0, F.array_max(ranked))
    return sized.withColumn("main", main).select(
        *RUN, "lens", "sku", "profit_delta", "volume_effect",
        F.get(names, -F.col("main.order")).alias("main_cause"), F.col("main.effect").alias("main_effect"),
    )


def same_items(rows: DataFrame) -> DataFrame:
    """marketplace, sku and item: the smallest SKU that shared inventory ids lead to.

    SKUs without an inventory id are left out.  Labels spread until none changes, which
    takes as many rounds as an item's longest chain of SKUs.
    """
    carried = rows.where(F.trim("inventory_id") != "").select("marketplace", "sku", "inventory_id").distinct().checkpoint()
    items = carried.select("marketplace", "sku", F.col("sku").alias("item")).distinct()
    while True:
        shared = carried.join(items, ["marketplace", "sku"]).groupBy("marketplace", "inventory_id").agg(F.min("item").alias("least"))
        spread = carried.join(shared, ["marketplace", "inventory_id"]).groupBy("marketplace", "sku").agg(F.min("least").alias("least"))
        spread = items.join(spread, ["marketplace", "sku"]).checkpoint()
        items = spread.select("marketplace", "sku", F.col("least").alias("item"))
        if spread.where("least < item").isEmpty():
            return items


def renamed_skus(deltas: DataFrame, items: DataFrame) -> DataFrame:
    """Per run and lens: items of which one SKU is new and another lapsed, with the item's whole change."""
    lenses = F.array(*[
        F.struct(F.lit(lens).alias("lens"), F.col(f"{lens}_status").alias("status"),
                 *[F.col(f"{lens}_{m}_delta").alias(f"{m}_delta") for m in ("gross", "profit", "units")])
        for lens in LENS_MONTHS
    ])
    rows = deltas.join(items, ["marketplace", "sku"]).select(*RUN, "item", "sku", F.inline(lenses)).where("status is not null")

    def skus(status: str) -> F.Column:
        return F.sort_array(F.collect_list(F.when(F.col("status") == status, F.col("sku")))).alias(f"{status}_skus")

    return rows.groupBy(*RUN, "lens", "item").agg(skus("new"), skus("lapsed"), *[
        round_half_up(F.sum(f"{m}_delta"), 2).alias(f"{m}_delta") for m in ("gross", "profit", "units")
    ]).where((F.size("new_skus") > 0) & (F.size("lapsed_skus") > 0))
