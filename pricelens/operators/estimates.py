"""Estimates of prices that competitors were never seen with.

A price is taken as the SKU's level times the seller's habit of being dearer or cheaper.
Both are learned from all observed prices by alternating medians, which typing errors of
any size cannot move: levels from the prices less the habits, habits from the prices less
the levels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import Catalog
from ..functions.metrics import positive
from ..session import materialize
from .markets import slot_names
from .trends import SERIES, competitor_names

# Rounds of alternating medians; more change estimates by less than 0.1 %.
ROUNDS = 3


def _median(values: Column) -> Column:
    """Median of a short array without NULLs."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def _level(logs: Column, habits: Column | None) -> Column:
    """A SKU's level: the median of its sellers' prices less their habits."""
    less = F.zip_with(logs, habits, lambda p, h: p - h) if habits is not None else logs
    return _median(F.filter(less, lambda x: x.isNotNull()))


def learned_prices(staged_all: DataFrame, catalog: Catalog, last: dt.date) -> DataFrame:
    """Per SKU: ``price_own``, its latest own price, and ``logs``, the logarithm of every
    seller's median price (own first, then competitor slots), from days up to ``last``."""
    sellers = ["own", *slot_names(catalog)]
    days = (staged_all.where(F.col("spider_update_at") <= F.lit(last)).repartition(*SERIES)
            .groupBy(*SERIES, "spider_update_at")
            .agg(*[F.max(F.when(positive(F.col(f"price_{s}")), F.col(f"price_{s}"))).alias(s) for s in sellers]))
    return days.groupBy(*SERIES).agg(
        F.max_by("own", F.when(F.col("own").isNotNull(), F.col("spider_update_at"))).alias("price_own"),
        F.array(*[F.log(F.median(s)) for s in sellers]).alias("logs"))


def seller_habits(learned: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Per market, the array ``habits``: by how much, as a logarithm, each seller is dearer
    than the SKU's level; NULL for sellers without prices.

    Deviations are rounded to a thousandth, so exact medians need only their counts.
    """
    width = F.size("logs")
    habits = None
    for _ in range(rounds):
        rows = learned if habits is None else learned.join(F.broadcast(habits), "market")
        level = _level(F.col("logs"), None if habits is None else F.col("habits"))
        deviations = rows.select("market", width.alias("width"), F.posexplode(
            F.transform("logs", lambda p: F.round(p - level, 3))).alias("seller", "deviation"))
        medians = deviations.groupBy("market", "width", "seller").agg(F.percentile("deviation", F.lit(0.5)).alias("habit"))
        # One row per market, as long as its list of sellers.
        habits = materialize(medians.groupBy("market").agg(F.transform(
            F.sort_array(F.collect_list(F.struct("seller", "habit"))), lambda e: e["habit"]).alias("habits")))
    return habits


def price_estimates(staged_all: DataFrame, catalog: Catalog, last: dt.date) -> DataFrame:
    """Expected price of every competitor for the SKUs with an own price that it was not seen
    with up to ``last``, for competitors seen with another SKU of the market.  Later days
    change nothing."""
    learned = materialize(learned_prices(staged_all, catalog, last))
    rows = learned.join(F.broadcast(seller_habits(learned)), "market").where("price_own IS NOT NULL")
    level = rows.select(*SERIES, "price_own", "logs", "habits", competitor_names(catalog).alias("names"),
                        _level(F.col("logs"), F.col("habits")).alias("level"))
    entries = F.array(*[
        F.when(F.get("logs", k).isNull() & F.get("habits", k).isNotNull(), F.struct(
            F.get("names", k - 1).alias("competitor"), F.exp(F.col("level") + F.get("habits", k)).alias("estimate")))
        for k in range(1, len(slot_names(catalog)) + 1)])
    return level.select(*SERIES, "price_own", F.inline(F.filter(entries, lambda e: e.isNotNull()))).select(
        *SERIES, "competitor", "price_own", "estimate")
