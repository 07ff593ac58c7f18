"""Price movements of all markets' sellers: who raises prices, and who follows whom.

Both reports start from staged rows in the slot layout, where a price is present only on
the days it was seen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import OWN_CHANNELS, Catalog
from ..functions.dates import week_start
from ..functions.metrics import positive
from .markets import competitor_lists, slot_names

SERIES = ("market", "product_name", "sku")
# Series are dealt to this many tasks.  Left to adaptive execution, a task would get as many as
# fit its target size when compressed, and sort many times that in memory.
SERIES_PARTITIONS = 400


def competitor_names(catalog: Catalog) -> Column:
    """The row's market's competitors in slot order."""
    return F.try_element_at(competitor_lists(catalog), F.col("market"))


def seller_prices(staged_all: DataFrame, catalog: Catalog, channels: Sequence[str] = OWN_CHANNELS) -> DataFrame:
    """One row per staged row and seller with a price above 0: ``market``, ``product_name``,
    ``sku``, ``day``, ``seller`` and ``price``."""
    sellers = [(F.lit(ch), F.col(f"price_{ch}")) for ch in channels]
    sellers += [(F.get("competitors", k), F.col(f"price_{s}")) for k, s in enumerate(slot_names(catalog))]
    entries = F.array(*[F.when(positive(price), F.struct(name.alias("seller"), price.alias("price")))
                        for name, price in sellers])
    named = staged_all.withColumn("competitors", competitor_names(catalog))
    return named.select(*SERIES, F.col("spider_update_at").alias("day"),
                        F.inline(F.filter(entries, lambda e: e.isNotNull())))


def price_level_index(staged_all: DataFrame, catalog: Catalog, last: dt.date) -> DataFrame:
    """Weekly like-for-like price level per market, product and seller, 100 in its first week.

    A SKU keeps its price until the seller's next one, so only weeks with an observation
    move the index: each adds the logarithm of new to old price, and SKUs once priced
    stay in.  The gapless calendar is laid out per seller, never per SKU.  ``last`` is the
    last day that counts; the calendar ends with its week.
    """
    # One exchange by series serves the daily, weekly and week-on-week steps.
    series = (*SERIES, "seller")
    prices = seller_prices(staged_all, catalog).where(F.col("day") <= F.lit(last)).repartition(SERIES_PARTITIONS, *series)
    daily = prices.groupBy(*series, "day").agg(F.max("price").alias("price"))
    weekly = daily.groupBy(*series, week_start(F.col("day")).alias("week_start")).agg(
        F.max_by("price", "day").alias("price"))
    before = F.lag("price").over(Window.partitionBy(*series).orderBy("week_start"))
    group = ("market", "product_name", "seller")
    moved = weekly.select("*", before.alias("before")).groupBy(*group, "week_start").agg(
        F.count_if(F.col("before").isNull()).alias("new_skus"),
        F.sum(F.log(F.col("price") / F.col("before"))).alias("log_change"))
    # Every week up to the seller's next one with news, or the last.
    weeks = Window.partitionBy(*group).orderBy("week_start")
    next_ = F.coalesce(F.lead("week_start").over(weeks), F.date_add(week_start(F.lit(last)), 7))
    calendar = moved.select("*", next_.alias("next")).select(
        *group, "new_skus", "log_change", F.posexplode(F.expr(
            "sequence(week_start, date_sub(next, 7), interval 7 days)")).alias("gap", "week_start"))
    news = F.col("gap") == 0
    counted = calendar.select(
        *group, "week_start", F.sum(F.when(news, F.col("new_skus")).otherwise(0)).over(weeks).alias("skus"),
        F.when(news, F.coalesce("log_change", F.lit(0.0))).otherwise(0.0).alias("log_change"))
    matched = counted.select("*", F.coalesce(F.lag("skus").over(weeks), F.lit(0)).alias("matched_skus"))
    mean = F.col("log_change") / F.nullif("matched_skus", F.lit(0))
    return matched.select(*group, "week_start", "skus", "matched_skus", F.exp(mean).alias("change"),
                          (100 * F.exp(F.coalesce(F.sum(mean).over(weeks), F.lit(0.0)))).alias("price_index"))


def price_followers(staged_all: DataFrame, catalog: Catalog, within: int = 14) -> DataFrame:
    """How often each seller changes a SKU's price within ``within`` days after another did.

    Every day of a SKU is one row with all sellers' prices.  Read forwards, a window gives
    each seller's last price; read backwards, its next change.  A change thus finds its
    followers on its own row, and no two rows are joined.
    """
    slots = ["own", *slot_names(catalog)]
    price = {s: F.when(positive(F.col(f"price_{s}")), F.col(f"price_{s}")) for s in slots}
    days = (staged_all.where(F.col("spider_update_at").isNotNull()).repartition(SERIES_PARTITIONS, *SERIES)
            .groupBy(*SERIES, F.unix_date("spider_update_at").alias("day"))
            .agg(*[F.max(p).alias(s) for s, p in price.items()]))
    series = Window.partitionBy(*SERIES)
    before = series.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = series.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("*", *[F.last(s, ignorenulls=True).over(before).alias(f"before_{s}") for s in slots])
    # A change is its day, negative for a cut: one number per seller to carry back.
    day = F.col("day")
    priced = F.array(*[F.coalesce(s, f"before_{s}").isNotNull() for s in slots])
    changes = known.select(*SERIES, "day", priced.alias("priced"),
                           *[F.when(F.col(s) > F.col(f"before_{s}"), day).when(F.col(s) < F.col(f"before_{s}"), -day)
                             .alias(f"change_{s}") for s in slots])
    upcoming = changes.select("*", *[F.last(f"change_{s}", ignorenulls=True).over(after).alias(f"next_{s}") for s in slots])
    leaders = F.array(*[F.when(F.col(f"change_{s}").isNotNull(), F.struct(
        F.lit(i).alias("leader"), F.col(f"change_{s}").alias("change"))) for i, s in enumerate(slots)])
    followers = F.array(*[F.when(F.get("priced", F.lit(i)), F.struct(F.lit(i).alias("follower"), F.col(f"next_{s}").alias("next")))
                          for i, s in enumerate(slots)])
    pairs = (upcoming.select("market", followers.alias("followers"), F.inline(F.filter(leaders, lambda e: e.isNotNull())))
             .select("market", "leader", "change", F.inline(F.filter("followers", lambda e: e.isNotNull())))
             .where("leader != follower"))
    wait = F.abs("next") - F.abs("change")
    counts = pairs.groupBy("market", "leader", "follower").agg(
        F.count(F.lit(1)).alias("leader_changes"), F.count_if(wait <= within).alias("followed"),
        F.count_if((wait <= within) & (F.signum("next") == F.signum("change"))).alias("same_direction"),
        F.avg(F.when(wait <= within, wait)).alias("mean_days"))

    names = F.concat(F.array(F.lit("own")), competitor_names(catalog))
    return counts.withColumn("sellers", names).select(
        "market", F.get("sellers", "leader").alias("leader"), F.get("sellers", "follower").alias("follower"),
        "leader_changes", "followed", "same_direction", "mean_days")
