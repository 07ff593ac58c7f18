"""Validity intervals: a daily price series turned into a slowly changing
history.

Per series, each day takes one value (the largest if a day has several
rows).  Consecutive days of the series (gaps allowed) with an equal value
form one interval, valid from its first day to the day before the next
interval starts; the last interval is open (NULL end).  A series holds
about one row per scrape day, so its window partitions stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .fact import family_keys


def validity_intervals(daily: DataFrame, series: Sequence[str]) -> DataFrame:
    """``daily`` has ``series`` keys, ``day``, ``price``, ``observed``
    (one row per series and day).  Returns one row per interval with
    ``valid_from``, ``valid_to``, ``price``, ``observed_days``."""
    w = Window.partitionBy(*series).orderBy("day")
    changed = F.coalesce(~F.lag("price").over(w).eqNullSafe(F.col("price")), F.lit(True))
    marked = daily.select("*", changed.alias("_new"))
    numbered = marked.select("*", F.sum(F.col("_new").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_iv"))
    runs = numbered.groupBy(*series, "_iv").agg(
        F.min("day").alias("valid_from"), F.first("price").alias("price"),
        F.count_if("observed").alias("observed_days"))
    w2 = Window.partitionBy(*series).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w2)
    return runs.select(*series, "valid_from", F.date_sub(nxt, 1).alias("valid_to"),
                       "price", "observed_days")


def price_intervals(fact: DataFrame, sellers: Sequence[str], competitors: Sequence[str],
                    channels: Sequence[str], seller_label: str) -> DataFrame:
    """Intervals of the carried prices of ``sellers`` per product and SKU.

    Days are reduced on the wide fact (one row per SKU and day for all
    sellers), then turned into one row per seller."""
    fam = family_keys(fact)
    daily = (fact.where(F.col("spider_update_at").isNotNull())
             .groupBy(*fam, "product_name", "sku", F.col("spider_update_at").alias("day"))
             .agg(*[F.max(f"price_{s}").alias(f"_p_{s}") for s in sellers],
                  *[F.max(F.coalesce(F.col(f"price_{s}_is_real"), F.lit(False))).alias(f"_r_{s}")
                    for s in sellers]))
    entries = F.array(*[F.struct(F.lit(s).alias("seller"), F.col(f"_p_{s}").alias("price"),
                                 F.col(f"_r_{s}").alias("observed")) for s in sellers])
    long = daily.select(*fam, "product_name", "sku", "day", F.inline(entries)).where(
        F.col("price").isNotNull())
    out = validity_intervals(long, (*fam, "product_name", "sku", "seller"))
    return out.select("product_name", "sku", F.col("seller").alias(seller_label),
                      "valid_from", "valid_to", "price", "observed_days")
