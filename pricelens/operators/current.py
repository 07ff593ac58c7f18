"""The latest price of every SKU and seller, and our position against it.

A series' carried price is its last known one, so it is the greatest (place in the
series, price) pair ever observed.  Greatest pairs can be merged in any order and any
number of times, which makes the same aggregate right for a table and for a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import OWN_CHANNELS, Catalog
from ..functions.metrics import position, positive
from .fact import SERIES_ORDER
from .markets import slot_competitor, slot_names

SERIES = ("market", "product_name", "sku")


def latest_prices(accepted: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per series of accepted observations: its last place and, per seller (own
    channels and competitor slots), the last price with its place."""
    def latest(price: Column, known: Column) -> Column:
        return F.max(F.when(known, F.struct(F.col("_at").alias("at"), price.alias("price"))))

    price = F.col("competitor_price")
    own = [latest(F.col(f"price_{ch}"), F.col(f"price_{ch}").isNotNull()).alias(ch) for ch in OWN_CHANNELS]
    others = [latest(price, (F.col("_slot") == k) & positive(price)).alias(slot)
              for k, slot in enumerate(slot_names(catalog), 1)]
    return (accepted.withColumn("_at", F.struct(*SERIES_ORDER)).groupBy(*SERIES)
            .agg(F.max("_at").alias("last"), *own, *others))


def current_positions(latest: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per series and competitor of its market, from :func:`latest_prices`."""
    entries = F.array(*[
        F.struct(slot_competitor(catalog, k).alias("competitor"), F.col(slot)["price"].alias("price_competitor"),
                 F.col(slot)["at"]["spider_update_at"].alias("last_seen"))
        for k, slot in enumerate(slot_names(catalog), 1)])
    rows = latest.select(*SERIES, F.col("last")["spider_update_at"].alias("spider_update_at"),
                         *[F.col(ch)["price"].alias(f"price_{ch}") for ch in OWN_CHANNELS], F.inline(entries))
    return rows.where(F.col("competitor").isNotNull()).select(
        *SERIES, "competitor", "spider_update_at", *[f"price_{ch}" for ch in OWN_CHANNELS], "price_competitor",
        "last_seen", *[position(F.col(f"price_{ch}"), F.col("price_competitor")).alias(f"{ch}_vs")
                       for ch in OWN_CHANNELS])
