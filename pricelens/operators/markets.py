"""All markets in one pass over the feed.

Markets differ in their competitor lists, so their wide facts have
different columns.  Instead of one job per market (one scan each), all
markets are staged together in a *slot* layout: slot k of a row holds the
price of its market's k-th competitor.  The width is the largest market's
competitor count, not the union of all competitors, and every downstream
operator runs once with ``market`` as an extra partition key.  Slot names
are mapped back to competitor names when a long result is produced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import OWN_CHANNELS, Catalog, Market
from ..functions.aliases import literal_map
from ..functions.sku import sku_stem
from ..session import materialize
from .coverage import ALL, BLOCKS, GROUP, REVENUE_TYPE, coverage_counts, group_revenue, sku_coverage
from .fact import price_fact
from .staging import (COST_COLUMNS, SALES_COLUMNS, STAGE_KEYS, market_of, normalise, own_price_ok, sku_ok,
                      stage_grouped)


def slot_names(catalog: Catalog) -> list[str]:
    width = max((len(m.competitors) for m in catalog.markets), default=0)
    return [f"c{k:02d}" for k in range(1, width + 1)]


def competitor_lists(catalog: Catalog) -> Column:
    """Literal map market -> its competitors in position order."""
    return literal_map({m.name: F.array(*[F.lit(c) for c in m.competitors])
                        for m in catalog.markets})


def slot_competitor(catalog: Catalog, k: int, market: Column | None = None) -> Column:
    """Name of the k-th (1-based) competitor of the row's market, or NULL."""
    market = F.col("market") if market is None else market
    return F.get(F.try_element_at(competitor_lists(catalog), market), k - 1)


def accepted_all_markets(obs: DataFrame, catalog: Catalog, *extra: str) -> DataFrame:
    """Observations that pass their own market's staging filter, with a
    ``market`` column and the ``extra`` columns of the feed.  Cheap ``isin`` pre-filters reach the scan; the exact
    per-market seller check follows."""
    spellings = sorted({s for m in catalog.markets for s in catalog.spellings_for(m.name)})
    raw_union = sorted({n for m in catalog.markets for n in m.raw_names})
    raw_by_market = literal_map({m.name: F.array(*[F.lit(n) for n in m.raw_names])
                                 for m in catalog.markets})
    pre = obs.where(F.col("country_name").isin(spellings)
                    & F.col("product_name").isin(list(catalog.tracked_products))
                    & F.col("competitor_name").isin(raw_union)
                    & sku_ok(obs) & own_price_ok(obs))
    with_market = pre.select("*", market_of(F.col("country_name"), catalog).alias("market"))
    accepted = with_market.where(F.array_contains(
        F.try_element_at(raw_by_market, F.col("market")), F.col("competitor_name")))
    normalised = normalise(accepted, catalog, F.col("market"), *map(F.col, extra))
    # Position (1-based) of the row's seller among its market's competitors,
    # 0 when it feeds no column; computed once per row.
    slot = F.array_position(F.try_element_at(competitor_lists(catalog), F.col("market")),
                            F.col("competitor"))
    return normalised.select("*", F.coalesce(slot, F.lit(0)).cast("int").alias("_slot"))


def stage_all_markets(obs: DataFrame, catalog: Catalog) -> DataFrame:
    """Staged rows of every market in the slot layout (one shuffle)."""
    return stage_accepted(accepted_all_markets(obs, catalog), catalog)


def stage_accepted(accepted: DataFrame, catalog: Catalog, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Staged rows of accepted observations, split further by ``extra_keys``."""
    slots = {name: F.col("_slot") == k for k, name in enumerate(slot_names(catalog), 1)}
    return stage_grouped(accepted, slots, keys=("market", *STAGE_KEYS, *extra_keys))


def stage_by_family(accepted: DataFrame, catalog: Catalog) -> DataFrame:
    """:func:`stage_accepted` for a fact: one shuffle by SKU family (``_stem``) serves both."""
    rows = accepted.withColumn("_stem", sku_stem(F.col("sku"))).repartition("market", "product_name", "_stem")
    return stage_accepted(rows, catalog, ("_stem",))


def staged_market(staged_all: DataFrame, market: Market, catalog: Catalog) -> DataFrame:
    """One market's rows of :func:`stage_all_markets` under its competitors' names, as
    staging that market alone gives them."""
    return staged_all.where(F.col("market") == F.lit(market.name)).select(
        *STAGE_KEYS,
        *[F.col(f"price_{slot}").alias(f"price_{c}")
          for slot, c in zip(slot_names(catalog), market.competitors)],
        *[f"price_{ch}" for ch in market.channels], *COST_COLUMNS)


def stage_all_sales(sales: DataFrame, catalog: Catalog) -> DataFrame:
    """Sales rows of every market under its resolved name.  ``renamed`` marks rows
    whose own spelling differs, which matching by the exact name would lose."""
    market = market_of(F.col("country"), catalog)
    return sales.select("*", market.alias("market")).where(
        F.col("market").isin(list(catalog.market_names))).select(
        "market", (F.col("country") != F.col("market")).alias("renamed"), *SALES_COLUMNS)


def fact_all_markets(obs: DataFrame, catalog: Catalog) -> DataFrame:
    """Price facts of every market, slot layout, keyed by ``market``."""
    return price_fact(stage_all_markets(obs, catalog), slot_names(catalog),
                      partition_extra=("market",), keep_family=True)


def fact_all_markets_long(fact: DataFrame, catalog: Catalog,
                          channels: Sequence[str] = OWN_CHANNELS) -> DataFrame:
    """One row per market, fact row and seller (own channels, then the
    market's competitors in position order)."""
    def entry(seller_name: Column, suffix: str, kind: str):
        comp = kind == "competitor"
        return F.struct(
            seller_name.alias("seller"), F.lit(kind).alias("seller_kind"),
            F.col(f"price_{suffix}").alias("price"),
            F.col(f"price_{suffix}_is_real").alias("price_is_real"),
            F.col(f"price_variation_{suffix}").alias("price_variation"),
            F.col(f"gpm_{suffix}").alias("gpm"),
            *[(F.col(f"{ch}_vs_{suffix}") if comp else F.lit(None).cast("string")).alias(f"{ch}_vs")
              for ch in channels])
    entries = [entry(F.lit(ch), ch, "own") for ch in channels]
    entries += [entry(slot_competitor(catalog, k), name, "competitor")
                for k, name in enumerate(slot_names(catalog), 1)]
    present = F.filter(F.array(*entries), lambda e: e["seller"].isNotNull())
    return fact.select("market", "pricing_id", "spider_update_at", "product_name", "sku",
                       "supplier", "turnaround_type", F.inline(present))


def coverage_all_markets(fact: DataFrame, sales: DataFrame, catalog: Catalog,
                         as_of: dt.date, horizon_weeks: Sequence[int] = (8, 16, 24)) -> DataFrame:
    """Coverage summary of every market as one long table."""
    per_sku = materialize(sku_coverage_all_markets(fact, catalog, as_of))
    wide = coverage_all_markets_wide(per_sku, sales, catalog, as_of, horizon_weeks)
    labels = ("last_run", "all_time", "weeks_8", "weeks_16", "weeks_24")

    def entry(name: Column, suffix: str):
        return F.struct(name.alias("seller"),
                        *[F.col(f"{b}_{suffix}").alias(lab) for b, lab in zip(BLOCKS, labels)])
    entries = [entry(slot_competitor(catalog, k), s)
               for k, s in enumerate(slot_names(catalog), 1)] + [entry(F.lit(ALL), ALL)]
    present = F.filter(F.array(*entries), lambda e: e["seller"].isNotNull())
    out = wide.select("market", *GROUP, "last_spider_update_at", "revenue", "order_items", F.inline(present))
    return out.select("market", *GROUP, "seller", "last_spider_update_at", *labels,
                      "revenue", "order_items")


def sku_coverage_all_markets(fact: DataFrame, catalog: Catalog, as_of: dt.date) -> DataFrame:
    """Latest days every SKU was seen, per market, group and competitor slot."""
    return sku_coverage(fact, {s: f"price_{s}_is_real" for s in slot_names(catalog)}, as_of, extra_keys=("market",))


def coverage_all_markets_wide(per_sku: DataFrame, sales: DataFrame, catalog: Catalog, as_of: dt.date,
                              horizon_weeks: Sequence[int] = (8, 16, 24)) -> DataFrame:
    """Coverage summary of every market, one row per group, from :func:`sku_coverage_all_markets`."""
    slots = slot_names(catalog)
    counts = coverage_counts(per_sku, slots, as_of, horizon_weeks, extra_keys=("market",))
    market_sales = sales.select(F.col("country").alias("market"), "*").where(
        F.col("market").isin(list(catalog.market_names)))
    revenue = group_revenue(per_sku, market_sales, extra_keys=("market",))
    keys = ("market", *GROUP)
    joined = counts.join(revenue, [counts[c].eqNullSafe(revenue[c]) for c in keys], "left")
    return joined.select(
        *[counts[c] for c in keys], "last_spider_update_at",
        *[F.col(f"{b}_{s}") for b in BLOCKS for s in (*slots, ALL)],
        F.coalesce(revenue["revenue"], F.lit(0).cast(REVENUE_TYPE)).alias("revenue"),
        F.coalesce(revenue["order_items"], F.lit(0).cast("bigint")).alias("order_items"))


def last_scrape_date(staged_all: DataFrame) -> DataFrame:
    """Per market and product: first and last scrape day and the SKUs seen
    on the last day.  Each SKU is reduced to its own last day, SKUs are
    counted per last day, and the count of the greatest day is kept: three
    shrinking aggregations and no join."""
    per_sku = staged_all.groupBy("market", "product_name", "sku").agg(
        F.min("spider_update_at").alias("_first"), F.max("spider_update_at").alias("_last"))
    per_day = per_sku.groupBy("market", "product_name", "_last").agg(
        F.min("_first").alias("_first"), F.count(F.lit(1)).alias("_n"))
    per_product = per_day.groupBy("market", "product_name").agg(
        F.min("_first").alias("first_spider_update_at"),
        F.max("_last").alias("last_spider_update_at"),
        F.max_by("_n", "_last").alias("_n"))
    return per_product.select(
        "market", "product_name", "first_spider_update_at", "last_spider_update_at",
        F.when(F.col("last_spider_update_at").isNotNull(), F.col("_n"))
        .otherwise(F.lit(0)).cast("bigint").alias("skus_last_day"))


def market_competitor_counts(staged_all: DataFrame, market_sellers: DataFrame,
                             catalog: Catalog) -> DataFrame:
    """Configured columns and raw names per market against the data."""
    slots = slot_names(catalog)
    config = market_sellers.groupBy("market").agg(
        F.count_if(F.col("kind") == "column").alias("competitor_columns"),
        F.count_if(F.col("kind") == "raw").alias("raw_names"))
    data = staged_all.groupBy("market").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        *[F.max(F.col(f"price_{s}").isNotNull()).alias(f"_{s}") for s in slots])
    priced = F.lit(0)
    for s in slots:
        priced = priced + F.when(F.coalesce(F.col(f"_{s}"), F.lit(False)), 1).otherwise(0)
    data = data.select("market", priced.cast("bigint").alias("priced_columns"), "staged_rows")
    out = config.join(data, "market", "left")
    return out.select("market", "competitor_columns", "raw_names",
                      F.coalesce(F.col("priced_columns"), F.lit(0).cast("bigint")).alias("priced_columns"),
                      F.coalesce(F.col("staged_rows"), F.lit(0).cast("bigint")).alias("staged_rows"))


def cross_market_own_spread(staged_all: DataFrame, catalog: Catalog) -> DataFrame:
    """Spread of our own price across markets for a SKU on the same day.

    One price column per market (the market list is configuration, so its
    length is bounded) turns "cheapest market, alphabetically first on
    ties" into array functions after a plain hash aggregation."""
    names = sorted(catalog.market_names)
    own = staged_all.where(F.col("price_own").isNotNull())
    agg = own.groupBy("spider_update_at", "sku").agg(
        *[F.max(F.when(F.col("market") == m, F.col("price_own"))).alias(f"_m{i}")
          for i, m in enumerate(names)])
    prices = F.array(*[F.col(f"_m{i}") for i in range(len(names))])
    present = F.filter(prices, lambda x: x.isNotNull())
    rows = agg.select("spider_update_at", "sku", prices.alias("_p"),
                      F.size(present).alias("markets"), F.array_min(present).alias("min_price"),
                      F.array_max(present).alias("max_price"))
    labels = F.array(*[F.lit(m) for m in names])

    def first_market_at(value):
        hits = F.filter(F.arrays_zip(F.col("_p").alias("p"), labels.alias("m")),
                        lambda e: e["p"] == value)
        return F.get(hits, 0)["m"]

    return rows.where(F.col("markets") >= 2).select(
        "spider_update_at", "sku", F.col("markets").cast("int").alias("markets"), "min_price",
        "max_price", first_market_at(F.col("min_price")).alias("cheapest_market"),
        first_market_at(F.col("max_price")).alias("dearest_market"),
        (F.col("max_price") - F.col("min_price")).alias("spread"))
