"""Staging: from raw observations to one daily price row per SKU attribute set.

An observation is kept for a market when its country spelling resolves to
the market, its product is tracked (exact spelling), its seller spelling is
one of the market's accepted raw names, its SKU is present and has no
``|``, and at least one own price is positive.  Kept rows are grouped by
day and the SKU's attributes; every competitor column holds the day's
highest positive price of that competitor, and own prices and costs are
independent daily maxima.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CHANNEL_SOURCE, Catalog, Market
from ..functions.aliases import resolve
from ..functions.dates import utc_day
from ..functions.metrics import positive

# Grouping keys of a staged row, in output order.
STAGE_KEYS = ("spider_update_at", "product_name", "sku", "quantity", "turnaround",
              "material", "size", "cover", "finishing", "supplier")
COST_COLUMNS = ("cost_price", "supplier_price", "carrier_cost")
SALES_COLUMNS = ("sku_product_identifier", "sku_material", "sku_size", "sku_printing_option",
                 "sku_finishing", "total_revenue", "order_items")
# Keys that NOT NULL checks cover on staged rows.
STAGE_CHECKED = STAGE_KEYS[:7]


def market_of(country: Column, catalog: Catalog) -> Column:
    """Market a country spelling resolves to."""
    return resolve(country, catalog.country_aliases)


def seller_of(name: Column, catalog: Catalog) -> Column:
    """Seller that a spelling accepted by some market resolves to (lowest alias rank
    wins).  For any other spelling, see :func:`with_seller`."""
    return resolve(name, catalog.seller_map)


def with_seller(rows: DataFrame, name: str, catalog: Catalog) -> DataFrame:
    """``rows`` with the ``seller`` that column ``name`` resolves to, whatever its spelling,
    and the ``alias_rank`` of the entry used.  Spark broadcasts the alias table only
    while it is small."""
    aliases = catalog.alias_table.select(F.col("alias").alias("_alias"), F.col("seller").alias("_seller"), "alias_rank")
    joined = rows.join(aliases, rows[name] == aliases["_alias"], "left")
    return joined.withColumn("seller", F.coalesce("_seller", name)).drop("_alias", "_seller")


def own_price_ok(obs: DataFrame) -> Column:
    return positive(obs[CHANNEL_SOURCE["own"]]) | positive(obs[CHANNEL_SOURCE["own_connect"]])


def sku_ok(obs: DataFrame) -> Column:
    return obs["sku"].isNotNull() & ~obs["sku"].contains("|")


def market_predicate(obs: DataFrame, market: Market, catalog: Catalog) -> Column:
    """The staging filter of one market, written as ``isin`` lists so that
    the Parquet scan can skip row groups."""
    return (obs["country_name"].isin(list(catalog.spellings_for(market.name)))
            & obs["product_name"].isin(list(catalog.tracked_products))
            & obs["competitor_name"].isin(list(market.raw_names))
            & sku_ok(obs)
            & own_price_ok(obs))


def normalise(obs: DataFrame, catalog: Catalog, *extra: Column) -> DataFrame:
    """Project kept observations, whose seller spelling some market accepts, into
    staging's column layout."""
    return obs.select(
        *extra,
        utc_day(obs["time_price_updated"]).alias("spider_update_at"),
        F.lower(obs["product_name"]).alias("product_name"),
        "sku", "quantity", "turnaround", "material", "size", "cover",
        "finishing", "supplier",
        resolve(obs["competitor_name"], catalog.accepted_seller_map).alias("competitor"),
        obs["competitor_price_comp_r1"].alias("competitor_price"),
        *[obs[src].alias(f"price_{ch}") for ch, src in CHANNEL_SOURCE.items()],
        *COST_COLUMNS)


def accepted_observations(obs: DataFrame, market: Market, catalog: Catalog) -> DataFrame:
    """Observations that pass one market's staging filter, normalised."""
    return normalise(obs.where(market_predicate(obs, market, catalog)), catalog)


def stage_grouped(accepted: DataFrame, competitors: Mapping[str, Column],
                  keys: tuple[str, ...] = STAGE_KEYS,
                  channels: tuple[str, ...] = tuple(CHANNEL_SOURCE)) -> DataFrame:
    """Group normalised rows and take the daily maxima.

    ``competitors`` maps each output suffix to the condition that a row's
    price belongs to ``price_<suffix>``.  Conditions should be cheap
    comparisons of a precomputed column, so the aggregate stays inside
    whole-stage code generation.
    """
    price = F.col("competitor_price")
    aggs = [F.max(F.when(belongs & positive(price), price))
            .alias(f"price_{suffix}") for suffix, belongs in competitors.items()]
    aggs += [F.max(f"price_{ch}").alias(f"price_{ch}") for ch in channels]
    aggs += [F.max(c).alias(c) for c in COST_COLUMNS]
    return accepted.groupBy(*keys).agg(*aggs)


def stage_prices(obs: DataFrame, market: Market, catalog: Catalog) -> DataFrame:
    """One market's staged daily price rows (one shuffle, partial aggregation
    on the map side absorbs hot SKUs)."""
    accepted = accepted_observations(obs, market, catalog)
    return stage_grouped(accepted, competitor_conditions(market), channels=market.channels)


def competitor_conditions(market: Market) -> dict[str, Column]:
    """Row-belongs-to-column conditions for one market's competitors."""
    return {c: F.col("competitor") == F.lit(c) for c in market.competitors}


def stage_sales(sales: DataFrame, market: str) -> DataFrame:
    """One market's sales rows, by the exact market name, unchanged."""
    return sales.where(F.col("country") == F.lit(market)).select(*SALES_COLUMNS)
