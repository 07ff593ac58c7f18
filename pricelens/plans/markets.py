"""Jobs over all markets at once, from one shared scan of the feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..config import load_catalog
from ..operators import markets
from ..operators.observed import observed_prices
from ..session import fresh_dir
from ..sources import sinks, tables
from .defaults import HORIZON_WEEKS, REPORT_DATE

LONG_FACT_COLUMNS = ("market", "pricing_id", "spider_update_at", "product_name", "sku",
                     "supplier", "turnaround_type", "seller", "seller_kind", "price",
                     "price_is_real", "price_variation", "gpm", "own_vs", "own_connect_vs")
FACT_PARTITIONS = ("market", "spider_update_at")


def all_markets_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fact of every market as one long table keyed by market, fact row and
    seller.  Each market's fact is written partitioned by day under
    ``out_dir/market=<name>/``, from one scan of the feed, and returned as read back."""
    catalog = load_catalog(spark, data_dir)
    # Days are brought together while each fact row is still one row, not one per seller.
    fact = markets.fact_all_markets(tables.read_observations(spark, data_dir), catalog).hint(
        "rebalance", *FACT_PARTITIONS)
    long = markets.fact_all_markets_long(fact, catalog).select(*LONG_FACT_COLUMNS)
    out_dir = out_dir or fresh_dir(spark, "all_markets_fact")
    sinks.write_clustered(long, out_dir, FACT_PARTITIONS)
    return spark.read.schema(long.schema).parquet(out_dir).select(*LONG_FACT_COLUMNS)


def all_markets_coverage(spark: SparkSession, data_dir: str,
                         as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Coverage summary of every market as one long table."""
    catalog = load_catalog(spark, data_dir)
    staged = markets.stage_all_markets(tables.read_observations(spark, data_dir), catalog)
    observed = observed_prices(staged, markets.slot_names(catalog))
    return markets.coverage_all_markets(observed, tables.read_sales(spark, data_dir), catalog,
                                        as_of, HORIZON_WEEKS)


def last_scrape_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last scrape day per market and product, SKUs on the last."""
    catalog = load_catalog(spark, data_dir)
    return markets.last_scrape_date(
        markets.stage_all_markets(tables.read_observations(spark, data_dir), catalog))


def market_competitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured competitor columns and raw names per market, and how many
    columns the data fills."""
    catalog = load_catalog(spark, data_dir)
    staged = markets.stage_all_markets(tables.read_observations(spark, data_dir), catalog)
    return markets.market_competitor_counts(staged, tables.read_market_sellers(spark, data_dir)
                                            .distinct(), catalog)


def cross_market_own_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Our own price spread across markets per SKU and day."""
    catalog = load_catalog(spark, data_dir)
    return markets.cross_market_own_spread(
        markets.stage_all_markets(tables.read_observations(spark, data_dir), catalog), catalog)


def stage_all_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of every market, competitor prices in position slots."""
    catalog = load_catalog(spark, data_dir)
    return markets.stage_all_markets(tables.read_observations(spark, data_dir), catalog)


def all_markets_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent sales of every market under its resolved name, so that a market whose
    sales are spelled differently keeps its revenue."""
    return markets.stage_all_sales(tables.read_sales(spark, data_dir), load_catalog(spark, data_dir))
