"""The core pipeline jobs of one market: staging, tiers, fact, position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import load_catalog
from ..functions.sku import sku_part_columns, sku_stem
from ..operators.fact import fact_long
from ..operators.quality import not_null_report
from ..operators.staging import STAGE_CHECKED
from ..operators.tiers import turnaround_tiers as tiers_of
from ..sources.tables import read_observations
from .context import market_context
from .defaults import DEFAULT_MARKET


def stage_prices(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """One market's staged daily price rows, published as a view.

    Also publishes ``stage_prices_<market>_null_report``: the count of
    NULLs in the first seven staging keys.
    """
    ctx = market_context(spark, data_dir, market)
    staged = ctx.staged()
    staged.createOrReplaceTempView(f"stage_prices_{market}")
    not_null_report(staged, STAGE_CHECKED, f"stage_prices_{market}") \
        .createOrReplaceTempView(f"stage_prices_{market}_null_report")
    return staged


def stage_sales(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """One market's recent sales rows; publishes a NULL report on the
    identifier as ``stage_sales_<market>_null_report``."""
    ctx = market_context(spark, data_dir, market)
    sales = ctx.staged_sales()
    sales.createOrReplaceTempView(f"stage_sales_{market}")
    not_null_report(sales, ("sku_product_identifier",), f"stage_sales_{market}") \
        .createOrReplaceTempView(f"stage_sales_{market}_null_report")
    return sales


def turnaround_tiers(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Slowest and fastest delivery variant per day, product and SKU family."""
    return tiers_of(market_context(spark, data_dir, market).staged())


def price_fact(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """The wide price fact of one market."""
    return market_context(spark, data_dir, market).fact()


def price_position(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Per fact row and competitor: our first channel's price against the
    competitor's carried-forward price, the gap and the position."""
    ctx = market_context(spark, data_dir, market)
    long = fact_long(ctx.fact(), ctx.competitors, ctx.channels,
                     keep=("pricing_id", "spider_update_at", "product_name", "sku",
                           "supplier", "price_own"),
                     include_channels=False)
    return long.select(
        "pricing_id", "spider_update_at", "product_name", "sku", "supplier",
        F.col("seller").alias("competitor"), "price_own",
        F.col("price").alias("price_competitor"),
        F.col("price_is_real").alias("competitor_is_real"),
        F.col("own_diff"), F.col("own_vs"))


def sku_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct SKU of the feed with its stem and five sales parts."""
    skus = read_observations(spark, data_dir).select("sku").where(F.col("sku").isNotNull()).distinct()
    sku = F.col("sku")
    return skus.select("sku", sku_stem(sku).alias("sku_no_turnaround"), *sku_part_columns(sku))
