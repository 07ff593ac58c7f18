"""Readers for the observation feed, the sales export and configuration.

Every reader takes the folder that holds the tables; the table file names
are the ones the feed and the export land under.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import schemas

OBSERVATIONS_TABLE = "price_observations"
SALES_TABLE = "order_item_totals"
MARKET_SELLERS_TABLE = "market_sellers"
SELLER_ALIASES_TABLE = "seller_aliases"
COUNTRY_ALIASES_TABLE = "country_aliases"
TRACKED_PRODUCTS_TABLE = "tracked_products"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw scrape feed, one row per delivered observation."""
    return read_table(spark, data_dir, OBSERVATIONS_TABLE, schemas.OBSERVATIONS)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent sales totals per SKU family and market."""
    return read_table(spark, data_dir, SALES_TABLE, schemas.SALES)


def read_market_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MARKET_SELLERS_TABLE, schemas.MARKET_SELLERS)


def read_seller_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SELLER_ALIASES_TABLE, schemas.SELLER_ALIASES)


def read_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTRY_ALIASES_TABLE, schemas.COUNTRY_ALIASES)


def read_tracked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRACKED_PRODUCTS_TABLE, schemas.TRACKED_PRODUCTS)
