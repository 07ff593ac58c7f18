"""Data-quality jobs: source NULL checks, mart checks, schema guard."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..config import Market, load_catalog
from ..operators.fact import price_fact
from ..operators.markets import stage_all_markets, staged_market
from ..operators.quality import duplicate_key_count, not_null_report, status_of
from ..operators.staging import STAGE_CHECKED, stage_prices, stage_sales
from ..operators.tiers import turnaround_tiers
from ..session import fresh_dir, materialize
from ..sources import schemas, sinks, tables
from .context import market_context
from .defaults import DEFAULT_MARKET

TIER_CHECKED = ("spider_update_at", "product_name", "sku_no_turnaround", "turnaround_type", "sku")


def source_not_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the checked columns of both sources."""
    obs = not_null_report(tables.read_observations(spark, data_dir),
                          schemas.OBSERVATION_CHECKED_COLUMNS, "price_observations")
    sales = not_null_report(tables.read_sales(spark, data_dir),
                            schemas.SALES_CHECKED_COLUMNS, "order_item_totals")
    return obs.unionByName(sales)


def _as_checks(report: DataFrame, relation: str) -> DataFrame:
    return report.select(F.lit(relation).alias("relation"), "column_name",
                         F.lit("not_null").alias("check"), F.col("null_rows").alias("failures"),
                         "status")


def mart_quality_report(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Declared NULL and uniqueness checks on one market's marts."""
    ctx = market_context(spark, data_dir, market)
    # Staged rows feed three checks: stage them once.
    return _mart_checks(materialize(ctx.staged()), ctx.staged_sales(), ctx.market)


def all_markets_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared NULL and uniqueness checks on every market's marts, from one scan."""
    catalog = load_catalog(spark, data_dir)
    staged = materialize(stage_all_markets(tables.read_observations(spark, data_dir), catalog))
    sales = tables.read_sales(spark, data_dir)
    reports = [_mart_checks(staged_market(staged, m, catalog), stage_sales(sales, m.name), m)
               .select(F.lit(m.name).alias("market"), "*") for m in catalog.markets]
    return reduce(DataFrame.unionByName, reports)


def _mart_checks(staged: DataFrame, sales: DataFrame, market: Market) -> DataFrame:
    fact = price_fact(staged, market.competitors, market.channels)
    parts = [
        _as_checks(not_null_report(staged, STAGE_CHECKED, "stage_prices"), "stage_prices"),
        _as_checks(not_null_report(sales, ("sku_product_identifier",), "stage_sales"),
                   "stage_sales"),
        _as_checks(not_null_report(turnaround_tiers(staged), TIER_CHECKED, "turnaround_tiers"),
                   "turnaround_tiers"),
        _as_checks(not_null_report(fact, ("pricing_id",), "price_fact"), "price_fact"),
        duplicate_key_count(fact, "pricing_id").select(
            F.lit("price_fact").alias("relation"), F.lit("pricing_id").alias("column_name"),
            F.lit("unique").alias("check"), "failures", status_of(F.col("failures")).alias("status")),
    ]
    return reduce(DataFrame.unionByName, parts)


SCHEMA_GUARD_SCHEMA = StructType([StructField("column_name", StringType()),
                                  StructField("stored_type", StringType()),
                                  StructField("new_type", StringType()),
                                  StructField("status", StringType())])


def schema_guard(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET,
                 extra_competitor: str = "extra_seller", stored_path: str | None = None) -> DataFrame:
    """Try to store a fact build that has one more competitor, and report how its
    columns compare with the stored fact's.

    The guarded write refuses a build whose columns differ before it writes anything, so
    the stored fact stays as it was.  If ``stored_path`` holds no fact yet, one is
    written first (day-partitioned).
    """
    catalog = load_catalog(spark, data_dir)
    obs = tables.read_observations(spark, data_dir)
    m = catalog.market(market)
    path = stored_path or fresh_dir(spark, "schema_guard", market)
    if not sinks.table_exists(spark, path):
        sinks.write_partitioned(price_fact(stage_prices(obs, m, catalog), m.competitors,
                                           m.channels), path)
    wider = catalog.with_competitor(market, extra_competitor).market(market)
    new = price_fact(stage_prices(obs, wider, catalog), wider.competitors, wider.channels)
    rows = sinks.schema_diff(sinks.read_stored(spark, path).schema, new.schema)
    with suppress(sinks.SchemaMismatch):  # what the report then shows
        sinks.write_guarded(new, path)
    return spark.createDataFrame(rows, SCHEMA_GUARD_SCHEMA)
