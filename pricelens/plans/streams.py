"""Streaming jobs run over the observation table read as a stream.

Each job runs until the available input is processed, stops, and is then
restarted from its checkpoint to show that a restart resumes without
reprocessing; the published table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import load_catalog
from ..session import ensure_checkpoint_dir, fresh_dir
from ..sources import tables
from ..streaming import jobs
from ..streaming.sources import observation_stream
from ..streaming.store import read_table
from .defaults import DEFAULT_MARKET


def _twice(start) -> None:
    """Run to completion, then resume from the checkpoint once more."""
    for _ in range(2):
        query = start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return observation_stream(spark, tables.table_path(data_dir, tables.OBSERVATIONS_TABLE))


def streaming_stage_prices(spark: SparkSession, data_dir: str,
                           market: str = DEFAULT_MARKET) -> DataFrame:
    """One market's staged daily price rows, maintained from the stream."""
    ensure_checkpoint_dir(spark)
    catalog = load_catalog(spark, data_dir)
    m = catalog.market(market)
    run = fresh_dir(spark, "streams", "stage_prices")
    _twice(lambda: jobs.stage_prices_stream(_source(spark, data_dir), m, catalog,
                                            f"{run}/table", f"{run}/checkpoint"))
    from ..operators.staging import STAGE_KEYS
    cols = [*STAGE_KEYS, *[f"price_{s}" for s in m.competitors],
            *[f"price_{c}" for c in m.channels], "cost_price", "supplier_price", "carrier_cost"]
    return read_table(spark, f"{run}/table").select(*cols)


def streaming_scrape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly distinct observations per market and seller."""
    ensure_checkpoint_dir(spark)
    catalog = load_catalog(spark, data_dir)
    run = fresh_dir(spark, "streams", "scrape_counts")
    _twice(lambda: jobs.scrape_counts_stream(_source(spark, data_dir), catalog,
                                             f"{run}/table", f"{run}/checkpoint"))
    return read_table(spark, f"{run}/table").select("hour_start", "market", "seller", "observations")


def streaming_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed landed once per observation id."""
    run = fresh_dir(spark, "streams", "dedup")
    _twice(lambda: jobs.dedup_stream(_source(spark, data_dir), f"{run}/table",
                                     f"{run}/checkpoint"))
    from ..sources.schemas import OBSERVATIONS
    return spark.read.schema(OBSERVATIONS).parquet(f"{run}/table")


def streaming_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scrape and landing time per market and seller."""
    ensure_checkpoint_dir(spark)
    catalog = load_catalog(spark, data_dir)
    run = fresh_dir(spark, "streams", "freshness")
    _twice(lambda: jobs.freshness_stream(_source(spark, data_dir), catalog, f"{run}/table",
                                         f"{run}/checkpoint"))
    return read_table(spark, f"{run}/table").select("market", "seller", "last_scraped", "last_loaded", "observations")


def streaming_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SKU's current price position against each competitor, in all markets."""
    ensure_checkpoint_dir(spark)
    catalog = load_catalog(spark, data_dir)
    run = fresh_dir(spark, "streams", "price_position")
    _twice(lambda: jobs.price_position_stream(_source(spark, data_dir), catalog, f"{run}/table",
                                              f"{run}/checkpoint"))
    return read_table(spark, f"{run}/table")


def streaming_undercut_alerts(spark: SparkSession, data_dir: str,
                              market: str = DEFAULT_MARKET) -> DataFrame:
    """Alerts when a competitor newly undercuts our price for a SKU."""
    catalog = load_catalog(spark, data_dir)
    m = catalog.market(market)
    run = fresh_dir(spark, "streams", "undercut_alerts")
    _twice(lambda: jobs.undercut_alerts_stream(_source(spark, data_dir), m, catalog,
                                               f"{run}/table", f"{run}/checkpoint"))
    return spark.read.schema(jobs.ALERT_SCHEMA).parquet(f"{run}/table")


def streaming_watermarked_counts(spark: SparkSession, data_dir: str,
                                 lateness: str = "2 hours") -> DataFrame:
    """Hourly counts closed after a lateness allowance."""
    catalog = load_catalog(spark, data_dir)
    run = fresh_dir(spark, "streams", "watermarked_counts")
    _twice(lambda: jobs.watermarked_counts_stream(_source(spark, data_dir), catalog,
                                                  f"{run}/table", f"{run}/checkpoint", lateness))
    return spark.read.parquet(f"{run}/table").select("hour_start", "hour_end", "market",
                                                     "seller", "observations")
