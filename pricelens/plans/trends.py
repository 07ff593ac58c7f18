"""Price trends of all markets: levels, followers, estimates of unseen prices, and how
reports change once late observations land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..config import load_catalog
from ..functions.dates import within_days
from ..operators import estimates, restated, trends
from ..operators.markets import accepted_all_markets, stage_all_markets
from ..sources import tables
from .defaults import LEARNING_END, REPORT_DATE


def price_level_index(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Weekly like-for-like price index per market, product and seller."""
    catalog = load_catalog(spark, data_dir)
    obs = tables.read_observations(spark, data_dir)
    upto = obs.where(within_days(obs["time_price_updated"], None, as_of))
    return trends.price_level_index(stage_all_markets(upto, catalog), catalog, as_of)


def price_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each seller changes a SKU's price soon after another did."""
    catalog = load_catalog(spark, data_dir)
    return trends.price_followers(stage_all_markets(tables.read_observations(spark, data_dir), catalog), catalog)


def competitor_price_estimates(spark: SparkSession, data_dir: str, learn_until: dt.date = LEARNING_END) -> DataFrame:
    """What each competitor would charge for SKUs it was never seen with."""
    catalog = load_catalog(spark, data_dir)
    obs = tables.read_observations(spark, data_dir)
    upto = obs.where(within_days(obs["time_price_updated"], None, learn_until))
    return estimates.price_estimates(stage_all_markets(upto, catalog), catalog, learn_until)


def restated_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's first price report differs from what is known of the day now."""
    catalog = load_catalog(spark, data_dir)
    accepted = accepted_all_markets(tables.read_observations(spark, data_dir), catalog, "loaded_at")
    return restated.restated_positions(accepted, catalog)
