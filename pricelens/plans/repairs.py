"""Repairs of the feed: misspelt names and implausible prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import load_catalog
from ..operators import repair, spelling
from ..operators.markets import accepted_all_markets
from ..sources import tables


def spelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known name behind each misspelt country, product and competitor, and the
    observations that each repair would bring back."""
    return spelling.spelling_repairs(tables.read_observations(spark, data_dir), load_catalog(spark, data_dir))


def price_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price in the markets' facts that changes once implausible competitor prices
    are taken out, next to its repaired value."""
    catalog = load_catalog(spark, data_dir)
    return repair.price_repair(accepted_all_markets(tables.read_observations(spark, data_dir), catalog), catalog)
