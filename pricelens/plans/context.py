"""Shared loading steps of the jobs: configuration, feed, staging, fact."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..config import Catalog, Market, load_catalog
from ..functions.dates import within_days
from ..operators.fact import price_fact
from ..operators.observed import observed_prices
from ..operators.staging import stage_prices, stage_sales
from ..sources.tables import read_observations, read_sales


@dataclass
class MarketContext:
    spark: SparkSession
    data_dir: str
    catalog: Catalog
    market: Market

    @property
    def competitors(self) -> tuple[str, ...]:
        return self.market.competitors

    @property
    def channels(self) -> tuple[str, ...]:
        return self.market.channels

    def observations(self, first: dt.date | None = None, last: dt.date | None = None,
                     undated: bool = False) -> DataFrame:
        """The feed, or its scrape days from ``first`` to ``last``, with or without
        observations of unknown time."""
        obs = read_observations(self.spark, self.data_dir)
        if first is None and last is None:
            return obs
        time = obs["time_price_updated"]
        inside = within_days(time, first, last)
        return obs.where((inside | time.isNull()) if undated else inside)

    def sales(self) -> DataFrame:
        return read_sales(self.spark, self.data_dir)

    def staged(self) -> DataFrame:
        return stage_prices(self.observations(), self.market, self.catalog)

    def observed(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Staged rows that tell who was really seen, for reports that need no
        carried prices."""
        staged = stage_prices(self.observations(first, last), self.market, self.catalog)
        return observed_prices(staged, self.market.sellers)

    def staged_sales(self) -> DataFrame:
        return stage_sales(self.sales(), self.market.name)

    def fact(self, keep_family: bool = False, last: dt.date | None = None) -> DataFrame:
        """The price fact; with ``last``, only the days up to it.  Later days never
        change earlier rows, and rows of unknown day start a series."""
        staged = stage_prices(self.observations(last=last, undated=True), self.market, self.catalog)
        return price_fact(staged, self.market.competitors, self.market.channels,
                          keep_family=keep_family)


def market_context(spark: SparkSession, data_dir: str, market: str) -> MarketContext:
    catalog = load_catalog(spark, data_dir)
    return MarketContext(spark, data_dir, catalog, catalog.market(market))
