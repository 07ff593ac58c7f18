"""Estimated competitor prices: accuracy on later prices, and what they learn from."""

import datetime as dt
import statistics

from pyspark.sql import functions as F

from pricelens.config import load_catalog
from pricelens.operators import estimates, trends
from pricelens.operators.markets import stage_all_markets
from pricelens.sources import tables

END = dt.date(2025, 8, 31)


def _staged(spark, folder):
    catalog = load_catalog(spark, folder)
    return stage_all_markets(tables.read_observations(spark, folder), catalog), catalog


def test_estimates_come_closer_than_the_own_price(spark, data_root):
    staged, catalog = _staged(spark, f"{data_root}/sf0.1")
    later = (trends.seller_prices(staged, catalog).where(F.col("day") > F.lit(END))
             .groupBy(*trends.SERIES, "seller", "day").agg(F.max("price").alias("price"))
             .groupBy(*trends.SERIES, "seller").agg(F.min_by("price", "day").alias("price"))
             .withColumnRenamed("seller", "competitor"))
    rows = estimates.price_estimates(staged, catalog, END).join(later, [*trends.SERIES, "competitor"]).collect()
    assert len(rows) > 1000

    def error(column):
        return statistics.median(abs(r[column] / r.price - 1) for r in rows)
    assert error("estimate") < 0.4 * error("price_own")


def test_rows_and_values_depend_on_learning_days_alone(spark, odd_dir):
    staged, catalog = _staged(spark, odd_dir)
    got = estimates.price_estimates(staged, catalog, END).collect()
    early = staged.where(F.col("spider_update_at") <= F.lit(END))
    assert sorted(got) == sorted(estimates.price_estimates(early, catalog, END).collect())
    prices = trends.seller_prices(early, catalog).collect()
    seen = {(r.market, r.product_name, r.sku, r.seller) for r in prices}
    sellers = {(m, s) for m, _, _, s in seen if not s.startswith("own")}
    own = {}
    for r in prices:
        if r.seller == "own":
            own[r.market, r.product_name, r.sku] = max(own.get((r.market, r.product_name, r.sku), (r.day, 0)), (r.day, r.price))
    expected = {(*sku, seller): price for sku, (_, price) in own.items() for market, seller in sellers
                if market == sku[0] and (*sku, seller) not in seen}
    assert {(r.market, r.product_name, r.sku, r.competitor): r.price_own for r in got} == expected
    assert len(got) == len(expected) and all(0 < r.estimate < float("inf") for r in got)
