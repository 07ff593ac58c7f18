"""All-market jobs against single-market builds; approximate jobs against
exact results."""

import pytest
from pyspark.sql import functions as F

from pricelens.config import load_catalog
from pricelens.operators.fact import fact_long, price_fact
from pricelens.operators.markets import stage_all_markets, staged_market
from pricelens.operators.staging import stage_prices, stage_sales
from pricelens.plans import markets, reports
from pricelens.plans.defaults import REPORT_DATE
from pricelens.sources import tables
from tests.frames import rows_of_spark

AS_OF = REPORT_DATE


def same(a, b):
    return sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


@pytest.fixture(scope="module")
def setup(spark, odd_dir):
    return load_catalog(spark, odd_dir), tables.read_observations(spark, odd_dir), \
        tables.read_sales(spark, odd_dir)


def single_market_fact(obs, catalog, name):
    m = catalog.market(name)
    return m, price_fact(stage_prices(obs, m, catalog), m.competitors, m.channels)


def test_staged_market_equals_staging_it_alone(setup):
    catalog, obs, _ = setup
    staged = stage_all_markets(obs, catalog)
    for m in catalog.markets:
        assert same(staged_market(staged, m, catalog), stage_prices(obs, m, catalog)), m.name


def test_all_markets_fact_equals_each_market(spark, odd_dir, setup):
    catalog, obs, _ = setup
    long = markets.all_markets_fact(spark, odd_dir)
    for m in catalog.markets:
        _, fact = single_market_fact(obs, catalog, m.name)
        exp = fact_long(fact, m.competitors, m.channels,
                        keep=("pricing_id", "spider_update_at", "product_name", "sku",
                              "supplier", "turnaround_type")).select(
            F.lit(m.name).alias("market"), "pricing_id", "spider_update_at", "product_name", "sku",
            "supplier", "turnaround_type", "seller", "seller_kind", "price", "price_is_real",
            "price_variation", "gpm", "own_vs", "own_connect_vs")
        assert same(long.where(F.col("market") == m.name), exp), m.name


def test_approx_quantiles_are_within_one_percent_of_rank(spark, sf_small):
    catalog = load_catalog(spark, sf_small)
    m, fact = single_market_fact(tables.read_observations(spark, sf_small), catalog, "Alderia")
    day = F.col("spider_update_at")
    recent = fact.where((day >= F.date_sub(F.lit(AS_OF), 56)) & (day <= F.lit(AS_OF)))
    values = {}
    for r in fact_long(recent, m.competitors, m.channels, keep=("product_name",)) \
            .where(F.coalesce("price_is_real", F.lit(False))).collect():
        values.setdefault((r.product_name, r.seller), []).append(r.price)
    got = reports.approx_price_quantiles(spark, sf_small).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r.product_name, r.seller)])
        n = len(vals)
        assert r.observations == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)
