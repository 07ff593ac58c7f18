"""Edge cases of the column functions, the series logic and the checks."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.functions.dates import utc_day, week_start
from pricelens.functions.sku import sku_finishing, sku_stem, sku_token
from pricelens.operators.fact import price_fact
from pricelens.operators.feed import scrape_volume_daily, source_freshness
from pricelens.operators.reports import (coverage_run_delta, coverage_trend_weekly,
                                         negative_margin_skus)
from pricelens.operators.staging import stage_prices
from pricelens.sources import schemas
from tests import golden as G


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_stems(spark):
    assert one_col(spark, ["abc", "a-", "-3", "a--c"], sku_stem) == ["abc", "a", "", "a-"]


def test_tokens(spark):
    got = [one_col(spark, ["a--c"], lambda c, i=i: sku_token(c, i))[0] for i in (0, 1, 2, 4)]
    assert got == ["a", "", "c", "None"]


def test_finishing_runs_to_the_next_bracket(spark):
    assert one_col(spark, ["a-[x]-[y]-2", "a-b-3"], sku_finishing) == ["[x]-", None]


def test_utc_day_ignores_session_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(utc_day(F.col("t"))).collect()[0][0] == dt.date(2024, 3, 1)


def test_week_start_is_monday(spark):
    days = [dt.date(2025, 10, 26), dt.date(2025, 10, 27), dt.date(2025, 10, 29)]
    got = one_col(spark, days, week_start, "date")
    assert got == [dt.date(2025, 10, 20), dt.date(2025, 10, 27), dt.date(2025, 10, 27)]


def _staged(spark, prices):
    rows = [(dt.date(2024, 1, i + 1), "p", "a-b-c-d-e-1", 1, 1, "m", "s", None, None, "x",
             p, 10.0, None, 5.0, None, None) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "spider_update_at date, product_name string, sku string, "
                                 "quantity bigint, turnaround bigint, material string, size string, "
                                 "cover string, finishing string, supplier string, price_c double, "
                                 "price_own double, price_own_connect double, cost_price double, "
                                 "supplier_price double, carrier_cost double")


def test_forward_fill_flags_and_changes(spark):
    fact = price_fact(_staged(spark, [None, 5.0, None, 5.0]), ["c"])
    rows = fact.orderBy("spider_update_at").collect()
    assert [r["price_c"] for r in rows] == [None, 5.0, 5.0, 5.0]
    assert [r["price_c_is_real"] for r in rows] == [None, True, False, True]
    assert [r["price_variation_c"] for r in rows] == [None, None, 0.0, 0.0]


def test_filling_never_changes_an_observed_price(spark):
    prices = [3.0, None, 7.0, None, None, 2.0, None]
    fact = price_fact(_staged(spark, prices), ["c"])
    for raw, r in zip(prices, fact.orderBy("spider_update_at").collect()):
        if raw is not None:
            assert r["price_c"] == raw and r["price_c_is_real"] is True


def test_zero_own_price_gives_null_margin(spark):
    staged = _staged(spark, [4.0]).withColumn("price_own", F.lit(0.0))
    row = price_fact(staged, ["c"]).collect()[0]
    assert row["gpm_own"] is None and row["own_vs_c"] == "Lower"


@pytest.mark.parametrize("age_days,status", [(7, "pass"), (8, "warn"), (14, "warn"), (15, "error")])
def test_freshness_thresholds(spark, age_days, status):
    as_of = dt.datetime(2025, 11, 12, 12, tzinfo=dt.timezone.utc)
    newest = as_of - dt.timedelta(days=age_days)
    obs = spark.createDataFrame([(1, newest) + (None,) * 17 + (newest,)], schemas.OBSERVATIONS)
    assert source_freshness(obs, as_of).collect()[0]["status"] == status


def test_freshness_without_times_is_an_error(spark):
    obs = spark.createDataFrame([(1,) + (None,) * 18 + (dt.datetime(2025, 1, 1),)], schemas.OBSERVATIONS)
    assert source_freshness(obs, dt.datetime(2025, 11, 12)).collect()[0]["status"] == "error"


def test_margin_ties_take_the_lowest_cost_in_any_order(spark):
    one = _staged(spark, [4.0]).withColumn("price_own", F.lit(0.0))
    two = one.withColumn("cost_price", F.lit(7.0)).withColumn("supplier", F.lit("y"))
    for rows in (one.unionByName(two), two.unionByName(one)):
        low = negative_margin_skus(price_fact(rows, ["c"]), dt.date(2024, 1, 31))
        assert [r.cost_price for r in low.where("channel = 'own'").collect()] == [5.0]


def test_a_long_alias_table_changes_nothing(spark):
    obs, _, catalog = G.frames(spark)
    # Made-up spellings that no market accepts.
    extra = {f"unlisted spelling {i}": (10_000 + i, "nobody") for i in range(150_000)}
    longer = dataclasses.replace(catalog, seller_aliases={**catalog.seller_aliases, **extra})
    market = catalog.markets[0]
    rows = [sorted(map(repr, stage_prices(obs, market, c).collect())) for c in (catalog, longer)]
    assert rows[0] == rows[1] and rows[0]


def test_feed_reports_join_an_alias_table_of_any_length(spark):
    obs, _, catalog = G.frames(spark)

    def report(extra):
        # Made-up spellings that the feed does not use.
        more = spark.range(extra).select(F.concat(F.lit("unused "), "id").alias("alias"),
                                         F.lit(9).alias("alias_rank"), F.lit("nobody").alias("seller"))
        longer = dataclasses.replace(catalog, alias_table=catalog.alias_table.unionByName(more))
        volume = scrape_volume_daily(obs, longer)
        return sorted(map(repr, volume.collect())), len(volume._jdf.queryExecution().optimizedPlan().toString())

    short, long = report(1), report(150_000)
    assert short[0] == long[0] and any("seller='bolt'" in row for row in short[0])
    assert abs(short[1] - long[1]) < 20
