"""The hand-worked market through staging, tiers, fact and summary."""

import datetime as dt

import pytest
from pricelens.operators.fact import price_fact
from pricelens.operators.staging import stage_prices, stage_sales
from pricelens.operators.tiers import turnaround_tiers
from tests import golden as G


def d(md):
    return dt.date.fromisoformat(f"2024-{md}")


@pytest.fixture(scope="module")
def built(spark):
    obs, sales, catalog = G.frames(spark)
    market = catalog.market("West_Isles")
    staged = stage_prices(obs, market, catalog)
    fact = price_fact(staged, market.competitors, market.channels)
    return obs, sales, catalog, market, staged, fact


def test_rejected_rows_are_dropped(built):
    _, _, _, _, staged, _ = built
    assert staged.count() == 8
    assert staged.agg({"price_acme": "max"}).collect()[0][0] == 50.0


def test_tiers_table(built):
    staged = built[4]
    tiers = turnaround_tiers(staged).collect()
    assert len(tiers) == 7
    assert not any(r["sku"] == G.FLY3 and r["spider_update_at"] == d("05-05") for r in tiers)


# item, day: tier, acme price, real, change, margin, own-acme, own vs acme,
#            bolt price, bolt real, own vs bolt, connect price, connect real
EXPECTED = {
    (G.FLY1, "01-14"): ("slowest", 20, True, None, 0.5, 0, "Same", None, None, "Unknown", 16, True),
    (G.FLY1, "05-05"): ("fastest", 20, False, 0, 0.5, 0, "Same", 25, True, "Lower", 16, False),
    (G.FLY1, "06-30"): ("slowest", 16, True, -4, 0.375, 9, "Higher", 25, False, "Same", 16, True),
    (G.FLY3, "01-13"): ("slowest", 8, True, None, 0.375, 2, "Higher", None, None, "Unknown", 8, True),
    (G.FLY3, "05-05"): ("between", 8, False, 0, 0.375, 2, "Higher", None, None, "Unknown", 8, True),
    (G.FLY5, "05-05"): ("slowest", 10, True, None, 0.6, -2, "Lower", None, None, "Unknown", 8, True),
    (G.SMALL, "03-10"): ("slowest", None, None, None, None, None, "Unknown", 4, True, "Higher",
                         None, None),
    (G.POSTER, "05-04"): ("slowest", 50, True, None, 0.6, -10, "Lower", None, None, "Unknown",
                          32, True),
}


def test_fact_rows(built):
    fact = built[5]
    rows = {(r["sku"], r["spider_update_at"]): r for r in fact.collect()}
    assert len(rows) == len(EXPECTED)
    for (sku, md), exp in EXPECTED.items():
        r = rows[(sku, d(md))]
        got = (r["turnaround_type"], r["price_acme"], r["price_acme_is_real"],
               r["price_variation_acme"], r["gpm_acme"], r["own_diff_acme"], r["own_vs_acme"],
               r["price_bolt"], r["price_bolt_is_real"], r["own_vs_bolt"],
               r["price_own_connect"], r["price_own_connect_is_real"])
        assert got == exp, (sku, md, got, exp)
        assert (r["sku_no_turnaround"] is None) == (exp[0] == "between")


def test_surrogate_key(built):
    fact = built[5]
    row = fact.where(f"sku = '{G.FLY1}' AND spider_update_at = DATE'2024-01-14'").collect()[0]
    assert row["pricing_id"] == "89d2933b46a8ca22b5dce4d24302b16c"


# (product, material, size): last date, then acme/bolt/all for last run,
# all time, 8, 16 and 24 weeks, then revenue and items
SUMMARY = {
    ("flyers", "silk", "A5"): ("06-30", (1, 0, 1), (3, 1, 3), (2, 1, 2), (2, 1, 2), (2, 1, 2), 100, 4),
    ("flyers", "silk", "A6"): ("06-30", (0, 0, 0), (0, 1, 1), (0, 0, 0), (0, 1, 1), (0, 1, 1), 0, 0),
    ("posters", "matt", "A2"): ("05-04", (1, 0, 1), (1, 0, 1), (0, 0, 0), (1, 0, 1), (1, 0, 1), 30, 1),
}
