"""A small hand-worked market.  All rows are made up for the tests.

Market ``West_Isles`` (spelled ``West Isles`` at source) sells Flyers and
Posters; raw seller spellings ``acme``, ``acme_new`` and ``Bolt-X`` resolve
to the competitors ``acme`` and ``bolt``.
"""

import datetime as dt

from pricelens.config import catalog_from_frames
from pricelens.sources import schemas

FLY1 = "fly-silk-a5-x-44-100-1"
FLY3 = "fly-silk-a5-x-44-100-3"
FLY5 = "fly-silk-a5-x-44-100-5"
SMALL = "fly-silk-a6-x-44-100-2"
POSTER = "pos-matt-a2-x-40-[lam]-10-2"
ITEMS = {  # sku: product, material, size, quantity, turnaround
    FLY1: ("Flyers", "silk", "A5", 100, 1),
    FLY3: ("Flyers", "silk", "A5", 100, 3),
    FLY5: ("Flyers", "silk", "A5", 100, 5),
    SMALL: ("Flyers", "silk", "A6", 100, 2),
    POSTER: ("Posters", "matt", "A2", 10, 2),
}
AS_OF = dt.date(2024, 6, 30)

# day, sku, competitor spelling, competitor price, own, own connect, cost
OBSERVED = [
    ("01-13", FLY3, "acme", 8.0, 10.0, 8.0, 5.0),
    ("01-14", FLY1, "acme", 18.0, 20.0, 16.0, 10.0),
    ("01-14", FLY1, "acme_new", 20.0, 20.0, 16.0, 10.0),
    ("03-10", SMALL, "Bolt-X", 4.0, 5.0, None, 2.0),
    ("05-04", POSTER, "acme", 50.0, 40.0, 32.0, 20.0),
    ("05-05", FLY1, "Bolt-X", 25.0, 20.0, None, 10.0),
    ("05-05", FLY3, "acme", 0.0, 10.0, 8.0, 5.0),
    ("05-05", FLY5, "acme", 10.0, 8.0, 8.0, 4.0),
    ("06-30", FLY1, "acme", 16.0, 25.0, 16.0, 10.0),
]


def _row(i, day, sku, comp, price, own, connect, cost, country="West Isles", product=None):
    prod, material, size, qty, ta = ITEMS.get(sku, ITEMS[FLY1])
    ts = dt.datetime.fromisoformat(f"2024-{day}T12:00:00+00:00")
    return (i, ts, country, product or prod, sku, qty, ta, material, size, None, None, comp,
            own, connect, price, cost, None, None, "s1", ts)


def observation_rows():
    rows = [_row(i, *r) for i, r in enumerate(OBSERVED, 1)]
    last = OBSERVED[-1]
    n = len(rows)
    # Five copies of the last row, each rejected for one reason.
    rows.append(_row(n + 1, last[0], FLY1, "acme", 99.0, 25.0, 16.0, 10.0, country="North"))
    rows.append(_row(n + 2, last[0], FLY1, "acme", 99.0, 25.0, 16.0, 10.0, product="flyers"))
    rows.append(_row(n + 3, last[0], FLY1, "bolt", 99.0, 25.0, 16.0, 10.0))
    rows.append(_row(n + 4, last[0], "fly-silk|a5-x-44-100-1", "acme", 99.0, 25.0, 16.0, 10.0))
    rows.append(_row(n + 5, last[0], FLY1, "acme", 99.0, 0.0, None, 10.0))
    return rows


SALES = [
    ("West_Isles", "fly", "silk", "a5", "44", "None", 100, 4),
    ("West_Isles", "pos", "matt", "a2", "40", "[lam]-10-2", 30, 1),
    ("West_Isles", "pos", "matt", "a2", "40", "[lam]", 999, 9),
]


def frames(spark):
    import decimal
    obs = spark.createDataFrame(observation_rows(), schemas.OBSERVATIONS)
    sales = spark.createDataFrame(
        [r[:6] + (decimal.Decimal(r[6]), r[7]) for r in SALES], schemas.SALES)
    sellers = spark.createDataFrame(
        [("West_Isles", "raw", n, i) for i, n in enumerate(["acme", "acme_new", "Bolt-X"], 1)]
        + [("West_Isles", "column", n, i) for i, n in enumerate(["acme", "bolt"], 1)],
        schemas.MARKET_SELLERS)
    aliases = spark.createDataFrame([(1, "acme_new", "acme"), (2, "Bolt-X", "bolt")],
                                    schemas.SELLER_ALIASES)
    countries = spark.createDataFrame([("West Isles", "West_Isles")], schemas.COUNTRY_ALIASES)
    products = spark.createDataFrame([("Flyers",), ("Posters",)], schemas.TRACKED_PRODUCTS)
    catalog = catalog_from_frames(sellers, aliases, countries, products)
    return obs, sales, catalog
