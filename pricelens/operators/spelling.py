"""Repairs of misspelt names: which known name each unknown spelling stands for, and how many
observations it would bring back.

Names are matched by a similarity join, not by comparing all pairs.  A known name is cut into
one segment more than the edits allowed, so that one segment stays whole in every spelling
within reach, shifted by at most that many characters.  Spellings meet the names that
share such a segment, and only those pairs are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import Catalog
from ..functions.aliases import literal_map
from ..session import materialize
from .staging import market_of, own_price_ok, sku_ok

MAX_EDITS = 2
KINDS = ("country", "product", "competitor")


def known_names(catalog: Catalog) -> dict[str, list[str]]:
    """Every name of each kind that the configuration knows."""
    return {"country": sorted({*catalog.market_names, *catalog.country_aliases}),
            "product": sorted(catalog.tracked_products),
            "competitor": sorted({name for m in catalog.markets for name in m.raw_names})}


def plain(name: Column) -> Column:
    """A name as it is compared: without outer spaces and in lower case."""
    return F.lower(F.trim(name))


def similar_names(spellings: DataFrame, known: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """The nearest known name within ``edits`` single-character edits of every spelling:
    ``kind``, ``spelling``, ``suggestion``, ``distance``.

    Both tables have ``kind`` and a name (``spelling``, ``name``).  Of names equally near, the
    first by code point is taken; spellings without any are left out.
    """
    parts = edits + 1
    names = known.select("kind", "name", plain(F.col("name")).alias("n")).withColumn("length", F.length("n"))
    segments = names.select("kind", "name", "n", "length", F.explode(F.expr(
        f"transform(sequence(0, {edits}), i -> struct(i AS part, substring(n, i * length div {parts} + 1, "
        f"(i + 1) * length div {parts} - i * length div {parts}) AS segment))")).alias("s")).select(
        "kind", "name", "n", "length", "s.part", "s.segment")
    # Longer spellings than any name can match are dropped before they are cut up.
    longest = names.agg(F.max("length")).first()[0] or 0
    places = (spellings.select("kind", "spelling", plain(F.col("spelling")).alias("s"))
              .where(F.length("s") <= longest + edits)
              .select("*", F.explode(F.expr(
                  f"sequence(greatest(length(s) - {edits}, 0), length(s) + {edits})")).alias("length"))
              .select("*", F.explode(F.expr(f"sequence(0, {edits})")).alias("part"))
              .select("*", F.expr(f"part * length div {parts}").cast("int").alias("start"),
                      F.expr(f"(part + 1) * length div {parts} - part * length div {parts}").cast("int").alias("size"))
              .select("*", F.explode(F.expr(f"sequence(start - {edits}, start + {edits})")).alias("place"))
              .where("place >= 0 AND place + size <= length(s)")
              .select("kind", "spelling", "s", "length", "part", F.expr("substring(s, place + 1, size)").alias("segment"))
              .distinct())
    distance = F.levenshtein("s", "n", edits)
    return (places.join(segments, ["kind", "length", "part", "segment"])
            .select("kind", "spelling", F.struct(distance.alias("distance"), "name").alias("near"))
            .where("near.distance >= 0").groupBy("kind", "spelling").agg(F.min("near").alias("near"))
            .select("kind", "spelling", F.col("near.name").alias("suggestion"), "near.distance"))


def lost_to_spelling(obs: DataFrame, catalog: Catalog) -> DataFrame:
    """Observations that staging drops for one unknown name only, counted once each:
    ``market``, ``kind``, ``spelling``, ``recovered``.

    An unknown country could be that of every market that accepts the seller; such
    a row counts for each, until a suggestion decides.
    """
    names = known_names(catalog)
    columns = dict(zip(KINDS, ("country_name", "product_name", "competitor_name")))
    unknown = {kind: ~F.col(column).isin(names[kind]) for kind, column in columns.items()}
    accepting = literal_map({name: F.array(*[F.lit(m.name) for m in catalog.markets if name in m.raw_names])
                             for name in names["competitor"]})
    market = market_of(F.col("country_name"), catalog)
    sellers_markets = F.try_element_at(accepting, F.col("competitor_name"))
    valid = market.isin(list(catalog.market_names))
    markets = (F.when(F.col("kind") == "country", sellers_markets)
               .when((F.col("kind") == "competitor") & valid, F.array(market))
               .when(valid & F.array_contains(sellers_markets, market), F.array(market)))
    # NULL is no spelling: a row with a NULL name has no count of unknown ones.
    wrong = sum((u.cast("int") for u in unknown.values()), F.lit(0))
    kind = F.coalesce(*[F.when(u, F.lit(kind)) for kind, u in unknown.items()])
    lost = obs.where(sku_ok(obs) & own_price_ok(obs) & (wrong == 1)).withColumn("kind", kind)
    spelling = F.coalesce(*[F.when(F.col("kind") == kind, F.col(column)) for kind, column in columns.items()])
    return (lost.select(F.explode(markets).alias("market"), "kind", spelling.alias("spelling"), "observation_id")
            .groupBy("market", "kind", "spelling").agg(F.count_distinct("observation_id").alias("recovered")))


def spelling_repairs(obs: DataFrame, catalog: Catalog) -> DataFrame:
    """Suggested name of every unknown spelling with the observations that the market's
    staging would accept with this one name replaced."""
    spark = obs.sparkSession
    names = known_names(catalog)
    known = spark.createDataFrame([(kind, name) for kind in KINDS for name in names[kind]], "kind string, name string")
    lost = materialize(lost_to_spelling(obs, catalog))
    found = similar_names(lost.select("kind", "spelling").distinct(), known)
    accepted = [(m.name, "country", s) for m in catalog.markets for s in catalog.spellings_for(m.name)]
    accepted += [(m.name, "product", p) for m in catalog.markets for p in names["product"]]
    accepted += [(m.name, "competitor", n) for m in catalog.markets for n in sorted(set(m.raw_names))]
    valid = spark.createDataFrame(accepted, "market string, kind string, suggestion string")
    return (lost.join(found, ["kind", "spelling"]).join(valid, ["market", "kind", "suggestion"], "left_semi")
            .select("market", "kind", "spelling", "suggestion", "distance", "recovered"))
