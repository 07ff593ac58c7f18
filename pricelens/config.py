"""Market configuration: sellers, spellings and tracked products.

The configuration tables decide the output columns of every market, so they
are read once on the driver and turned into literals that Catalyst folds into
the plan.  Of the alias table, which can be long, only the spellings that markets
accept are read this way; jobs over every spelling of the feed join the table itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sources import tables

# Own sales channels and the feed column each one is read from.
OWN_CHANNELS = ("own", "own_connect")
CHANNEL_SOURCE = {"own": "salesprice_comp_r1", "own_connect": "salesprice_comp_all"}


@dataclass(frozen=True)
class Market:
    """One market: accepted raw seller spellings and output competitors."""

    name: str
    raw_names: tuple[str, ...]
    competitors: tuple[str, ...]
    channels: tuple[str, ...] = OWN_CHANNELS

    @property
    def sellers(self) -> tuple[str, ...]:
        return self.channels + self.competitors


@dataclass(frozen=True)
class Catalog:
    """All markets plus the shared spelling maps and product allow-list."""

    markets: tuple[Market, ...]
    # accepted spelling -> (rank, seller) of its lowest-ranked alias entry
    seller_aliases: dict[str, tuple[int, str]] = field(default_factory=dict)
    country_aliases: dict[str, str] = field(default_factory=dict)
    tracked_products: tuple[str, ...] = ()
    # alias, alias_rank, seller: the lowest-ranked entry of every alias, of any number
    alias_table: DataFrame | None = field(default=None, compare=False, repr=False)

    def market(self, name: str) -> Market:
        for m in self.markets:
            if m.name == name:
                return m
        raise KeyError(f"unknown market {name!r}")

    @property
    def market_names(self) -> tuple[str, ...]:
        return tuple(m.name for m in self.markets)

    @property
    def seller_map(self) -> dict[str, str]:
        return {alias: seller for alias, (_, seller) in self.seller_aliases.items()}

    @property
    def accepted_seller_map(self) -> dict[str, str]:
        """The seller map over the spellings that some market accepts."""
        accepted = {name for m in self.markets for name in m.raw_names}
        return {alias: seller for alias, seller in self.seller_map.items() if alias in accepted}

    def resolve_country(self, spelling: str | None) -> str | None:
        if spelling is None:
            return None
        return self.country_aliases.get(spelling, spelling)

    def spellings_for(self, market: str) -> tuple[str, ...]:
        """Every country spelling that resolves to ``market``."""
        found = [s for s, m in self.country_aliases.items() if m == market]
        if market not in self.country_aliases:
            found.append(market)
        return tuple(sorted(found))

    def with_competitor(self, market: str, competitor: str) -> "Catalog":
        """A copy in which ``market`` gets one more competitor column."""
        markets = tuple(
            Market(m.name, m.raw_names, m.competitors + (competitor,), m.channels)
            if m.name == market else m for m in self.markets)
        return replace(self, markets=markets)


def catalog_from_frames(market_sellers: DataFrame, seller_aliases: DataFrame,
                        country_aliases: DataFrame,
                        tracked_products: DataFrame) -> Catalog:
    """Build the catalog from the four configuration tables."""
    seller_rows = market_sellers.distinct().collect()
    by_market: dict[str, dict[str, list[tuple[int, str]]]] = {}
    for r in seller_rows:
        if r["market"] is None or r["kind"] is None or r["name"] is None:
            continue
        slot = by_market.setdefault(r["market"], {"raw": [], "column": []})
        if r["kind"] in slot:
            slot[r["kind"]].append((r["position"] if r["position"] is not None else 0, r["name"]))
    markets = []
    for name in sorted(by_market):
        kinds = by_market[name]
        raw = tuple(n for _, n in sorted(kinds["raw"]))
        cols = tuple(dict.fromkeys(n for _, n in sorted(kinds["column"])))
        markets.append(Market(name, raw, cols))

    entries = seller_aliases.where(F.col("alias").isNotNull() & F.col("alias_rank").isNotNull())
    alias_table = (entries.groupBy("alias").agg(F.min(F.struct("alias_rank", "seller")).alias("best"))
                   .select("alias", "best.alias_rank", "best.seller"))
    accepted = sorted({n for m in markets for n in m.raw_names})
    aliases = {r["alias"]: (r["alias_rank"], r["seller"])
               for r in alias_table.where(F.col("alias").isin(accepted)).collect()}

    countries = {r["spelling"]: r["market"]
                 for r in country_aliases.collect()
                 if r["spelling"] is not None}
    products = tuple(sorted({r["product_name"]
                             for r in tracked_products.collect()
                             if r["product_name"] is not None}))
    return Catalog(tuple(markets), aliases, countries, products, alias_table)


def load_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the configuration tables from ``data_dir``."""
    return catalog_from_frames(
        tables.read_market_sellers(spark, data_dir),
        tables.read_seller_aliases(spark, data_dir),
        tables.read_country_aliases(spark, data_dir),
        tables.read_tracked_products(spark, data_dir))
