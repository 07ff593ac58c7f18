"""The regular run: stored marts of all markets, brought up to date with new observations."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import OWN_CHANNELS, Catalog, load_catalog
from ..functions.dates import within_days
from ..functions.sku import sku_stem
from ..operators import markets
from ..operators.carried import DAY, carried_rows, days_with_undated_prices, seed_columns
from ..operators.coverage import GROUP
from ..operators.fact import SERIES_ORDER, price_fact
from ..operators.refresh import relation_changes
from ..operators.staging import STAGE_KEYS
from ..operators.tiers import turnaround_tiers
from ..session import fresh_dir, materialize
from ..sources import sinks, tables
from .defaults import REPORT_DATE
from .publish import landed_before

FAMILY = ("market", "product_name", "family")
TIER_KEYS = ("market", DAY, "product_name", "sku_no_turnaround", "turnaround_type")


def _month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def _next_month(day: dt.date) -> dt.date:
    return _month(_month(day) + dt.timedelta(days=32))


def _on(rows: DataFrame, days: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of some days; ``days`` has at most one row per calendar day."""
    return rows.join(F.broadcast(days.select(F.col(DAY).alias("_day"))), F.col(DAY).eqNullSafe(F.col("_day")), how)


def _with_family(rows: DataFrame) -> DataFrame:
    return rows.withColumn("family", sku_stem(F.col("sku")))


@dataclass
class MarketStore:
    """Marts of all markets under one folder, competitors in position slots:

    * ``price_fact`` and ``turnaround_tiers``, partitioned by day,
    * ``coverage_summary``, and ``sightings``, the last days every SKU was seen, which it
      is counted from,
    * ``carried``, the last row of every series before each month,
    * ``competitors``, the name behind every slot.
    """

    spark: SparkSession
    folder: str
    catalog: Catalog

    @property
    def sellers(self) -> list[str]:
        return [*OWN_CHANNELS, *markets.slot_names(self.catalog)]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def _accepted(self, obs: DataFrame) -> DataFrame:
        return _with_family(markets.accepted_all_markets(obs, self.catalog))

    def _fact(self, staged: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
        return price_fact(staged, markets.slot_names(self.catalog), partition_extra=("market",), passthrough=passthrough,
                          by_day=True)

    def _tiers(self, fact: DataFrame) -> DataFrame:
        """Tiers of all markets; one shuffle by day serves their families and a write per day."""
        return turnaround_tiers(fact.select("market", DAY, "product_name", "sku", "turnaround").repartition(DAY), ("market",))

    def _competitors(self) -> DataFrame:
        names = [(m.name, k, c) for m in self.catalog.markets for k, c in enumerate(m.competitors, 1)]
        return self.spark.createDataFrame(names, "market string, slot int, competitor string")

    def _check_competitors(self) -> None:
        """Raises ``SchemaMismatch`` unless all markets have the columns that are stored."""
        stored, now = ({tuple(r) for r in t.collect()} for t in (self.read("competitors"), self._competitors()))
        if stored != now:
            raise sinks.SchemaMismatch(f"refusing to write: competitor columns differ: {sorted(stored ^ now)}")

    def build(self, obs: DataFrame, sales: DataFrame, as_of: dt.date) -> None:
        """Builds all marts from the whole feed."""
        sinks.save_table(self._competitors(), self.path("competitors"))
        accepted = markets.accepted_all_markets(obs, self.catalog)
        sinks.write_clustered(self._fact(markets.stage_by_family(accepted, self.catalog)), self.path("price_fact"))
        fact = self.read("price_fact")
        sinks.write_clustered(self._tiers(fact), self.path("turnaround_tiers"))
        days = fact.agg(F.min(DAY), F.max(DAY)).first()
        first, last = _month(days[0] or as_of), _next_month(days[1] or as_of)
        # There are few months, so each task may write files of its own.
        sinks.write_clustered(carried_rows(fact, self.sellers, first, last), self.path("carried"), ("month",))
        self._summarise(markets.sku_coverage_all_markets(fact, self.catalog, as_of), sales, as_of)

    def _summarise(self, sightings: DataFrame, sales: DataFrame, as_of: dt.date) -> None:
        # Both tables may be read by their own new contents.
        sightings = materialize(sightings)
        sinks.save_table(sightings, self.path("sightings"))
        sinks.save_table(materialize(markets.coverage_all_markets_wide(sightings, sales, self.catalog, as_of)),
                         self.path("coverage_summary"))

    def refresh(self, obs: DataFrame, sales: DataFrame, since: dt.date, previous: dt.date, as_of: dt.date) -> DataFrame:
        """Brings all marts, which hold what landed before ``since`` as of ``previous``, up to date
        as of ``as_of``, and reports what changed per market and relation.

        Facts are built again from the month of the earliest late day, on top of the rows
        carried into it.  Earlier days are only touched where undated observations landed.
        Coverage takes in the days that are new to it.
        """
        self._check_competitors()
        stored, carried = self.read("price_fact"), self.read("carried")
        news = self._accepted(obs.where(~landed_before(since)))
        families = materialize(news.groupBy(*FAMILY).agg(F.min(DAY).alias("first"), F.max(F.col(DAY).isNull()).alias("undated")))
        first = families.agg(F.min("first")).first()[0] or since
        months = sorted(r.month for r in carried.select("month").distinct().collect())
        known = [m for m in months if m <= first]
        # Before the first stored month, only undated rows are carried.
        start, seed_month = (known[-1], known[-1]) if known else (_month(first), months[0] if months else _month(first))

        # As a table its size is known, so that Spark sends it to the large tables it is joined with.
        undated = sinks.save_table(families.where("undated").select(*FAMILY), self.path("undated_families"))
        recent = self._accepted(obs.where(within_days(obs["time_price_updated"], start, None))).join(
            undated, [*FAMILY], "left_anti")
        seeds = _with_family(carried.where(F.col("month") == F.lit(seed_month))).join(undated, [*FAMILY], "left_anti")
        seeds = seeds.select(*seed_columns(self.sellers))
        staged = markets.stage_accepted(recent, self.catalog).withColumn("_seed", F.lit(False))
        fresh = materialize(self._fact(staged.unionByName(seeds.withColumn("_seed", F.lit(True)), allowMissingColumns=True), ("_seed",))
                            .where("NOT _seed").drop("_seed"))
        rebuilt = materialize(self._fact(markets.stage_by_family(
            self._accepted(obs).join(undated, [*FAMILY], "left_semi"), self.catalog)))

        changes = [self._replace_facts(stored, fresh, rebuilt, undated, start)]
        # Undated observations add no rows to earlier days, so those keep their tiers.
        fact = self.read("price_fact").where(F.col(DAY).isNull() | (F.col(DAY) >= F.lit(start)))
        changes.append(self._replace("turnaround_tiers", materialize(self._tiers(fact)), TIER_KEYS))
        self._carry(carried, undated, seeds, fresh, rebuilt, min([start, *months]), start)

        # The store now holds the new days; what was seen earlier is in the sightings.
        low = min(start, previous + dt.timedelta(days=1))
        fact = self.read("price_fact").where(F.col(DAY).isNull() | (F.col(DAY) >= F.lit(low)))
        seen = self.read("sightings").unionByName(markets.sku_coverage_all_markets(fact, self.catalog, as_of))
        keys = ("market", *GROUP, "sku")
        old = materialize(self.read("coverage_summary"))
        self._summarise(seen.groupBy(*keys).agg(*[F.max(c).alias(c) for c in seen.columns if c not in keys]), sales, as_of)
        changes.append(relation_changes(old, self.read("coverage_summary"), ("market", *GROUP))
                       .select(F.lit("coverage_summary").alias("relation"), "*"))
        return self._report(changes)

    def _replace_facts(self, stored: DataFrame, fresh: DataFrame, rebuilt: DataFrame, undated: DataFrame,
                       start: dt.date) -> DataFrame:
        """Replaces the days from ``start`` on and those that undated prices reach, and counts
        what changed in the whole fact.

        Only the new days and the ``rebuilt`` families are compared.  Other rows of earlier days
        go from their old files straight into the new ones."""
        sinks.check_schema(stored.schema, fresh.schema)
        early = F.col(DAY).isNull() | (F.col(DAY) < F.lit(start))
        earlier = _with_family(stored.where(early))
        same = earlier.join(undated, [*FAMILY], "left_anti").select(*fresh.columns)
        before = stored.where(~early).unionByName(earlier.join(undated, [*FAMILY], "left_semi").select(*stored.columns))
        total = self._total("price_fact", relation_changes(before, fresh.unionByName(rebuilt), ("market", *STAGE_KEYS)), same)
        reached = materialize(days_with_undated_prices(rebuilt, self.sellers).where(early))
        sinks.write_clustered(fresh.unionByName(rebuilt.where(~early)).unionByName(_on(rebuilt, reached))
                              .unionByName(_on(same, reached)), self.path("price_fact"))
        return total

    def _total(self, name: str, changes: DataFrame, other: DataFrame) -> DataFrame:
        """Changes per market, where all rows of ``other`` are kept."""
        kept = other.groupBy("market").agg(F.count(F.lit(1)).alias("kept"))
        return materialize(changes.unionByName(kept, allowMissingColumns=True).groupBy("market").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CHANGES]).select(F.lit(name).alias("relation"), "*"))

    def _replace(self, name: str, rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        """Replaces the days that ``rows`` holds, and counts what changed in the whole relation."""
        stored = self.read(name)
        sinks.check_schema(stored.schema, rows.schema)
        days = rows.select(DAY).distinct()
        changes = relation_changes(_on(stored, days), rows, keys)
        total = self._total(name, changes, _on(stored, days, "left_anti"))
        sinks.write_clustered(rows, self.path(name))
        return total

    def _carry(self, carried: DataFrame, undated: DataFrame, seeds: DataFrame, fresh: DataFrame, rebuilt: DataFrame,
               first: dt.date, start: dt.date) -> None:
        """Replaces the carried rows of the months after ``start``, and those of rebuilt families
        in all months."""
        series = dict.fromkeys([*seed_columns(self.sellers), *SERIES_ORDER])
        last_day = fresh.select(DAY).unionByName(rebuilt.select(DAY)).agg(F.max(DAY)).first()[0] or start
        last = _next_month(max(last_day, start))
        rows = carried_rows(fresh.select(*series).unionByName(seeds, allowMissingColumns=True), self.sellers, _next_month(start), last)
        if not undated.isEmpty():
            rows = rows.unionByName(carried_rows(rebuilt, self.sellers, first, last))
            earlier = _with_family(carried.where(F.col("month") <= F.lit(start))).join(undated, [*FAMILY], "left_anti")
            rows = rows.unionByName(earlier.select(*rows.columns))
        sinks.write_clustered(rows, self.path("carried"), ("month",))

    def _report(self, changes: list[DataFrame]) -> DataFrame:
        """One row per market and relation, also where nothing is stored."""
        names = [(m, r) for m in self.catalog.market_names for r in ("turnaround_tiers", "price_fact", "coverage_summary")]
        every = self.spark.createDataFrame(names, "market string, relation string")
        found = reduce(DataFrame.unionByName, changes)
        return every.join(found, ["market", "relation"], "left").select(
            "market", "relation", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in CHANGES])


CHANGES = ("kept", "changed", "added", "removed")


def refresh_markets(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    since: dt.date = dt.date(2025, 10, 20), as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Stores the marts of what landed before ``since``, as of the day before, brings them up to
    date with all later observations as of ``as_of`` and reports what changed."""
    obs, sales = tables.read_observations(spark, data_dir), tables.read_sales(spark, data_dir)
    store = MarketStore(spark, out_dir or fresh_dir(spark, "market_store"), load_catalog(spark, data_dir))
    previous = since - dt.timedelta(days=1)
    store.build(obs.where(landed_before(since)), sales, previous)
    return store.refresh(obs, sales, since, previous, as_of)
