"""Reports on the raw observation feed and the configuration tables.

These read the feed as it lands: all markets, repeated deliveries
included unless a report says otherwise.  Large inputs are aggregated
before anything is joined to them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import Catalog, Market
from ..functions.aliases import lookup
from ..functions.dates import hours_between, utc_day
from ..functions.sku import sku_suffix
from .quality import ERROR, PASS, WARN
from .staging import market_of, own_price_ok, seller_of, with_seller

OBSERVATION_COLUMNS = ("observation_id", "time_price_updated", "country_name", "product_name",
                       "sku", "quantity", "turnaround", "material", "size", "cover", "finishing",
                       "competitor_name", "salesprice_comp_r1", "salesprice_comp_all",
                       "competitor_price_comp_r1", "cost_price", "supplier_price",
                       "carrier_cost", "supplier", "loaded_at")


def scrape_volume_daily(obs: DataFrame, catalog: Catalog) -> DataFrame:
    """Rows, distinct ids and distinct SKUs per UTC day, market and seller."""
    keyed = with_seller(obs, "competitor_name", catalog).select(
        utc_day(F.col("time_price_updated")).alias("day"),
        market_of(F.col("country_name"), catalog).alias("market"), "seller", "observation_id", "sku")
    # Two distinct counts plan as one Expand and one exchange; partial
    # aggregation collapses the copies for the row count and the few SKUs
    # of a group, so mainly the ids are shuffled.
    return keyed.groupBy("day", "market", "seller").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("observation_id").alias("distinct_ids"),
        F.count_distinct("sku").alias("skus"))


LAG_BUCKETS = ("under_1h", "1h_to_1d", "1d_to_7d", "over_7d")


def arrival_lag_report(obs: DataFrame, catalog: Catalog) -> DataFrame:
    """Landing delay after scraping, bucketed, per market; copies once."""
    once = obs.select("observation_id", "time_price_updated", "loaded_at", "country_name") \
        .dropDuplicates(["observation_id"])
    lag = hours_between(F.col("loaded_at"), F.col("time_price_updated"))
    bucket = (F.when(F.col("time_price_updated").isNull(), "no_time")
              .when(lag < 1, LAG_BUCKETS[0]).when(lag < 24, LAG_BUCKETS[1])
              .when(lag < 24 * 7, LAG_BUCKETS[2]).otherwise(LAG_BUCKETS[3]))
    return once.select(market_of(F.col("country_name"), catalog).alias("market"),
                       bucket.alias("bucket"), lag.alias("lag")) \
        .groupBy("market", "bucket").agg(F.count(F.lit(1)).alias("observations"),
                                          F.max("lag").alias("max_lag_hours"))


def seller_alias_resolution(obs: DataFrame, catalog: Catalog) -> DataFrame:
    """Every competitor spelling of the feed, its seller and row count."""
    counts = obs.groupBy(F.col("competitor_name").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("observations"))
    return with_seller(counts, "raw_name", catalog).select(
        "raw_name", "seller", F.col("alias_rank").cast("int").alias("alias_rank"), "observations")


def country_resolution(obs: DataFrame, sales: DataFrame, catalog: Catalog) -> DataFrame:
    """Every country spelling of both sources, what it resolves to, rows."""
    o = obs.groupBy(F.col("country_name").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    s = sales.groupBy(F.col("country").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    sp = F.col("spelling")
    o = o.select(F.lit("observations").alias("source"), "spelling",
                 market_of(sp, catalog).alias("resolved"), "rows")
    s = s.select(F.lit("sales").alias("source"), "spelling", sp.alias("resolved"), "rows")
    both = o.unionByName(s)
    known = F.coalesce(F.col("resolved").isin(list(catalog.market_names)), F.lit(False))
    return both.select("source", "spelling", "resolved", known.alias("known"), "rows")


def untracked_product_spellings(obs: DataFrame, catalog: Catalog) -> DataFrame:
    """Product spellings that miss the allow-list only by case or blanks."""
    norm: dict[str, str] = {}
    for name in sorted(catalog.tracked_products):
        norm.setdefault(name.strip(" ").lower(), name)
    counts = (obs.where(F.col("product_name").isNotNull()
                        & ~F.col("product_name").isin(list(catalog.tracked_products)))
              .groupBy("product_name").agg(F.count(F.lit(1)).alias("observations")))
    key = F.lower(F.trim(F.col("product_name")))
    return counts.select("product_name", lookup(key, norm).alias("candidate"), "observations")


REJECT_REASONS = ("product_not_tracked", "competitor_not_listed", "bad_sku",
                  "no_positive_own_price", "kept")


def rejected_observation_counts(obs: DataFrame, market: Market, catalog: Catalog) -> DataFrame:
    """Every observation of a market with the first reason it is dropped."""
    rows = obs.where(F.col("country_name").isin(list(catalog.spellings_for(market.name))))
    product_ok = F.coalesce(F.col("product_name").isin(list(catalog.tracked_products)), F.lit(False))
    seller_ok = F.coalesce(F.col("competitor_name").isin(list(market.raw_names)), F.lit(False))
    sku_ok = F.coalesce(F.col("sku").isNotNull() & ~F.col("sku").contains("|"), F.lit(False))
    own_ok = F.coalesce(own_price_ok(obs), F.lit(False))
    reason = (F.when(~product_ok, REJECT_REASONS[0]).when(~seller_ok, REJECT_REASONS[1])
              .when(~sku_ok, REJECT_REASONS[2]).when(~own_ok, REJECT_REASONS[3])
              .otherwise(REJECT_REASONS[4]))
    counts = rows.select(reason.alias("r")).agg(
        *[F.count_if(F.col("r") == name).alias(name) for name in REJECT_REASONS])
    entries = F.array(*[F.struct(F.lit(n).alias("reason"), F.col(n).alias("observations"))
                        for n in REJECT_REASONS])
    return counts.select(F.inline(entries))


def source_freshness(obs: DataFrame, as_of: dt.datetime, warn_days: int = 7,
                     error_days: int = 14) -> DataFrame:
    """Age of the newest observation against warn and error thresholds."""
    newest = obs.agg(F.max("time_price_updated").alias("newest"))
    age = hours_between(F.lit(as_of), F.col("newest"))
    status = (F.when(F.col("newest").isNull(), ERROR)
              .when(age <= warn_days * 24, PASS)
              .when(age <= error_days * 24, WARN).otherwise(ERROR))
    return newest.select("newest", age.alias("age_hours"), status.alias("status"))


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Spellings mapped to more than one seller, and the winning seller."""
    agg = aliases.groupBy("alias").agg(
        F.min_by("seller", "alias_rank").alias("winner"),
        F.collect_set("seller").alias("_sellers"), F.count(F.lit(1)).alias("entries"))
    return agg.where(F.col("entries") >= 2).select(
        "alias", "winner",
        F.array_sort(F.array_remove(F.col("_sellers"), F.col("winner"))).alias("shadowed"),
        "entries")


def _resolved_raw(market_sellers: DataFrame, catalog: Catalog) -> DataFrame:
    raw = market_sellers.where(F.col("kind") == "raw").select("market", F.col("name").alias("raw_name"))
    return raw.select("market", "raw_name", seller_of(F.col("raw_name"), catalog).alias("resolved"))


def dead_seller_columns(market_sellers: DataFrame, catalog: Catalog) -> DataFrame:
    """Competitor columns no accepted raw spelling can fill."""
    cols = market_sellers.where(F.col("kind") == "column").select(
        "market", F.col("name").alias("competitor"), "position").distinct()
    fed = _resolved_raw(market_sellers, catalog).select("market", F.col("resolved").alias("competitor"))
    return cols.join(fed, ["market", "competitor"], "left_anti")


def orphan_raw_spellings(obs: DataFrame, market_sellers: DataFrame, catalog: Catalog) -> DataFrame:
    """Accepted raw spellings whose resolved seller is no competitor column,
    with the number of market rows they carry."""
    raw = _resolved_raw(market_sellers, catalog).distinct()
    cols = market_sellers.where(F.col("kind") == "column").select(
        "market", F.col("name").alias("resolved")).distinct()
    orphans = raw.join(cols, ["market", "resolved"], "left_anti")
    counts = obs.groupBy(market_of(F.col("country_name"), catalog).alias("market"),
                         F.col("competitor_name").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("observations"))
    out = orphans.join(counts, ["market", "raw_name"], "left")
    return out.select("market", "raw_name", "resolved",
                      F.coalesce(F.col("observations"), F.lit(0).cast("bigint")).alias("observations"))


CONFLICT_COLUMNS = ("cover", "finishing", "material", "quantity", "size", "supplier", "turnaround")


def supplier_conflicts(accepted_raw: DataFrame) -> DataFrame:
    """SKU-days whose kept observations disagree on an attribute (NULL
    counts as a value).  Observations are first counted per attribute set, which
    hashes; minima, maxima and NULL presence over those few sets decide."""
    keyed = accepted_raw.select(utc_day(F.col("time_price_updated")).alias("spider_update_at"),
                                F.lower(F.col("product_name")).alias("product_name"), "sku",
                                *CONFLICT_COLUMNS)
    day_keys = ("spider_update_at", "product_name", "sku")
    sets = keyed.groupBy(*day_keys, *CONFLICT_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    aggs = [F.sum("_rows").alias("observations")]
    for c in CONFLICT_COLUMNS:
        present = F.when(F.col(c).isNotNull(), F.col("_rows")).otherwise(0)
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.sum(present).alias(f"_n_{c}")]
    agg = sets.groupBy(*day_keys).agg(*aggs)
    n = F.col("observations")
    differs = {c: (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
               | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < n)) for c in CONFLICT_COLUMNS}
    names = F.filter(F.array(*[F.when(d, F.lit(c)) for c, d in differs.items()]),
                     lambda x: x.isNotNull())
    return agg.select("spider_update_at", "product_name", "sku", names.alias("conflicting"),
                      "observations").where(F.size("conflicting") > 0)


def turnaround_mismatch(obs: DataFrame) -> DataFrame:
    """Observations whose turnaround disagrees with the SKU's last token."""
    suffix = sku_suffix(F.col("sku"))
    rows = obs.where(F.col("sku").contains("-") & F.col("turnaround").isNotNull()
                     & (suffix != F.col("turnaround").cast("string")))
    return rows.groupBy("sku", "turnaround").agg(
        F.first(suffix).alias("sku_suffix"), F.count(F.lit(1)).alias("observations"),
        F.min("time_price_updated").alias("first_seen"))


def duplicate_delivery_report(obs: DataFrame) -> DataFrame:
    """Ids landed more than once, and whether all copies are identical.

    Rows are compared by 96 bits of hashes, so the shuffle carries those instead of
    every column.  The hashes pass over NULLs; the flags tell where they are."""
    values = [F.col(c) for c in OBSERVATION_COLUMNS]
    nulls = [v.isNull() for v in values]
    whole = F.struct(F.xxhash64(*values, *nulls), F.hash(*values, *nulls))
    agg = obs.groupBy("observation_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(whole).alias("_variants"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    return agg.where(F.col("copies") > 1).select(
        "observation_id", "copies", (F.col("_variants") == 1).alias("identical"),
        "first_loaded", "last_loaded")
