"""Reports derived from one market's price fact.

Each function takes the wide fact and the market's seller lists and
returns a report DataFrame.  Per-seller work is expressed on the long
layout (one row per fact row and seller, made with ``inline`` of an array
of structs, no join) or with one aggregate over the wide row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import OWN_CHANNELS
from ..functions.dates import week_start
from ..functions.metrics import POSITIONS, greatest_of, least_of, positive
from .fact import SERIES_ORDER, fact_long, family_keys
from .observed import sightings


def _true(col: Column) -> Column:
    return F.coalesce(col, F.lit(False))


def _int_count(conds: Sequence[Column]) -> Column:
    total = F.lit(0)
    for c in conds:
        total = total + F.when(_true(c), 1).otherwise(0)
    return total.cast("int")


def cheapest_price(competitors: Sequence[str]) -> Column:
    """Smallest non-NULL competitor price of the row."""
    return least_of([F.col(f"price_{c}") for c in competitors])


def any_competitor_priced(competitors: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in competitors:
        cond = cond | F.col(f"price_{c}").isNotNull()
    return cond


def competitor_price_moves(fact: DataFrame, competitors: Sequence[str]) -> DataFrame:
    """Every observed non-zero change of a competitor's price."""
    long = fact_long(fact, competitors, include_channels=False)
    moves = long.where(_true(F.col("price_is_real")) & F.col("price_variation").isNotNull()
                       & (F.col("price_variation") != 0))
    new, change = F.col("price"), F.col("price_variation")
    old = new - change
    return moves.select("pricing_id", "spider_update_at", "product_name", "sku",
                        F.col("seller").alias("competitor"), old.alias("old_price"),
                        new.alias("new_price"), change.alias("change"),
                        F.try_divide(change, old).alias("change_ratio"))


def stale_price_age(fact: DataFrame, competitors: Sequence[str], as_of: dt.date,
                    channels: Sequence[str] = OWN_CHANNELS) -> DataFrame:
    """Age on ``as_of`` of each SKU and seller's last real observation.

    Two hash aggregations: the largest real price per day, then the value of
    the latest day (``max_by`` keeps a fixed-width buffer, no sort)."""
    fam = family_keys(fact)
    seen = sightings(fact, [*channels, *competitors],
                     keep=(*fam, "spider_update_at", "product_name", "sku")).where(
        F.col("spider_update_at") <= F.lit(as_of))
    daily = seen.groupBy(*fam, "product_name", "sku", "seller", "spider_update_at").agg(
        F.max("price").alias("price"))
    agg = daily.groupBy(*fam, "product_name", "sku", "seller").agg(
        F.max("spider_update_at").alias("last_real_day"),
        F.max_by("price", "spider_update_at").alias("last_price"))
    return agg.select("product_name", "sku", "seller", "last_real_day",
                      F.datediff(F.lit(as_of), F.col("last_real_day")).alias("age_days"),
                      "last_price")


def cheapest_seller_daily(fact: DataFrame, competitors: Sequence[str]) -> DataFrame:
    """Cheapest competitor price per fact row, who offers it, and our rank."""
    cheapest = cheapest_price(competitors)
    rows = fact.where(any_competitor_priced(competitors)).select("*", cheapest.alias("_cheap"))
    names = F.filter(F.array(*[F.when(F.col(f"price_{c}") == F.col("_cheap"), F.lit(c))
                               for c in competitors]), lambda x: x.isNotNull())
    own = F.col("price_own")
    rank = F.when(own.isNotNull(),
                  (_int_count([F.col(f"price_{c}") < own for c in competitors]) + 1))
    return rows.select("pricing_id", "spider_update_at", "product_name", "sku", "supplier",
                       "price_own", F.col("_cheap").alias("cheapest_price"),
                       F.array_sort(names).alias("cheapest_competitors"),
                       _int_count([F.col(f"price_{c}").isNotNull() for c in competitors])
                       .alias("competitors_priced"),
                       rank.cast("int").alias("own_rank"))


def match_cheapest_margin(fact: DataFrame, competitors: Sequence[str]) -> DataFrame:
    """Margin at our price next to the margin if we matched the cheapest."""
    cheapest = cheapest_price(competitors)
    rows = fact.where(F.col("price_own").isNotNull() & F.col("cost_price").isNotNull()
                      & any_competitor_priced(competitors)).select("*", cheapest.alias("_cheap"))
    at_cheap = F.try_divide(F.col("_cheap") - F.col("cost_price"), F.col("_cheap"))
    return rows.select("pricing_id", "spider_update_at", "product_name", "sku", "cost_price",
                       "price_own", F.col("_cheap").alias("cheapest_price"), "gpm_own",
                       at_cheap.alias("gpm_at_cheapest"),
                       (F.col("gpm_own") - at_cheap).alias("margin_given_up"))


def top_undercut_skus(fact: DataFrame, competitors: Sequence[str], as_of: dt.date,
                      top: int = 20) -> DataFrame:
    """The ``top`` SKUs most undercut by really observed competitors on their
    latest scrape day up to ``as_of``.

    Per SKU and day, the largest gap is kept for every possible number of
    undercutters (at most the competitor count), so picking the row with
    most undercutters and then the largest gap stays a hash aggregation.
    The top-k itself is taken without a global sort."""
    own = F.col("price_own")
    under = [_true(F.col(f"price_{c}_is_real")) & (F.col(f"price_{c}") < own)
             for c in competitors]
    gap = F.lit(0.0)
    for c, u in zip(competitors, under):
        gap = gap + F.when(u, own - F.col(f"price_{c}")).otherwise(0.0)
    fam = family_keys(fact)
    rows = fact.where(F.col("spider_update_at") <= F.lit(as_of)).select(
        *fam, "product_name", "sku", "spider_update_at", _int_count(under).alias("_u"),
        gap.alias("_g"))
    n = len(competitors)
    daily = rows.groupBy(*fam, "product_name", "sku", "spider_update_at").agg(
        F.max("_u").alias("undercutters"),
        *[F.max(F.when(F.col("_u") == k, F.col("_g"))).alias(f"_g{k}") for k in range(n + 1)])
    daily = daily.select(*fam, "product_name", "sku", "spider_update_at", "undercutters",
                         F.get(F.array(*[F.col(f"_g{k}") for k in range(n + 1)]),
                               F.col("undercutters")).alias("total_gap"))
    best = daily.groupBy(*fam, "product_name", "sku").agg(
        F.max("spider_update_at").alias("spider_update_at"),
        F.max_by("undercutters", "spider_update_at").alias("undercutters"),
        F.max_by("total_gap", "spider_update_at").alias("total_gap"))
    cand = best.where(F.col("undercutters") > 0)
    order = [F.col("undercutters").desc(), F.col("total_gap").desc(),
             F.col("product_name").asc(), F.col("sku").asc()]
    topk = cand.orderBy(*order).limit(top)
    return topk.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "product_name", "sku", "spider_update_at", "undercutters", "total_gap")


def turnaround_premium(fact: DataFrame, sellers: Sequence[str]) -> DataFrame:
    """Fastest minus slowest variant price per family, day and seller."""
    typ = F.col("turnaround_type")
    tiered = fact.where(typ.isin("slowest", "fastest"))
    aggs = []
    for s in sellers:
        aggs += [F.max(F.when(typ == "slowest", F.col(f"price_{s}"))).alias(f"_slow_{s}"),
                 F.max(F.when(typ == "fastest", F.col(f"price_{s}"))).alias(f"_fast_{s}")]
    # On tiered rows the family key equals the stem: grouping by it as well
    # keeps the fact's partitioning.
    fam = tiered.groupBy(*family_keys(fact), "spider_update_at", "product_name",
                         "sku_no_turnaround").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(s).alias("seller"),
                                 F.col(f"_slow_{s}").alias("slow_price"),
                                 F.col(f"_fast_{s}").alias("fast_price")) for s in sellers])
    long = fam.select("spider_update_at", "product_name", "sku_no_turnaround", F.inline(entries))
    long = long.where(F.col("slow_price").isNotNull() & F.col("fast_price").isNotNull())
    premium = F.col("fast_price") - F.col("slow_price")
    return long.select("spider_update_at", "product_name", "sku_no_turnaround", "seller",
                       "slow_price", "fast_price", premium.alias("premium"),
                       F.try_divide(premium, F.col("slow_price")).alias("premium_ratio"))


def quantity_price_curve(fact: DataFrame, competitors: Sequence[str], as_of: dt.date,
                         window_days: int = 56) -> DataFrame:
    """Unit price per product, quantity and seller over a trailing window."""
    day = F.col("spider_update_at")
    recent = fact.where((day >= F.date_sub(F.lit(as_of), window_days)) & (day <= F.lit(as_of))
                        & (F.col("quantity") > 0))
    long = sightings(recent, [*OWN_CHANNELS, *competitors], keep=("product_name", "quantity"))
    unit = F.col("price") / F.col("quantity")
    return (long
            .groupBy("product_name", "quantity", "seller")
            .agg(F.count(F.lit(1)).alias("observations"), F.avg(unit).alias("avg_unit_price"),
                 F.min(unit).alias("min_unit_price"), F.max(unit).alias("max_unit_price")))


def sellers_per_sku_day(fact: DataFrame, competitors: Sequence[str]) -> DataFrame:
    """How many competitors really priced (and priced at all) each SKU-day."""
    aggs = []
    for c in competitors:
        aggs += [F.max(_true(F.col(f"price_{c}_is_real"))).alias(f"_r_{c}"),
                 F.max(F.col(f"price_{c}").isNotNull()).alias(f"_p_{c}")]
    agg = (fact.where(F.col("spider_update_at").isNotNull())
           .groupBy(*family_keys(fact), "spider_update_at", "product_name", "sku")
           .agg(*aggs, F.count(F.lit(1)).alias("fact_rows")))
    return agg.select("spider_update_at", "product_name", "sku",
                      _int_count([F.col(f"_r_{c}") for c in competitors]).alias("real_competitors"),
                      _int_count([F.col(f"_p_{c}") for c in competitors]).alias("priced_competitors"),
                      "fact_rows")


def negative_margin_skus(fact: DataFrame, as_of: dt.date,
                         channels: Sequence[str] = OWN_CHANNELS) -> DataFrame:
    """SKUs whose own price on their latest day is at or below cost.

    The latest day comes from a window per SKU (on the fact's own
    partitioning when it carries the family key), the rows priced at or
    below cost on it are kept, and the tie break (smallest margin, NULL last,
    then smallest price and cost) ranks only those."""
    day, cost = F.col("spider_update_at"), F.col("cost_price")
    fam = family_keys(fact)
    per_sku = Window.partitionBy(*fam, "product_name", "sku")
    rows = fact.where(day <= F.lit(as_of)).select("*", F.max(day).over(per_sku).alias("_latest"))
    entries = F.array(*[F.struct(F.lit(ch).alias("channel"), F.col(f"price_{ch}").alias("price"),
                                 F.col(f"gpm_{ch}").alias("gpm")) for ch in channels])
    latest = rows.where(day == F.col("_latest")).select(
        *fam, "product_name", "sku", "spider_update_at", "cost_price", F.inline(entries))
    low = latest.where(F.col("price").isNotNull() & cost.isNotNull() & (F.col("price") <= cost))
    w = Window.partitionBy(*fam, "product_name", "sku", "channel").orderBy(
        F.col("gpm").asc_nulls_last(), F.col("price").asc(), cost.asc())
    ranked = low.select("*", F.row_number().over(w).alias("_rn")).where(F.col("_rn") == 1)
    return ranked.select("product_name", "sku", "channel", "spider_update_at", "price",
                         "cost_price", "gpm")


def competitor_price_dispersion(fact: DataFrame, competitors: Sequence[str]) -> DataFrame:
    """Spread of really observed competitor prices per SKU and day."""
    aggs = [F.max(F.when(_true(F.col(f"price_{c}_is_real")), F.col(f"price_{c}")))
            .alias(f"_{c}") for c in competitors]
    per_key = fact.groupBy(*family_keys(fact), "spider_update_at", "product_name", "sku").agg(*aggs)
    vals = F.filter(F.array(*[F.col(f"_{c}") for c in competitors]), lambda x: x.isNotNull())
    with_vals = per_key.select("spider_update_at", "product_name", "sku", vals.alias("_v"))
    n = F.size("_v")
    mean = F.aggregate("_v", F.lit(0.0), lambda acc, x: acc + x) / n
    rows = with_vals.where(n >= 2).select("*", mean.alias("mean_price"))
    var = F.aggregate("_v", F.lit(0.0),
                      lambda acc, x: acc + (x - F.col("mean_price")) * (x - F.col("mean_price"))) / F.size("_v")
    return rows.select("spider_update_at", "product_name", "sku",
                       F.size("_v").cast("int").alias("competitors"),
                       F.array_min("_v").alias("min_price"), F.array_max("_v").alias("max_price"),
                       "mean_price", F.sqrt(var).alias("stddev"),
                       F.try_divide(F.array_max("_v"), F.array_min("_v")).alias("spread_ratio"))


def coverage_run_delta(fact: DataFrame, competitors: Sequence[str]) -> DataFrame:
    """SKUs seen per competitor on each product's last and previous run."""
    day = F.col("spider_update_at")
    per_sku = (fact.where(day.isNotNull())
               .groupBy("product_name", "spider_update_at", "sku")
               .agg(*[F.max(_true(F.col(f"price_{c}_is_real"))).alias(f"_{c}")
                      for c in competitors]))
    any_real = greatest_of([F.col(f"_{c}") for c in competitors])
    daily = per_sku.groupBy("product_name", "spider_update_at").agg(
        *[F.count_if(F.col(f"_{c}")).alias(f"n_{c}") for c in competitors],
        F.count_if(any_real).alias("n_all"))
    # A product has one row per scrape day here, so ranking its days is cheap;
    # the last and previous day are picked in the same aggregation.
    ranked = daily.select("*", F.row_number().over(
        Window.partitionBy("product_name").orderBy(day.desc())).alias("_rn"))
    names = [*competitors, "all"]
    counts = [F.col(f"n_{s}") for s in names]
    day_row = F.struct(F.col("spider_update_at").alias("day"),
                       *[c.alias(s) for c, s in zip(counts, names)])
    runs = ranked.where(F.col("_rn") <= 2).groupBy("product_name").agg(
        F.max(F.when(F.col("_rn") == 1, day_row)).alias("l"),
        F.max(F.when(F.col("_rn") == 2, day_row)).alias("p"))
    entries = F.array(*[F.struct(F.lit(s).alias("seller"),
                                 F.col(f"l.`{s}`").alias("last_skus"),
                                 F.coalesce(F.col(f"p.`{s}`"), F.lit(0).cast("bigint"))
                                 .alias("previous_skus")) for s in names])
    out = runs.select("product_name", F.col("l.day").alias("last_day"),
                      F.col("p.day").alias("previous_day"), F.inline(entries))
    return out.select("product_name", "seller", "last_day", "previous_day", "last_skus",
                      "previous_skus", (F.col("last_skus") - F.col("previous_skus")).alias("delta"))


def own_channel_gap(fact: DataFrame) -> DataFrame:
    """How the second own channel's price compares with the first."""
    own, con = F.col("price_own"), F.col("price_own_connect")
    both = fact.where(positive(own) & positive(con))
    return both.groupBy("spider_update_at", "product_name").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(con / own).alias("mean_ratio"),
        F.count_if(con < own).alias("cheaper_rows"))


def _position_counts(vs: Column) -> list[Column]:
    return [F.count_if(vs == p).alias(p.lower()) for p in POSITIONS]


def position_share_daily(fact: DataFrame, competitors: Sequence[str]) -> DataFrame:
    """Daily mix of our first channel's positions against each competitor."""
    long = fact_long(fact.where(F.col("spider_update_at").isNotNull()), competitors,
                     keep=("spider_update_at",), include_channels=False)
    agg = long.groupBy("spider_update_at", F.col("seller").alias("competitor")).agg(
        *_position_counts(F.col("own_vs")))
    known = F.col("same") + F.col("higher") + F.col("lower")
    return agg.select("spider_update_at", "competitor", "same", "higher", "lower", "unknown",
                      F.when(known > 0, F.col("lower") / known).alias("share_lower"))


def price_index_daily(fact: DataFrame, competitors: Sequence[str]) -> DataFrame:
    """Mean ratio of our price to each competitor's, per product and day."""
    long = fact_long(fact, competitors, keep=("spider_update_at", "product_name", "price_own"),
                     include_channels=False)
    ok = long.where(positive(F.col("price_own")) & positive(F.col("price")))
    return ok.groupBy("spider_update_at", "product_name", F.col("seller").alias("competitor")).agg(
        F.count(F.lit(1)).alias("skus"), F.avg(F.col("price_own") / F.col("price")).alias("price_index"))


def position_flips(fact: DataFrame, competitors: Sequence[str]) -> DataFrame:
    """Rows where our position against a competitor changed from the
    previous row of the SKU's series (neither being ``Unknown``).

    The previous positions of all competitors come from one window over the
    wide fact, with its keys in the fact's own order so that its sort serves again;
    only changed positions are turned into rows."""
    w = (Window.partitionBy("product_name", *family_keys(fact), "sku")
         .orderBy(*[F.col(c).asc_nulls_first() for c in SERIES_ORDER]))
    lagged = fact.select("pricing_id", "spider_update_at", "product_name", "sku",
                         F.lag("spider_update_at").over(w).alias("previous_day"),
                         *[F.col(f"own_vs_{c}").alias(f"_vs_{c}") for c in competitors],
                         *[F.lag(f"own_vs_{c}").over(w).alias(f"_prev_{c}") for c in competitors])
    entries = F.array(*[F.struct(F.lit(c).alias("competitor"),
                                 F.col(f"_prev_{c}").alias("previous_position"),
                                 F.col(f"_vs_{c}").alias("position")) for c in competitors])
    flips = F.filter(entries, lambda e: (e["position"] != e["previous_position"])
                     & (e["position"] != "Unknown") & (e["previous_position"] != "Unknown"))
    out = lagged.select("pricing_id", "spider_update_at", "product_name", "sku", "previous_day",
                        F.inline(flips))
    return out.select("pricing_id", "spider_update_at", "product_name", "sku", "competitor",
                      "previous_day", "previous_position", "position")


def weekly_position_rollup(fact: DataFrame, competitors: Sequence[str],
                           channels: Sequence[str] = OWN_CHANNELS) -> DataFrame:
    """Weekly position counts and mean gap per product, channel and competitor."""
    rows = fact.where(F.col("spider_update_at").isNotNull()).select(
        "*", week_start(F.col("spider_update_at")).alias("week_start"))
    entries = F.array(*[F.struct(F.lit(ch).alias("channel"), F.lit(c).alias("competitor"),
                                 F.col(f"{ch}_vs_{c}").alias("vs"), F.col(f"{ch}_diff_{c}").alias("diff"))
                        for ch in channels for c in competitors])
    long = rows.select("week_start", "product_name", F.inline(entries))
    return long.groupBy("week_start", "product_name", "channel", "competitor").agg(
        *_position_counts(F.col("vs")), F.avg("diff").alias("avg_diff"))


def coverage_trend_weekly(fact: DataFrame, competitors: Sequence[str]) -> DataFrame:
    """Distinct SKUs really observed per week at each competitor and any."""
    rows = fact.where(F.col("spider_update_at").isNotNull()).select(
        "*", week_start(F.col("spider_update_at")).alias("week_start"))
    per_sku = rows.groupBy("week_start", "sku").agg(
        *[F.max(_true(F.col(f"price_{c}_is_real"))).alias(f"_{c}") for c in competitors])
    any_real = greatest_of([F.col(f"_{c}") for c in competitors])
    weekly = per_sku.groupBy("week_start").agg(
        *[F.count_if(F.col(f"_{c}")).alias(c) for c in competitors],
        F.count_if(any_real).alias("all"))
    names = [*competitors, "all"]
    entries = F.array(*[F.struct(F.lit(s).alias("seller"), F.col(f"`{s}`").alias("skus"))
                        for s in names])
    return weekly.select("week_start", F.inline(entries)).where(F.col("skus") > 0)


def price_state_asof(fact: DataFrame, sellers: Sequence[str], at: dt.date) -> DataFrame:
    """Each SKU's latest known price per seller as of ``at``.

    Rows are first reduced to one per SKU and day (largest price and whether
    it was seen), then each seller's value on the latest day is taken with
    ``max_by``: two hash aggregations, no sort."""
    day = F.col("spider_update_at")
    fam = family_keys(fact)
    rows = fact.where(day <= F.lit(at))
    daily = rows.groupBy(*fam, "product_name", "sku", "spider_update_at").agg(
        *[F.max(f"price_{s}").alias(f"_p_{s}") for s in sellers],
        *[F.max(_true(F.col(f"price_{s}_is_real"))).alias(f"_r_{s}") for s in sellers])
    aggs = [F.max(day).alias("as_of_day")]
    for s in sellers:
        aggs += [F.max_by(f"_p_{s}", "spider_update_at").alias(f"_p_{s}"),
                 F.max(F.when(F.col(f"_r_{s}"), day)).alias(f"_r_{s}")]
    agg = daily.groupBy(*fam, "product_name", "sku").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(s).alias("seller"), F.col(f"_p_{s}").alias("price"),
                                 F.col(f"_r_{s}").alias("last_real_day")) for s in sellers])
    return agg.select("product_name", "sku", "as_of_day", F.inline(entries)).select(
        "product_name", "sku", "seller", "as_of_day", "price", "last_real_day")


def competitor_entry_exit(fact: DataFrame, competitors: Sequence[str]) -> DataFrame:
    """First and last real sighting of each competitor per product."""
    seen = sightings(fact, competitors, keep=("spider_update_at", "product_name", "sku"))
    return seen.groupBy("product_name", F.col("seller").alias("competitor")).agg(
        F.min("spider_update_at").alias("first_seen"), F.max("spider_update_at").alias("last_seen"),
        F.count_distinct("sku").alias("skus_seen"),
        # distinct scrape days per product are few: a set keeps them exactly
        F.size(F.collect_set("spider_update_at")).cast("bigint").alias("days_seen"))


ATTRIBUTE_COLUMNS = ("quantity", "turnaround", "material", "size", "cover", "finishing", "supplier")


def duplicate_pricing_keys(fact: DataFrame) -> DataFrame:
    """Fact keys carried by several rows, with their conflicting attributes."""
    rows = F.count(F.lit(1))
    partial = F.lit(False)
    for c in ATTRIBUTE_COLUMNS:
        partial = partial | ((F.count(c) > 0) & (F.count(c) < rows))
    agg = fact.groupBy(*family_keys(fact), "pricing_id", "spider_update_at", "product_name",
                       "sku").agg(
        rows.alias("rows"),
        F.array_sort(F.collect_set("supplier")).alias("suppliers"),
        F.array_sort(F.collect_set(F.col("turnaround").cast("string"))).alias("turnarounds"),
        F.array_sort(F.collect_set("material")).alias("materials"),
        partial.alias("has_null_attribute"))
    return agg.where(F.col("rows") > 1).select(
        "pricing_id", "spider_update_at", "product_name", "sku", "rows", "suppliers",
        "turnarounds", "materials", "has_null_attribute")


def price_outliers(staged: DataFrame, competitors: Sequence[str], high: float = 5.0,
                   low: float = 0.2) -> DataFrame:
    """Staged competitor prices far from the median of the row's other prices."""
    others_of = {}
    cols = {"own": F.col("price_own"), **{c: F.col(f"price_{c}") for c in competitors}}
    for c in competitors:
        others = F.array_sort(F.filter(F.array(*[v for k, v in cols.items() if k != c]),
                                       lambda x: x.isNotNull()))
        others_of[c] = others
    entries = F.array(*[F.struct(F.lit(c).alias("competitor"), F.col(f"price_{c}").alias("price"),
                                 others_of[c].alias("others")) for c in competitors])
    long = staged.select("spider_update_at", "product_name", "sku", "supplier", F.inline(entries))
    n = F.size("others")
    mid_hi = F.element_at("others", (n / 2).cast("int") + 1)
    mid_lo = F.element_at("others", F.greatest((n / 2).cast("int"), F.lit(1)))
    median = F.when(n % 2 == 1, mid_hi).otherwise((mid_lo + mid_hi) / 2)
    cand = long.where(F.col("price").isNotNull() & (n >= 2)).select("*", median.alias("reference"))
    ratio = F.try_divide(F.col("price"), F.col("reference"))
    return cand.select("spider_update_at", "product_name", "sku", "supplier", "competitor",
                       "price", "reference", ratio.alias("ratio")).where(
        (F.col("ratio") > high) | (F.col("ratio") < low))
