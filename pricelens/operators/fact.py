"""The price fact: staged rows with tiers, carried prices and comparisons.

Per ``(product, sku)`` series, ordered by day and then by the other
staging keys (NULLs first), each seller's price is carried forward from its
last observation.  A flag tells whether the price was seen that day (TRUE),
carried (FALSE) or not seen yet (NULL).  The change is the carried price
minus the previous row's, the margin uses our cost, and each own channel
gets its gap and position against every competitor.

Plan: one hash repartition by ``(product, stem)`` serves both the tier
window (per day and family) and the series window (per SKU), so the whole
fact costs a single shuffle after staging.  Every series window function
shares one partitioning and order and runs in one Window operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import OWN_CHANNELS
from ..functions.metrics import gross_margin, position, surrogate_key
from ..functions.sku import sku_stem
from .staging import COST_COLUMNS
from .tiers import BETWEEN, tier_columns

# Order of a series after the day: the remaining staging keys.
SERIES_ORDER = ("spider_update_at", "quantity", "turnaround", "material", "size",
                "cover", "finishing", "supplier")
# Optional last column: the SKU family (stem) the fact is partitioned by.
# Reports that group or window per SKU add it to their keys, so the fact's
# existing hash partitioning satisfies them and no new shuffle is planned.
FAMILY = "sku_family"
FACT_HEAD = ("pricing_id", "spider_update_at", "product_name", "sku",
             "sku_no_turnaround", "quantity", "turnaround", "turnaround_type",
             "material", "size", "cover", "finishing", *COST_COLUMNS, "supplier")


def series_window(partition_extra: Sequence[str] = ()):
    return (Window.partitionBy(*partition_extra, "product_name", "_stem", "sku")
            .orderBy(*[F.col(c).asc_nulls_first() for c in SERIES_ORDER]))


def seller_columns(seller: str) -> list[str]:
    return [f"price_{seller}_is_real", f"price_{seller}",
            f"price_variation_{seller}", f"gpm_{seller}"]


def comparison_columns(competitor: str, channels: Sequence[str] = OWN_CHANNELS) -> list[str]:
    return ([f"{ch}_diff_{competitor}" for ch in channels]
            + [f"{ch}_vs_{competitor}" for ch in channels])


def fact_columns(competitors: Sequence[str], channels: Sequence[str] = OWN_CHANNELS,
                 partition_extra: Sequence[str] = ()) -> list[str]:
    cols = [*partition_extra, *FACT_HEAD]
    for ch in channels:
        cols += seller_columns(ch)
    for c in competitors:
        cols += seller_columns(c) + comparison_columns(c, channels)
    return cols


def price_fact(staged: DataFrame, competitors: Sequence[str],
               channels: Sequence[str] = OWN_CHANNELS,
               partition_extra: Sequence[str] = (),
               passthrough: Sequence[str] = (), keep_family: bool = False,
               by_day: bool = False) -> DataFrame:
    """Build the fact from staged rows.

    ``staged`` carries ``price_<seller>`` for every channel and competitor.
    ``partition_extra`` names columns (such as ``market``) that separate
    independent fact tables built in one pass; ``passthrough`` columns are
    carried to the output unchanged, after the fact's own columns.
    Staged rows with a ``_stem`` column already lie together by SKU family.
    ``by_day`` brings the fact's rows together by day, for a write per day.
    """
    sellers = [*channels, *competitors]
    df = staged
    if "_stem" not in staged.columns:
        df = df.withColumn("_stem", sku_stem(F.col("sku"))).repartition(*partition_extra, "product_name", "_stem")
    tier = tier_columns(tuple(partition_extra))
    df = df.select("*", tier.alias("turnaround_type"))

    win = series_window(partition_extra)
    upto = win.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = win.rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for s in sellers:
        raw = F.col(f"price_{s}")
        carried += [F.last(raw, ignorenulls=True).over(upto).alias(f"_filled_{s}"),
                    F.last(raw, ignorenulls=True).over(before).alias(f"_prev_{s}")]
    df = df.select("*", *carried)
    # Every other column follows from these, so they are all that moves between days.
    seen = [F.col(f"price_{s}").isNotNull().alias(f"_seen_{s}") for s in sellers]
    df = df.select(*[c for c in df.columns if c not in {f"price_{s}" for s in sellers}], *seen)
    if by_day:
        df = df.hint("rebalance", "spider_update_at").sortWithinPartitions("spider_update_at")

    out = [*partition_extra,
           surrogate_key(F.col("spider_update_at"), F.col("product_name"),
                         F.col("sku")).alias("pricing_id"),
           "spider_update_at", "product_name", "sku",
           F.when(F.col("turnaround_type") != BETWEEN, F.col("_stem")).alias("sku_no_turnaround"),
           "quantity", "turnaround", "turnaround_type", "material", "size", "cover",
           "finishing", *COST_COLUMNS, "supplier"]
    cost = F.col("cost_price")
    for s in sellers:
        filled, prev = F.col(f"_filled_{s}"), F.col(f"_prev_{s}")
        out += [F.when(filled.isNotNull(), F.col(f"_seen_{s}")).alias(f"price_{s}_is_real"),
                filled.alias(f"price_{s}"),
                (filled - prev).alias(f"price_variation_{s}"),
                gross_margin(filled, cost).alias(f"gpm_{s}")]
        if s in competitors:
            out += [(F.col(f"_filled_{ch}") - filled).alias(f"{ch}_diff_{s}") for ch in channels]
            out += [position(F.col(f"_filled_{ch}"), filled).alias(f"{ch}_vs_{s}")
                    for ch in channels]
    out += list(passthrough)
    family = [F.col("_stem").alias(FAMILY)] if keep_family else []
    return df.select(*out, *family).select(
        *fact_columns(competitors, channels, partition_extra), *passthrough,
        *([FAMILY] if keep_family else []))


def family_keys(df: DataFrame) -> list[str]:
    """``[FAMILY]`` when ``df`` carries the fact's partitioning key."""
    return [FAMILY] if FAMILY in df.columns else []


def fact_long(fact: DataFrame, competitors: Sequence[str],
              channels: Sequence[str] = OWN_CHANNELS,
              keep: Sequence[str] = ("pricing_id", "spider_update_at", "product_name", "sku"),
              include_channels: bool = True) -> DataFrame:
    """One row per fact row and seller (channels first, then competitors).

    Columns: ``keep``, ``seller``, ``seller_kind``, ``price``,
    ``price_is_real``, ``price_variation``, ``gpm`` and, per channel,
    ``<channel>_diff`` and ``<channel>_vs`` (NULL on channel rows).
    """
    def entry(seller: str, kind: str):
        fields = [F.lit(seller).alias("seller"), F.lit(kind).alias("seller_kind"),
                  F.col(f"price_{seller}").alias("price"),
                  F.col(f"price_{seller}_is_real").alias("price_is_real"),
                  F.col(f"price_variation_{seller}").alias("price_variation"),
                  F.col(f"gpm_{seller}").alias("gpm")]
        for ch in channels:
            own = kind == "competitor"
            fields.append((F.col(f"{ch}_diff_{seller}") if own
                           else F.lit(None).cast("double")).alias(f"{ch}_diff"))
            fields.append((F.col(f"{ch}_vs_{seller}") if own
                           else F.lit(None).cast("string")).alias(f"{ch}_vs"))
        return F.struct(*fields)

    entries = ([entry(ch, "own") for ch in channels] if include_channels else [])
    entries += [entry(c, "competitor") for c in competitors]
    return fact.select(*keep, F.inline(F.array(*entries)))
