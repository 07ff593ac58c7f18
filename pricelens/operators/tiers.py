"""Delivery-speed tiers of SKU families.

Within one day and product, the SKUs sharing a stem form a family.  The
variant whose SKU is the stem plus the family's largest turnaround is the
slowest, the one with the smallest turnaround the fastest (unless that is
the same SKU), and every other staged row is ``between`` with no stem.
Turnarounds are non-negative integers, so a rebuilt SKU always belongs to
its own family.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sku import sku_stem

SLOWEST, FASTEST, BETWEEN = "slowest", "fastest", "between"


def rebuilt_sku(stem: Column, turnaround: Column) -> Column:
    """``stem-turnaround``; NULL when either part is NULL."""
    return F.concat(stem, F.lit("-"), turnaround.cast("string"))


def turnaround_tiers(staged: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Slowest and, if different, fastest variant per day, product and stem.
    ``extra_keys``, such as ``market``, separate independent tables built in one pass."""
    fam = (staged.groupBy(*extra_keys, "spider_update_at", "product_name",
                          sku_stem(F.col("sku")).alias("sku_no_turnaround"))
           .agg(F.max("turnaround").alias("hi"), F.min("turnaround").alias("lo")))
    stem = F.col("sku_no_turnaround")
    slow_sku, fast_sku = rebuilt_sku(stem, F.col("hi")), rebuilt_sku(stem, F.col("lo"))
    slow = F.struct(F.lit(SLOWEST).alias("turnaround_type"),
                    F.col("hi").alias("turnaround"), slow_sku.alias("sku"))
    fast = F.struct(F.lit(FASTEST).alias("turnaround_type"),
                    F.col("lo").alias("turnaround"), fast_sku.alias("sku"))
    same = F.coalesce(fast_sku == slow_sku, F.lit(False))
    variants = F.filter(F.array(slow, F.when(~same, fast)), lambda v: v.isNotNull())
    return fam.select(*extra_keys, "spider_update_at", "product_name", "sku_no_turnaround",
                      F.inline(variants)).select(
        *extra_keys, "spider_update_at", "product_name", "sku_no_turnaround",
        "turnaround_type", "turnaround", "sku")


def tier_columns(partition_extra: tuple[str, ...] = (), stem_col: str = "_stem"):
    """Tier label of each staged row, from window extremes over its family.

    Equal to a left join of the rows with ``turnaround_tiers`` on day,
    product and SKU, without a second shuffle."""
    fam = Window.partitionBy(*partition_extra, "spider_update_at", "product_name", stem_col)
    stem = F.col(stem_col)
    hi = F.max("turnaround").over(fam)
    lo = F.min("turnaround").over(fam)
    sku = F.col("sku")
    # A row of unknown day never matches a tier row: it is ``between``.
    tier = (F.when(F.col("spider_update_at").isNull(), BETWEEN)
            .when(sku == rebuilt_sku(stem, hi), SLOWEST)
            .when(sku == rebuilt_sku(stem, lo), FASTEST)
            .otherwise(BETWEEN))
    return tier
