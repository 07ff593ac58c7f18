"""Repair of implausible competitor prices, such as hundredfold typos, in all markets' facts.

A price is judged by its SKU's median over all sellers and days.  Most are decided by the
day's highest price that staging already has; observations are read again only where that
one is too high and a plausible price of the same day may stand behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import Catalog
from ..functions.metrics import positive
from ..session import materialize
from .fact import price_fact
from .markets import slot_names, stage_accepted
from .staging import STAGE_KEYS
from .trends import SERIES, competitor_names, seller_prices

# How many times its SKU's median a price may be, or the median the price.
PLAUSIBLE_FACTOR = 5.0
ROW_KEYS = ("market", *STAGE_KEYS)


def repaired_staging(accepted: DataFrame, catalog: Catalog, factor: float = PLAUSIBLE_FACTOR) -> DataFrame:
    """Staged rows of every SKU with an implausible price, with a second column
    ``price_fixed_<slot>`` per competitor: the day's highest plausible price."""
    slots = slot_names(catalog)
    staged = materialize(stage_accepted(accepted, catalog))
    highest, lowest = F.col("median") * factor, F.col("median") / factor
    medians = (seller_prices(staged, catalog, channels=("own",)).groupBy(*SERIES)
               .agg(F.median("price").alias("median"), F.max("price").alias("most"), F.min("price").alias("least"))
               .where((F.col("most") > highest) | (F.col("least") < lowest)).drop("most", "least"))
    judged = materialize(staged.join(medians, list(SERIES)))
    doubtful = judged.select(*ROW_KEYS, "median", F.explode(F.filter(F.array(
        *[F.when(F.col(f"price_{s}") > highest, F.lit(k)) for k, s in enumerate(slots, 1)]),
        lambda k: k.isNotNull())).alias("slot"))
    d, a = doubtful.alias("d"), accepted.where(positive(F.col("competitor_price"))).alias("a")
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"d.{k}")) for k in ROW_KEYS] + [F.col("a._slot") == F.col("d.slot")]
    behind = (a.join(d, same).where((F.col("competitor_price") <= highest) & (F.col("competitor_price") >= lowest))
              .groupBy(*[F.col(f"d.{k}").alias(f"_{k}") for k in ROW_KEYS])
              .agg(*[F.max(F.when(F.col("d.slot") == k, F.col("competitor_price"))).alias(f"_behind_{s}")
                     for k, s in enumerate(slots, 1)]))
    fixed = [F.when(F.col(f"price_{s}") > highest, F.col(f"_behind_{s}"))
             .when(F.col(f"price_{s}") >= lowest, F.col(f"price_{s}")).alias(f"price_fixed_{s}") for s in slots]
    return judged.join(behind, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ROW_KEYS], "left").select(
        *staged.columns, *fixed)


def price_repair(accepted: DataFrame, catalog: Catalog, factor: float = PLAUSIBLE_FACTOR) -> DataFrame:
    """Every price of every market's fact that the repair changes, carried days included.

    Both prices are carried in one fact, as if the repaired ones were further sellers, so
    one series window serves both.
    """
    slots = slot_names(catalog)
    both = [*slots, *(f"fixed_{s}" for s in slots)]
    fact = price_fact(repaired_staging(accepted, catalog, factor), both, channels=("own",), partition_extra=("market",))
    changed = F.array(*[F.when(~F.col(f"price_{s}").eqNullSafe(F.col(f"price_fixed_{s}")), F.struct(
        F.get("competitors", k).alias("competitor"),
        F.coalesce(~F.col(f"price_{s}_is_real"), F.lit(False)).alias("carried"),
        F.col(f"price_{s}").alias("price"), F.col(f"price_fixed_{s}").alias("repaired_price"),
        F.col(f"own_vs_{s}").alias("own_vs"), F.col(f"own_vs_fixed_{s}").alias("repaired_own_vs")))
        for k, s in enumerate(slots)])
    return fact.withColumn("competitors", competitor_names(catalog)).select(
        *ROW_KEYS, F.inline(F.filter(changed, lambda e: e.isNotNull())))
