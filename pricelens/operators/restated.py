"""What late observations change after a day was first reported.

The first report of a day knows the observations landed by the end of the next day.
So an observation is known from its own day's report on, or, if it landed later, from
the report of the day before it landed.  Read in the order of the reports that first
knew them, the observations of a series give every first report in one running
maximum; read in the order of the series they give the final one.  No day's report is
built on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import OWN_CHANNELS, Catalog
from ..functions.dates import utc_day
from ..functions.metrics import position
from .fact import SERIES_ORDER
from .markets import slot_competitor, slot_names, stage_accepted

GRACE_DAYS = 1
SERIES = ("market", "product_name", "sku")
_KNOWN, _ROW = "_known_from", "_row"


def restated_positions(accepted: DataFrame, catalog: Catalog, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per market, day and competitor, the fact rows that the day's first report had or
    missed, and those whose position or carried price differs from the final report.

    ``accepted`` holds accepted observations of all markets with ``loaded_at``.  Rows of
    unknown scrape day carry prices into both reports but are not reported themselves.
    """
    slots = slot_names(catalog)
    own = OWN_CHANNELS[0]
    known = F.greatest("spider_update_at", F.date_sub(utc_day(F.col("loaded_at")), grace_days))
    staged = stage_accepted(accepted.withColumn(_KNOWN, known), catalog, (_KNOWN,))

    series = Window.partitionBy(*SERIES)
    in_order = series.orderBy(*[F.col(c).asc_nulls_first() for c in SERIES_ORDER])
    final = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_row = in_order.rangeBetween(Window.currentRow, Window.currentRow)
    first = series.orderBy(_KNOWN, _ROW).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def carried(seller: str, window) -> Column:
        price = F.col(f"price_{seller}")
        return F.max(F.when(price.isNotNull(), F.struct(_ROW, price.alias("p")))).over(window)["p"]

    sellers = (own, *slots)
    rows = staged.select("*", F.dense_rank().over(in_order).alias(_ROW), F.min(_KNOWN).over(same_row).alias("_first"))
    rows = rows.select("*", *[carried(s, final).alias(f"_final_{s}") for s in sellers])
    rows = rows.select("*", *[carried(s, first).alias(f"_first_{s}") for s in sellers])

    # One entry per fact row: the one that the earliest report knew.
    rows = rows.where(F.col("spider_update_at").isNotNull() & (F.col(_KNOWN) == F.col("_first")))
    reported = F.col(_KNOWN) == F.col("spider_update_at")

    def differs(before: Column, after: Column) -> Column:
        return F.count_if(reported & ~before.eqNullSafe(after))

    changes = []
    for s in slots:
        before, after = F.col(f"_first_{s}"), F.col(f"_final_{s}")
        changes += [differs(position(F.col(f"_first_{own}"), before),
                            position(F.col(f"_final_{own}"), after)).alias(f"_positions_{s}"),
                    differs(before, after).alias(f"_prices_{s}")]
    days = rows.groupBy("market", "spider_update_at").agg(
        F.count_if(reported).alias("reported_rows"), F.count_if(~reported).alias("late_rows"), *changes)
    entries = F.array(*[F.struct(slot_competitor(catalog, k).alias("competitor"),
                                 F.col(f"_positions_{s}").alias("changed_positions"),
                                 F.col(f"_prices_{s}").alias("changed_prices")) for k, s in enumerate(slots, 1)])
    return days.select("market", "spider_update_at", "reported_rows", "late_rows", F.inline(entries)).where(
        F.col("competitor").isNotNull()).select("market", "spider_update_at", "competitor", "reported_rows",
                                                "late_rows", "changed_positions", "changed_prices")
