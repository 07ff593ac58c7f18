"""Carried rows: what a refresh needs to know of the days before it.

A fact row holds every seller's last known price, so the last row of a series before a
day is all that later rows take from its past.  Stored for the start of every month, these
rows let a refresh begin there, however long the history is.

Observations of unknown day stand before all others of their series.  Late ones can change
any day up to each seller's first dated price, so their SKU families are built anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .fact import SERIES_ORDER

SERIES = ("market", "product_name", "sku")
DAY = "spider_update_at"


def seed_columns(sellers: Sequence[str]) -> list[str]:
    """Columns of a carried row: its series, day and carried prices.  Only one row of a series
    is carried into a day, so what else orders a series is not needed."""
    return [*SERIES, DAY, *[f"price_{s}" for s in sellers]]


def carried_rows(rows: DataFrame, sellers: Sequence[str], first: dt.date, last: dt.date) -> DataFrame:
    """The last row of every series before each month from ``first`` to ``last``, by ``month``.
    Takes fact rows or carried rows."""
    order = Window.partitionBy(*SERIES).orderBy(*[F.col(c).asc_nulls_first() for c in SERIES_ORDER])
    day = F.col(DAY)
    begin = F.greatest(F.lit(first), F.add_months(F.trunc(day, "month"), 1))
    end = F.least(F.lit(last), F.trunc(F.lead(day).over(order), "month"))
    # Several rows of a series can share a day, or have none: only the last of them stays.
    followed = F.lead(F.lit(True)).over(order) & F.lead(day).over(order).isNull()
    months = rows.select(*seed_columns(sellers), begin.alias("begin"), F.when(~F.coalesce(followed, F.lit(False)), end).alias("end"))
    return months.where("begin <= end").select(
        *seed_columns(sellers), F.explode(F.expr("sequence(begin, end, interval 1 month)")).alias("month"))


def days_with_undated_prices(rebuilt: DataFrame, sellers: Sequence[str]) -> DataFrame:
    """Days of the fact rows that an undated price reaches: those up to the
    seller's first dated price in the series, and the undated rows themselves."""
    series, day = Window.partitionBy(*SERIES), F.col(DAY)

    def reached(seller: str) -> Column:
        real = F.col(f"price_{seller}_is_real")
        undated = F.max(F.when(day.isNull() & real, True)).over(series)
        first = F.min(F.when(real, day)).over(series)
        return F.coalesce(undated, F.lit(False)) & (first.isNull() | (day <= first))

    marked = rebuilt.select(DAY, reduce(lambda a, b: a | b, map(reached, sellers)).alias("reached"))
    return marked.where(F.col("reached") | day.isNull()).select(DAY).distinct()
