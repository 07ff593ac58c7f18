"""Price metrics: margins, gaps, positions and keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_SAME = "Same"
POSITION_HIGHER = "Higher"
POSITION_LOWER = "Lower"
POSITION_UNKNOWN = "Unknown"
POSITIONS = (POSITION_SAME, POSITION_HIGHER, POSITION_LOWER, POSITION_UNKNOWN)


def greatest_of(cols: Sequence[Column]) -> Column:
    """Largest non-NULL value of one or more columns."""
    return F.greatest(*cols) if len(cols) > 1 else cols[0]


def least_of(cols: Sequence[Column]) -> Column:
    """Smallest non-NULL value of one or more columns."""
    return F.least(*cols) if len(cols) > 1 else cols[0]


def positive(col: Column) -> Column:
    """``col > 0``; NaN is not positive and NULL stays NULL."""
    return (col > 0) & ~F.isnan(col)


def gross_margin(price: Column, cost: Column) -> Column:
    """``(price - cost) / price``; NULL when the price is 0 or either is NULL."""
    return F.try_divide(price - cost, price)


def position(own: Column, other: Column) -> Column:
    """Our price against another, from our side, with no tolerance."""
    return (F.when(own == other, POSITION_SAME)
            .when(own > other, POSITION_HIGHER)
            .when(own < other, POSITION_LOWER)
            .otherwise(POSITION_UNKNOWN))


def surrogate_key(*cols: Column) -> Column:
    """Hex MD5 of the parts as text joined by ``-``, NULL read as empty."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
