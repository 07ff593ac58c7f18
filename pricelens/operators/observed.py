"""Really observed prices, straight from staged rows.

A staged price is present exactly on the days it was seen, so reports about
sightings need no carried prices, and with them no series windows and no
second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def observed_prices(staged: DataFrame, sellers: Sequence[str]) -> DataFrame:
    """Staged rows with the fact's ``price_<seller>_is_real`` flags, TRUE where
    the seller was seen and FALSE elsewhere."""
    return staged.select("*", *[F.col(f"price_{s}").isNotNull().alias(f"price_{s}_is_real")
                                for s in sellers])


def sightings(rows: DataFrame, sellers: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per row and seller really observed on it: ``keep``, ``seller`` and
    ``price``.  Takes observed rows or a fact."""
    entries = F.array(*[F.when(F.col(f"price_{s}_is_real"),
                               F.struct(F.lit(s).alias("seller"), F.col(f"price_{s}").alias("price")))
                        for s in sellers])
    return rows.select(*keep, F.inline(F.filter(entries, lambda e: e.isNotNull())))
