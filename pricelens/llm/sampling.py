"""Bounded, repeatable samples of a table for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 40


def hash_fraction(*cols: str, seed: int = 0) -> Column:
    """A number in [0, 1) that depends on the row's values alone, so a sample
    taken with it does not change with the partitioning or a task's rerun."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_STEPS)) / F.lit(float(_STEPS))


def per_group_sample(df: DataFrame, group: str, key: str, rows: int, seed: int = 0) -> DataFrame:
    """About ``rows`` rows of every value of ``group`` (all, where there are
    fewer), chosen by the hash of ``key``.  Two passes and no sort: the share
    follows from the group's size.  Groups are labels such as languages, so their
    sizes are few enough to broadcast."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    shares = sizes.select(F.col(group).alias("_group"), (F.lit(float(rows)) / F.col("_rows")).alias("_share"))
    return (df.join(F.broadcast(shares), F.col(group).eqNullSafe(F.col("_group")))
            .where(hash_fraction(key, seed=seed) < F.col("_share"))
            .drop("_group", "_share"))
