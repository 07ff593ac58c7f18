"""Data-quality checks, each returned as a report DataFrame.

All NULL checks of a table run in one aggregate; uniqueness runs one
aggregate per key.  A check passes when its failure count is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, FAIL, WARN, ERROR = "pass", "fail", "warn", "error"


def status_of(failures: Column) -> Column:
    return F.when(failures == 0, F.lit(PASS)).otherwise(F.lit(FAIL))


def not_null_report(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """One row per column: ``table_name, column_name, row_count, null_rows,
    status``.  One pass over ``df``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    counts = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"_n{i}").alias("null_rows"))
                        for i, c in enumerate(columns)])
    return counts.select(F.lit(table).alias("table_name"), F.col("_rows").alias("row_count"),
                         F.inline(entries)).select(
        "table_name", "column_name", "row_count", "null_rows",
        status_of(F.col("null_rows")).alias("status"))


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """Number of distinct non-NULL ``key`` values occurring more than once
    (one row, column ``failures``)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .agg(F.count_if(F.col("count") > 1).alias("failures")))
