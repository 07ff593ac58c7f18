"""Tables that a stream keeps up to date, one partition at a time.

Every partition has up to two copies.  A micro-batch writes the new rows of the
partitions it touches beside their current copy, and the copy of the latest batch
counts.  Current rows are therefore never overwritten: a job that dies while it writes
loses nothing, and the same micro-batch run again starts from the same rows.

A table belongs to one stream's checkpoint, whose batch numbers order the copies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from ..session import materialize
from ..sources import sinks

PART, COPY, BATCH = "_part", "_copy", "_batch"


def _current(stored: DataFrame) -> dict[str, int]:
    """The copy of the latest batch, per partition (one entry per folder)."""
    rows = stored.groupBy(F.col(PART).cast("string").alias(PART)).agg(F.max_by(COPY, BATCH).alias(COPY))
    return {r[PART]: r[COPY] for r in rows.collect()}


def _pick(stored: DataFrame, copies: dict[str, int]) -> DataFrame:
    """The rows of these copies; other folders are not read."""
    part = F.col(PART).cast("string")
    first, second = ([p for p, c in copies.items() if c == copy] for copy in (0, 1))
    return stored.where(((F.col(COPY) == 0) & part.isin(first)) | ((F.col(COPY) == 1) & part.isin(second)))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table that :func:`merge_batch` maintains."""
    stored = spark.read.parquet(path)
    return _pick(stored, _current(stored)).drop(PART, COPY, BATCH)


def merge_batch(batch: DataFrame, batch_id: int, path: str, part: Column,
                combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the partitions that ``batch`` touches by ``combine(their rows, batch)``.
    ``part`` names a row's partition and must not be NULL."""
    spark = batch.sparkSession
    columns = batch.columns
    batch = materialize(batch)  # read more than once below
    touched = {str(r[0]) for r in batch.select(part).distinct().collect()}
    copies: dict[str, int] = {}
    if sinks.table_exists(spark, path):
        schema = StructType([*batch.schema.fields]).add(BATCH, LongType()).add(PART, StringType()).add(
            COPY, IntegerType())
        # A copy that this very batch left behind before a restart does not count.
        stored = spark.read.schema(schema).parquet(path).where(F.col(BATCH) < batch_id)
        copies = {p: c for p, c in _current(stored).items() if p in touched}
        batch = combine(_pick(stored, copies).select(*columns), batch)
    first = [p for p, c in copies.items() if c == 0]
    rows = batch.select(*columns, F.lit(batch_id).cast("long").alias(BATCH), part.cast("string").alias(PART))
    rows = rows.withColumn(COPY, F.when(F.col(PART).isin(first), 1).otherwise(0))
    (rows.hint("rebalance", PART, COPY).write.partitionBy(PART, COPY).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def replace_rows(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Rows of the batch take the place of stored rows with equal keys."""
    def combine(old: DataFrame, new: DataFrame) -> DataFrame:
        same = [old[k].eqNullSafe(new[k]) for k in keys]
        return old.join(new, same, "left_anti").unionByName(new)
    return combine


def greatest_values(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """The greatest value of every other column, per key."""
    def combine(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new).groupBy(*keys).agg(*[F.max(c).alias(c) for c in new.columns if c not in keys])
    return combine
