"""Streaming jobs: staged prices, current positions, deduplicated landing, hourly
counts, freshness, undercut alerts and watermarked hourly counts."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (ArrayType, DoubleType, StringType, StructField, StructType,
                               TimestampType)

from ..config import Catalog, Market
from ..functions.dates import utc_day, utc_hour
from ..functions.metrics import positive
from ..operators.current import SERIES, current_positions, latest_prices
from ..operators.markets import accepted_all_markets
from ..operators.staging import (STAGE_KEYS, accepted_observations, competitor_conditions,
                                 market_of, market_predicate, seller_of, stage_grouped, with_seller)
from .store import greatest_values, merge_batch, replace_rows


# Partitions of tables without a day or hour to split them by.
KEY_PARTITIONS = 32


def _key_part(*keys: str) -> Column:
    return F.pmod(F.hash(*keys), F.lit(KEY_PARTITIONS))


def _date_part(date: Column) -> Column:
    return F.coalesce(date.cast("string"), F.lit("unknown"))


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stage_prices_stream(stream: DataFrame, market: Market, catalog: Catalog, table: str,
                        checkpoint: str, available_now: bool = True):
    """Maintain one market's staged rows from the stream.  Each micro-batch
    is staged on its own (partial maxima) and merged into the day partitions
    it touches, so a late row for any earlier day updates that day."""
    accepted = accepted_observations(stream, market, catalog)

    def merge(batch: DataFrame, batch_id: int) -> None:
        staged = stage_grouped(batch, competitor_conditions(market), channels=market.channels)
        merge_batch(staged, batch_id, table, _date_part(F.col("spider_update_at")), greatest_values(STAGE_KEYS))

    return _run(accepted.writeStream.foreachBatch(merge), checkpoint, available_now)


def _resolved(stream: DataFrame, catalog: Catalog) -> DataFrame:
    return with_seller(stream, "competitor_name", catalog).withColumn(
        "market", market_of(F.col("country_name"), catalog))


def scrape_counts_stream(stream: DataFrame, catalog: Catalog, table: str, checkpoint: str,
                         available_now: bool = True):
    """Hourly distinct observations per market and seller.  Deduplication
    state keeps every id seen, so a copy counts once however late it comes;
    a micro-batch rewrites the months whose counts it changes."""
    rows = _resolved(stream, catalog).where(F.col("time_price_updated").isNotNull())
    counts = (rows.dropDuplicates(["observation_id"])
              .groupBy(utc_hour(F.col("time_price_updated")).alias("hour_start"), "market", "seller")
              .agg(F.count(F.lit(1)).alias("observations")))
    keys = ("hour_start", "market", "seller")
    month = _date_part(F.trunc(utc_day(F.col("hour_start")), "month"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda b, i: merge_batch(b, i, table, month, replace_rows(keys)))
    return _run(writer, checkpoint, available_now)


def dedup_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Append each observation id once to a clean Parquet table.  The file
    sink's commit log and the deduplication state make restarts exact."""
    once = stream.dropDuplicates(["observation_id"])
    writer = once.writeStream.format("parquet").outputMode("append").option("path", table)
    return _run(writer, checkpoint, available_now)


def freshness_stream(stream: DataFrame, catalog: Catalog, table: str, checkpoint: str,
                     available_now: bool = True):
    """Latest scrape and landing time and distinct observations per market
    and seller."""
    agg = (_resolved(stream, catalog).dropDuplicates(["observation_id"])
           .groupBy("market", "seller")
           .agg(F.max("time_price_updated").alias("last_scraped"),
                F.max("loaded_at").alias("last_loaded"),
                F.count(F.lit(1)).alias("observations")))
    keys = ("market", "seller")
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda b, i: merge_batch(b, i, table, _key_part(*keys), replace_rows(keys)))
    return _run(writer, checkpoint, available_now)


def price_position_stream(stream: DataFrame, catalog: Catalog, table: str, checkpoint: str,
                          available_now: bool = True):
    """Keep every SKU's current position against each competitor up to date, for all
    markets.  The state is one row per series with the last price of each seller.
    Rows may arrive in any order: one for an earlier day counts where nothing later is
    known, and a repeated delivery changes nothing."""
    latest = latest_prices(accepted_all_markets(stream, catalog), catalog)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(current_positions(batch, catalog), batch_id, table, _key_part(*SERIES),
                    replace_rows((*SERIES, "competitor")))

    return _run(latest.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def watermarked_counts_stream(stream: DataFrame, catalog: Catalog, table: str, checkpoint: str,
                              lateness: str = "2 hours", available_now: bool = True):
    """Hourly counts per market and seller, closed once the event-time
    watermark passes the hour plus ``lateness``; rows arriving after that
    are dropped.  Closed hours are appended to a Parquet table."""
    rows = (_resolved(stream, catalog).where(F.col("time_price_updated").isNotNull())
            .withWatermark("time_price_updated", lateness))
    counts = (rows.groupBy(F.window("time_price_updated", "1 hour"), "market", "seller")
              .agg(F.count(F.lit(1)).alias("observations"))
              .select(F.col("window.start").alias("hour_start"),
                      F.col("window.end").alias("hour_end"), "market", "seller", "observations"))
    writer = counts.writeStream.format("parquet").outputMode("append").option("path", table)
    return _run(writer, checkpoint, available_now)


# The stateful alert function runs in Python workers; ship this module's
# code with the job instead of requiring the package on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERT_SCHEMA = StructType([
    StructField("alert_time", TimestampType()), StructField("product_name", StringType()),
    StructField("sku", StringType()), StructField("competitor", StringType()),
    StructField("competitor_price", DoubleType()), StructField("own_price", DoubleType()),
    StructField("gap", DoubleType())])
ALERT_KEYS = ("product_name", "sku", "competitor")
# Calling Python and keeping state cost far more than the few rows of one key, so keys are
# handled in groups.  A group's state holds that of each of its keys.
ALERT_GROUPS = 10_000
ALERT_STATE = StructType([StructField("keys", ArrayType(StructType(
    [*[StructField(k, StringType()) for k in ALERT_KEYS], StructField("last_time", TimestampType()),
     StructField("undercut", StringType())])))])


class _KeyState:
    """One key's part of its group's state."""

    def __init__(self, value=None):
        self.exists, self.get = value is not None, value

    def update(self, value):
        self.exists, self.get = True, value


def _group_transitions(group, batches, state):
    """:func:`_undercut_transitions` of every key in a group."""
    known = {tuple(k[:3]): tuple(k[3:]) for k in state.get[0]} if state.exists else {}
    found = []
    for key, rows in pd.concat(list(batches), ignore_index=True).groupby(list(ALERT_KEYS), sort=False):
        mine = _KeyState(known.get(key))
        found += _undercut_transitions(key, [rows], mine)
        known[key] = mine.get
    state.update(([(*key, *value) for key, value in known.items()],))
    if found:
        yield pd.concat(found, ignore_index=True)


def _undercut_transitions(key, batches, state):
    """Per SKU and competitor: emit when a newer observation turns the
    competitor's price below ours.  State: the latest observation time and
    whether we were undercut then.  Rows older than the state are late and
    cannot start an alert.  A key's rows can arrive in several chunks, each in any
    order, so they are put together before they are sorted."""
    last_time, undercut = (state.get if state.exists else (None, "no"))
    chunks = list(batches)
    # Plain arrays: most keys have few rows, for which building data frames takes longest.
    times, prices, own = (np.concatenate([c[name].to_numpy() for c in chunks])
                          for name in ("time_price_updated", "competitor_price", "own_price"))
    order = np.argsort(times, kind="stable")
    times = times[order]
    newer = np.ones(len(times), bool)
    newer[1:] = times[1:] > times[:-1]  # of rows at the same time, the first counts
    if last_time is not None:
        newer &= times > np.datetime64(last_time)
    if not newer.any():
        return
    order, times = order[newer], times[newer]
    prices, own = prices[order], own[order]
    under = prices < own
    starts = under & ~np.concatenate([[undercut == "yes"], under[:-1]])
    state.update((pd.Timestamp(times[-1]), "yes" if under[-1] else "no"))
    if starts.any():
        columns = (times[starts], *key, prices[starts], own[starts], (own - prices)[starts])
        yield pd.DataFrame(dict(zip(ALERT_SCHEMA.names, columns)))


def undercut_alerts_stream(stream: DataFrame, market: Market, catalog: Catalog, table: str,
                           checkpoint: str, available_now: bool = True):
    """Alerts when a competitor's newly observed price undercuts our first
    channel, per SKU and competitor of one market (rows that pass the
    staging filter).  State per key is two values, kept by
    ``applyInPandasWithState`` for a group of keys at once; alerts are appended
    to a Parquet table."""
    kept = stream.where(market_predicate(stream, market, catalog))
    events = kept.select(
        "time_price_updated", F.lower(F.col("product_name")).alias("product_name"), "sku",
        seller_of(F.col("competitor_name"), catalog).alias("competitor"),
        F.col("competitor_price_comp_r1").alias("competitor_price"),
        F.col("salesprice_comp_r1").alias("own_price"))
    events = events.where(F.col("time_price_updated").isNotNull()
                          & positive(F.col("competitor_price")) & F.col("own_price").isNotNull()
                          & F.col("competitor").isin(list(market.competitors)))
    group = F.pmod(F.hash(*ALERT_KEYS), F.lit(ALERT_GROUPS))
    alerts = events.withColumn("group", group).groupBy("group").applyInPandasWithState(
        _group_transitions, ALERT_SCHEMA, ALERT_STATE, "append", GroupStateTimeout.NoTimeout)
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", table)
    return _run(writer, checkpoint, available_now)
