"""Streaming jobs against their batch equivalents.

The observation table is split into three files; two land before the first
run and the third before a restart from the checkpoint, so repeated
deliveries can fall into different micro-batches.
"""

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelens.config import load_catalog
from pricelens.functions.dates import utc_hour
from pricelens.operators.current import current_positions, latest_prices
from pricelens.operators.markets import accepted_all_markets
from pricelens.operators.staging import (market_of, market_predicate, seller_of,
                                         stage_prices, with_seller)
from pricelens.sources import schemas, tables
from pricelens.streaming import jobs
from pricelens.streaming.sources import observation_stream
from pricelens.streaming.store import merge_batch, read_table, replace_rows
from tests.frames import rows_of_spark


def same(a, b):
    return sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


@pytest.fixture(scope="module")
def landing(spark, odd_dir):
    obs = tables.read_observations(spark, odd_dir)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    part = obs.select("*", (F.monotonically_increasing_id() % 3).alias("_part"))
    for i in range(3):
        part.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{run}/all/{i}")
    return run, obs, load_catalog(spark, odd_dir)


def run_in_two_steps(spark, landing, start):
    """Run over files 0 and 1, then restart with file 2 added."""
    run, _, _ = landing
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{out}/landing"
    for step in ([0, 1], [2]):
        for i in step:
            spark.read.parquet(f"{run}/all/{i}").write.parquet(f"{src}/{i}")
        stream = observation_stream(spark, f"{src}/*", max_files_per_trigger=1)
        q = start(stream, f"{out}/table", f"{out}/checkpoint")
        q.awaitTermination()
        assert q.exception() is None
    return f"{out}/table"


def test_stage_prices_stream_equals_batch(spark, landing):
    _, obs, catalog = landing
    m = catalog.market("Alderia")
    table = run_in_two_steps(spark, landing,
                             lambda s, t, c: jobs.stage_prices_stream(s, m, catalog, t, c))
    batch = stage_prices(obs, m, catalog)
    assert same(read_table(spark, table).select(*batch.columns), batch)


def test_scrape_counts_stream_counts_each_id_once(spark, landing):
    _, obs, catalog = landing
    table = run_in_two_steps(spark, landing,
                             lambda s, t, c: jobs.scrape_counts_stream(s, catalog, t, c))
    batch = (with_seller(obs, "competitor_name", catalog).where(F.col("time_price_updated").isNotNull())
             .groupBy(utc_hour(F.col("time_price_updated")).alias("hour_start"),
                      market_of(F.col("country_name"), catalog).alias("market"), "seller")
             .agg(F.count_distinct("observation_id").alias("observations")))
    assert same(read_table(spark, table).select(*batch.columns), batch)


def test_dedup_stream_lands_each_id_once(spark, landing):
    _, obs, _ = landing
    table = run_in_two_steps(spark, landing, jobs.dedup_stream)
    landed = spark.read.schema(schemas.OBSERVATIONS).parquet(table)
    assert landed.count() == obs.select("observation_id").distinct().count()
    assert same(landed, obs.dropDuplicates(["observation_id"]))


def test_freshness_stream_equals_batch(spark, landing):
    _, obs, catalog = landing
    table = run_in_two_steps(spark, landing,
                             lambda s, t, c: jobs.freshness_stream(s, catalog, t, c))
    batch = (with_seller(obs, "competitor_name", catalog)
             .groupBy(market_of(F.col("country_name"), catalog).alias("market"), "seller")
             .agg(F.max("time_price_updated").alias("last_scraped"),
                  F.max("loaded_at").alias("last_loaded"),
                  F.count_distinct("observation_id").alias("observations")))
    assert same(read_table(spark, table).select(*batch.columns), batch)


def test_current_positions_do_not_depend_on_the_order_of_arrival(spark, landing):
    _, obs, catalog = landing
    table = run_in_two_steps(spark, landing, lambda s, t, c: jobs.price_position_stream(s, catalog, t, c))
    whole = current_positions(latest_prices(accepted_all_markets(obs, catalog), catalog), catalog)
    assert same(read_table(spark, table).select(*whole.columns), whole)


def test_a_batch_that_died_in_the_write_is_replayed_from_the_same_rows(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"

    def write(batch_id, rows, combine=replace_rows(["k"])):
        batch = spark.createDataFrame(rows, "k long, v long")
        merge_batch(batch, batch_id, path, F.pmod("k", F.lit(4)), combine)

    def stored():
        return sorted(tuple(r) for r in read_table(spark, path).collect())

    def add(old, new):  # a rule that shows when a batch counts twice
        return old.unionByName(new).groupBy("k").agg(F.sum("v").alias("v"))

    write(0, [(1, 1), (2, 2), (5, 5)])
    write(1, [(1, 10)])
    assert stored() == [(1, 10), (2, 2), (5, 5)]
    # Batch 2 reached only one of its two partitions before it died.
    write(2, [(1, 1)], add)
    write(2, [(1, 1), (2, 1)], add)
    assert stored() == [(1, 11), (2, 3), (5, 5)]
    write(3, [(3, 7)])
    assert stored() == [(1, 11), (2, 3), (3, 7), (5, 5)]


def brute_force_alerts(events: pd.DataFrame) -> set:
    """Replay each SKU and competitor in scrape-time order and keep the
    moments a competitor newly undercuts us."""
    alerts = set()
    for key, grp in events.groupby(["product_name", "sku", "competitor"]):
        undercut = False
        for row in grp.sort_values("time_price_updated").itertuples():
            now = row.competitor_price < row.own_price
            if now and not undercut:
                alerts.add((*key, row.time_price_updated.to_pydatetime().replace(tzinfo=None)))
            undercut = now
    return alerts


def test_undercut_alerts_match_a_replay(spark, landing):
    _, obs, catalog = landing
    m = catalog.market("Alderia")
    # One micro-batch in time order makes the replay exact; with rows that
    # land out of order, a late row cannot start an alert.
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    q = jobs.undercut_alerts_stream(observation_stream(spark, f"{landing[0]}/all/*"), m, catalog,
                                    f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    got = {(r.product_name, r.sku, r.competitor, r.alert_time)
           for r in spark.read.parquet(f"{out}/table").collect()}
    kept = obs.where(market_predicate(obs, m, catalog)).dropDuplicates(["observation_id"])
    events = kept.select(
        "time_price_updated", F.lower("product_name").alias("product_name"), "sku",
        seller_of(F.col("competitor_name"), catalog).alias("competitor"),
        F.col("competitor_price_comp_r1").alias("competitor_price"),
        F.col("salesprice_comp_r1").alias("own_price")).where(
        F.col("time_price_updated").isNotNull() & (F.col("competitor_price") > 0)
        & ~F.isnan("competitor_price") & F.col("own_price").isNotNull()
        & F.col("competitor").isin(list(m.competitors))).toPandas()
    assert got == brute_force_alerts(events)


def test_watermarked_counts_close_hours_and_drop_late_rows(spark, odd_dir):
    import datetime as dt
    from pricelens.config import load_catalog
    catalog = load_catalog(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{out}/landing"

    # Made-up observations: id, scrape time (UTC), country, seller spelling.
    def rows(specs):
        return spark.createDataFrame(
            [(i, dt.datetime(2025, 3, 1, h, m, tzinfo=dt.timezone.utc), "Alderia") + (None,) * 8
             + ("inkwave",) + (None,) * 7 + (dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc),)
             for i, h, m in specs], schemas.OBSERVATIONS)

    batches = [
        [(1, 10, 5), (2, 10, 50), (3, 11, 30), (4, 14, 10)],   # watermark moves to 12:10
        [(5, 9, 0), (6, 12, 30), (7, 17, 0)],                  # 09:00 is late, 12:30 is not
        [(8, 20, 0)],                                          # watermark 18:00: 20:00 stays open
    ]
    for i, batch in enumerate(batches):
        rows(batch).coalesce(1).write.parquet(f"{src}/{i}")
        q = jobs.watermarked_counts_stream(observation_stream(spark, f"{src}/*"), catalog,
                                           f"{out}/table", f"{out}/checkpoint", "2 hours")
        q.awaitTermination()
        assert q.exception() is None
    got = {(r.hour_start.hour, r.observations)
           for r in spark.read.parquet(f"{out}/table").collect()}
    assert got == {(10, 2), (11, 1), (12, 1), (14, 1), (17, 1)}
