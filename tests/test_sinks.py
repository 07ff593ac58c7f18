"""Stored facts: partitioned writes, keyed upsert, schema guard, refresh."""

import datetime as dt
import tempfile

import pytest
from pricelens.operators.fact import fact_columns, price_fact
from pricelens.operators.staging import stage_prices
from tests.frames import rows_of_spark


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def full_fact(obs, catalog):
    m = catalog.market("West_Isles")
    return price_fact(stage_prices(obs, m, catalog), m.competitors, m.channels)


def stored(spark, path, market):
    return spark.read.parquet(path).select(*fact_columns(market.competitors, market.channels))


def same_rows(a, b):
    return sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


def test_schema_report_leaves_the_stored_fact_alone(spark, odd_dir):
    from pricelens.plans.quality import schema_guard
    path = scratch() + "/fact"
    report = schema_guard(spark, odd_dir, stored_path=path)
    before = sorted(map(repr, rows_of_spark(spark.read.parquet(path))))
    assert {r.status for r in report.collect()} == {"same", "added"}
    again = schema_guard(spark, odd_dir, stored_path=path, extra_competitor="other")
    assert {r.column_name for r in again.where("status = 'added'").collect()} >= {"price_other", "own_vs_other"}
    assert sorted(map(repr, rows_of_spark(spark.read.parquet(path)))) == before
