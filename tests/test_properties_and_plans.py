"""Properties of the coverage summary and shapes of the physical plans."""

import re

import pytest

from pricelens.config import load_catalog
from pricelens.operators.fact import price_fact
from pricelens.operators.staging import stage_prices
from pricelens.plans import markets, pipeline, reports, trends
from pricelens.sources import tables


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.coverage_summary_frame, reports.approx_coverage_trailing,
                                 pipeline.price_position])
def test_no_expand_and_no_python(spark, sf_small, job):
    plan = executed_plan(job(spark, sf_small))
    assert "Expand" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_shuffles_do_not_grow_with_competitors(spark, sf_small):
    catalog = load_catalog(spark, sf_small)
    obs = tables.read_observations(spark, sf_small)
    counts = {}
    for name in ("Alderia", "Corvelle"):        # 5 and 15 competitors
        m = catalog.market(name)
        fact = price_fact(stage_prices(obs, m, catalog), m.competitors, m.channels)
        plan = executed_plan(fact)
        counts[name] = (len(re.findall(r"Exchange ", plan)), plan.count("Window ["))
    assert counts["Alderia"] == counts["Corvelle"]
    assert counts["Alderia"][0] == 2          # staging aggregate, one repartition


def test_staging_filters_reach_the_scan(spark, sf_small):
    catalog = load_catalog(spark, sf_small)
    obs = tables.read_observations(spark, sf_small)
    m = catalog.market("Alderia")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = executed_plan(stage_prices(obs, m, catalog))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    pushed = scan.split("PushedFilters: ")[1].split(", ReadSchema")[0]
    assert "EqualTo(country_name,Alderia)" in pushed or "In(country_name" in pushed
    assert "In(product_name" in pushed and "In(competitor_name" in pushed
    read = scan.split("ReadSchema: ")[1]
    assert "loaded_at" not in read and "observation_id" not in read


def test_all_markets_fact_is_shuffled_before_it_has_a_row_per_seller(spark, odd_dir, monkeypatch):
    plans = []

    def write(rows, path, partition_cols):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        rows.limit(0).write.parquet(path)

    monkeypatch.setattr(markets.sinks, "write_clustered", write)
    markets.all_markets_fact(spark, odd_dir)
    assert 0 < plans[0].index("Generate") < plans[0].index("RebalancePartitions")


@pytest.mark.parametrize("job", [trends.price_followers, trends.price_level_index])
def test_price_series_are_not_gathered_into_few_tasks(spark, odd_dir, job):
    """Each task sorts its series in memory, so adaptive execution must not merge them."""
    plan = job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(market.*, 400\), REPARTITION_BY_NUM", plan)


def test_only_prices_move_between_the_days_of_a_fact(spark, odd_dir):
    catalog = load_catalog(spark, odd_dir)
    m = catalog.market("Alderia")
    staged = stage_prices(tables.read_observations(spark, odd_dir), m, catalog)
    fact = price_fact(staged, m.competitors, m.channels, by_day=True)
    after, before = fact._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
    assert "gpm_own" in after and "pricing_id" in after
    assert "gpm_own" not in before and "pricing_id" not in before
