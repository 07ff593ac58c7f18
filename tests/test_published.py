"""Jobs that publish or check every market, and the audit of a refresh."""

from collections import Counter

from pricelens.config import load_catalog
from pricelens.operators.staging import STAGE_KEYS
from pricelens.plans import quality, sql_checks
from tests.frames import duck_connection, rows_of_sql


def fact_rows(data_dir, landed=""):
    """The fact by its staging keys, from reference SQL over observations landed in time."""
    con = duck_connection(data_dir)
    con.execute(f"CREATE OR REPLACE VIEW price_observations AS SELECT * FROM "
                f"read_parquet('{data_dir}/price_observations.parquet') {landed}")
    names, rows = rows_of_sql(con, sql_checks.PRICE_FACT_SQL)
    keys = [names.index(k) for k in STAGE_KEYS]
    return {tuple(r[k] for k in keys): r for r in rows}


def expected_audit(data_dir):
    before = fact_rows(data_dir, "WHERE loaded_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'")
    days = {}
    for key, row in fact_rows(data_dir).items():
        change = "added" if key not in before else "kept" if before[key] == row else "replaced"
        days.setdefault(key[0], Counter())[change] += 1
    return days


def test_every_market_gets_every_check(spark, odd_dir):
    checks = quality.all_markets_quality_report(spark, odd_dir).collect()
    assert Counter(r.market for r in checks) == {m: 15 for m in load_catalog(spark, odd_dir).market_names}
    one = {tuple(r) for r in quality.mart_quality_report(spark, odd_dir, "Alderia").collect()}
    assert {tuple(r)[1:] for r in checks if r.market == "Alderia"} == one
