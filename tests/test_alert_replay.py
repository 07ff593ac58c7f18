"""Undercut alerts do not depend on how a key's rows are split into chunks."""

import random

import pandas as pd
import pytest

from pricelens.config import load_catalog
from pricelens.streaming import jobs
from pricelens.streaming.jobs import _group_transitions, _undercut_transitions
from pricelens.streaming.sources import observation_stream


class State:
    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def alerts(rows, chunk, batches=1):
    state, found = State(), []
    for part in range(batches):
        mine = rows.iloc[len(rows) * part // batches:len(rows) * (part + 1) // batches]
        chunks = (mine.iloc[k:k + chunk] for k in range(0, len(mine), chunk))
        for out in _undercut_transitions(("leaflet", "sku-1", "acme"), chunks, state):
            found += out.values.tolist()
    return found, state.get


@pytest.mark.parametrize("chunk", [1, 20, 499])
def test_chunks_in_any_order_give_the_same_alerts(chunk):
    rng = random.Random(4)
    times = pd.date_range("2025-01-01", periods=500, freq="h")
    rows = pd.DataFrame({"time_price_updated": times, "competitor_price": [rng.uniform(8, 12) for _ in times],
                         "own_price": 10.0})
    shuffled = rows.sample(frac=1, random_state=1)
    whole = alerts(rows, 10_000)
    assert alerts(shuffled, chunk) == whole == alerts(rows, chunk, batches=5)
    under = (rows.competitor_price < 10.0)
    assert len(whole[0]) == int((under & ~under.shift(fill_value=False)).sum())


def test_keys_of_one_group_keep_their_own_state():
    rng = random.Random(5)
    times = pd.date_range("2025-01-01", periods=90, freq="h")
    rows = pd.DataFrame({"time_price_updated": times, "competitor_price": [rng.uniform(8, 12) for _ in times],
                         "own_price": 10.0, "product_name": "leaflet", "sku": [f"sku-{k % 3}" for k in range(90)],
                         "competitor": [("acme", "inkwave")[k % 2] for k in range(90)]})
    state, found = State(), []
    for part in (rows[:40], rows[40:]):
        for out in _group_transitions((7,), [part[:11], part[11:]], state):
            found += out.values.tolist()
    single = []
    for key, mine in rows.groupby(["product_name", "sku", "competitor"]):
        for out in _undercut_transitions(key, [mine], State()):
            single += out.values.tolist()
    assert len(single) > 6 and sorted(found) == sorted(single)
    assert len(state.get[0]) == 6


def test_python_is_called_per_group_of_keys(spark, odd_dir, tmp_path, monkeypatch):
    """However many SKUs there are, the number of stateful groups is bounded."""
    monkeypatch.setattr(jobs, "ALERT_GROUPS", 3)
    catalog = load_catalog(spark, odd_dir)
    query = jobs.undercut_alerts_stream(
        observation_stream(spark, f"{odd_dir}/price_observations.parquet"), catalog.market("Alderia"), catalog,
        f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]) <= 3
    assert spark.read.parquet(f"{tmp_path}/table").count() > 3
