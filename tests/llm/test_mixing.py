import random

import pytest

from pricelens.llm import mixing
from tests.llm.rows import ODD_TEXTS, prose, table


def _targets(sizes, weights=(5, 2, 1)):
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        open_ = [s for s in names if target[s] < 3 * sizes[s] - 1e-9]
        share = left / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += share * weight[s]
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in open_)
        target = {s: min(target[s], 3.0 * sizes[s]) for s in names}
    return target


@pytest.mark.parametrize("group", [40, 50_000])
def test_sources_meet_their_targets(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "ROUNDING_GROUP", group)
    rng = random.Random(3)
    texts = ODD_TEXTS + [prose(i, int(rng.paretovariate(1)) * 5 % 3000 + 1) for i in range(500)]
    docs = table(spark, texts)
    rows = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in again}
    assert all(r["size"] == len((texts[r.doc_id] or "").encode().split()) and 0 <= r.copies <= 3 for r in rows)
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
    want = _targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 0.02 * want[s] + 5 for s in want)


def test_full_sources_and_no_words(spark):
    rows = [(1, "a b", "x"), (2, "c " * 50, "y"), (3, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    assert (got[1].target, got[1].copies, got[3].target) == (6.0, 3, 0.0) and got[2].target == pytest.approx(46.0)
    assert mixing.mix_sources(docs.where("doc_id = 3")).count() == 1
    assert mixing.mix_sources(docs.where("doc_id = 9")).count() == 0
