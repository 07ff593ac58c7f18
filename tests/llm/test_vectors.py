import numpy as np
import pytest

from pricelens.llm import vectors


@pytest.mark.parametrize("block", [7, 4096])
def test_links_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(12, 16))
    rows = np.concatenate([centers[k] + rng.normal(scale=0.15, size=(k * 3 + 1, 16)) for k in range(12)]
                          + [rng.normal(size=(60, 16)), centers[:3], centers[:3] * 5])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([min(label[i], *label[linked[i]], label[i]) for i in range(len(rows))])
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    data = [(i, r.tolist(), "x") for i, r in enumerate(rows)] + [(1000 + i, v, "y") for i, v in enumerate(odd)]
    table = spark.createDataFrame(data + [(None, rows[0].tolist(), "z"), data[5]],
                                  "vec_id long, embedding array<double>, node string")
    got = vectors.vector_groups(table).collect()
    found = {r.vec_id: r for r in got if r.vec_id is not None and r.vec_id < 1000}
    pairs = linked.sum(1)
    assert len(got) == len(data) + 2
    assert sum(found[i].n_links for i in range(len(rows))) >= 0.99 * pairs.sum()
    assert all(found[i].n_links <= pairs[i] for i in range(len(rows)))
    assert np.mean([found[i].component_id == label[i] for i in range(len(rows))]) >= 0.99
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in got if (r.vec_id or 0) >= 1000)


def test_no_usable_vector(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.n_links, r.component_id) for r in vectors.vector_groups(table).collect()} == {
        (1, 0, 1), (2, 0, 2)}
    assert vectors.vector_groups(table.where("vec_id = 3")).count() == 0


def test_probes_reach_partners_near_the_limit():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(6000, 64))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    quantiser = vectors.Quantiser.learn(rows, int(2 * len(rows) ** 0.5))
    one = rows[:2000]
    side = rng.normal(size=one.shape)
    side -= (side * one).sum(1)[:, None] * one
    side /= np.linalg.norm(side, axis=1)[:, None]
    cosine = rng.uniform(0.95, 0.97, (len(one), 1))
    other = cosine * one + np.sqrt(1 - cosine ** 2) * side
    reach = np.sqrt(2 - 2 * 0.95)
    own, back = quantiser.probe(one, reach)
    others, searched = quantiser.probe(other, reach)
    at = np.arange(len(one))
    assert searched[at, own].mean() >= 0.98
    assert (searched[at, own] | back[at, others]).all()
    # The codes never rule out a partner in a searched list.
    codes, left = quantiser.encode(one - quantiser.centers[own])
    for k in range(200):
        distance = quantiser.lookup((other[k] - quantiser.centers[own[k]])[None], codes[k:k + 1])[0, 0]
        assert distance <= reach + left[k] + 1e-9


def test_no_link_is_lost_among_vectors_of_low_rank(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 32))
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    pairs = (unit @ unit.T >= 0.95).sum(1) - 1
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vectors.vector_groups(table).collect()}
    assert [found[i] for i in range(len(rows))] == pairs.tolist()


def test_lists_do_not_grow_with_the_number_of_vectors(spark, monkeypatch):
    asked, learn = [], vectors.Quantiser.learn
    monkeypatch.setattr(vectors.Quantiser, "learn", lambda sample, lists: asked.append(lists) or learn(sample, lists))
    rows = np.random.default_rng(6).normal(size=(4000, 4))
    for count in (400, 4000):
        table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows[:count])],
                                      "vec_id long, embedding array<double>")
        assert vectors.vector_groups(table).count() == count
    assert asked[0] == asked[1]
