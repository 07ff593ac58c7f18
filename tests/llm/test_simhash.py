import numpy as np
import xxhash
from pyspark.sql import functions as F

from pricelens.llm import simhash
from pricelens.llm.components import connected_components, stars
from tests.llm.rows import ODD_TEXTS, prose, table


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(count, linked):
    label = list(range(count))
    for _ in range(count):
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_groups_equal_comparing_all_pairs(spark):
    base = prose(1, 400).split()
    near = [" ".join(base[:i * 9] + ["changed"] + base[i * 9 + 1:]) for i in range(40)]
    texts = ODD_TEXTS + near + near[:5] + [prose(s, 60) for s in range(30)] + [prose(9, 50_000)]
    prints = [_fingerprint(t) for t in texts]
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = _components(len(texts), linked)
    got = {r.doc_id: r for r in simhash.simhash_groups(table(spark, texts)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == want
    assert simhash.simhash_groups(table(spark, ["x"]).where(F.lit(False))).count() == 0


def test_masks_drop_any_three_positions_together():
    masks = np.array(simhash.covering_masks(3), np.int64).view(np.uint64)
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    three = (bits[:, None, None] | bits[None, :, None] | bits[None, None, :]).ravel()
    assert ((three[:, None] & masks) == 0).any(1).all()


def test_long_buckets_reduce_their_links(monkeypatch):
    monkeypatch.setattr(simhash, "HELD_LINKS", 10)
    prints = np.arange(64)
    links = simhash._links(np.stack([np.zeros(64, np.int64), np.zeros(64, np.int64), prints]), 1)
    assert len(links) == 63 and set(links.column("b").to_pylist()) == {0}


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    links = spark.createDataFrame(chain, "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {201: 200}
    assert got == want
    member, root = stars(*np.array(chain).T)
    assert dict(zip(member.tolist(), root.tolist())) == want
