import random

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm import repeats, suffix_sort
from tests.llm.rows import ODD_TEXTS, prose, table


def _without_repeats(texts):
    """Every window of every text compared with those of all earlier texts."""
    seen, result = {}, []
    data = [(t or "").encode() for t in texts]
    for i, text in enumerate(data):
        for k in range(len(text) - 49):
            seen.setdefault(text[k:k + 50], i)
    for i, text in enumerate(data):
        gone = [False] * len(text)
        for k in range(len(text) - 49):
            if seen[text[k:k + 50]] < i:
                gone[k:k + 50] = [True] * 50
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        result.append((len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return result


@pytest.mark.parametrize("bucket, crowd", [(2_000, 2), (16 << 20, 4096)])
def test_removed_bytes_equal_comparing_all_windows(spark, monkeypatch, bucket, crowd):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket)
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "PACK_BYTES", bucket * 4)
    rng = random.Random(1)
    passages = [prose(s, 12, "bb") for s in range(4)] + ["é" * 60, "=" * 400]
    texts = ODD_TEXTS + [prose(1, 200)] * 2 + [" ".join([prose(s, 15), rng.choice(passages), rng.choice(passages),
                                                       prose(s + 500, rng.randint(0, 9))]) for s in range(60)]
    texts += ["x" * 49, "x" * 49, "x" * 51, "x" * 5000, prose(3, 20_000)]
    docs = table(spark, texts)
    got = {r.row.doc_id: (r.report.n_bytes, r.report.n_removed, r.report.n_spans, bytes(r.report.kept))
           for r in repeats.remove_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == _without_repeats(texts)


def test_equal_and_missing_ids(spark):
    text = prose(1, 40)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r.row.doc_id or 9, r.report.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got == [(1, 0), (1, 0), (2, len(text)), (9, len(text))]
    assert repeats.remove_repeats(docs.where("doc_id = 5")).count() == 0


@pytest.mark.parametrize("memory", [0, 256 << 20])
def test_suffix_order_and_common_prefixes(monkeypatch, memory):
    monkeypatch.setattr(suffix_sort.SymbolQueues.__init__, "__defaults__", (memory,))
    rng = random.Random(2)
    for _ in range(300):
        symbols, depth = rng.choice([1, 2, 20]), rng.choice([3, 8, 50])
        text = bytes(rng.randint(0, symbols) for _ in range(rng.randint(1, 60))) * rng.choice([1, 1, 3])
        order, common = suffix_sort.sort_suffixes(np.frombuffer(text, np.uint8), depth)
        order = order.tolist()
        assert sorted(order) == list(range(len(text)))
        heads = [text[i:i + depth] for i in order]
        assert heads == sorted(heads)
        shared = [next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
                  for a, b in zip(heads, heads[1:])]
        assert common.tolist() == [0, *shared]


def test_text_around_a_common_phrase_is_not_sent_once_per_string():
    phrase = "the same common phrase everywhere"
    texts = [f"{prose(s, 8)} {phrase} {prose(s + 900, 8)}" for s in range(200)]
    batch = pa.record_batch({"id": pa.array(range(200), pa.int64()), "text": pa.array([t.encode() for t in texts])})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    _, data, ids = repeats._unpack(sink.getvalue().to_pybytes())
    crowded = bytes([repeats.CROWDED]) * len(repeats._Stretches(data, ids).entries)
    marked = repeats._mark(4)(pa.table({"pack": [1], "data": [sink.getvalue().to_pybytes()]}),
                              pa.table({"bucket": [0], "status": [crowded]}))
    sent = sum(np.frombuffer(r, np.int64).sum() for r in marked["lengths"].to_pylist() if r)
    assert sum(map(len, texts)) < sent < 12 * sum(map(len, texts))


def test_stretches_hash_alike_exactly_if_their_texts_are_equal(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3_000)
    texts = [prose(i % 9, 60 + i).encode() for i in range(40)] + [b"=" * 5_000, b"-" + b"=" * 4_000]
    found = repeats._Stretches(texts, np.arange(len(texts)))
    held = [found.text[a:b + repeats.SPAN - 1] for a, b in zip(found.first.tolist(), found.stop.tolist())]
    assert len(set(held)) == len(set(found.content.tolist())) == len(set(zip(held, found.content.tolist()))) < len(held)
    keys = list(zip(found.anchor.tolist(), found.content.tolist(), found.id.tolist()))
    assert [keys[i] for i in found.order.tolist()] == sorted(keys)
