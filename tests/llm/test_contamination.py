import re

import pytest

from pricelens.llm import contamination
from tests.llm.rows import ODD_TEXTS, prose, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(texts, items):
    windows = {}
    for name, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).update({name} - {None})
    for text in texts:
        words, hits, names = _words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hits.update(range(k, k + len(window)))
                    names |= owners
        yield len(words), sorted(hits), sorted(names)


@pytest.mark.parametrize("block", [1, 64 << 20])
def test_hits_equal_comparing_all_windows(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    item = prose(5, 25).split()
    items = [("10", " ".join(item)), ("9", "two words"), (None, prose(6, 12)), ("7", None), ("8", "?!"), ("10", "É")]
    texts = ODD_TEXTS + [" ".join(item[3:15]), " ".join(item[:9]), ", ".join(item[5:]).upper() + " " + " ".join(item),
                         prose(6, 12), "TWO  Words two words", " ".join(item[:20]) + " x " + prose(1, 20_000)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.hits, r.items) for r in
           contamination.find_contamination(table(spark, texts), benchmark).collect()}
    assert [got[i] for i in range(len(texts))] == list(_expected(texts, items))
    none = contamination.find_contamination(table(spark, texts), benchmark.where("item_id = 'none'"))
    assert none.where("size(hits) > 0").count() == 0 and none.count() == len(texts)
