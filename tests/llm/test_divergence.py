import random
import re
from collections import Counter

import numpy as np

from pricelens.llm import divergence
from tests.llm.rows import CLASHING, ODD_TEXTS, prose
from pyspark.sql import functions as F


def _replay(rows, least_docs, top):
    """Every term of every source against every other, in whole numbers of any size."""
    counts, docs, groups = {}, {}, set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        counts.setdefault((lang, source), Counter()).update(terms)
        docs.setdefault(lang, Counter()).update(set(terms))
    found = []
    for lang, source in groups:
        kept = sorted((t for t, n in docs[lang].items() if n >= least_docs), key=str.encode)
        all_ = sum((counts[g] for g in groups if g[0] == lang), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        own, average = shares(counts[lang, source]), shares(all_)
        pairs = [(s, sum(abs(own[t] - p) for t, p in shares(counts[lang, s]).items()))
                 for k, s in groups if k == lang and s != source]
        terms = [(t, own[t] - average[t]) for t in kept if counts[lang, source][t] and own[t] > average[t]]
        for part, items, most in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
            found += [(lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)]
    return sorted(found)


def test_equals_comparing_all_terms(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_ROWS", 100)
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    monkeypatch.setattr(divergence, "HELD_ROWS", 40)
    rng = random.Random(1)
    rows = [(rng.choice(["aa", "bb", None, ""]), rng.choice(["s1", "S2", "é", None]),
             prose(i % 40, rng.randint(0, 60), rng.choice(["aa", "bb", "cc"])).title()) for i in range(300)]
    rows += [("zz", "s1", t) for t in ODD_TEXTS] + [("zz", "s2", None), ("yy", "only", "x")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    docs = docs.withColumns({c: F.lit("extra") for c in (*CLASHING, "term", "count", "total", "block")})
    for least, top in ((3, 5), (30, 50)):
        got = divergence.source_divergence(docs, least_docs=least, top=top)
        assert sorted(map(tuple, got.collect())) == _replay(rows, least, top)
    assert divergence.source_divergence(docs.where("false")).count() == 0


def test_skyband_holds_what_few_others_beat():
    rng = np.random.default_rng(3)
    for size, top in ((0, 3), (40, 1), (1500, 4)):
        count, lang_count, term = rng.integers(1, 30, size), rng.integers(1, 30, size), rng.permutation(size)
        beaten = ((count >= count[:, None]) & (lang_count <= lang_count[:, None]) & (term < term[:, None])).sum(1)
        assert sorted(divergence.skyband(count, lang_count, term, top)) == np.flatnonzero(beaten < top).tolist()


def test_shares_of_very_large_counts():
    count, total = np.array([0, 7, 10**14]), np.array([5, 10**15, 10**14 + 5])
    assert divergence._shares(count, total).tolist() == [1 + 10**9 * (int(c) + 5) // int(t) for c, t in zip(count, total)]
