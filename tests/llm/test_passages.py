import random
import re

import pytest

from pricelens.llm import passages
from tests.llm.rows import ODD_TEXTS, prose, table


def _replay(texts):
    """Every window of every text compared with all that start earlier."""
    seen, result = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        result.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return result


@pytest.mark.parametrize("pack, crowd", [(3000, 3), (3000, 4096), (4 << 20, 4096)])
def test_removed_words_equal_comparing_all_windows(spark, monkeypatch, pack, crowd):
    monkeypatch.setattr(passages, "PACK_BYTES", pack)
    monkeypatch.setattr(passages, "BLOCK_BYTES", pack * 3)
    monkeypatch.setattr(passages, "CROWD", crowd)
    rng = random.Random(1)
    shared = [prose(s, n, "bb") for s, n in enumerate((19, 20, 25, 60, 300))]
    texts = ODD_TEXTS + [prose(1, 200)] * 3 + [
        "\n".join([prose(s, rng.randint(0, 30)), rng.choice(shared), rng.choice(shared), prose(s + 500, rng.randint(0, 9))])
        for s in range(90)]
    texts += ["x " * 19, "x " * 20, "x " * 21, "x " * 700, "a b c " * 90, prose(3, 5000), prose(3, 5000)[100:]]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.remove_passages(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == _replay(texts)


def test_equal_and_missing_ids(spark):
    text = prose(1, 40)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 9, r.n_removed) for r in passages.remove_passages(docs).collect())
    assert got == [(1, 0), (1, 0), (2, 40), (9, 0), (9, 40)]
    assert passages.remove_passages(docs.where("doc_id = 5")).count() == 0
