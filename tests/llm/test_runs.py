import random
import re

from pricelens.llm import runs
from tests.llm.rows import ODD_TEXTS, prose, table


def _replay(words):
    """Runs by comparing each word with that of every smaller distance."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and not any(
                    all(words[k] == words[k + r] for k in range(i, j + q - r)) for r in range(1, q)):
                found.append((i, j + q - i, q))
            i = max(j, i + 1)
    found.sort(key=lambda r: (r[0], r[2]))
    gone = {k for start, length, q in found for k in range(start + q, start + length)}
    return len(words), found, " ".join(w for i, w in enumerate(words) if i not in gone)


def _repetitive(rng):
    """Made-up text of few words in which phrases repeat."""
    words = []
    for _ in range(rng.randint(0, 6)):
        phrase = [str(rng.randint(0, rng.choice([1, 3, 20]))) for _ in range(rng.randint(1, 9))]
        words += phrase * rng.choice([1, 2, 4, 5, 30]) + phrase[:rng.randint(0, len(phrase))]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_comparing_all_distances(spark, monkeypatch):
    monkeypatch.setattr(runs, "SLICE_BYTES", 2000)
    rng = random.Random(2)
    texts = ODD_TEXTS + [_repetitive(rng) for _ in range(400)] + [
        "a " * 5000, prose(1, 400), " ".join([prose(2, 50)] * 4), " ".join([prose(2, 50)] * 4), "b" * 30_000, "é é é é é é"]
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in runs.collapse_runs(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert got[i] == _replay(re.findall(r"[^\x20\x09-\x0D]+", text or "")), text
    assert runs.collapse_runs(table(spark, texts).where("false")).count() == 0


def test_overlapping_and_unbounded_alphabet():
    rng = random.Random(4)
    for _ in range(500):
        words = [b"%d" % rng.randint(0, 1) for _ in range(rng.randint(0, 80))]
        assert runs._runs_of([words, words]) == [_replay([w.decode() for w in words])[1]] * 2
