"""The similarity join finds what comparing all pairs finds."""

import random

from pricelens.operators.spelling import similar_names


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_names_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    names = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(60)} | {"Ab", "a"}
    spellings = {"".join(rng.choices(" abéB", k=rng.randint(0, 12))) for _ in range(300)} | {"", "x" * 500}
    got = similar_names(spark.createDataFrame([("k", s) for s in spellings] + [("other", "ab")], "kind string, spelling string"),
                        spark.createDataFrame([("k", n) for n in names], "kind string, name string")).collect()
    expected = {}
    for s in spellings:
        distance, name = min((_edits(s.strip(" ").lower(), n.lower()), n) for n in names)
        if distance <= 2:
            expected[s] = (name, distance)
    assert {r.spelling: (r.suggestion, r.distance) for r in got} == expected
    assert len(got) == len(expected) > 100 and {r.kind for r in got} == {"k"}
