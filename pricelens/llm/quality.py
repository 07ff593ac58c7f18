"""Text quality by pairwise ranking.

A Bradley-Terry model gives every text a worth such that the better of two texts is
preferred with the logistic probability of the difference.  The worth is linear in
measures of the text, so the model is a logistic regression on the differences of
pairs.  All labelled texts take part: they are dealt to groups, in which every good text
meets poor ones, and each step of the fit adds up the groups.  A quantile of the training
scores, at the share of poor texts, is the threshold between poor and good.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize

# Labelled texts per group, and the texts of the rarer kind that each group gets at least.
GROUP_TEXTS = 4096
GROUP_RARE = 64

# Pairs that every text of a group's commoner kind takes part in.
PAIRS = 3

# The threshold's rank is exact to one in this many texts.
RANK_STEPS = 1_000_000

# Score that a text at the threshold gets.
THRESHOLD_SCORE = 0.3

_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_GROUPS = np.full(256, len(_MARKS) + 5)
_GROUPS[_MARKS] = np.arange(len(_MARKS))
for _group, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                 b" \t\r\x0b\x0c", b"\n")):
    _GROUPS[list(_bytes)] = len(_MARKS) + _group

MEASURES = len(_MARKS) + 12


def measures(text: bytes) -> np.ndarray:
    """Shares of the kinds of characters, and how much words and lines repeat.
    All but the length are independent of it; a blank text measures 0 throughout."""
    words = text.split()
    if not words:
        return np.zeros(MEASURES, np.float32)
    count = len(words)
    kinds = np.bincount(_GROUPS, np.bincount(np.frombuffer(text, np.uint8), minlength=256), len(_MARKS) + 6)
    lines = text.splitlines()
    return np.concatenate([np.sqrt(kinds / len(text)), [
        np.log(len(set(words))) / np.log(count + 1),
        sum(map(eq, words, words[1:])) / count,
        sum(map(eq, words, words[2:])) / count,
        len(set(lines)) / len(lines),
        min(len(text) / count, 40.0) / 10,
        np.log10(len(text)) / 4]]).astype(np.float32)


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``measures`` of every row; a null text measures like an empty one."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.encode(text_col, "UTF-8"), F.lit(b"")).alias("text"))

    def measure(batches):
        for batch in batches:
            found = [measures(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.float32()))],
                                             names=["id", "measures"])

    return rows.mapInArrow(measure, f"id {rows.schema['id'].dataType.simpleString()}, measures array<float>"
                           ).withColumnRenamed("id", id_col)


@dataclass
class PairwiseModel:
    """Worth of a text: a weighted sum of its measures, with its threshold."""

    weights: np.ndarray
    threshold: float

    def worth(self, column: str = "measures") -> Column:
        weights = F.array(*[F.lit(float(w)) for w in self.weights])
        return F.aggregate(F.zip_with(column, weights, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)

    def score(self, column: str = "measures") -> Column:
        """Worth as a number from 0 to 1 that is ``THRESHOLD_SCORE`` at the threshold."""
        shift = np.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE)) - self.threshold
        return 1 / (1 + F.exp(-(self.worth(column) + float(shift))))


def _group_pairs(table: pa.Table) -> pa.Table:
    """Measures of a group's good and of its poor texts, in an order that repeats."""
    values = table["measures"].combine_chunks().flatten().to_numpy().reshape(-1, MEASURES)
    order = np.lexsort(values.T)
    good = table["label"].to_numpy().astype(bool)[order]
    return pa.table({"good": pa.array([values[order][good].tobytes()], pa.binary()),
                     "poor": pa.array([values[order][~good].tobytes()], pa.binary())})


def _differences(good: bytes, poor: bytes) -> np.ndarray:
    """Differences of a group's pairs; every text is in one at least."""
    better, worse = (np.frombuffer(b, np.float32).reshape(-1, MEASURES).astype(np.float64) for b in (good, poor))
    if not len(better) or not len(worse):
        return np.zeros((0, MEASURES))
    random, count = np.random.default_rng(0), max(len(better), len(worse))
    a, b = (np.concatenate([random.permutation(np.arange(count) % len(v)) for _ in range(PAIRS)])
            for v in (better, worse))
    return better[a] - worse[b]


def _sum_over(groups: DataFrame, part) -> np.ndarray:
    """Sum of ``part`` of the differences over all groups."""
    def add(batches):
        total = 0
        for batch in batches:
            for good, poor in zip(batch.column("good"), batch.column("poor")):
                total = total + part(_differences(good.as_py(), poor.as_py()))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["total"])

    parts = groups.mapInArrow(add, "total array<double>").toArrow()["total"].to_pylist()
    # Sorted, since a sum depends on the order that the tasks end in.
    return np.sum(sorted(parts), axis=0)


def fit_pairs(groups: DataFrame, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Bradley-Terry weights from groups of good and poor texts, by Newton's method on
    the logistic loss of their differences."""
    count, mean, square = _sum_over(groups, lambda d: np.stack(
        [np.full(MEASURES, len(d)), d.sum(0), (d ** 2).sum(0)])).reshape(3, MEASURES)
    mean, square = mean / count, square / count
    scale = np.sqrt(np.maximum(square - mean ** 2, 0)) + 1e-3
    weights = np.zeros(MEASURES)
    for _ in range(steps):
        def bend_and_slope(difference, weights=weights):
            difference = difference / scale
            wrong = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
            return np.vstack([(difference * (wrong * (1 - wrong))[:, None]).T @ difference, difference.T @ wrong])

        total = _sum_over(groups, bend_and_slope).reshape(MEASURES + 1, MEASURES)
        step = np.linalg.solve(total[:-1] + penalty * np.eye(MEASURES), total[-1] - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def learn_quality(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  label_col: str = "quality") -> PairwiseModel:
    """Fits the model on all labelled texts, in pairs of one good and one poor text each.

    Labels other than 0 and 1 are not used.  With one kind of label only, there is no
    preference: all texts get the same worth.
    """
    known = materialize(labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
                        .join(measured, id_col).select("label", "measures"))
    total, good = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if good in (0, total):
        none_poor = -1.0 if good else 1.0
        return PairwiseModel(np.zeros(MEASURES), none_poor)
    groups = total // GROUP_TEXTS + 1
    rarer, rare = (1, good) if 2 * good < total else (0, total - good)
    # A rare kind is in several groups, so that none lacks it.
    copies = min(groups, -(-GROUP_RARE * groups // rare))
    dealt = known.withColumn("copy", F.explode(F.when(F.col("label") == rarer, F.sequence(F.lit(0), F.lit(copies - 1)))
                                               .otherwise(F.array(F.lit(0)))))
    pairs = materialize(dealt.groupBy(F.pmod(F.xxhash64("measures") + F.col("copy"), F.lit(groups)).alias("group"))
                        .applyInArrow(_group_pairs, "good binary, poor binary"))
    model = PairwiseModel(fit_pairs(pairs), 0.0)
    # Between the worths whose ranks part the share of poor texts from the rest.
    share = (total - good) / total
    low, high = known.agg(F.percentile_approx(model.worth(), [share, min(1.0, share + 1 / total)], RANK_STEPS)).first()[0]
    return PairwiseModel(model.weights, low + (1 - share) * (high - low))
