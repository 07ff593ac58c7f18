"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over all words of the labelled examples.  Terms that mark toxic
examples weigh more: whole words and word beginnings, which also catch coined words.  One
more term stands for the length of a text with such terms, so that a chance match in a long
text is near other such texts and not near a short insult.  An inverted index keeps the
labelled examples in blocks with the largest weight of each term per block; the most frequent
terms, which nearly every block has, are summed for many texts at once instead.  Blocks that
cannot hold a nearer example than those found are skipped, so the nearest examples by
cosine are exact.  Their votes, weighted by cosine, give the score, and they are
returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.sampling import hash_fraction
from pricelens.session import materialize

# Labelled examples that can be neighbours, and terms that can mark the toxic ones.
EXAMPLES = 10_000
VOCABULARY = 4_000

# Toxic examples a term must occur in, as a number and a share, and how much more often
# than in others.  The share keeps out words that only copies of one text have.
MIN_EXAMPLES = 4
MIN_SHARE = 0.02
MIN_RATIO = 10.0
MIN_CHI_SQUARE = 30.0

NEIGHBOURS = 15
BLOCK = 64

# Blocks searched first; then come all others that can hold a nearer example.
FIRST_BLOCKS = 8

# Terms whose weights are kept for every example, and texts compared with these at once.
FREQUENT_TERMS = 512
TEXTS_AT_ONCE = 64

# Vote for the base rate, as the cosine of one more neighbour.
PRIOR_WEIGHT = 0.5

BEGINNINGS = (4, 5, 6, 7, 8)

# Weight of the term for a text's length, next to the terms' rarity.
LENGTH_WEIGHT = 0.3

# Length of the vector of all words, next to marking terms that weigh their rarity.
WORDS_WEIGHT = 1.0

# Distinct words whose terms a Python worker remembers.
MEMO_WORDS = 300_000
_WORD = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> list[str]:
    """The whole word, marked by a final space, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several half-open ranges, one after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class TermIndex:
    """Block-max inverted index over unit vectors of labelled examples."""

    def __init__(self, examples: list[tuple[object, int, np.ndarray, np.ndarray]], terms: int):
        """``examples``: id, label, term numbers and weights.  Examples lie next to others that
        share the term which ties most of them together, which sharpens the blocks' maxima."""
        examples = [(i, label, found, weights / np.linalg.norm(weights)) for i, label, found, weights in examples]
        spread = np.zeros(terms)
        for _, _, found, weights in examples:
            spread[found] += weights
        examples.sort(key=lambda e: (int(e[2][(e[3] * spread[e[2]]).argmax()]), str(e[0])))
        self.ids = [e[0] for e in examples]
        self.labels = np.array([e[1] for e in examples], np.float64)
        self.blocks = len(examples) // BLOCK + 1
        owner = np.repeat(np.arange(len(examples)), [len(e[2]) for e in examples])
        term = np.concatenate([e[2] for e in examples] or [np.zeros(0, np.int64)]).astype(np.int64)
        weight = np.concatenate([e[3] for e in examples] or [np.zeros(0)])
        order = np.lexsort((owner, term))
        self.owner, self.weight = owner[order].astype(np.int32), weight[order]
        self.term_starts = np.searchsorted(term[order], np.arange(terms + 1))
        self.cells = None

    def _find_cells(self) -> None:
        """The most frequent terms become rows of a matrix over all examples, ``frequent``.  Of the
        others, a cell holds the examples of one block that have one term."""
        terms = len(self.term_starts) - 1
        held = np.diff(self.term_starts)
        chosen = np.argsort(-held, kind="stable")[:FREQUENT_TERMS]
        self.row = np.full(terms, -1, np.int32)
        self.row[chosen] = np.arange(len(chosen))
        self.frequent = np.zeros((len(chosen), self.blocks * BLOCK))
        for row, (a, b) in enumerate(zip(self.term_starts[chosen].tolist(), self.term_starts[chosen + 1].tolist())):
            self.frequent[row, self.owner[a:b]] = self.weight[a:b]
        rare = np.flatnonzero(np.repeat(self.row < 0, held))
        place = np.repeat(np.arange(terms), held)[rare] * self.blocks + self.owner[rare] // BLOCK
        first = np.flatnonzero(np.diff(place, prepend=-1))
        # A term's cells end where its examples do, though those of frequent terms lie between.
        self.cells = rare[first].astype(np.int32)
        self.cell_sizes = np.diff(first, append=len(place)).astype(np.int32)
        self.cell_block = (place[first] % self.blocks).astype(np.int32)
        self.cell_largest = np.maximum.reduceat(self.weight[rare], first) if len(first) else np.zeros(0)
        self.term_cells = np.searchsorted(place[first], np.arange(terms + 1) * self.blocks)

    def __getstate__(self) -> dict:
        """What the cells follow from; every task finds them again, so they are never sent."""
        sent = {k: getattr(self, k) for k in ("ids", "labels", "blocks", "weight", "term_starts")}
        return sent | {"owner": self.owner.astype(np.min_scalar_type(len(self.ids))), "cells": None}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self.owner = self.owner.astype(np.int32)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the largest positive cosine, and the cosines."""
        return next(self.nearest_each([(terms, weights)], count))

    def nearest_each(self, texts: list[tuple[np.ndarray, np.ndarray]],
                     count: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What ``nearest`` gives for each text's terms and weights."""
        if self.cells is None:
            self._find_cells()
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            batch = [(terms, weights / np.linalg.norm(weights)) for terms, weights in texts[start:start + TEXTS_AT_ONCE]]
            common = np.zeros((len(batch), len(self.frequent)))
            for held, (terms, weights) in zip(common, batch):
                rows = self.row[terms]
                held[rows[rows >= 0]] = weights[rows >= 0]
            sums = common @ self.frequent
            largest = sums.reshape(len(batch), self.blocks, BLOCK).max(2)
            for (terms, weights), own_sums, own_largest in zip(batch, sums, largest):
                rare = self.row[terms] < 0
                yield self._search(terms[rare], weights[rare], own_sums, own_largest, count)

    def _search(self, terms: np.ndarray, weights: np.ndarray, common: np.ndarray, largest: np.ndarray,
                count: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples of a text, from its rare terms and the sums over its frequent
        terms per example, ``common``, whose ``largest`` per block are known."""
        starts, ends = self.term_cells[terms], self.term_cells[terms + 1]
        cells = _ranges(starts, ends)
        weight, block = np.repeat(weights, ends - starts), self.cell_block[cells]
        bounds = largest + np.bincount(block, weight * self.cell_largest[cells], self.blocks)
        order = np.argsort(-bounds, kind="stable")
        found, cosines, done, step = np.zeros(0, np.int64), np.zeros(0), 0, FIRST_BLOCKS
        while done < self.blocks:
            least = cosines[-1] - 1e-11 if len(cosines) == count else 0.0
            batch = order[done:done + step]
            batch = batch[(bounds[batch] > 0) & (bounds[batch] >= least)]
            if not len(batch):
                break
            if len(batch) > self.blocks // 4:  # whole terms are faster to add than many cells
                a, b, held = self.term_starts[terms], self.term_starts[terms + 1], weights
            else:
                chosen = np.zeros(self.blocks, bool)
                chosen[batch] = True
                inside = np.flatnonzero(chosen[block])
                a, held = self.cells[cells[inside]], weight[inside]
                b = a + self.cell_sizes[cells[inside]]
            rows = _ranges(a, b)
            sums = common + np.bincount(self.owner[rows], np.repeat(held, b - a) * self.weight[rows], len(common))
            reached = sums.reshape(self.blocks, BLOCK)[batch]
            block_at, place = np.nonzero((reached > 0) & (reached >= least))
            here = batch[block_at] * BLOCK + place
            # Rounded, so that equal examples are equally near whatever was added first.
            near = np.round(sums[here], 12)
            if len(here) > 4 * count:  # all that can be among the nearest, ties included
                best = near >= np.partition(near, -count)[-count]
                here, near = here[best], near[best]
            found, cosines = np.append(found, here), np.append(cosines, near)
            best = np.lexsort((found, -cosines))[:count]
            found, cosines = found[best], cosines[best]
            done, step = done + step, self.blocks
        return found, cosines


def _mark_terms(examples: DataFrame, limit: int) -> list[str]:
    """Terms that occur far more often in toxic examples than in others."""
    def terms(batches):
        for batch in batches:
            found = [sorted({t for w in set(_WORD.findall((text or "").lower())) for t in word_terms(w)})
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.string()))],
                                             names=["label", "terms"])

    toxic, total = examples.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    if not toxic or toxic == total:
        return []
    held = examples.select("label", "text").mapInArrow(terms, "label int, terms array<string>")
    a, n = F.col("toxic"), F.col("examples")
    other = total - toxic
    excess = a * total - n * toxic
    counted = (held.select("label", F.explode("terms").alias("term")).groupBy("term")
               .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("examples"))
               .where((a >= max(MIN_EXAMPLES, MIN_SHARE * toxic)) & (a / toxic >= MIN_RATIO * (n - a) / other))
               .withColumn("chi", excess * excess / (n * (total - n + 1.0)) / toxic / other * total)
               .where(F.col("chi") >= MIN_CHI_SQUARE))
    return sorted(row.term for row in counted.orderBy(F.desc("chi"), "term").limit(limit).collect())


def _example_words(examples: DataFrame) -> list[str]:
    """All words of the examples."""
    def words(batches):
        for batch in batches:
            found = {w for text in batch.column("text") for w in _WORD.findall((text.as_py() or "").lower())}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], names=["word"])

    return sorted(examples.select("text").mapInArrow(words, "word string").distinct().toArrow()["word"].to_pylist())


def _count_terms(shared):
    """``id``, ``terms`` (numbers) and ``counts`` of every text: first the marking terms, then
    one number that counts all words of a text with any of those, then the known words."""
    def count(batches):
        (known, plain), memo = shared.value, {}
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                if len(memo) > MEMO_WORDS:
                    memo.clear()
                marked: Counter[int] = Counter()
                counts: dict[int, int] = {}
                words = Counter(_WORD.findall((text.as_py() or "").lower()))
                for word, times in words.items():
                    numbers = memo.get(word)
                    if numbers is None:
                        memo[word] = numbers = tuple(known[t] for t in word_terms(word) if t in known)
                    for number in numbers:
                        marked[number] += times
                    if word in plain:
                        counts[plain[word]] = times
                if marked:
                    marked[len(known)] = words.total()
                rows.append(marked | counts if marked else counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([list(c) for c in rows], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in rows], pa.list_(pa.int32()))], names=["id", "terms", "counts"])

    return count


def _packed(count):
    """The counted batches as compressed bytes, one row each: the numbers take a fraction of
    the space that rows of arrays do."""
    def pack(batches):
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in count(batches):
            if batch.num_rows:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                    out.write_batch(batch)
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["data"])

    return pack


def _unpacked(batches):
    for batch in batches:
        for data in batch.column("data"):
            yield from pa.ipc.open_stream(data.as_buffer())


def _frequencies(packs: DataFrame, terms: int) -> tuple[int, np.ndarray]:
    """Number of texts, and of those with each term."""
    def count(batches):
        total, found = 0, np.zeros(terms, np.int64)
        for batch in _unpacked(batches):
            total += batch.num_rows
            found += np.bincount(batch.column("terms").values.to_numpy(), minlength=terms)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, held), pa.int32()),
                                          pa.array(np.append(total, found[held]), pa.int64())], names=["term", "docs"])

    counted = packs.mapInArrow(count, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    # The number of texts comes under -1, the last place.
    frequency = np.zeros(terms + 1)
    frequency[counted["term"].to_numpy()] = counted["docs"].to_numpy()
    return int(frequency[-1]), frequency[:-1]


def _weights(terms: np.ndarray, counts: np.ndarray, rarity: np.ndarray, marks: int) -> np.ndarray:
    """TF-IDF weights of a text's terms; those of its words together have a fixed length."""
    weights = np.sqrt(counts) * rarity[terms]
    plain = terms > marks
    if plain.any():
        weights[plain] *= WORDS_WEIGHT / np.linalg.norm(weights[plain])
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", examples: int = EXAMPLES, vocabulary: int = VOCABULARY) -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``evidence`` (the three nearest examples with cosine
    and label) of every row of ``docs``.

    About ``examples`` rows of ``labels`` (0 or 1), chosen by the hash of their id, take part
    with their whole texts.  Document frequencies are counted over all of ``docs``.  A
    text without any word of the examples, such as a null or empty one, has no neighbour and
    scores the toxic share of the examples without marking terms.  No text is its own
    neighbour.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("example"), F.col(label_col).cast("int").alias("label"))
    share = examples / max(1, known.count())
    # Bounded by the number of examples, whatever the number of labels.
    chosen = F.broadcast(known.where(hash_fraction("example") < share).dropDuplicates(["example"]))
    sample = rows.join(chosen, F.col("id") == F.col("example"))
    marks, words = _mark_terms(sample, vocabulary), _example_words(sample)
    id_type = rows.schema["id"].dataType.simpleString()
    count = _count_terms(docs.sparkSession.sparkContext.broadcast(
        ({t: i for i, t in enumerate(marks)}, {w: i for i, w in enumerate(words, len(marks) + 1)})))
    packs = materialize(rows.mapInArrow(_packed(count), "data binary"))
    total, frequency = _frequencies(packs, len(marks) + 1 + len(words))
    rarity = np.log((1 + total) / (1 + frequency)) + 1
    rarity[len(marks)] = LENGTH_WEIGHT
    # Flat columns: as Python rows the examples would take many times the memory.
    held = (sample.select("id", "text").mapInArrow(count, f"id {id_type}, terms array<int>, counts array<int>")
            .join(chosen, F.col("id") == F.col("example")).select("id", "label", "terms", "counts").toArrow())
    places = held["terms"].combine_chunks().offsets.to_numpy()
    terms, counts = (held[c].combine_chunks().values.to_numpy() for c in ("terms", "counts"))
    examples_held, unmarked = [], []
    for key, label, a, b in zip(held["id"].to_pylist(), held["label"].to_pylist(), places[:-1].tolist(), places[1:].tolist()):
        if a < b:
            examples_held.append((key, label, terms[a:b], _weights(terms[a:b], counts[a:b], rarity, len(marks))))
        if not (terms[a:b] < len(marks)).any():
            unmarked.append(label)
    base = (sum(unmarked) + 0.5) / (len(unmarked) + 10)
    index = TermIndex(examples_held, len(rarity))
    shared = docs.sparkSession.sparkContext.broadcast((index, rarity, len(marks)))
    return packs.mapInArrow(
        _vote(shared, base), f"id {id_type}, score double, evidence array<struct<id: string, cosine: double, label: int>>"
    ).withColumnRenamed("id", id_col)


def _vote(shared, base: float):
    """Score and evidence of texts from their nearest examples."""
    evidence_type = pa.list_(pa.struct([("id", pa.string()), ("cosine", pa.float64()), ("label", pa.int32())]))

    def vote(batches):
        index, rarity, marks = shared.value
        for batch in _unpacked(batches):
            scores, evidence = [], []
            places = batch.column("terms").offsets.to_numpy()
            terms, times = (batch.column(c).values.to_numpy() for c in ("terms", "counts"))
            spans = list(zip(places[:-1].tolist(), places[1:].tolist()))
            found = index.nearest_each([(terms[a:b], _weights(terms[a:b], times[a:b], rarity, marks))
                                        for a, b in spans if a < b], NEIGHBOURS + 1)
            for own, (a, b) in zip(batch.column("id").to_pylist(), spans):
                near, cosines = np.zeros(0, np.int64), np.zeros(0)
                if a < b:
                    near, cosines = next(found)
                    other = np.array([index.ids[i] != own for i in near], bool)
                    near, cosines = near[other][:NEIGHBOURS], cosines[other][:NEIGHBOURS]
                votes = index.labels[near]
                scores.append(float((cosines @ votes + PRIOR_WEIGHT * base) / (cosines.sum() + PRIOR_WEIGHT)))
                evidence.append([{"id": str(index.ids[i]), "cosine": float(c), "label": int(index.labels[i])}
                                 for i, c in zip(near[:3].tolist(), cosines[:3].tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores, pa.float64()), pa.array(evidence, evidence_type)],
                names=["id", "score", "evidence"])

    return vote
