"""Periodic runs: phrases repeated back to back, as in spam, logs and broken extractions.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are identical)
of at least four periods and six words, that no neighbouring word extends.  Runs are
found on a compressed text:

1. A run repeats every three words of its own, so only stretches of such repeated
   triples are looked at.
2. Re-Pair turns them into a grammar: the most frequent pairs of symbols become new
   symbols until no pair repeats.  All pairs more frequent than those next to them are
   replaced at once, which takes a few passes instead of one per symbol.
3. Every run crosses the boundary between the two parts of some symbol, so the runs at
   that boundary are computed once per symbol, however often the text repeats it.
4. They are carried to all places that the symbol derives; of runs with one period,
   those inside a longer one are dropped, which leaves the maximal ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.sequences import Comparison

PERIODS = 4
LEAST_WORDS = 6

# Text handled together; documents of a slice share one grammar.
SLICE_BYTES = 4 << 20


class _Grammar:
    """Re-Pair grammar of several sequences.  Symbol ``i`` derives ``length[i]`` words, as
    found from ``place[i]`` on; ``left`` and ``right`` are its parts, -1 for words."""

    def __init__(self, words: np.ndarray, last: np.ndarray):
        kinds = int(words.max()) + 1
        self.left = [np.full(kinds, -1)]
        self.right = [np.full(kinds, -1)]
        self.length = [np.ones(kinds, np.int64)]
        self.place = [np.zeros(kinds, np.int64)]
        self.levels, self.size, self.names = [kinds], kinds, {}
        self.symbols, self.last = words.astype(np.int64), last.copy()
        self.at, self.span = np.arange(len(words)), np.ones(len(words), np.int64)
        while self._replace_frequent():
            pass
        while not self.last.all():
            # What is left has no repeats: neighbours are joined until one symbol remains.
            starts = np.flatnonzero(np.append(True, self.last[:-1]))
            offset = np.arange(len(self.last)) - np.repeat(starts, np.diff(np.append(starts, len(self.last))))
            self._join((offset % 2 == 0) & ~self.last)
        self.left, self.right, self.length, self.place = (
            np.concatenate(x) for x in (self.left, self.right, self.length, self.place))

    def _replace_frequent(self) -> bool:
        inner = np.flatnonzero(~self.last[:-1])
        if not len(inner):
            return False
        pair = self.symbols[inner] * self.size + self.symbols[inner + 1]
        _, kind, counts = np.unique(pair, return_inverse=True, return_counts=True)
        if counts.max() < 2:
            return False
        rank = np.empty(len(counts), np.int64)
        rank[np.lexsort((np.arange(len(counts)) * 0x9E3779B1 % 0xFFFFFFFB, counts))] = np.arange(len(counts))
        # The pair at every place; places where a sequence ends are lower than any pair.
        level = np.full(len(self.symbols) + 1, -1)
        level[inner] = np.where(counts[kind] > 1, rank[kind], -1)
        first = np.flatnonzero(np.append(True, level[1:] != level[:-1]))
        height = level[first]
        top = (height > np.append(-1, height[:-1])) & (height > np.append(height[1:], -1))
        size = np.diff(np.append(first, len(level)))
        # One word over and over gives equal pairs side by side: every other one is taken.
        offset = np.arange(len(level)) - np.repeat(first, size)
        self._join((np.repeat(top, size) & (offset % 2 == 0))[:-1])
        return True

    def _join(self, chosen: np.ndarray) -> None:
        """Replaces the chosen symbols and those after them."""
        at = np.flatnonzero(chosen)
        pair = self.symbols[at] << 32 | self.symbols[at + 1]
        distinct, first, kind = np.unique(pair, return_index=True, return_inverse=True)
        known = np.array([self.names.get(p, -1) for p in distinct.tolist()], np.int64)
        new = np.flatnonzero(known < 0)
        known[new] = self.size + np.arange(len(new))
        self.names.update(zip(distinct[new].tolist(), known[new].tolist()))
        example = at[first[new]]
        self.left.append(self.symbols[example])
        self.right.append(self.symbols[example + 1])
        self.length.append(self.span[example] + self.span[example + 1])
        self.place.append(self.at[example])
        self.size += len(new)
        self.levels.append(self.size)
        self.symbols[at] = known[kind]
        self.span[at] += self.span[at + 1]
        self.last[at] = self.last[at + 1]
        keep = np.ones(len(self.symbols), bool)
        keep[at + 1] = False
        self.symbols, self.span, self.last, self.at = (
            x[keep] for x in (self.symbols, self.span, self.last, self.at))


def _reaching_back(words: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    """Runs across ``middle`` within ``low`` to ``high`` that have two periods before it:
    which boundary, start, end and period.

    Such a run repeats the two words before the boundary one period earlier, so their
    earlier places are tried from near to far.  Periods up to half of a run found are
    multiples of its own and skipped.
    """
    text, size = Comparison(words), len(words)
    pair = np.append(words[:-1] * (int(words.max()) + 1) + words[1:], -1)
    code = np.unique(pair, return_inverse=True)[1].astype(np.int64) * (size + 1)
    keys = np.sort(code + np.arange(size))
    which = np.flatnonzero(middle - low >= 3)
    least = np.ones(len(which), np.int64)
    found = []
    while len(which):
        mid = middle[which]
        # The nearest earlier place of the pair that is at least ``least`` words back.
        own = code[mid - 2]
        before = np.searchsorted(keys, own + mid - 2 - least, "right") - 1
        period = own + mid - 2 - keys[np.maximum(before, 0)]
        fits = (before >= 0) & (period < size) & (np.maximum(2 * period, 3) <= mid - low[which])
        which, mid, period = which[fits], mid[fits], period[fits]
        square = text.equal(mid - 2 * period, mid - period, period)
        at, end, q = which[square], mid[square], period[square]
        back = q + text.common(end - q, end, end - q - low[at], back=True)
        on = text.common(end - q, end, high[at] - end)
        whole = (on > 0) & (back + on >= np.maximum(PERIODS * q, LEAST_WORDS))
        found.append(np.stack([at, end - back, end + on, q])[:, whole])
        least = period + 1
        least[square] = np.maximum(least[square], back // 2 + 1)
    return found


def _boundary_runs(words: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All runs across the boundaries, each with two periods before or after its own."""
    size = len(words)
    found = _reaching_back(words, low, middle, high)
    for at, start, end, period in _reaching_back(words[::-1], size - high, size - middle, size - low):
        found.append(np.stack([at, size - end, size - start, period]))
    return np.concatenate([np.zeros((4, 0), np.int64), *found], axis=1)


def find_runs(words: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of the runs of several sequences laid end to end, by start and
    period.  ``words`` are numbers from 1, and ``last`` marks the end of every sequence."""
    grammar = _Grammar(words, last)
    own = np.flatnonzero(grammar.left >= 0)
    low = grammar.place[own]
    at, start, end, period = _boundary_runs(words, low, low + grammar.length[grammar.left[own]],
                                            low + grammar.length[own])
    order = np.argsort(at, kind="stable")
    symbol, start, end, period = own[at[order]], (start - low[at])[order], (end - low[at])[order], period[order]
    holds = np.zeros(grammar.size, bool)
    holds[symbol] = True
    for a, b in zip(grammar.levels[:-1], grammar.levels[1:]):
        holds[a:b] |= holds[grammar.left[a:b]] | holds[grammar.right[a:b]]
    derived, place, symbols = [np.zeros((3, 0), np.int64)], grammar.at, grammar.symbols
    while len(symbols):
        place, symbols = place[holds[symbols]], symbols[holds[symbols]]
        first, stop = np.searchsorted(symbol, symbols), np.searchsorted(symbol, symbols, "right")
        count = stop - first
        run = np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
        there = np.repeat(place, count)
        derived.append(np.stack([start[run] + there, end[run] + there, period[run]]))
        inner = grammar.left[symbols] >= 0
        place, symbols = place[inner], symbols[inner]
        left = grammar.left[symbols]
        place = np.concatenate([place, place + grammar.length[left]])
        symbols = np.concatenate([left, grammar.right[symbols]])
    start, end, period = np.concatenate(derived, axis=1)
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = end + period * (len(words) + 1)
    maximal = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])[:len(reach)]
    start, end, period = start[maximal], end[maximal], period[maximal]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _repeating(words: list[bytes]) -> list[tuple[int, int]]:
    """Stretches that repeat every three words of their own, long enough for a run."""
    if len(words) < LEAST_WORDS:
        return []
    # These hashes only narrow the search, so they may differ between processes.
    value = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    triple = (value[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ value[1:-1]) * np.uint64(0xD6E8FEB86659FD93) ^ value[2:]
    order = triple.argsort()
    same = np.diff(triple[order]) == 0
    if not same.any():
        return []
    again = np.zeros(len(triple) + 2, bool)
    again[order[1:][same] + 1] = True
    again[order[:-1][same] + 1] = True
    edges = np.flatnonzero(again[1:] != again[:-1])
    return [(a, b + 2) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b + 2 - a >= LEAST_WORDS]


def _runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of every text as start, length and period."""
    stretches = [(doc, a, b) for doc, words in enumerate(texts) for a, b in _repeating(words)]
    runs = [[] for _ in texts]
    if stretches:
        numbers: dict[bytes, int] = {}
        words = np.array([numbers.setdefault(w, len(numbers) + 1) for doc, a, b in stretches for w in texts[doc][a:b]])
        ends = np.cumsum([b - a for _, a, b in stretches])
        last = np.zeros(len(words), bool)
        last[ends - 1] = True
        start, end, period = find_runs(words, last)
        for number, s, e, q in zip(np.searchsorted(ends, start, "right").tolist(), start.tolist(), end.tolist(),
                                   period.tolist()):
            doc, a, b = stretches[number]
            runs[doc].append((s - int(ends[number]) + b, e - s, q))
    return runs


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those after a run's first period, joined by single spaces."""
    kept, upto = [], 0
    for first, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[upto:first]
        upto = max(upto, stop)
    return b" ".join(kept + words[upto:])


RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)),
                      T.StructField("collapsed", T.StringType())])
_ARROW_RUN = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of every text, and the text without their repeats.

    Returns ``id_col``, ``n_words``, ``runs`` (``start`` and ``length`` in words, numbered from 0,
    and ``period``; by start, then period) and ``collapsed``: the words, joined by single
    spaces, without those that follow the first period of a run.  Words stand between
    ASCII white space.  One row per input row; null, empty and blank texts have no words
    and no runs.  Other columns are ignored.
    """
    def collapse(batches):
        for batch in batches:
            texts = batch.column("text")
            sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                words = [(t or b"").split() for t in texts.slice(a, b - a).to_pylist()]
                runs = _runs_of(words)
                columns = [batch.column("id").slice(a, b - a), pa.array([len(w) for w in words], pa.int64()),
                           pa.array([[dict(zip(("start", "length", "period"), r)) for r in x] for x in runs],
                                    pa.list_(_ARROW_RUN)),
                           pa.array([_collapsed(w, r) for w, r in zip(words, runs)], pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text"))
    found = rows.mapInArrow(collapse, T.StructType([rows.schema["id"], *FOUND.fields]))
    return found.withColumnRenamed("id", id_col)
