"""Benchmark passages in training documents.

Each group of documents gets a suffix array over its words.  Every suffix of every
benchmark item is looked up in it by binary search, which gives all places where the
item's next ``window`` words occur verbatim.  Only places that can begin such a match
enter the array: those followed by enough words that the benchmark also uses.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10

# Benchmark text that is compared in one pass over the documents.
BLOCK_BYTES = 64 << 20

# Document text under one suffix array.
SHARD_BYTES = 8 << 20

# Letters, digits and all non-ASCII bytes make words; letters count in lower case.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class Benchmark:
    """Windows of benchmark items in a form that can be searched for."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple, set[str]] = {}
        for name, text in items:
            found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            for start in range(max(1, len(found) - window + 1) if found else 0):
                windows.setdefault(tuple(found[start:start + window]), set()).update(() if name is None else (name,))
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.owners = list(windows.values())
        self.shortest = int(self.lengths.min(initial=window))
        low = np.zeros((len(windows), window), ">u4")
        for row, key in zip(low, windows):
            row[:len(key)] = key
        high = np.where(low == 0, np.array(0xFFFFFFFF, ">u4"), low).astype(">u4")
        self.low, self.high = self._keys(low), self._keys(high)

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows).view(f"S{4 * self.window}").ravel()

    def search(self, texts: list[list[bytes]]) -> dict[int, tuple[np.ndarray, set[str]]]:
        """For every text (a list of words) with a match, by number: the places of all
        words inside an occurrence of a window, and the names of the items."""
        counts = np.array([len(t) for t in texts], np.int64)
        # A 0 after each text keeps matches inside it.
        sequence = np.fromiter(map(self.numbers.get, chain.from_iterable(
            chain(t, (b"",)) for t in texts), repeat(0)), np.uint32, int(counts.sum()) + len(texts))
        ends = np.cumsum(counts + 1) - 1
        starts = ends - counts
        unknown = np.flatnonzero(sequence == 0)
        known = np.diff(np.append(-1, unknown)) - 1
        long_runs = np.flatnonzero(known >= self.shortest)
        reach = known[long_runs] - self.shortest + 1
        places = (np.repeat(unknown[long_runs] - known[long_runs] - np.append(0, np.cumsum(reach)[:-1]), reach)
                  + np.arange(reach.sum()))
        padded = np.append(sequence, np.zeros(self.window, np.uint32)).astype(">u4")
        suffixes = self._keys(np.lib.stride_tricks.sliding_window_view(padded, self.window)[places])
        array = np.argsort(suffixes, kind="stable")
        first = np.searchsorted(suffixes, self.low, "left", sorter=array)
        stop = np.searchsorted(suffixes, self.high, "right", sorter=array)
        found: dict[int, tuple[list, set]] = {}
        for number in np.flatnonzero(stop > first).tolist():
            at = places[array[first[number]:stop[number]]]
            length = self.lengths[number]
            for text, place in zip(np.searchsorted(ends, at).tolist(), at.tolist()):
                hits, items = found.setdefault(text, ([], set()))
                place -= int(starts[text])
                hits.append(np.arange(place, place + length))
                items.update(self.owners[number])
        return {text: (np.unique(np.concatenate(hits)), items) for text, (hits, items) in found.items()}


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int):
    """The benchmark in blocks of bounded size, one in the driver's memory at a time."""
    rows = benchmark.select(F.col(item_col).cast("string"), F.encode(text_col, "UTF-8")).distinct()
    block, size = [], 0
    for name, text in rows.toLocalIterator():
        if size > BLOCK_BYTES:
            yield Benchmark(block, window)
            block, size = [], 0
        block.append((name, bytes(text or b"")))
        size += len(block[-1][1])
    yield Benchmark(block, window)


def _search(block, last: bool):
    def search(batches):
        benchmark = block.value
        for batch in batches:
            sizes = np.cumsum([len(t or b"") for t in batch.column("text").to_pylist()]) // SHARD_BYTES
            start = 0
            for stop in (*(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows):
                part = batch.slice(start, stop - start)
                start = stop
                texts = [words(t) for t in part.column("text").to_pylist()]
                found = benchmark.search(texts)
                hits, items = part.column("hits").to_pylist(), part.column("items").to_pylist()
                for text, (places, names) in found.items():
                    hits[text] = sorted({*hits[text], *places.tolist()})
                    items[text] = sorted({*items[text], *names})
                columns = {"id": part.column("id"), "text": part.column("text"),
                           "n_words": pa.array([len(t) for t in texts], pa.int64()),
                           "hits": pa.array(hits, pa.list_(pa.int32())), "items": pa.array(items, pa.list_(pa.string()))}
                if last:
                    del columns["text"]
                yield pa.RecordBatch.from_pydict(columns)
    return search


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Verbatim benchmark passages in every document: ``id_col``, ``n_words``, ``hits`` (places of
    the words inside an occurrence of ``window`` consecutive words of an item) and ``items``
    (ids of those items as strings, sorted).

    An item with fewer words matches as a whole; one without words never matches.
    A null document has no words; the id of a null item is left out.  One row per
    input row.  A benchmark beyond ``BLOCK_BYTES`` is compared block by block, each
    in the same pass over the documents.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text"),
                       F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"),
                       F.array().cast("array<string>").alias("items"))
    shared = [docs.sparkSession.sparkContext.broadcast(block)
              for block in _blocks(benchmark, item_col, item_text_col, window)]
    for block in shared:
        last = block is shared[-1]
        text = "" if last else "text binary, "
        rows = rows.mapInArrow(_search(block, last),
                               f"id {id_type}, {text}n_words long, hits array<int>, items array<string>")
    return rows.withColumnRenamed("id", id_col)
