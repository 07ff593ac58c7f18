"""Removal of word passages that occur earlier, by relative Lempel-Ziv parsing.

Texts are parsed into factors copied from a block of reference text.  From every word
that starts a window of ``WINDOW`` words also found earlier in the block, the copy is
followed as far as it goes; the parse resumes with the first window that reaches beyond
it, so copies that begin inside another are found too.  Factors are at least as long as a
window, and their words are removed.

1. Packs of documents are parsed against themselves.
2. What is left can only repeat text of other packs.  Each remaining window belongs to the
   smallest hash among its short phrases, its anchor, so equal windows have equal anchors.
   Anchors that only one pack holds need no more.
3. Stretches around the other anchors are dealt by anchor to larger blocks.  Each block
   thus holds all text that could be the source of a stretch, and parses it.  Where very
   many stretches share an anchor, as around a common line, their windows are dealt one by
   one instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.sequences import Comparison, sliding_minimum, window_hashes
from pricelens.session import materialize

WINDOW = 20
PHRASE = 4

# Text per pack, and text of the whole corpus per block.
PACK_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

# Stretches around one anchor beyond which their windows are dealt one by one.
CROWD = 4096

_NO_ID = np.iinfo(np.int64).max


class _Block:
    """Texts laid end to end in the order of their ids, and the windows found earlier."""

    def __init__(self, texts: list[bytes], ids: np.ndarray):
        import xxhash
        split = [t.split() for t in texts]
        self.words = [w for words in split for w in words]
        self.lengths = np.array([len(w) for w in split], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        self.text = np.repeat(np.arange(len(texts)), self.lengths)
        self.left = self.ends[self.text] - np.arange(len(self.words))
        self.ids = ids
        self.windows = window_hashes(self.hashes, WINDOW)
        self.whole = np.flatnonzero(self.left[:len(self.windows)] >= WINDOW)
        self.factors = self._parse(self._sources())

    def _sources(self) -> np.ndarray:
        """An earlier place of the window at every word, or -1: the first in a text with a
        smaller id, else the last before in the same text."""
        order = self.whole[np.argsort(self.windows[self.whole], kind="stable")]
        key = self.windows[order]
        new = np.append(True, key[1:] != key[:-1])[:len(key)]
        first = order[new][np.cumsum(new) - 1]
        before = np.append(0, order)[:len(order)]
        source = np.full(len(self.words) + 1, -1)
        source[order] = np.where(self.ids[self.text[first]] < self.ids[self.text[order]], first, np.where(
            ~new & (self.text[before] == self.text[order]), before, -1))
        return source

    def _parse(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of every factor, of all texts at once."""
        place = np.where(source >= 0, np.arange(len(source)), len(source) - 1)
        upcoming = np.minimum.accumulate(place[::-1])[::-1]
        at, end = self.ends - self.lengths, self.ends
        starts, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        compare = Comparison(self.hashes) if (source >= 0).any() else None
        while compare:
            at = upcoming[at]
            inside = at + WINDOW <= end
            at, end = at[inside], end[inside]
            if not len(at):
                break
            length = compare.common(source[at], at, np.minimum(self.left[source[at]], end - at))
            copied = length >= WINDOW
            starts.append(at[copied])
            lengths.append(length[copied])
            at = at + np.where(copied, length - WINDOW + 1, 1)
        return np.concatenate(starts), np.concatenate(lengths)

    def covered(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether each word lies in one of the stretches."""
        size = len(self.words) + 1
        return np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + lengths, minlength=size))[:-1] > 0

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows and anchor of the stretches that no factor holds."""
        starts, lengths = self.factors
        open_ = self.whole[~self.covered(starts, lengths - WINDOW + 1)[self.whole]]
        anchor = sliding_minimum(window_hashes(self.hashes, PHRASE), WINDOW - PHRASE + 1)[open_]
        new = np.append(True, (np.diff(open_) != 1) | (anchor[1:] != anchor[:-1]) | (np.diff(self.text[open_]) != 0))
        first = np.flatnonzero(new[:len(open_)])
        # Minima are small numbers; another product spreads them evenly.
        return open_[first], np.diff(np.append(first, len(open_))), anchor[first] * np.uint64(0x9E3779B97F4A7C15)


def _packs(docs: DataFrame) -> DataFrame:
    """Documents in compressed packs, in the order of their ids: ``pack``, ``bytes``, ``data``."""
    def pack(batches):
        import uuid
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(sizes // PACK_BYTES)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(a, b - a)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=options) as out:
                    out.write_batch(part.take(pc.sort_indices(part.column("number"))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().int >> 65], pa.int64()),
                     pa.array([int(sizes[b - 1] - (sizes[a - 1] if a else 0)) if b else 0], pa.int64()),
                     pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["pack", "bytes", "data"])

    return materialize(docs.mapInArrow(pack, "pack long, bytes long, data binary"))


def _unpack(data: pa.Scalar) -> tuple[pa.RecordBatch, _Block]:
    batch = pa.ipc.open_stream(data.as_buffer()).read_next_batch()
    numbers = batch.column("number").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
    return batch, _Block([t or b"" for t in batch.column("text").to_pylist()], numbers)


def _anchors(batches):
    """Anchors of every pack with the number of stretches around them."""
    for batch in batches:
        for pack, data in zip(batch.column("pack").to_pylist(), batch.column("data")):
            anchor, count = np.unique(_unpack(data)[1].stretches()[2], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(np.full(len(anchor), pack)), pa.array(count.astype(np.int32))],
                names=["anchor", "pack", "stretches"])


STRETCH = "key long, number long, pack long, start int, text binary"


def _open_stretches(packs: pa.Table, shared: pa.Table) -> pa.Table:
    """Text of the stretches whose anchor other packs hold too."""
    pack, (_, block) = packs["pack"][0], _unpack(packs["data"][0])
    first, count, anchor = block.stretches()
    shared = shared.sort_by("anchor")
    known, crowded = shared["anchor"].to_numpy(), shared["crowded"].to_numpy()
    anchor = anchor.view(np.int64)
    at = np.minimum(np.searchsorted(known, anchor), max(len(known) - 1, 0))
    hit = known[at] == anchor if len(known) else np.zeros(len(anchor), bool)
    single = hit & crowded[at] if len(known) else hit
    together = hit & ~single
    # Windows of crowded anchors become stretches of their own, named by their hash.
    size = count[single]
    windows = np.repeat(first[single] - np.append(0, np.cumsum(size))[:len(size)], size) + np.arange(size.sum())
    start = np.append(first[together], windows)
    stop = np.append(first[together] + count[together], windows + 1) + WINDOW - 1
    texts = [b" ".join(block.words[a:b]) for a, b in zip(start.tolist(), stop.tolist())]
    return pa.table({"key": np.append(anchor[together], block.windows[windows].view(np.int64)),
                     "number": block.ids[block.text[start]], "pack": pa.repeat(pack, len(start)),
                     "start": pa.array(start, pa.int32()), "text": pa.array(texts, pa.binary())})


def _copied(table: pa.Table) -> pa.Table:
    """Factors of the stretches of one block, by pack and place in the pack."""
    table = table.sort_by("number")
    block = _Block(table["text"].to_pylist(), table["number"].to_numpy())
    start, length = block.factors
    text = block.text[start]
    inside = start - (block.ends - block.lengths)[text]
    return pa.table({"pack": table["pack"].to_numpy()[text], "start": table["start"].to_numpy()[text] + inside,
                     "length": length})


def _remaining(packs: pa.Table, copied: pa.Table) -> pa.Table:
    """Documents of one pack without their copied words."""
    batch, block = _unpack(packs["data"][0])
    gone = block.covered(*(np.append(own, copied[c].to_numpy()).astype(np.int64)
                           for own, c in zip(block.factors, ("start", "length"))))
    removed = np.append(0, np.cumsum(gone))
    begins = block.ends - block.lengths
    texts = [b" ".join(block.words[a:b] if not n else [block.words[i] for i in (np.flatnonzero(~gone[a:b]) + a).tolist()])
             for a, b, n in zip(begins.tolist(), block.ends.tolist(), (removed[block.ends] - removed[begins]).tolist())]
    return pa.Table.from_arrays(
        [batch.column("id"), pa.array(block.lengths), pa.array(removed[block.ends] - removed[begins]),
         pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept"])


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the words of any ``WINDOW`` consecutive words that also start earlier, in a
    document with a smaller id or before in the same one.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by single
    spaces.  Words stand between ASCII white space and are compared as they are.  Ids must
    be integers.  One row per input row; null, empty and blank texts have no words.  Rows
    with equal ids never remove each other's words; a null id counts as the largest.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("long").alias("number"),
                       F.encode(text_col, "UTF-8").alias("text"))
    packs = _packs(rows)
    blocks = packs.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0] // BLOCK_BYTES + 1
    anchors = packs.mapInArrow(_anchors, "anchor long, pack long, stretches int")
    same = Window.partitionBy("anchor")
    shared = (anchors.select("anchor", "pack", F.count(F.lit(1)).over(same).alias("packs"),
                             (F.sum("stretches").over(same) > CROWD).alias("crowded"))
              .where("packs > 1").drop("packs"))
    open_ = packs.groupBy("pack").cogroup(shared.groupBy("pack")).applyInArrow(_open_stretches, STRETCH)
    copied = open_.groupBy(F.pmod("key", F.lit(blocks))).applyInArrow(_copied, "pack long, start long, length long")
    result = T.StructType([rows.schema["id"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])
    return (packs.groupBy("pack").cogroup(copied.groupBy("pack")).applyInArrow(_remaining, result)
            .withColumnRenamed("id", id_col))
