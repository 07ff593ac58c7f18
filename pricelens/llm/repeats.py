"""Removal of long verbatim repeats across documents.

Every byte covered by a string of ``SPAN`` bytes that also starts in a document with
a smaller id is removed.  The strings are compared in suffix arrays, built by
induction (``suffix_sort``).  Sorting only what can matter keeps that small:

1. Texts are cut into stretches.  Each string of ``SPAN`` bytes belongs to the one
   stretch named by the smallest hash among its short substrings, its anchor, so
   equal strings always lie in stretches with equal anchors.
2. A stretch whose whole text also occurs in a smaller document is removed whole.
   An anchor whose stretches are all equal, or all in one document, needs no more.
3. The other stretches, such as the borders of copied passages, are dealt by anchor to
   shards.  Strings whose hash no other document in the shard has are left out.  The
   shard's suffix array brings equal strings together, and all but those of the
   smallest document are marked.  Where very many different texts surround one anchor,
   as after a common phrase, their stretches are cut again at longer anchors.

Texts travel in compressed packs of documents, never as single rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.suffix_sort import sort_suffixes
from pricelens.session import materialize

SPAN = 50
ANCHOR = 20
LONG_ANCHOR = 35

# Text per pack, and per bucket of anchors.
PACK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20

# Shards per bucket: sorting a byte takes far more memory than naming its stretch.
SHARDS = 2

# Different stretches around one anchor beyond which they are cut again.
CROWD = 1 << 15

# Stretches are cut in blocks of this size, which stay in the processor's cache.
BLOCK_BYTES = 1 << 17

_BASE = 0x100000001B3
_CONTENT_BASE = 0xD1342543DE82EF95
_NO_ID = np.iinfo(np.int64).max


def _substring_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Hash of every substring of a length, built from those of half the length."""
    power, done, size = text.astype(np.uint64) + np.uint64(0x9E37), None, 1
    covered = 0
    while True:
        if length & size:
            if done is None:
                done = power
            else:
                count = len(text) - covered - size + 1
                done = done[:count] * np.uint64(pow(_BASE, size, 1 << 64)) + power[covered:covered + count]
            covered += size
        if covered == length:
            break
        count = len(power) - size
        power = power[:count] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
        size *= 2
    return _mixed(done)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads the values evenly over 64 bits, one to one."""
    hashes = hashes ^ (hashes >> np.uint64(31))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _contents(text: np.ndarray, first: np.ndarray, stop: np.ndarray, powers: np.ndarray,
              inverse: np.ndarray) -> np.ndarray:
    """Hash of the whole text of every stretch, from sums over all symbols before its ends.
    Each sum is shifted back by the stretch's place, so equal texts have equal hashes."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(0x9E37)) * powers[:len(text)], out=sums[1:])
    return _mixed((sums[stop + SPAN - 1] - sums[first]) * inverse[first])


def _cut_block(text: np.ndarray, ends: np.ndarray,
               length: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of one block of documents: first and one past the last start of
    their strings, and anchor, which has the given length."""
    empty = np.zeros(0, np.int64)
    if len(text) < SPAN:
        return empty, empty, empty.astype(np.uint64)
    smallest, span, width = _substring_hashes(text, length), 1, SPAN - length + 1
    while span < width:
        step = min(span, width - span)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        span += step
    begins = np.empty(len(smallest), bool)
    begins[0] = True
    np.not_equal(smallest[1:], smallest[:-1], out=begins[1:])
    begins[ends[ends < len(smallest)]] = True
    first = np.flatnonzero(begins)
    stop = np.append(first[1:], len(smallest))
    stop = np.minimum(stop, ends[np.searchsorted(ends, first, "right")] - SPAN + 1)
    whole = stop > first
    first, stop = first[whole], stop[whole]
    # Minima are small numbers; mixed again, they fill all buckets alike.
    return first, stop, _mixed(smallest[first])


class _Stretches:
    """All stretches of a pack of texts, in text order."""

    def __init__(self, texts: list[bytes], ids: np.ndarray):
        self.text = b"".join(texts)
        lengths = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(lengths)
        symbols = np.frombuffer(self.text, np.uint8)
        size = max(BLOCK_BYTES, int(lengths.max(initial=0)))
        powers, inverse = _powers(_CONTENT_BASE, size), _powers(pow(_CONTENT_BASE, -1, 1 << 64), size)
        parts, start_doc, start = [], 0, 0
        while start_doc < len(texts):
            stop_doc = max(start_doc + 1, int(np.searchsorted(self.ends, start + BLOCK_BYTES, "right")))
            stop = int(self.ends[stop_doc - 1])
            first, last, anchor = _cut_block(symbols[start:stop], self.ends[start_doc:stop_doc] - start)
            parts.append((first + start, last + start, anchor,
                          _contents(symbols[start:stop], first, last, powers, inverse)))
            start_doc, start = stop_doc, stop
        columns = list(zip(*parts)) or [[np.zeros(0, np.int64)]] * 4
        self.first, self.stop, self.anchor, self.content = (np.concatenate(c) for c in columns)
        self.doc = np.searchsorted(self.ends, self.first, "right")
        self.id = ids[self.doc]
        # One entry per distinct stretch, with the smallest id that holds it.
        self.order = self._sorted()
        anchor, content = self.anchor[self.order], self.content[self.order]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
        self.entry = np.cumsum(new) - 1
        self.entries = self.order[new]

    def _sorted(self) -> np.ndarray:
        """Stretches by anchor, content and id.  Most anchors have one stretch only, so the
        last two are compared just where anchors are equal."""
        order = np.argsort(self.anchor)
        same = self.anchor[order][1:] == self.anchor[order][:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same)[:len(order)])
        at = order[tied]
        order[tied] = at[np.lexsort((at, self.id[at], self.content[at], self.anchor[at]))]
        return order

    def buckets(self, count: int) -> np.ndarray:
        """Bucket of every entry: ranges of anchors, so entries stay in order."""
        high = self.anchor[self.entries] >> np.uint64(32)
        return (high * np.uint64(count) >> np.uint64(32)).astype(np.int64)

    def statuses(self, of_entries: np.ndarray) -> np.ndarray:
        """Status per stretch from those of the entries: later copies within the pack
        are repeats too."""
        status = np.empty(len(self.order), np.uint8)
        first_id = self.id[self.entries][self.entry]
        status[self.order] = np.where(self.id[self.order] > first_id, REPEATED, of_entries[self.entry])
        return status

    def cut_again(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Some stretches cut at longer anchors: first, stop, anchor and id of the parts."""
        length = self.stop[at] - self.first[at] + SPAN - 1
        ends = np.cumsum(length)
        symbols, parts, start = np.frombuffer(self.text, np.uint8), [], 0
        while start < len(at):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + BLOCK_BYTES, "right")))
            block = np.concatenate([symbols[a:a + n] for a, n in zip(self.first[at[start:stop]].tolist(),
                                                                     length[start:stop].tolist())])
            inner = np.cumsum(length[start:stop])
            first, last, anchor = _cut_block(block, inner, LONG_ANCHOR)
            owner = np.searchsorted(inner, first, "right")
            shift = (self.first[at[start:stop]] - inner + length[start:stop])[owner]
            parts.append((first + shift, last + shift, anchor, self.id[at[start:stop]][owner]))
            start = stop
        none = np.zeros(0, np.int64)
        return tuple(np.concatenate(c) for c in zip(*parts)) if parts else (none, none, none.astype(np.uint64), none)


SETTLED, REPEATED, OPEN, CROWDED = range(4)


def _packs(docs: DataFrame) -> DataFrame:
    """Documents in compressed packs: ``pack``, ``bytes`` of text and ``data``."""
    def pack(batches):
        import uuid
        packed = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        for batch in batches:
            sizes = np.diff(np.append(0, np.cumsum([len(t or b"") for t in batch.column("text").to_pylist()])))
            group = np.cumsum(sizes) // PACK_BYTES
            cuts = np.append(np.flatnonzero(np.diff(group)) + 1, batch.num_rows)
            start = 0
            for stop in cuts.tolist():
                part = batch.slice(start, stop - start)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=packed) as out:
                    out.write_batch(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.array([int(sizes[start:stop].sum())], pa.int64()),
                     pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["pack", "bytes", "data"])
                start = stop

    return materialize(docs.mapInArrow(pack, "pack long, bytes long, data binary"))


def _unpack(data: bytes) -> tuple[pa.RecordBatch, list[bytes], np.ndarray]:
    batch = pa.ipc.open_stream(data).read_next_batch()
    ids = batch.column("id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
    return batch, [t or b"" for t in batch.column("text").to_pylist()], ids


def _entries(packs: DataFrame, buckets: int) -> DataFrame:
    """Anchors and content hashes of all stretches, one row per pack and bucket."""
    def cut(batches):
        for batch in batches:
            for pack, data in zip(batch.column("pack").to_pylist(), batch.column("data")):
                _, texts, ids = _unpack(data.as_py())
                found = _Stretches(texts, ids)
                bucket = found.buckets(buckets)
                bounds = np.searchsorted(bucket, np.arange(buckets + 1))
                rows = []
                for number in np.unique(bucket).tolist():
                    at = found.entries[bounds[number]:bounds[number + 1]]
                    # Within a bucket 32 bits tell anchors apart, and 48 more the contents.
                    low = int(found.id[at].min())
                    ids_here = found.id[at] - low
                    rows.append((number, pack, found.anchor[at].astype(np.uint32).tobytes(),
                                 found.content[at].astype(np.uint32).tobytes(),
                                 (found.content[at] >> np.uint64(48)).astype(np.uint16).tobytes(),
                                 low, ids_here.astype(np.min_scalar_type(int(ids_here.max()))).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), ENTRY_TYPES)] if rows
                    else [pa.array([], t) for t in ENTRY_TYPES], names=ENTRY_NAMES)

    return packs.select("pack", "data").mapInArrow(
        cut, "bucket long, pack long, anchor binary, content binary, content_high binary, low long, ids binary")


ENTRY_NAMES = ["bucket", "pack", "anchor", "content", "content_high", "low", "ids"]
ENTRY_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]


def _settle(crowd: int):
    """Status of every entry of one bucket, returned per pack in the order received."""
    def settle(table: pa.Table) -> pa.Table:
        status = _statuses(table.to_pylist(), crowd)
        return pa.table({"pack": table["pack"], "bucket": table["bucket"],
                         "status": pa.array([s.tobytes() for s in status], pa.binary())})
    return settle


def _statuses(rows: list[dict], crowd: int) -> list[np.ndarray]:
    anchor = np.concatenate([np.frombuffer(r["anchor"], np.uint32) for r in rows])
    content = np.concatenate([np.frombuffer(r["content_high"], np.uint16).astype(np.uint64) << np.uint64(32)
                              | np.frombuffer(r["content"], np.uint32) for r in rows])
    counts = [len(r["anchor"]) // 4 for r in rows]
    ids = np.concatenate([np.frombuffer(r["ids"], f"u{len(r['ids']) // n}").astype(np.int64) + r["low"]
                          for r, n in zip(rows, counts)])
    order = np.lexsort((ids, content, anchor))
    anchor, content, ids = anchor[order], content[order], ids[order]
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new_content = new_anchor | np.append(True, content[1:] != content[:-1])
    starts = np.flatnonzero(new_anchor)
    group = np.cumsum(new_anchor) - 1
    contents = np.add.reduceat(new_content.astype(np.int64), starts)
    shared = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
    first = ids[new_content][np.cumsum(new_content) - 1]
    by_anchor = np.where(shared & (contents > 1), np.where(contents > crowd, CROWDED, OPEN), SETTLED)
    status = np.empty(len(order), np.uint8)
    status[order] = np.where(ids > first, REPEATED, by_anchor[group])
    return np.split(status, np.cumsum(counts)[:-1])


def _runs(starts: np.ndarray, stops: np.ndarray) -> bytes:
    return np.stack([starts, stops]).astype(np.int64).tobytes()


MARK_SCHEMA = "pack long, shard long, ids binary, starts binary, lengths binary, text binary, runs binary"


def _mark(shards: int):
    """Per pack: the stretches repeated whole, and those to compare in each shard."""
    def mark(packs: pa.Table, settled: pa.Table) -> pa.Table:
        import zstandard as zstd
        compress = zstd.ZstdCompressor().compress
        pack = packs["pack"][0].as_py()
        _, texts, ids = _unpack(packs["data"][0].as_py())
        found = _Stretches(texts, ids)
        by_bucket = settled.sort_by("bucket")["status"].to_pylist()
        status = found.statuses(np.frombuffer(b"".join(by_bucket), np.uint8))
        gone, open_ = status == REPEATED, status == OPEN
        rows = [(pack, None, None, None, None, None, _runs(found.first[gone], found.stop[gone]))]
        first, stop, key, id_ = (np.append(a, b) for a, b in zip(
            (found.first[open_], found.stop[open_], found.anchor[open_], found.id[open_]),
            found.cut_again(np.flatnonzero(status == CROWDED))))
        length = stop + SPAN - 1 - first
        shard = (key >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        for number in np.unique(shard).tolist():
            at = shard == number
            text = b"".join(found.text[a:a + n] for a, n in zip(first[at].tolist(), length[at].tolist()))
            rows.append((pack, number, id_[at].tobytes(), first[at].tobytes(), length[at].tobytes(),
                         compress(text), None))
        return pa.Table.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 2 + [pa.binary()] * 5)],
            names=["pack", "shard", "ids", "starts", "lengths", "text", "runs"])
    return mark


def _shared_parts(text: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The part of every stretch from its first to its last string whose hash another
    document has too: stretch, first start and one past the last."""
    count = lengths - SPAN + 1
    owner = np.repeat(np.arange(len(lengths)), count)
    place = np.repeat(np.cumsum(lengths) - lengths - np.cumsum(count) + count, count) + np.arange(len(owner))
    key = np.empty(len(place), np.uint64)
    for start in range(0, len(text) - SPAN + 1, BLOCK_BYTES):
        a, b = np.searchsorted(place, [start, start + BLOCK_BYTES])
        key[a:b] = _substring_hashes(text[start:start + BLOCK_BYTES + SPAN - 1], SPAN)[place[a:b] - start]
    order = np.argsort(key)
    new = np.append(True, np.diff(key[order]) != 0)
    heads, holder = np.flatnonzero(new), ids[owner[order]]
    several = np.minimum.reduceat(holder, heads) != np.maximum.reduceat(holder, heads)
    shared = np.zeros(len(place), bool)
    shared[order] = several[np.cumsum(new) - 1]
    place, owner = place[shared], owner[shared]
    edge = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
    return owner[edge[:-1]], place[edge[:-1]], place[edge[1:] - 1] + 1


def _compare(table: pa.Table) -> pa.Table:
    """Strings of one shard that also start in a smaller document, as runs per pack."""
    import xxhash
    import zstandard as zstd
    rows = table.to_pylist()
    lengths = np.concatenate([np.frombuffer(r["lengths"], np.int64) for r in rows])
    ids = np.concatenate([np.frombuffer(r["ids"], np.int64) for r in rows])
    starts = np.concatenate([np.frombuffer(r["starts"], np.int64) for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r["ids"]) // 8 for r in rows])
    text = np.frombuffer(b"".join(zstd.decompress(r["text"]) for r in rows), np.uint8)
    part, first, stop = _shared_parts(text, lengths, ids)
    ids, row, starts = ids[part], row[part], (starts - np.cumsum(lengths) + lengths)[part] + first
    lengths = stop - first + SPAN - 1
    # Of equal parts only those of the smallest document are sorted; the others are repeats.
    pieces = [text[a:a + n] for a, n in zip(first.tolist(), lengths.tolist())]
    content = np.array([xxhash.xxh3_64_intdigest(p) for p in pieces], np.uint64)
    order = np.lexsort((ids, content))
    new = np.append(True, np.diff(content[order]) != 0)[:len(order)]
    copy = np.zeros(len(order), bool)
    copy[order] = ids[order] > ids[order][new][np.cumsum(new) - 1]
    sorted_ = np.flatnonzero(~copy)
    found, begins, ends = _repeated([pieces[i] for i in sorted_.tolist()], ids[sorted_])
    stretch = np.append(sorted_[found], np.flatnonzero(copy))
    begins = np.append(begins, np.zeros(copy.sum(), np.int64)) + starts[stretch]
    ends = np.append(ends, (stop - first)[copy]) + starts[stretch]
    order = np.argsort(row[stretch], kind="stable")
    bounds = np.searchsorted(row[stretch][order], np.arange(len(rows) + 1))
    return pa.table({"pack": table["pack"], "runs": pa.array(
        [_runs(begins[order[a:b]], ends[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})


def _repeated(pieces: list[np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that also start in a piece with a smaller id, by a suffix array:
    piece, first start in it and one past the last."""
    if not pieces:
        return (np.zeros(0, np.int64),) * 3
    lengths = np.array([len(p) for p in pieces], np.int64)
    # A zero, which no text of a stretch holds after the shift, ends each piece.
    symbols = np.insert(np.concatenate(pieces) + np.uint8(1), np.cumsum(lengths), 0)
    owner = np.repeat(np.arange(len(lengths)), lengths + 1)
    begin = np.cumsum(lengths + 1) - lengths - 1
    order, common = sort_suffixes(symbols, SPAN)
    # Only strings that end within their piece take part.
    inside = order - begin[owner[order]] <= lengths[owner[order]] - SPAN
    new = common < SPAN
    new[0] = True
    holder = np.where(inside, ids[owner[order]], _NO_ID)
    smallest = np.minimum.reduceat(holder, np.flatnonzero(new))
    repeated = np.zeros(len(symbols) + 1, bool)
    repeated[order[inside & (holder > smallest[np.cumsum(new) - 1])]] = True
    edges = np.flatnonzero(np.diff(np.append(False, repeated).astype(np.int8)))
    first, stop = edges[::2], edges[1::2]
    piece = owner[first]
    return piece, first - begin[piece], stop - begin[piece]


def _cut_out(packs: pa.Table, runs: pa.Table) -> pa.Table:
    """Documents of one pack without their repeated bytes."""
    batch, texts, _ = _unpack(packs["data"][0].as_py())
    text = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    spans = [np.frombuffer(r, np.int64).reshape(2, -1) for r in runs["runs"].to_pylist()]
    first, stop = np.concatenate(spans, axis=1) if spans else np.zeros((2, 0), np.int64)
    depth = np.bincount(first, minlength=len(text) + 1) - np.bincount(stop + SPAN - 1, minlength=len(text) + 1)
    gone = np.cumsum(depth)[:-1] > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    heads = ends[:-1][ends[:-1] < len(text)]
    begins[heads] = gone[heads]
    kept = text[~gone]
    removed, spans_upto = (np.append(0, np.cumsum(x)) for x in (gone, begins))
    starts = np.append(0, ends[:-1]).astype(np.int64)
    n_removed = removed[ends] - removed[starts]
    kept_ends = ends - removed[ends]
    offsets = np.append(0, kept_ends).tolist()
    data = kept.tobytes()
    report = pa.StructArray.from_arrays(
        [pa.array(ends - starts, pa.int64()), pa.array(n_removed, pa.int64()),
         pa.array(spans_upto[ends] - spans_upto[starts], pa.int64()),
         pa.array([data[a:b] for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
        names=["n_bytes", "n_removed", "n_spans", "kept"])
    return pa.Table.from_arrays([batch.column("row"), report], names=["row", "report"])


REPORT = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                       T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the bytes that a smaller document also holds.

    Returns ``row``, a struct of all columns of ``docs`` but ``text_col``, and ``report``, a
    struct of ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed runs) and ``kept`` (the
    remaining bytes).  Ids must be integers.  Rows with equal ids never remove each
    other's text; a null id counts as the largest.  Null and empty texts stay empty,
    and texts under ``SPAN`` bytes stay whole.  One row per input row.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    packs = _packs(docs.select(F.col(id_col).cast("long").alias("id"),
                               F.encode(text_col, "UTF-8").alias("text"), F.struct(*others).alias("row")))
    total = packs.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    buckets = total // BUCKET_BYTES + 1
    settled = _entries(packs, buckets).groupBy("bucket").applyInArrow(
        _settle(CROWD), "pack long, bucket long, status binary")
    marked = materialize(packs.groupBy("pack").cogroup(settled.groupBy("pack")).applyInArrow(
        _mark(SHARDS * buckets), MARK_SCHEMA))
    compared = marked.where("shard IS NOT NULL").groupBy("shard").applyInArrow(
        _compare, "pack long, runs binary")
    runs = marked.where("shard IS NULL").select("pack", "runs").unionByName(compared)
    row = docs.select(F.struct(*others).alias("row")).schema["row"]
    return packs.groupBy("pack").cogroup(runs.groupBy("pack")).applyInArrow(
        _cut_out, T.StructType([row, T.StructField("report", REPORT)]))
