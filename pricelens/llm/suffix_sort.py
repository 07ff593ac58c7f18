"""Suffix sorting by induction, with common-prefix lengths.

The suffixes at the valleys of a text (each smaller than both neighbours) are
sorted first; the order of all others follows from them in two scans.  A scan
pops sorted suffixes from a queue per first symbol and pushes the suffix one
position to the left into the queue of its own first symbol.  With every suffix
the queues carry the length of the prefix it shares with the one before it, so
that no text is compared again.  Queues that outgrow their memory move to disk.

Suffixes are told apart by their first ``depth`` symbols; equal ones stay together
in any order.
"""

from __future__ import annotations

import tempfile

import numpy as np

SYMBOLS = 256


class SymbolQueues:
    """First-in, first-out queues of (position, common prefix), one per symbol.

    Symbols are popped in order, so together they are a priority queue.  Beyond
    ``memory`` bytes, entries wait in an unnamed temporary file that the system
    removes with the task.
    """

    def __init__(self, memory: int = 256 << 20):
        self._memory = memory
        self._held = 0
        self._chunks: list[list] = [[] for _ in range(SYMBOLS)]
        self._file = None

    def push(self, symbol: int, positions: np.ndarray, common: np.ndarray) -> None:
        size = positions.nbytes + common.nbytes
        if self._held + size > self._memory:
            if self._file is None:
                self._file = tempfile.TemporaryFile()
            self._file.seek(0, 2)
            start = self._file.tell()
            self._file.write(positions.tobytes())
            self._file.write(common.tobytes())
            self._chunks[symbol].append((start, len(positions), positions.dtype))
        else:
            self._held += size
            self._chunks[symbol].append((positions, common))

    def pop(self, symbol: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Everything queued for the symbol by now, oldest first."""
        chunks, self._chunks[symbol] = self._chunks[symbol], []
        parts = []
        for chunk in chunks:
            if len(chunk) == 3:
                start, count, kind = chunk
                self._file.seek(start)
                positions = np.frombuffer(self._file.read(count * kind.itemsize), kind)
                chunk = positions, np.frombuffer(self._file.read(count), np.uint8)
            else:
                self._held -= chunk[0].nbytes + chunk[1].nbytes
            parts.append(chunk)
        if not parts:
            return None
        if len(parts) == 1:
            return parts[0]
        return np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts])


class _Text:
    """Symbols of a text, readable eight at a time from every position."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols, self.size, self.depth = symbols, len(symbols), depth
        padded = np.concatenate([symbols, np.zeros(depth + 16, np.uint8)])
        self.words = np.lib.stride_tricks.sliding_window_view(padded, 8)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``, up to ``depth``."""
        shared = np.zeros(len(a), np.int64)
        open_ = np.arange(len(a))
        for start in range(0, self.depth, 8):
            if not len(open_):
                break
            differ = self.words[a[open_] + start] != self.words[b[open_] + start]
            any_ = differ.any(1)
            shared[open_] = start + np.where(any_, differ.argmax(1), 8)
            open_ = open_[~any_]
        # Nothing is shared beyond the end of the text.
        shared = np.minimum(shared, self.size - np.maximum(a, b))
        return np.minimum(shared, self.depth).astype(np.uint8)


def _range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of ``values[first..last]`` for many ranges, from minima over powers of two."""
    result = np.empty(len(first), values.dtype)
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    table, span = values, 1
    for k in range(int(level.max(initial=0)) + 1):
        at = np.flatnonzero(level == k)
        if len(at):
            result[at] = np.minimum(table[first[at]], table[last[at] - span + 1])
        table = np.minimum(table[:-span], table[span:]) if len(table) > span else table
        span *= 2
    return result


def _scan(text: _Text, falling: np.ndarray, seeds: list[np.ndarray], seed_common: list[np.ndarray],
          upwards: bool, carry: bool) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """One induction scan over the symbols: upwards for falling suffixes (larger than
    their right neighbour), downwards for rising ones.

    ``seeds`` holds per symbol the sorted suffixes of the other kind, in scan order.
    Returns per symbol the induced suffixes in scan order, each with the prefix it
    shares with the one before it (zeros unless ``carry``).
    """
    queues = SymbolQueues()
    symbols = text.symbols
    found: list[list] = [[(np.zeros(0, np.int64), np.zeros(0, np.uint8))] for _ in range(SYMBOLS)]
    # Smallest common prefix passed since each queue's last entry.
    since = np.zeros(SYMBOLS, np.int64)
    started = np.zeros(SYMBOLS, bool)

    def carried(common, source, symbol, starts, ends):
        """Common prefixes of new entries: one more than their sources share."""
        first = np.concatenate([[0], source[:-1] + 1])
        first[starts] = 0
        shared = _range_minimum(common, first, source).astype(np.int64)
        heads = symbol[starts]
        shared[starts] = np.minimum(shared[starts], since[heads])
        shared = np.minimum(shared + 1, text.depth)
        shared[starts[~started[heads]]] = 0
        started[heads] = True
        rest = np.minimum.accumulate(np.append(common, 255)[::-1])[::-1]
        np.minimum(since, rest[0], out=since)
        since[heads] = rest[source[ends - 1] + 1]
        return shared.astype(np.uint8)

    def induce(positions, common):
        source = np.flatnonzero(positions > 0)
        left = positions[source] - 1
        keep = np.flatnonzero(falling[left] == upwards)
        if not len(keep):
            np.minimum(since, common.min(), out=since)
            return
        source, left = source[keep], left[keep]
        symbol = symbols[left]
        order = np.argsort(symbol, kind="stable")
        source, left, symbol = source[order], left[order], symbol[order]
        starts = np.flatnonzero(np.concatenate([[True], symbol[1:] != symbol[:-1]]))
        ends = np.append(starts[1:], len(symbol))
        shared = carried(common, source, symbol, starts, ends) if carry else np.zeros(len(left), np.uint8)
        for head, a, b in zip(symbol[starts].tolist(), starts.tolist(), ends.tolist()):
            queues.push(head, left[a:b], shared[a:b])

    if upwards:  # the empty suffix at the end is the smallest
        induce(np.array([text.size]), np.zeros(1, np.uint8))
    for symbol in range(SYMBOLS) if upwards else range(SYMBOLS - 1, -1, -1):
        while (group := queues.pop(symbol)) is not None:
            found[symbol].append(group)
            induce(*group)
        if len(seeds[symbol]):
            common = seed_common[symbol].copy()
            last = found[symbol][-1][0][-1:]
            common[0] = text.common(last, seeds[symbol][:1])[0] if len(last) else 0
            induce(seeds[symbol], common)
    return ([np.concatenate([p for p, _ in groups]) for groups in found],
            [np.concatenate([c for _, c in groups]) for groups in found])


def _induce(text: _Text, falling: np.ndarray, valleys: np.ndarray, carry: bool) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes and their common prefixes, from the order of the valleys."""
    bounds = np.searchsorted(text.symbols[valleys], np.arange(1, SYMBOLS))
    common = np.zeros(len(valleys), np.uint8)
    if carry:
        common[1:] = text.common(valleys[:-1], valleys[1:])
    down, down_common = _scan(text, falling, np.split(valleys, bounds), np.split(common, bounds), True, carry)
    up, up_common = _scan(text, falling, [p[::-1] for p in down],
                          [np.append(c[:1], c[:0:-1]) for c in down_common], False, carry)
    order, shared = [], []
    for p, c, q, d in zip(down, down_common, up, up_common):
        order += [p, q[::-1]]
        shared += [c, text.common(p[-1:], q[-1:]) if len(p) and len(q) else d[:1], d[:0:-1]]
    return np.concatenate(order), np.concatenate(shared)


def _ranks(names: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes of a string of names, by doubling the sorted length
    until all differ or ``depth`` names are compared."""
    ranks, span = names, 1
    while span < depth and len(ranks) and ranks.max() < len(ranks) - 1:
        after = np.zeros(len(ranks), np.int64)
        after[:-span] = ranks[span:] + 1
        pair = ranks * (len(ranks) + 1) + after
        order = np.argsort(pair)
        ordered = pair[order]
        ranks = np.empty(len(pair), np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        span *= 2
    return ranks


def sort_suffixes(symbols: np.ndarray, depth: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of a text of ``uint8`` symbols, and for each suffix the length of the
    prefix that it shares with the one before it, both exact up to ``depth`` (under 255)."""
    size = len(symbols)
    if size == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint8)
    text = _Text(symbols, depth)
    # A suffix falls when the next different symbol is smaller, as it is at the end.
    change = np.append(np.flatnonzero(symbols[1:] != symbols[:-1]), size - 1)
    falls = np.append(symbols[change[:-1]] > symbols[change[:-1] + 1], True)
    falling = np.repeat(falls, np.diff(np.append(-1, change)))
    valleys = np.flatnonzero(~falling[1:] & falling[:-1]) + 1
    # Valleys in order of their first symbol induce the order of the stretches between them.
    rough, _ = _induce(text, falling, valleys[np.argsort(symbols[valleys], kind="stable")], carry=False)
    length = np.zeros(size, np.int64)
    length[valleys] = np.diff(np.append(valleys, size))
    stretches = rough[length[rough] > 0]
    a, b = stretches[:-1], stretches[1:]
    same = (length[a] == length[b]) & (text.common(a, b) >= np.minimum(length[a] + 1, depth))
    # Equal stretches get equal names; the string of names is sorted in turn.
    names = np.zeros(size, np.int64)
    names[stretches] = np.cumsum(np.append(False, ~same))[:len(stretches)]
    # Each name covers two symbols at least.
    ranks = _ranks(names[valleys], depth // 2 + 1)
    return _induce(text, falling, valleys[np.argsort(ranks, kind="stable")], carry=True)
