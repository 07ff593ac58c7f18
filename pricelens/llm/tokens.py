"""Exact token counts at every word-end prefix of a text.

A tokenizer never merges across white space, so the count of a prefix that
ends with word i is the count of the prefix that ends with word i - 1 plus
the tokens of word i.  Each distinct word is encoded once; the stored table of
prefix counts then answers length, truncation and budget questions without
encoding any text again.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words whose token counts a Python worker remembers between batches.
MEMO_WORDS = 1_000_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _WordIds(dict):
    """Numbers words in order of first sight."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class PrefixCounter:
    """Computes prefix tables; remembers each word's token count."""

    def __init__(self, tokenizer_json: str, memo_words: int = MEMO_WORDS):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_words = memo_words
        self._forget()

    def _forget(self) -> None:
        self._ids = _WordIds()
        self._costs = np.zeros(0, np.int32)

    def _learn(self) -> None:
        new = [w.decode("utf-8", "replace") for w in list(self._ids)[len(self._costs):]]
        costs = [len(e.ids) for e in
                 self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self._costs = np.concatenate([self._costs, np.array(costs, np.int32)])

    def tables(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text: the byte offset after each word, and the number of tokens
        up to there."""
        if len(self._ids) > self._memo_words:
            self._forget()
        words = [np.fromiter(map(self._ids.__getitem__, t.split()), np.int32) for t in texts]
        if len(self._ids) > len(self._costs):
            self._learn()
        return [(_word_ends(t), np.cumsum(self._costs[w], dtype=np.int32))
                for t, w in zip(texts, words)]


def _word_ends(text: bytes) -> np.ndarray:
    space = np.append(_IS_SPACE[np.frombuffer(text, np.uint8)], True)
    return (np.flatnonzero(space[1:] & ~space[:-1]) + 1).astype(np.int32)


def _list_column(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def prefix_token_counts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Prefix table of every text: ``id_col``, ``n_bytes``, ``word_ends`` (byte
    offsets) and ``tokens_at`` (tokens of the text up to each offset).

    ``tokenizer_json`` is the content of a tokenizer file whose words end at
    white space.  One row per input row, repeated ids included.  A null, empty or
    blank text has an empty table; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.encode(text_col, "UTF-8"), F.lit(b"")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def count(batches):
        counter = PrefixCounter(shared.value)
        for batch in batches:
            # A few hundred texts at a time bound the memory for their tables.
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column("text").to_pylist()
                tables = counter.tables(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(t) for t in texts], pa.int64()),
                     _list_column([ends for ends, _ in tables]),
                     _list_column([tokens for _, tokens in tables])],
                    names=["id", "n_bytes", "word_ends", "tokens_at"])

    return rows.mapInArrow(
        count, f"id {id_type}, n_bytes long, word_ends array<int>, tokens_at array<int>"
    ).withColumnRenamed("id", id_col)


def total_tokens(tokens_at: str = "tokens_at") -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(tokens_at, F.lit(-1)), F.lit(0)).cast("long")


def bytes_within(budget: int, word_ends: str = "word_ends",
                 tokens_at: str = "tokens_at") -> Column:
    """Length in bytes of the longest run of leading words with at most ``budget``
    tokens: where to cut the text."""
    fitting = F.size(F.filter(tokens_at, lambda n: n <= budget))
    return F.when(fitting > 0, F.try_element_at(word_ends, fitting)).otherwise(0).cast("long")
