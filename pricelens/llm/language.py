"""Language identification by compression.

A text compresses best next to text of its own language.  Each language gets
a Zstandard dictionary of raw training text; all of a text is compressed with
every dictionary, in short pieces that know nothing of each other, and takes the
language of the smallest sum.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.sampling import per_group_sample

UNDETERMINED = "und"

# Training rows per language, and the dictionary's size: together they bound what is
# collected for one language.
TRAIN_ROWS = 400
DICTIONARY_BYTES = 112 * 1024

# Length of the passages that whole training texts are cut into.  The dictionary takes one
# of every text in turn, so that each row has its share and no long text fills it.
PASSAGE_BYTES = 256

# Bytes compressed at once.  In a longer piece the text's own beginning would take the
# dictionary's place, and what follows would say little of the language.
PIECE_BYTES = 4096

# Posterior odds that one saved byte is worth, as a natural logarithm.
BYTE_EVIDENCE = 0.25

_LETTER = re.compile(r"[^\W\d_]")
# ASCII digits, punctuation and control characters say nothing of a language.
_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha() and b != 32)
_SPACES = bytes(32 if b in b"\t\n\r\x0b\x0c" else b for b in range(256))


def has_letter(text: str) -> bool:
    """Whether any character is a letter; fractions and Roman numeral signs are not."""
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def normalised(text: str) -> bytes:
    """Lower-case letters and spaces of a text, as UTF-8."""
    return text.lower().encode("utf-8", "replace").translate(_SPACES).translate(None, _NOT_LETTERS)


def _passages(size: int):
    """Passages of whole texts with their turn, in an order that depends on content alone."""
    def cut(batches):
        for batch in batches:
            langs, turns, passages = [], [], []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                data = normalised(text.as_py())
                found = {data[k:k + PASSAGE_BYTES] for k in range(0, len(data), PASSAGE_BYTES)}
                # A single text can fill the dictionary, but never needs to give more.
                found = sorted(found, key=lambda p: (zlib.crc32(p), p))[:size // PASSAGE_BYTES + 2]
                langs += [lang] * len(found)
                turns += range(len(found))
                passages += found
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(turns, pa.int32()), pa.array(passages, pa.binary())],
                names=["lang", "turn", "passage"])

    return cut


def learn_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", rows: int = TRAIN_ROWS,
                       size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Raw dictionary content per language, up to ``size`` bytes, from a bounded sample of
    labelled rows: about ``rows`` per language.  Passages come from anywhere in the whole
    texts, one of every text before a second of any.  Rows without text or language
    are not used."""
    known = labelled.where(F.col(lang_col).isNotNull() & (F.length(F.trim(text_col)) > 0)).select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).cast("string").alias("text"))
    passages = (per_group_sample(known, "lang", "id", rows).select("lang", "text")
                .mapInArrow(_passages(size), "lang string, turn int, passage binary")
                .groupBy("lang", "passage").agg(F.min("turn").alias("turn")))
    # Bounded by the sampled rows and the passages that each gives.
    order = Window.partitionBy("lang").orderBy("turn", F.xxhash64("passage"), "passage")
    chosen = passages.select("lang", "passage", F.row_number().over(order).alias("place"),
                             F.sum(F.length("passage") + 1).over(order).alias("upto")).where(F.col("upto") <= size + 1)
    content: dict[str, list[bytes]] = {}
    for row in sorted(chosen.select("lang", "place", "passage").collect()):
        content.setdefault(row.lang, []).append(bytes(row.passage))
    return {lang: b" ".join(texts) for lang, texts in content.items()}


class Compressors:
    """Compressed sizes of a normalised text next to each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard as zstd
        self.languages = sorted(dictionaries)
        self._compress = []
        for lang in self.languages:
            data = zstd.ZstdCompressionDict(dictionaries[lang], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            # Optimal parsing finds the matches of three bytes that tell short texts apart.
            best = zstd.ZstdCompressionParameters.from_level(
                3, dict_size=len(dictionaries[lang]), strategy=zstd.STRATEGY_BTOPT, min_match=3,
                write_checksum=False, write_content_size=False)
            self._compress.append(zstd.ZstdCompressor(dict_data=data, compression_params=best).compress)

    def sizes(self, data: bytes) -> np.ndarray:
        pieces = [data[k:k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
        return np.array([sum(len(compress(piece)) for piece in pieces) for compress in self._compress])


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
                      text_col: str = "text", min_margin: float = 0.0) -> DataFrame:
    """Language of every text: ``id_col``, ``lang_pred``, ``score`` (0 to 1, from the
    bytes saved against the other languages), ``margin`` (share of the size saved
    against the second best) and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0 and is rejected.
    So is one whose ``margin`` is below ``min_margin`` although it compresses: it fits two
    languages alike.  Where no language makes a text smaller, as with a few words, its sizes
    say nothing against it and it stays.  Ties take the first language by name.
    Without any dictionary every text is ``und``.  One row per input row; other columns of
    ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def classify(batches):
        model = Compressors(shared.value)
        for batch in batches:
            langs, scores, margins, rejected = [], [], [], []
            for text in batch.column("text"):
                text = text.as_py()
                if not text or not model.languages or not has_letter(text):
                    best, score, margin, narrow = UNDETERMINED, 0.0, 0.0, True
                else:
                    data = normalised(text)
                    sizes = model.sizes(data)
                    best = model.languages[int(sizes.argmin())]
                    low, second = (*np.sort(sizes), np.inf)[:2]
                    score = float(1 / np.exp(-BYTE_EVIDENCE * (sizes - low)).sum())
                    margin = float(1 - low / second)
                    narrow = margin < min_margin and low < len(data)
                langs.append(best)
                scores.append(score)
                margins.append(margin)
                rejected.append(narrow)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(margins, pa.float64()), pa.array(rejected, pa.bool_())],
                names=["id", "lang_pred", "score", "margin", "rejected"])

    return rows.mapInArrow(
        classify, f"id {id_type}, lang_pred string, score double, margin double, rejected boolean"
    ).withColumnRenamed("id", id_col)
