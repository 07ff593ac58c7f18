"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has a bit for each bit of a hash: 1 where most of the text's word
shingles have it set.  Covering masks find all pairs within a number of differing
bits: each of the 64 positions carries a non-zero vector of ``bits + 1`` binary
digits, and each table keeps the positions whose vector has an odd product with the
table's own.  For any ``bits`` positions some table drops them all, so every pair
within the radius collides there, and nothing depends on chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components, stars
from pricelens.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Links held before they are reduced to one per fingerprint.
HELD_LINKS = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the XXH64 hashes of a text's word shingles, repeats included.
    A text of fewer words is one shingle; without words the result is 0."""
    import xxhash
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    count = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:count].tolist(), last.tolist())],
                      "<u8")
    # Blocks keep the table of single bits small for very long texts.
    ones = sum(np.unpackbits(hashes[k:k + 4096].view(np.uint8), bitorder="little").reshape(-1, 64)
               .sum(0, dtype=np.int64) for k in range(0, count, 4096))
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a signed number) of every row."""
    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.encode(text_col, "UTF-8"), F.lit(b"")).alias("text"))

    def hash_texts(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))],
                                             names=["id", "fingerprint"])

    return rows.mapInArrow(hash_texts, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def covering_masks(bits: int = MAX_BITS) -> list[int]:
    """One mask of kept positions per table, as signed 64-bit numbers."""
    tables = (1 << bits + 1) - 1
    masks = []
    for table in range(1, tables + 1):
        mask = sum(1 << i for i in range(64) if (i % tables + 1 & table).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def close_links(distinct: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints within ``bits`` differing bits: ``a``, ``b``.

    ``distinct`` has each fingerprint once, so any number of copies is one row and a
    bucket holds only different fingerprints that agree on half their bits.  Within
    a bucket all pairs are compared, but at most one link per fingerprint leaves it.
    """
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                                 for i, m in enumerate(covering_masks(bits))]))
    buckets = distinct.select("fingerprint", tables.alias("t")).select("t.table", "t.key", "fingerprint")

    def compare(batches):
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, [c.to_numpy().astype(np.int64) for c in batch.columns]], axis=1)
            # The last bucket may go on in the next batch.
            last = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
            rest = rows[:, last]
            yield _links(rows[:, ~last], bits)
        yield _links(rest, bits)

    return (buckets.repartition("table", "key").sortWithinPartitions("table", "key")
            .mapInArrow(compare, "a long, b long"))


def _links(rows: np.ndarray, bits: int) -> pa.RecordBatch:
    """Links within the buckets of sorted (table, key, fingerprint) columns."""
    found, held = [], 0
    bucket = np.cumsum(np.append(False, (rows[:2, 1:] != rows[:2, :-1]).any(0)))
    prints = rows[2]
    at, step = np.arange(rows.shape[1]), 1
    while True:
        at = at[at + step < rows.shape[1]]
        at = at[bucket[at] == bucket[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= bits]
        found.append((prints[near], prints[near + step]))
        held += len(near)
        if held > HELD_LINKS:
            found = [stars(*map(np.concatenate, zip(*found)))]
            held = 0
        step += 1
    a, b = stars(*map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row: the
    smallest id that a chain of fingerprints within ``max_bits`` reaches.

    Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows share their component; null ids never name one.  Other columns of
    ``docs`` are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    linked = connected_components(close_links(distinct, max_bits))
    rooted = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), "least", F.coalesce("component", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = rooted.select("print", F.col("root").alias("of")).join(named, F.col("of") == F.col("root"))
    return prints.join(components.select("print", "component_id"), F.col("fingerprint") == F.col("print")).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
