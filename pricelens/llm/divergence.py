"""How the sources of a language differ in their words.

Of every source two lists are made: its distance from every other source of the language,
and the terms that it uses most above the language's average.  Smoothed shares of terms,
in billionths, are whole numbers, so sums and ties are exact.

A term's excess over the average rises with its count in the source and falls with its
count in the language.  So a term that at least ``top`` others beat in both, coming earlier
in the alphabet, is never among the first ``top``.  Every partition keeps its *skyband*, the
terms beaten by fewer, before any total is known; skybands are merged and ranked exactly.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize

# Documents of a language that a term must be in, terms listed per source, and what is
# added to every count.
LEAST_DOCS = 30
TOP = 50
SMOOTHING = 5
UNIT = 1_000_000_000

# Letters and all signs beyond ASCII, in UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")

# Different terms that a task counts before it passes them on.
HELD_TERMS = 500_000
# Rows that a task holds before it reduces them to skybands, and per block of terms when
# sources are compared.
HELD_ROWS = 500_000
BLOCK_ROWS = 200_000
# Shares compared at once.
MATRIX = 4 << 20


def _counted_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its ``count`` and the ``docs`` it is in, summed as far as
    one task sees them."""
    names = ["lang", "source", "term", "count", "docs"]

    def count(batches):
        counts, holders, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                found = TERM.findall(text.lower())
                before = len(counts[lang, source])
                counts[lang, source].update(found)
                holders[lang, source].update(set(found))
                held += len(counts[lang, source]) - before
                if held > HELD_TERMS:
                    yield from rows(counts, holders)
                    counts, holders, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from rows(counts, holders)

    def rows(counts, holders):
        for (lang, source), terms in counts.items():
            in_docs = holders[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64()),
                 pa.array([in_docs[t] for t in terms], pa.int64())], names=names)

    return docs.mapInArrow(count, "lang string, source string, term string, count long, docs long")


def skyband(count: np.ndarray, lang_count: np.ndarray, term: np.ndarray, top: int) -> np.ndarray:
    """Rows that fewer than ``top`` others beat: with a count no lower, a count in the language
    no higher, and an earlier term.  ``term`` holds the terms' places in the alphabet.

    In the order used, all that beat a row come before it, and ``top`` of them are in the
    skyband themselves if there are so many.  So rows are compared with it alone.
    """
    order = np.lexsort((term, lang_count, -count))
    band = np.zeros(0, np.int64)
    for start in range(0, len(order), 512):
        rows = order[start:start + 512]
        beaten = sum(((lang_count[other] <= lang_count[rows, None]) & (term[other] < term[rows, None]) & earlier).sum(1)
                     for other, earlier in ((band, True), (rows, np.tri(len(rows), k=-1, dtype=bool))))
        band = np.append(band, rows[beaten < top])
    return band


def _skybands(table: pa.Table, top: int) -> pa.Table:
    """The skyband of every source in ``table``."""
    table = table.combine_chunks()
    group = np.unique(np.stack([table[c].combine_chunks().dictionary_encode().indices.to_numpy()
                                for c in ("lang", "source")]), axis=1, return_inverse=True)[1].ravel()
    terms = table["term"].cast(pa.binary()).combine_chunks().dictionary_encode()
    place = np.empty(len(terms.dictionary), np.int64)
    place[pa.compute.array_sort_indices(terms.dictionary).to_numpy()] = np.arange(len(place))
    term, count, lang_count = place[terms.indices.to_numpy()], table["count"].to_numpy(), table["lang_count"].to_numpy()
    order = np.argsort(group, kind="stable")
    kept = [rows[skyband(count[rows], lang_count[rows], term[rows], top)]
            for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(rows)]
    return table.take(pa.array(np.concatenate([np.zeros(0, np.int64), *kept])))


def _partition_skybands(top: int):
    def reduce(batches):
        held = []
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if sum(len(t) for t in held) > HELD_ROWS:
                held = [_skybands(pa.concat_tables(held), top)]
        if held:
            yield from _skybands(pa.concat_tables(held), top).to_batches()
    return reduce


def _share(count: Column, total: Column) -> Column:
    """Smoothed share in billionths, rounded down, plus one."""
    exact = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT)
    return F.lit(1) + F.call_function("div", exact, total)


def _shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """As :func:`_share`, by long division in three steps that fit 64 bits."""
    rest, share = count + SMOOTHING, 0
    whole, rest = np.divmod(rest, total)
    share = whole
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def _distances(kept: pa.Table, totals: pa.Table) -> pa.Table:
    """Distances between all sources of a language over one block of its terms."""
    sources = totals["source"].to_pylist()
    total = np.maximum(totals["total"].to_numpy(), 1)
    number = {s: i for i, s in enumerate(sources)}
    row = np.array([number[s] for s in kept["source"].to_pylist()], np.int64)
    terms = kept["term"].combine_chunks().dictionary_encode()
    column, width = terms.indices.to_numpy(), len(terms.dictionary)
    share = _shares(kept["count"].to_numpy(), total[row]) if len(row) else row
    none = _shares(np.zeros(len(total), np.int64), total)
    sums = np.zeros((len(sources), len(sources)), np.int64)
    step = MATRIX // len(sources) + 1
    for start in range(0, width, step):
        inside = (column >= start) & (column < start + step)
        matrix = np.repeat(none[:, None], min(step, width - start), axis=1)
        matrix[row[inside], column[inside] - start] = share[inside]
        for i in range(len(sources)):
            sums[i, i + 1:] += np.abs(matrix[i + 1:] - matrix[i]).sum(1)
    a, b = np.triu_indices(len(sources), 1)
    names = np.array(sources, object)
    return pa.table({"lang": pa.array([totals["lang"][0].as_py()] * len(a), pa.string()),
                     "source": pa.array(names[a], pa.string()), "item": pa.array(names[b], pa.string()),
                     "value": pa.array(sums[a, b], pa.int64())})


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least_docs: int = LEAST_DOCS, top: int = TOP) -> DataFrame:
    """Distances between sources and their most typical terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 per source and
    part, by value, then item).  In part ``pair`` the item is another source of the language
    and the value the sum of differences between both sources' shares of all terms; in part
    ``term`` it is a term and its share above that in the whole language, for the first
    ``top`` terms.  Terms are runs of letters and signs beyond ASCII, with A-Z lower-cased;
    those in fewer than ``least_docs`` documents of the language do not count.

    Null texts, languages and sources count as empty.  A source without any term is compared
    too, with value 0 where its language has no terms; repeated rows count as often as they
    occur; an empty table gives no rows.  Other columns are ignored.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                          for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = _counted_terms(named.withColumn("text", F.encode("text", "UTF-8")))
    # All counts of a term meet in one partition, which serves both sums.
    by_term = Window.partitionBy("lang", "term")
    kept = materialize(
        counted.repartition("lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .select("lang", "source", "term", "count", F.sum("count").over(by_term).alias("lang_count"),
                F.sum("docs").over(by_term).alias("lang_docs"),
                (F.min("source").over(by_term) == F.col("source")).alias("first"))
        .where(F.col("lang_docs") >= least_docs).drop("lang_docs"))
    langs = kept.where("first").groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("words"))
    smoothing = SMOOTHING * F.coalesce("terms", F.lit(0))
    totals = materialize(
        named.select("lang", "source").distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("count")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", (F.coalesce("count", F.lit(0)) + smoothing).alias("total"),
                (F.coalesce("words", F.lit(0)) + smoothing).alias("lang_total")))
    parts = _pairs(kept, totals).unionByName(_terms(kept, totals, top))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return parts.withColumn("rank", F.row_number().over(order)).where(
        (F.col("part") == "pair") | (F.col("rank") <= top))


def _pairs(kept: DataFrame, totals: DataFrame) -> DataFrame:
    blocks = kept.count() // BLOCK_ROWS + 1
    by_block = kept.select("lang", "source", "term", "count",
                           F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    everywhere = totals.select("lang", "source", "total", F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    once = by_block.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(
        _distances, "lang string, source string, item string, value long")
    sums = once.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return sums.select("lang", "value", F.inline(both)).select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def _terms(kept: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    schema = "lang string, source string, term string, count long, lang_count long"
    bands = kept.drop("first").mapInArrow(_partition_skybands(top), schema)
    merged = bands.groupBy("lang", "source").applyInArrow(lambda table: _skybands(table, top), schema)
    value = _share(F.col("count"), F.col("total")) - _share(F.col("lang_count"), F.col("lang_total"))
    return (merged.join(totals, ["lang", "source"])
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))
            .where("value > 0"))
