"""Near-duplicate vectors by product quantisation.

Every vector belongs to the inverted list of its nearest coarse centroid, and its
residual is stored as one short code per subspace.  A query looks into all lists
whose centroid is nearly as close as its own, so far that of any two vectors within
reach at least one finds the other; the link counts for both.  In a list, table lookups give its
distance to every code; what the quantisation error leaves possible is compared
again by exact cosine.  Lists are dealt in blocks, so a list of any size spreads over
many tasks, and equal vectors are one entry.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components, stars
from pricelens.llm.sampling import hash_fraction
from pricelens.session import materialize

MIN_COSINE = 0.95

# Vectors the centroids and codes are learned from; all vectors are indexed.
TRAIN_VECTORS = 20_000

SUBSPACES = 8
CODES = 256

# Inverted lists.  A vector searches a nearly fixed share of them, whatever their number, and
# travels once to each, so more lists would only send more copies of every vector.
LISTS = 128

# Vectors of a list that one block holds.
BLOCK_VECTORS = 32_768

# Distances that are looked up at once.
LOOKUP_CELLS = 1 << 20

# More than single precision can add to the squared distance of two unit vectors.
ROUNDING = np.float32(2e-5)


def _distances(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances between all rows and centers."""
    return np.maximum((rows ** 2).sum(1)[:, None] - 2 * rows @ centers.T + (centers ** 2).sum(1), 0)


def _centroids(rows: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Centroids by Lloyd's method, from a repeatable random start."""
    random = np.random.default_rng(0)
    centers = rows[random.choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(steps):
        nearest = np.concatenate([_distances(part, centers).argmin(1)
                                  for part in np.array_split(rows, len(rows) // 4096 + 1)])
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=len(centers))
        filled = sizes > 0
        centers = np.where(filled[:, None], sums / np.maximum(sizes, 1)[:, None], centers)
    return centers


@dataclass
class Quantiser:
    """Coarse centroids, and code books for the residuals by subspace."""

    centers: np.ndarray
    books: list[np.ndarray]
    parts: list[slice]

    @classmethod
    def learn(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centers = _centroids(sample, max(1, min(lists, len(sample) // 4)))
        rest = sample - centers[_distances(sample, centers).argmin(1)]
        edges = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
        parts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
        return cls(centers, [_centroids(rest[:, p], CODES) for p in parts], parts)

    def probe(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Own list of every vector, and which lists it searches.

        For vectors ``x`` and ``y`` of lists with centroids ``a`` and ``b``, the squared
        distances by which ``b`` is farther from ``x`` than ``a``, and ``a`` from ``y`` than
        ``b``, add up to ``2 (x - y)(a - b)``.  Within reach that is at most
        ``2 * reach * |a - b|``, so one of the two is at most half of it."""
        far = _distances(rows, self.centers)
        own = far.argmin(1)
        apart = np.sqrt(_distances(self.centers[own], self.centers))
        return own, far <= far.min(1)[:, None] + reach * apart + 1e-9

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and the distance that each code leaves."""
        codes = np.stack([_distances(rest[:, p], book).argmin(1) for p, book in zip(self.parts, self.books)], axis=1)
        coded = np.concatenate([book[codes[:, k]] for k, book in enumerate(self.books)], axis=1)
        return codes.astype(np.uint8), np.linalg.norm(rest - coded, axis=1)

    def lookup(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances between coded residuals (rows) and queries less the list's centroid
        (columns), rounded down."""
        total = np.zeros((len(codes), len(rest)), np.float32)
        for k, (p, book) in enumerate(zip(self.parts, self.books)):
            total += _distances(book, rest[:, p]).astype(np.float32)[codes[:, k]]
        return np.sqrt(np.maximum(total - ROUNDING, 0))


def _unit(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    rows = np.stack([np.frombuffer(v, kind) for v in column.to_pylist()]).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _pack(kind: str):
    """Valid vectors as the bytes of their components, in the precision they came in."""
    def pack(batches):
        for batch in batches:
            packed = []
            for vector in batch.column("vector").to_pylist():
                values = np.array([np.nan if x is None else x for x in vector or ()], np.float64)
                largest = np.abs(values).max(initial=0)
                # Scaling keeps the norm of very large and very small vectors finite; by a
                # power of two it changes no digit.
                usable = np.isfinite(values).all() and largest > 0
                packed.append((np.ldexp(values, -int(np.frexp(largest)[1])) + 0.0).astype(kind).tobytes()
                              if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())],
                                             names=["id", "vector"])
    return pack


def _assign(model, min_cosine: float, kind: str):
    """Own list and codes of every vector, and the other lists it must search."""
    reach = np.sqrt(2 - 2 * min_cosine)

    def assign(batches):
        quantiser = model.value
        for batch in batches:
            if not batch.num_rows:
                continue
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                rows = _unit(part.column("vector"), kind)
                own, searched = quantiser.probe(rows, reach)
                codes, left = quantiser.encode(rows - quantiser.centers[own])
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("vector"), part.column("copies"), pa.array(own, pa.int32()),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(left, pa.float64()),
                     pa.array([np.flatnonzero(s).astype(np.int32) for s in searched], pa.list_(pa.int32()))],
                    names=["node", "vector", "copies", "list", "codes", "left", "searched"])
    return assign


def _compare(model, min_cosine: float, kind: str):
    """Links of one block of queries with one block of a list."""
    reach = np.sqrt(2 - 2 * min_cosine)

    def compare(held: pa.Table, queries: pa.Table) -> pa.Table:
        empty = pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()),
                          "root": pa.array([], pa.int64())})
        if not held.num_rows or not queries.num_rows:
            return empty
        quantiser = model.value
        here, lists = held["list"][0].as_py(), len(quantiser.centers)
        center = quantiser.centers[here]
        codes = np.stack([np.frombuffer(c, np.uint8) for c in held["codes"].to_pylist()])
        left, copies, nodes = (held[c].to_numpy() for c in ("left", "copies", "node"))
        rows, asked, names = _unit(held["vector"], kind), _unit(queries["question"], kind), queries["asker"].to_numpy()
        home, weight = queries["home"].to_numpy().astype(np.int64), queries["weight"].to_numpy()
        # Lists that the held vectors search themselves, as sorted (vector, list) numbers.
        searched = held["searched"].combine_chunks()
        own_search = (np.repeat(np.arange(len(nodes)), pc.list_value_length(searched).to_numpy()) * lists
                      + pc.list_flatten(searched).to_numpy())
        found, back, a, b = np.zeros(len(asked), np.int64), np.zeros(len(nodes), np.int64), [], []
        limit = (reach + left + 1e-6).astype(np.float32)[:, None]
        step = max(1, LOOKUP_CELLS // len(nodes))
        for start in range(0, len(asked), step):
            query = asked[start:start + step]
            x, q = np.nonzero(quantiser.lookup(query - center, codes) <= limit)
            near = np.concatenate([np.einsum("ij,ij->i", query[q[k:k + 65536]], rows[x[k:k + 65536]]) >= min_cosine
                                   for k in range(0, len(q), 65536)] or [np.zeros(0, bool)])
            q, x = q[near] + start, x[near]
            other = names[q] != nodes[x]
            q, x = q[other], x[other]
            np.add.at(found, q, copies[x])
            # A held vector that does not search the query's list has the link from here.
            away = home[q] != here
            pair = x[away] * lists + home[q[away]]
            at = np.minimum(np.searchsorted(own_search, pair), len(own_search) - 1)
            unseen = own_search[at] != pair
            np.add.at(back, x[away][unseen], weight[q[away][unseen]])
            if len(q):
                member, root = stars(names[q], nodes[x])
                a.append(member)
                b.append(root)
        if not a:
            return empty
        member, root = stars(np.concatenate(a), np.concatenate(b))
        linked, answered = np.flatnonzero(found), np.flatnonzero(back)
        return pa.table({"node": np.concatenate([names[linked], nodes[answered], member]),
                         "links": np.concatenate([found[linked], back[answered], np.zeros(len(member), np.int64)]),
                         "root": np.concatenate([names[linked], nodes[answered], root])})
    return compare


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id_col``, ``n_links`` (other vectors with a cosine of at least ``min_cosine``) and
    ``component_id`` (the smallest id that links reach) of every row.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing, whatever their id.  Equal vectors link with each other;
    rows that repeat an id count once.  All vectors have the same length.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    kind = "f4" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "f8"
    packed = materialize(rows.mapInArrow(_pack(kind), f"id {id_type}, vector binary")
                         .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))))
    valid = packed.where("node IS NOT NULL")
    distinct = materialize(valid.groupBy("node").agg(
        F.first("vector").alias("vector"), F.count_distinct("id").alias("copies"), F.min("id").alias("least")))
    count = distinct.count()
    if count == 0:
        return packed.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                             F.col("id").alias("component_id"))
    sample = distinct.where(hash_fraction("node") < TRAIN_VECTORS / count).select("vector").toArrow()
    sample = sample if sample.num_rows else distinct.select("vector").limit(1).toArrow()
    model = spark.sparkContext.broadcast(Quantiser.learn(_unit(sample["vector"], kind), LISTS))
    indexed = materialize(distinct.select("node", "vector", "copies").mapInArrow(
        _assign(model, min_cosine, kind), "node long, vector binary, copies long, list int, codes binary, left double, "
                                      "searched array<int>"))
    blocks = indexed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    asked = indexed.select(F.col("node").alias("asker"), F.col("vector").alias("question"),
                           F.col("list").alias("home"), F.col("copies").alias("weight"),
                           F.explode("searched").alias("list"))
    ask_blocks = asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("ask_blocks"))
    sizes = materialize(blocks.join(ask_blocks, "list"))

    def dealt(df, name: str, own: str, other: str):
        """Each row in its own block, once for every block of the other side."""
        return (df.join(sizes, "list").withColumn(own, F.pmod(F.hash(name), F.col(own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    keys = ["list", "blocks", "ask_blocks"]
    found = materialize(dealt(indexed, "node", "blocks", "ask_blocks").groupBy(*keys).cogroup(
        dealt(asked, "asker", "ask_blocks", "blocks").groupBy(*keys)).applyInArrow(
        _compare(model, min_cosine, kind), "node long, links long, root long"))
    linked = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = (distinct.select("node", "copies", "least").join(linked, "node", "left").join(links, "node", "left")
              .select("node", "least", F.coalesce("component", "node").alias("root"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(named, "root").select("node", "n_links", "component_id")
    return packed.select("id", "node").join(groups, "node", "left").select(
        F.col("id").alias(id_col), F.greatest(F.coalesce("n_links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
