"""Nearest neighbours by inner product, found along shifted Hilbert curves.

Vectors are projected to a few dimensions and put in order along several
Hilbert curves, each with another projection and shift.  What stands near a
query on any curve is ranked again by the true inner product, which gives each
query a score that its real neighbours must reach.  In a second pass over all
vectors, kept in blocks along the first curve, whole blocks that cannot reach
a query's score are skipped and the rest is compared, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.storage import stored

_DIMENSIONS, _BITS = 6, 10
#: Vectors looked at on either side of a query, in a block, and queries compared in one pass.
_NEAR, _BLOCK, _QUERIES = 64, 512, 8192


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of ``points`` (rows of whole numbers under ``2**bits``) along a Hilbert curve."""
    axes = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    for level in (top >> i for i in range(bits - 1)):
        low = level - 1
        for axis in axes:
            inside = (axis & level) != 0
            swap = np.where(inside, 0, (axes[0] ^ axis) & low)
            axis ^= swap
            axes[0] ^= np.where(inside, low, swap)
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for level in (top >> i for i in range(bits - 1)):
        turn ^= np.where(axes[-1] & level, level - 1, 0)
    axes ^= turn
    key = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def _vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products row by row, always summed in the same order, so equal vectors tie exactly."""
    return (queries * vectors).sum(axis=1)


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each query."""
    order = np.lexsort((vec, -score, query))
    new = np.append(True, np.diff(query[order]) != 0)[:len(order)]
    first = np.flatnonzero(new)
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < k]


def _hits(query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(query), pa.array(vec), pa.array(score)], ["query_id", "vec_id", "score"])


#: Bound on the rounding error of a product of two vectors, for each of their values and as a share of their lengths.
_ROUNDING = 1e-15
_HITS = "query_id bigint, vec_id bigint, score double"


def _along_curves(curves: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column(1))
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            for curve in range(curves):
                draw = np.random.default_rng([seed, curve])
                flat = unit @ draw.standard_normal((vectors.shape[1], _DIMENSIONS))  # about standard normal
                place = (np.clip(flat / 8 + 0.5, 0, 0.999) + draw.random(_DIMENSIONS)) / 2
                key = hilbert_keys((place * (1 << _BITS)).astype(np.int64), _BITS)
                yield pa.record_batch([pa.array(np.full(len(batch), curve, np.int32)), pa.array(key), *batch.columns],
                                      ["curve", "key", "vec_id", "vector"])

    return run


def _near_on_curve(every: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = np.zeros(0, np.int64), None
        done = 0

        def ranked(until: int) -> pa.RecordBatch:
            found = []
            for i in (np.flatnonzero(ids[done:until] % every == 0) + done).tolist():
                a, b = max(i - _NEAR, 0), i + _NEAR + 1
                near = np.flatnonzero(ids[a:b] != ids[i]) + a
                score = _scores(vectors[i], vectors[near])
                own = np.full(len(near), ids[i])
                top = _best(own, ids[near], score, k)
                found.append((own[top], ids[near][top], score[top]))
            return _hits(*(np.concatenate(x) for x in zip(*found))) if found else _hits(ids[:0], ids[:0], np.zeros(0))

        for batch in batches:
            new = _vectors(batch.column(1))
            ids = np.append(ids, batch.column(0).to_numpy())
            vectors = new if vectors is None else np.concatenate([vectors, new])
            until = max(len(ids) - _NEAR, done)
            yield ranked(until)
            cut = max(until - _NEAR, 0)
            ids, vectors, done = ids[cut:], vectors[cut:], until - cut
        if len(ids):
            yield ranked(len(ids))

    return run


def _compared(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, queries, least = shared.value
        length = np.linalg.norm(queries, axis=1)
        found, size = [], 0
        for batch in batches:
            all_ids, all_vectors = batch.column(0).to_numpy(), _vectors(batch.column(1))
            for at in range(0, len(all_ids), _BLOCK):
                ids, vectors = all_ids[at:at + _BLOCK], all_vectors[at:at + _BLOCK]
                middle = vectors.mean(axis=0)
                reach = np.linalg.norm(vectors - middle, axis=1).max()
                # Sums in another order differ by a share of both lengths.
                lower = least - _ROUNDING * vectors.shape[1] * length * np.linalg.norm(vectors, axis=1).max()
                near = np.flatnonzero(queries @ middle + length * reach >= lower)
                q, v = np.nonzero(queries[near] @ vectors.T >= lower[near, None])
                q = near[q]
                other = own[q] != ids[v]
                q, v = q[other], v[other]
                score = _scores(queries[q], vectors[v])
                top = _best(q, ids[v], score, k)
                found.append((q[top], ids[v][top], score[top]))
                size += len(top)
                if size > 1 << 20:
                    q, v, score = (np.concatenate(x) for x in zip(*found))
                    top = _best(q, v, score, k)
                    found, size = [(q[top], v[top], score[top])], 0
        if found:
            q, v, score = (np.concatenate(x) for x in zip(*found))
            top = _best(q, v, score, k)
            yield _hits(own[q[top]], v[top], score[top])

    return run


def nearest(vectors: DataFrame, every: int, k: int = 20, curves: int = 4, seed: int = 7) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors of each one whose id ``every`` divides.

    ``vectors`` has ``vec_id`` and ``embedding``.  A query is no neighbour of
    its own; ties go to the smaller id.  Rows take no part if the id is null,
    or if the vector is null, zero, of another length than most, or holds a
    null or a value that is not finite.  Of rows that share an id only one
    counts, that with the smallest vector.
    """
    sound = F.expr("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
                   " and exists(embedding, x -> x <> 0)")
    rows = vectors.where(F.col("vec_id").isNotNull() & sound).groupBy("vec_id").agg(F.min("embedding").alias("vector"))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
    usual = rows.agg(F.mode(F.size("vector"))).first()[0]
    rows = rows.where(F.size("vector") == (usual or 0))
    placed = rows.mapInArrow(_along_curves(curves, seed), "curve int, key bigint, vec_id bigint, vector array<double>")
    placed = stored(placed.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id"), "curves")
    near = placed.select("vec_id", "vector").mapInArrow(_near_on_curve(every, k), _HITS).distinct()
    place = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    least = near.withColumn("rank", F.expr(place)).where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    first = placed.where("curve = 0").select("vec_id", "vector")
    queries = stored(first.where(F.col("vec_id") % every == 0).join(least.withColumnRenamed("query_id", "vec_id"), "vec_id", "left"),
                     "curves")
    found = None
    passes = -(-queries.count() // _QUERIES)
    for i in range(max(passes, 1)):
        some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(passes, 1))) == i).toArrow().combine_chunks()
        ids = some["vec_id"].to_numpy()
        own = _vectors(some["vector"].combine_chunks()) if len(ids) else np.zeros((0, usual or 1))
        bound = np.nan_to_num(some["least"].to_numpy().astype(float), nan=-np.inf, neginf=-np.inf)
        shared = vectors.sparkSession.sparkContext.broadcast((ids, own, bound))
        hits = first.mapInArrow(_compared(shared, k), _HITS)
        found = hits if found is None else found.union(hits)
    return (found.withColumn("rank", F.expr(place)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
