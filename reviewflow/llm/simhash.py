"""SimHash near-duplicates, linked through a Gray-ordered index of fingerprints.

Fingerprints that differ in at most ``max_distance`` bits agree in at least
three of ``max_distance + 3`` equal blocks of bits.  Each choice of three
blocks is a mask; fingerprints with the same masked pattern hang under one
upper node.  Below it they stand in Gray order, where neighbours differ in few
bits, and a binary tree keeps for every run of neighbours the bits that all of
them set and that any of them sets.  Two runs whose shared bits already differ
too often are dropped together with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.components import connected_components
from reviewflow.llm.storage import stored

SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Fingerprints searched at once, and pairs of tree nodes compared at once.
_ROWS, _PAIRS = 1 << 18, 1 << 21


def fingerprint(text: str | None, ngram: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    span = min(ngram, len(words))
    starts = np.append(0, ends[:-1] + 1)[: len(words) - span + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[span - 1:].tolist())], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, ngram: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs(doc_id, text)``; the fingerprint is a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), ngram) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(marks)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the sets of ``a[i]`` and ``b[i]``; ``root`` stays flat and names the smallest member."""
    while len(a):
        ra, rb = root[a], root[b]
        low, high = np.minimum(ra, rb), np.maximum(ra, rb)
        apart = low < high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while True:
            up = root[root]
            if (up == root).all():
                break
            root[:] = up


def link_groups(marks: np.ndarray, start: np.ndarray, limit: int) -> np.ndarray:
    """For each fingerprint the position of the first one of its group that links reach.

    ``marks`` holds groups one after another, each in Gray order; ``start``
    holds the position where each group begins.
    """
    place = np.arange(len(marks)) - np.repeat(start, np.diff(np.append(start, len(marks))))
    levels = [(marks, marks, None, np.arange(len(marks)))]
    while place.max(initial=0):
        head = np.flatnonzero(place % 2 == 0)
        every, some, _, leaf = levels[-1]
        levels.append((np.bitwise_and.reduceat(every, head), np.bitwise_or.reduceat(some, head),
                       np.append(head, len(place)), leaf[head]))
        place = place[head] // 2
    root = np.arange(len(marks))
    tops = np.arange(len(place))
    todo = [(len(levels) - 1, tops, tops)]
    while todo:
        k, a, b = todo.pop()
        if len(a) > _PAIRS:
            todo += [(k, a[i:i + _PAIRS], b[i:i + _PAIRS]) for i in range(0, len(a), _PAIRS)]
            continue
        every, some, child, leaf = levels[k]
        near = np.bitwise_count((every[a] & ~some[b]) | (every[b] & ~some[a])) <= limit
        a, b = a[near], b[near]
        # Where even the bits that vary are few enough, one link stands for all pairs of both runs.
        whole = (a != b) & (np.bitwise_count((some[a] | some[b]) & ~(every[a] & every[b])) <= limit)
        _merge(root, leaf[a[whole]], leaf[b[whole]])
        if k:
            a, b = a[~whole], b[~whole]
            a1, a2, b1, b2 = child[a], child[a + 1] - 1, child[b], child[b + 1] - 1
            two_a, two_b = a2 > a1, b2 > b1
            cross, last = two_a & (a != b), two_a & two_b
            todo.append((k - 1, np.concatenate([a1, a1[two_b], a2[cross], a2[last]]),
                         np.concatenate([b1, b2[two_b], b1[cross], b2[last]])))
    return root


def _linked(limit: int):
    def search(keys: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        new = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        start = np.flatnonzero(new)
        size = np.diff(np.append(start, len(marks)))
        shared = np.repeat(size > 1, size)
        marks, size = marks[shared], size[size > 1]
        root = link_groups(marks, np.cumsum(size) - size, limit) if len(marks) else np.arange(0)
        moved = root != np.arange(len(root))
        return pa.record_batch([pa.array(marks[moved].view(np.int64)), pa.array(marks[root[moved]].view(np.int64))],
                               ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0
        for batch in batches:
            mask, pattern, mark = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            held.append((np.stack([mask.astype(np.int64), pattern], 1), mark.view(np.uint64)))
            rows += len(mark)
            if rows >= _ROWS:
                keys, marks = (np.concatenate(x) for x in zip(*held))
                inside = np.flatnonzero((keys != keys[-1]).any(axis=1))
                cut = inside[-1] + 1 if len(inside) else 0
                if cut:
                    yield search(keys[:cut], marks[:cut])
                held, rows = [(keys[cut:], marks[cut:])], len(marks) - cut
        if rows:
            yield search(*(np.concatenate(x) for x in zip(*held)))

    return run


def fingerprint_links(marks: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_distance`` bits.

    Pairs are not listed: each masked group yields one link for each member
    that reaches an earlier one, which keeps the components and grows in
    proportion to the group.
    """
    blocks = max_distance + 3
    edge = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [((1 << edge[i + 1]) - (1 << edge[i])) for i in range(blocks)]
    masks = [int(np.uint64(sum(c)).view(np.int64)) for c in combinations(parts, 3)]
    mark = F.col("fingerprint")
    upper = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), mark.bitwiseAND(F.lit(m)).alias("pattern"))
                                for i, m in enumerate(masks)]))
    rows = marks.select("fingerprint").distinct().select(upper.alias("n"), mark.alias("mark"))
    rows = rows.select("n.mask", "n.pattern", "mark")
    rows = rows.withColumn("rank", F.col("mark"))
    for shift in (1, 2, 4, 8, 16, 32):  # inverts the Gray code
        rows = rows.withColumn("rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift)))
    return (rows.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", "rank")
            .select("mask", "pattern", "mark").mapInArrow(_linked(max_distance), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, ngram: int = 3, max_distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach, the document's
    own included.  Null, empty and blank texts have fingerprint 0 and link
    like any other.  A null doc_id stays null and names no component unless
    the whole component has no id.  Other columns of ``docs`` play no part.
    """
    marks = stored(fingerprints(docs, ngram), "simhash")
    first = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    reach = connected_components(fingerprint_links(marks, max_distance)).withColumnRenamed("node", "fingerprint")
    joined = first.join(reach, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    label = joined.select("fingerprint", "root").join(names, "root").select("fingerprint", "component_id")
    return marks.join(label, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, ngram: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with only the document of the smallest id of each near-duplicate group.

    Rows without an id stay, and rows that share an id stay or go together.
    """
    groups = near_duplicates(docs, ngram, max_distance)
    return docs.join(groups.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti")
