"""Packs documents into training sequences, in order, with little padding and few broken sentences.

Windows of at most ``capacity`` tokens are cut from the stream of documents.
A cut may fall at the end of a document, at the end of a sentence or, for a
price, elsewhere.  Dynamic programming finds the cuts with the least padding
plus penalties; the best earlier cut within reach is the front of a monotone
queue, so each possible cut is handled in constant time.  Every Spark partition
packs its own documents: nothing is shuffled, and the work of a lost executor
is repeated with the same result.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame

from reviewflow.llm.vocabulary import byte_level_encoder, kept, sentence_ends

#: Tokens of padding that a cut inside a document, or inside a sentence, is worth avoiding.
INSIDE_DOCUMENT, INSIDE_SENTENCE = 2, 24
#: Price of each sequence, and the tokens for which cuts are chosen together.
_SEQUENCE, _TOKENS = 4, 1 << 18
END = 0


def choose_cuts(places: np.ndarray, penalty: np.ndarray, capacity: int) -> list[int]:
    """Indexes into ``places`` at which windows end, from the first window to the last.

    ``places`` are possible cuts in ascending order, from 0 to the stream's
    end, with no gap over ``capacity``.  A window costs its padding up to
    ``capacity``, or none if its length is a power of two.
    """
    exact: dict[int, list[int]] = {}
    index = np.full(int(places[-1]) + 1, -1, np.int32)
    index[places] = np.arange(len(places))
    size = 1
    while size < capacity:
        j = np.flatnonzero(places >= size)
        before = index[places[j] - size]
        for k, i in zip(j[before >= 0].tolist(), before[before >= 0].tolist()):
            exact.setdefault(k, []).append(i)
        size *= 2
    at, price = places.tolist(), (penalty + _SEQUENCE).tolist()
    best, came = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost so far + place, index), cheapest first
    for j in range(1, len(at)):
        while at[queue[0][1]] < at[j] - capacity:
            queue.popleft()
        cost, i = queue[0]
        cost += capacity - at[j]
        for k in exact.get(j, ()):
            if best[k] < cost:
                cost, i = best[k], k
        best[j], came[j] = cost + price[j], i
        reach = best[j] + at[j]
        while queue and queue[-1][0] >= reach:
            queue.pop()
        queue.append((reach, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j)
        j = came[j]
    return cuts[::-1]


def _possible_cuts(ids: np.ndarray, ends: np.ndarray, stops: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Places to cut a stream of ``ids`` whose documents end at ``ends``, and the penalty of each."""
    price = np.full(len(ids) + 1, -1, np.int64)
    price[1:][stops[ids]] = INSIDE_DOCUMENT
    price[ends] = price[0] = 0
    step = max(capacity // 4, 1)
    places = np.flatnonzero(price >= 0)
    for i in np.flatnonzero(np.diff(places) > step).tolist():
        price[places[i] + step:places[i + 1]:step] = INSIDE_SENTENCE
    places = np.flatnonzero(price >= 0)
    return places, price[places]


class _Packer:
    """Packs one partition's documents; what does not fill a window waits for the next documents."""

    def __init__(self, stops: np.ndarray, capacity: int, first: int):
        self.stops, self.capacity, self.sequence = stops, capacity, first
        self.parts: list[tuple[object, int, int, np.ndarray]] = []  # doc_id, ids before, ids of the document, ids
        self.size = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.parts.append((doc_id, 0, len(ids), ids))
        self.size += len(ids)

    def pieces(self, last: bool) -> list[tuple]:
        if not self.parts:
            return []
        ids = np.concatenate([p[3] for p in self.parts])
        ends = np.cumsum([len(p[3]) for p in self.parts])
        places, penalty = _possible_cuts(ids, ends, self.stops, self.capacity)
        cuts = places[choose_cuts(places, penalty, self.capacity)]
        if not last:
            cuts = cuts[:-1]
        done = int(cuts[-1]) if len(cuts) else 0
        bounds = np.union1d(np.append(0, cuts), ends[ends <= done])
        part = np.searchsorted(ends, bounds[:-1], side="right")
        window = np.searchsorted(cuts, bounds[:-1], side="right")
        opened = np.append(0, cuts)[window]
        out = []
        for a, b, p, w, o in zip(*(x.tolist() for x in (bounds[:-1], bounds[1:], part, window, opened))):
            doc_id, before, total, own = self.parts[p]
            start = a - (int(ends[p]) - len(own)) + before
            out.append((doc_id, start, b - a, ids[a:b].tobytes(), total, self.sequence + w, a - o))
        self.sequence += len(cuts)
        rest = []
        for (doc_id, before, total, own), end in zip(self.parts, ends.tolist()):
            if end > done:
                skip = max(done - (end - len(own)), 0)
                rest.append((doc_id, before + skip, total, own[skip:]))
        self.parts, self.size = rest, len(ids) - done
        return out


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024) -> DataFrame:
    """One row for each piece of a document: where it stands in the document and in its sequence.

    Columns: doc_id, start (the document's ids before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.  Each
    document is encoded whole and ends with id 0, so a null or empty text is a
    document of one id.  ``ranks_file`` is the vocabulary's file on the
    driver; executors get a copy.  Repeated rows are packed as often as they
    occur; other columns play no part.
    """
    docs.sparkSession.sparkContext.addFile(ranks_file)
    name = os.path.basename(ranks_file)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        encode = kept("byte_level", lambda: byte_level_encoder(path))
        packer = _Packer(kept("sentence_ends", lambda: sentence_ends(path)), capacity, TaskContext.get().partitionId() << 40)
        id_type = None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, np.append(encode(text.as_py() or ""), np.uint32(END)))
                if packer.size >= _TOKENS and (rows := packer.pieces(last=False)):
                    yield table(rows)
        if rows := packer.pieces(last=True):
            yield table(rows)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
