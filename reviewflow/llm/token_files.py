"""Token ids of a corpus as files: one long array of ids, and an index of where documents end.

The files are Parquet, so any store that Spark reaches can hold them and a
lost task leaves no half-written shard.  A row is a shard: the ids of many
documents, one after another, and the places where they end as an Elias-Fano
sequence.  That takes about two bits a document more than the least possible,
and finds the end of any document without decoding the others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm.vocabulary import kept, word_level_encoder

#: Bytes of ids in a shard, as soon as a document ends there.
_SHARD = 2 << 20


class EliasFano:
    """An ascending sequence of numbers, each split into packed low bits and a unary high part."""

    def __init__(self, size: int, low_bits: int, low: bytes, high: bytes):
        self.size, self.low_bits, self.low, self.high = size, low_bits, low, high
        self.words = np.frombuffer(high, "<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        low_bits = max(int(values[-1]) // n, 1).bit_length() - 1 if n else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(-(-(int(ones[-1]) + 1 if n else 0) // 64) * 64, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes())

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        index = np.asarray(index, np.int64)
        word = np.searchsorted(self.before, index, side="right") - 1
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        place = (np.cumsum(bits, axis=1) == (index - self.before[word] + 1)[:, None]).argmax(axis=1)
        value = (word * 64 + place - index) << self.low_bits
        low = np.frombuffer(self.low, np.uint8)
        for bit in range(self.low_bits):
            at = index * self.low_bits + bit
            value |= ((low[at >> 3] >> (at & 7)) & 1).astype(np.int64) << bit
        return value


_SCHEMA = ("part int, shard bigint, before bigint, doc_ids array<{id}>, width int, ids binary, low_bits int, low binary,"
           " high binary")


def write_token_files(docs: DataFrame, vocabulary_file: str, end_id: int, path: str) -> None:
    """Encodes every text of ``docs(doc_id, text)`` and writes the ids to ``path`` in ascending order of doc_id.

    Each document ends with ``end_id``, so a null or empty text is one id.  A
    null doc_id comes first; rows that share an id stand in order of text.
    ``vocabulary_file`` is read on the driver; executors get a copy.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary_file)
    name = os.path.basename(vocabulary_file)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept("word_level", lambda: word_level_encoder(SparkFiles.get(name)))
        width, part = encode.width, TaskContext.get().partitionId()
        end = end_id.to_bytes(width, "little")
        doc_ids, found, size, before, shard = [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            ends = EliasFano.of(np.cumsum([len(x) // width for x in found]))
            values = [part, shard, before, doc_ids, width, b"".join(found), ends.low_bits, ends.low, ends.high]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(id_type), pa.int32(), pa.binary(), pa.int32(),
                     pa.binary(), pa.binary()]
            names = ["part", "shard", "before", "doc_ids", "width", "ids", "low_bits", "low", "high"]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                found.append(encode(text.as_py() or "") + end)
                size += len(found[-1])
                if size >= _SHARD:
                    yield row()
                    before, shard = before + size // width, shard + 1
                    doc_ids, found, size = [], [], 0
        if doc_ids:
            yield row()

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(run, _SCHEMA.format(id=kind)).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the files; ids are little-endian unsigned 32-bit numbers.

    ``start`` counts the ids of all documents before.  Only the sizes of the
    written parts, a few numbers for each, are added up in one place.
    """
    shards = spark.read.parquet(path)
    sizes = shards.groupBy("part").agg(F.max(F.col("before") + F.expr("length(ids) div width")).alias("n"))
    starts = sizes.select("part", F.expr("sum(n) OVER (ORDER BY part) - n").alias("base"))
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ends = EliasFano(len(r["doc_ids"]), r["low_bits"], r["low"], r["high"]).select(np.arange(len(r["doc_ids"])))
                ids = np.frombuffer(r["ids"], f"<u{r['width']}").astype("<u4")
                begin = np.append(0, ends[:-1])
                texts = [ids[a:b].tobytes() for a, b in zip(begin.tolist(), ends.tolist())]
                id_type = batch.schema.field("doc_ids").type.value_type
                yield pa.record_batch([pa.array(r["doc_ids"], id_type), pa.array(begin + r["base"] + r["before"]),
                                       pa.array(texts, pa.binary())], ["doc_id", "start", "ids"])

    return shards.join(starts, "part").mapInArrow(run, f"doc_id {kind}, start bigint, ids binary")
