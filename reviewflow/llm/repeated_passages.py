"""Removes passages that an earlier document already holds, by suffix arrays over the whole corpus.

A passage repeats if its bytes, ``WINDOW`` or more of them, also stand in a
document with a smaller id.  One suffix array of everything would not fit
anywhere, so windows are first dealt out by an anchor: the smallest hash among
the short strings inside a window.  Equal windows have equal anchors.

1. Documents are gathered in blocks of a few megabytes.
2. Each block sends the hashes of its anchors; those of a single document need
   no further look, and most text ends here.
3. The stretches of text under the other anchors go where their anchor's hash
   sends them.  There suffix arrays, each over a few megabytes, bring equal
   windows together and tell the smallest document id of each.
4. Each block learns these ids and removes what comes from earlier documents.

Within a block equal stretches travel once, so a passage that a third of all
documents share arrives once per block.  Windows under anchors that very many
blocks share are dealt out one by one, by their own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.storage import stored
from reviewflow.llm.suffix_array import repeats

WINDOW = 50
#: Length of an anchor; bytes of text in a block; windows looked at in one go.
_ANCHOR, _BLOCK, _STEP = 16, 4 << 20, 1 << 18
#: Blocks for each bucket that anchors are dealt to, buckets that small tables get, and text in one suffix array.
#: A block sends a row to each bucket, so buckets hold more than a suffix array does; ``_SLOTS`` parts them on arrival.
_BLOCKS_EACH, _FEW_BUCKETS, _SORTED, _SLOTS = 4, 32, 3 << 20, 256
#: Blocks that share an anchor before its windows are dealt out one by one.
_WIDESPREAD = 1000
_NO_ID = np.iinfo(np.int64).max
_U = np.uint64
_BYTE = (np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15)) ^ _U(0xD1B54A32D192ED03)
_BASE = 0x5851F42D4C957F2D


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(_U(1), np.full(n, base, _U)), dtype=_U)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)


class _Hashes:
    """Hashes of any substring of a text, from prefix sums modulo 2**64."""

    up, down = _powers(_BASE, _STEP + WINDOW), _powers(pow(_BASE, -1, 1 << 64), _STEP + WINDOW)

    def __init__(self, text: np.ndarray):
        self.sums = np.append(_U(0), np.cumsum(_BYTE[text] * self.up[:len(text)], dtype=_U))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.down[start] + (stop - start).astype(_U))


class _Block:
    """The texts of a block, and its stretches: runs of windows with the same anchor."""

    def __init__(self, body: bytes):
        self.batch = pa.ipc.open_stream(zstandard.decompress(body)).read_next_batch()
        text = self.batch.column("text").cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        data = text.buffers()[2]
        whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.text, self.offsets = whole[offsets[0]:offsets[-1]], offsets - offsets[0]
        ids = self.batch.column("doc_id").cast(pa.int64())
        self.ids = ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False)

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows, anchor and content hash of each stretch, in text order."""
        whole = np.ones(len(self.text), bool)
        for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            whole[max(a, b - WINDOW + 1):b] = False
        found = []
        for at in range(0, len(self.text), _STEP):
            starts = np.flatnonzero(whole[at:at + _STEP])
            if not len(starts):
                continue
            part = self.text[at:at + _STEP + WINDOW - 1]
            hashes = _Hashes(part)
            place = np.arange(len(part) - _ANCHOR + 1)
            low, width, span = hashes.of(place, place + _ANCHOR), 1, WINDOW - _ANCHOR + 1
            while width < span:
                more = min(width, span - width)
                low = np.minimum(low[:-more], low[more:])
                width += more
            anchor = low[starts]
            new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(starts) > 1)))
            first, count = starts[new], np.diff(np.append(new, len(starts)))
            found.append((first + at, count, anchor[new], hashes.of(first, first + count + WINDOW - 1)))
        if not found:
            return np.arange(0), np.arange(0), np.zeros(0, _U), np.zeros(0, _U)
        return tuple(np.concatenate(x) for x in zip(*found))

    def owner(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, place, side="right") - 1


def _blocks(docs: DataFrame) -> DataFrame:
    """Rows ``(block, body)``: whole rows of ``docs``, a few megabytes of text at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = np.cumsum(pa.compute.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(size // _BLOCK)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if b > a:
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, batch.schema) as out:
                        out.write_batch(pa.Table.from_batches([batch.slice(a, b - a)]).combine_chunks().to_batches()[0])
                    body = zstandard.compress(sink.getvalue(), 1)
                    yield pa.record_batch([pa.array([number]), pa.array([body], pa.binary())], ["block", "body"])
                    number += 1

    return docs.mapInArrow(run, "block bigint, body binary")


def _parts(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket's number and the places that hold it, in stable order."""
    order = np.argsort(bucket, kind="stable")
    cut = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cut) if len(order) else ():
        yield int(bucket[part[0]]), part


def _anchors(block: _Block) -> tuple[np.ndarray, np.ndarray, tuple]:
    """A block's distinct anchors, whether several documents hold each, and its stretches."""
    found = block.stretches()
    anchor, place = np.unique(found[2], return_inverse=True)
    owner = block.owner(found[0])
    low, high = np.full(len(anchor), len(block.ids)), np.full(len(anchor), -1)
    np.minimum.at(low, place, owner)
    np.maximum.at(high, place, owner)
    return anchor, low < high, (*found, place)


def _ask(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                anchor, several, _ = _anchors(_Block(body.as_py()))
                rows = [(b, number, anchor[p].tobytes(), several[p].tobytes()) for b, p in _parts(anchor % _U(buckets))]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                        ["bucket", "block", "anchors", "several"])

    return run


def _answer(widespread: int):
    def run(asked: pa.Table) -> pa.Table:
        anchors = [np.frombuffer(x.as_py(), _U) for x in asked["anchors"]]
        several = np.concatenate([np.frombuffer(x.as_py(), bool) for x in asked["several"]])
        _, place, count = np.unique(np.concatenate(anchors), return_inverse=True, return_counts=True)
        many = np.bincount(place, several) > 0
        level = ((count > 1) | many).astype(np.uint8) + (count > widespread)
        cuts = np.cumsum([len(a) for a in anchors])[:-1]
        levels = [zstandard.compress(x.tobytes(), 1) for x in np.split(level[place], cuts)]
        return pa.table({"block": asked["block"], "bucket": asked["bucket"], "levels": pa.array(levels, pa.binary())})

    return run


def _shared(block: _Block, levels: list[dict], buckets: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, content, bucket and slot there of the stretches that other documents may hold."""
    anchor, _, (first, count, _, content, place) = _anchors(block)
    answer = {x["bucket"]: x["levels"] for x in levels or ()}
    level = np.zeros(len(anchor), np.uint8)
    for bucket, part in _parts(anchor % _U(buckets)):
        level[part] = np.frombuffer(zstandard.decompress(answer[bucket]), np.uint8)
    level, anchor = level[place], anchor[place]
    kept, wide = level == 1, np.flatnonzero(level > 1)
    dealt = lambda own: (own % _U(buckets), (own // _U(buckets) % _U(_SLOTS)).astype(np.uint8))
    if not len(wide):
        return first[kept], count[kept], content[kept], *dealt(anchor[kept])
    single = np.concatenate([np.arange(first[i], first[i] + count[i]) for i in wide])
    own = np.concatenate([_Hashes(block.text[first[i]:first[i] + count[i] + WINDOW - 1]).of(
        np.arange(count[i]), np.arange(count[i]) + WINDOW) for i in wide])
    return (np.append(first[kept], single), np.append(count[kept], np.ones(len(single), np.int64)),
            np.append(content[kept], own), *dealt(np.append(anchor[kept], own)))


def _places(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of pieces that start at ``first``, one after another."""
    places = np.repeat(first - (np.cumsum(size) - size), size)
    places += np.arange(len(places))
    return places


def _gathered(text: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The pieces of ``text`` that start at ``first``, one after another."""
    return text[_places(first, size)]


def _send(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, body, levels in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                block = _Block(body.as_py())
                first, count, content, bucket, slot = _shared(block, levels.as_py(), buckets)
                owner = block.ids[block.owner(first)]
                _, one, place = np.unique(content, return_index=True, return_inverse=True)
                least = np.full(len(one), _NO_ID)
                np.minimum.at(least, place, owner)
                rows = []
                for b, part in _parts(bucket[one]):
                    at = one[part]
                    pieces = _gathered(block.text, first[at], count[at] + WINDOW - 1)
                    rows.append((b, number, zstandard.compress(pieces.tobytes(), 1),
                                 zstandard.compress(count[at].astype("<u4").tobytes(), 1), slot[at].tobytes(),
                                 least[part].tobytes()))
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()))],
                        ["bucket", "block", "pieces", "counts", "slots", "ids"])

    return run


def _earliest(text: np.ndarray, count: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each window of the pieces in ``text``, ``count`` in each, the smallest of the ``ids`` of pieces that hold it."""
    size = count + WINDOW - 1
    first = np.cumsum(size) - size
    # Equal pieces from several blocks are sorted once, under their smallest id.
    keys: dict[bytes, int] = {}
    raw = text.tobytes()
    same = np.array([keys.setdefault(raw[a:b], len(keys)) for a, b in zip(first.tolist(), (first + size).tolist())])
    one = np.unique(same, return_index=True)[1]
    del keys, raw
    least = np.full(len(one), _NO_ID)
    np.minimum.at(least, same, ids)
    text, size, own = _gathered(text, first[one], size[one]), size[one], count[one]
    first = np.cumsum(size) - size
    starts = np.zeros(len(text), bool)
    starts[_places(first, own)] = True
    order, new = repeats(text, starts, WINDOW)
    owner = np.repeat(least, size)
    group = np.flatnonzero(new)
    earliest = np.full(len(text), _NO_ID)
    earliest[order] = np.repeat(np.minimum.reduceat(owner[order], group), np.diff(np.append(group, len(order))))
    return _gathered(earliest, first[same], count)


def _match(sent: pa.Table) -> pa.Table:
    """For each window of the pieces sent to one bucket, the smallest id of a document that holds it."""
    unpacked = lambda name, kind: [np.frombuffer(zstandard.decompress(x.as_py()), kind) for x in sent[name]]
    joined = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in sent[name]])
    counts, text = unpacked("counts", "<u4"), np.concatenate(unpacked("pieces", np.uint8))
    count, ids = np.concatenate(counts).astype(np.int64), joined("ids", np.int64)
    size = count + WINDOW - 1
    first, window = np.cumsum(size) - size, np.cumsum(count) - count
    earliest = np.empty(int(count.sum()), np.int64)
    parts = min(-(-len(text) // _SORTED), _SLOTS)
    for _, part in _parts(joined("slots", np.uint8).astype(np.int64) * parts // _SLOTS):
        earliest[_places(window[part], count[part])] = _earliest(_gathered(text, first[part], size[part]), count[part], ids[part])
    cuts = np.cumsum([int(c.sum()) for c in counts])[:-1]
    found = [zstandard.compress(x.tobytes(), 1) for x in np.split(earliest, cuts)]
    return pa.table({"block": sent["block"], "bucket": sent["bucket"], "earliest": pa.array(found, pa.binary())})


def _remove(buckets: int, finish):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, levels, answers in zip(*(batch.column(i) for i in (1, 2, 3))):
                block = _Block(body.as_py())
                first, count, content, bucket, _ = _shared(block, levels.as_py(), buckets)
                _, one, place = np.unique(content, return_index=True, return_inverse=True)
                answer = {x["bucket"]: x["earliest"] for x in answers.as_py() or ()}
                parts = list(_parts(bucket[one]))
                earliest = np.concatenate([np.frombuffer(zstandard.decompress(answer[b]), np.int64) for b, _ in parts]
                                          or [np.zeros(0, np.int64)])
                order = np.concatenate([p for _, p in parts] or [np.arange(0)])
                offset = np.zeros(len(one), np.int64)
                offset[order] = np.cumsum(count[one][order]) - count[one][order]
                window = _places(first, count)
                earlier = _gathered(earliest, offset[place], count) < np.repeat(block.ids[block.owner(first)], count)
                change = np.zeros(len(block.text) + 1, np.int32)
                np.add.at(change, window[earlier], 1)
                np.add.at(change, window[earlier] + WINDOW, -1)
                yield finish(block, np.cumsum(change[:-1]) > 0)

    return run


def _report(block: _Block, gone: np.ndarray) -> pa.RecordBatch:
    rows = []
    for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        own = gone[a:b]
        runs = int(np.count_nonzero(own[1:] & ~own[:-1]) + own[:1].sum())
        rows.append((b - a, int(own.sum()), runs, hashlib.sha256(block.text[a:b][~own].tobytes()).hexdigest()))
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    return pa.record_batch([block.batch.column("doc_id"), *map(pa.array, zip(*rows))], ["doc_id", *names])


def _cleaned(block: _Block, gone: np.ndarray) -> pa.RecordBatch:
    """The block's rows without their repeats; a code point that loses a byte goes as a whole."""
    for _ in range(3):  # continuation bytes follow the byte before them, and take it along
        inner = (block.text & 0xC0) == 0x80
        gone = gone | np.append(False, gone[:-1] & inner[1:])[:len(gone)]
        gone = gone | np.append(gone[1:] & inner[1:], False)[:len(gone)]
    texts = [block.text[a:b][~gone[a:b]].tobytes().decode("utf-8", "replace")
             for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())]
    batch = block.batch
    texts = pa.array([t if known else None for t, known in zip(texts, batch.column("text").is_valid().to_pylist())],
                     batch.column("text").type)
    batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
    if "n_chars" in batch.schema.names:
        place = batch.schema.get_field_index("n_chars")
        batch = batch.set_column(place, "n_chars", pa.compute.utf8_length(texts).cast(batch.column(place).type))
    return batch


def _bucket_count(blocks: int) -> int:
    """Buckets for so many blocks: enough to keep a cluster busy, then in proportion to the text."""
    return max(min(2 * blocks, _FEW_BUCKETS), -(-blocks // _BLOCKS_EACH), 1)


def _applied(docs: DataFrame, finish, schema, widespread: int) -> DataFrame:
    blocks = stored(_blocks(docs), "repeats")
    buckets = _bucket_count(blocks.count())
    asked = blocks.mapInArrow(_ask(buckets), "bucket bigint, block bigint, anchors binary, several binary")
    levels = (asked.groupBy("bucket").applyInArrow(_answer(widespread), "block bigint, bucket bigint, levels binary")
              .groupBy("block").agg(F.collect_list(F.struct("bucket", "levels")).alias("levels")))
    levels = stored(levels, "repeats")
    known = blocks.join(levels, "block", "left")
    sent = known.mapInArrow(_send(buckets), "bucket bigint, block bigint, pieces binary, counts binary, slots binary, ids binary")
    answers = (sent.groupBy("bucket").applyInArrow(_match, "block bigint, bucket bigint, earliest binary")
               .groupBy("block").agg(F.collect_list(F.struct("bucket", "earliest")).alias("answers")))
    return known.join(answers, "block", "left").mapInArrow(_remove(buckets, finish), schema)


def repeated_bytes(docs: DataFrame, widespread: int = _WIDESPREAD) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``, one row for each row of ``docs``.

    A byte goes if a string of ``WINDOW`` bytes around it also starts in a
    document with a smaller id; strings are judged on the texts as given.
    Null texts are empty.  Rows with the same id never count against each
    other, and a null id counts as larger than all others.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _applied(docs.select("doc_id", "text"), _report,
                    f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", widespread)


def without_repeats(docs: DataFrame, widespread: int = _WIDESPREAD) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``; ``n_chars`` follows if present, other columns stay."""
    return _applied(docs, _cleaned, docs.schema, widespread)
