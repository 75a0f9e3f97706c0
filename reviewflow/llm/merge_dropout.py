"""SentencePiece encoding with merge dropout, for varied but lossless segmentations.

Merges are taken from an agenda, best first, as in plain encoding.  But each
candidate may be skipped.  Random numbers that follow from the seed, the
document's id and the word's place in the text decide that, so every occurrence
of a word is split anew, yet the same seed gives the same tokens on any machine.
Decoding restores every text exactly.
"""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from reviewflow.llm.vocabulary import kept

_SPACE = "▁"
#: Distinct words remembered at most.
_REMEMBERED = 300_000
#: Longest word whose draws always fit into 64 bits, as each character takes three at most.
_DRAWN = 20
#: Binary digits to which the chance of a skip is rounded.
_PRECISION = 24

#: Longest word whose agenda is a plain list, which is faster than a heap there and gives the same result.
_SHORT = 64
_NONE = float("inf")


def _merged_short(word: str, cost: dict[str, float], skipped: Callable[[], bool]) -> list[str]:
    parts = list(word)
    agenda = [cost.get(word[i:i + 2], _NONE) for i in range(len(word) - 1)]
    while agenda and (least := min(agenda)) != _NONE:
        i = agenda.index(least)
        merged = parts[i] + parts[i + 1]
        if skipped():
            agenda[i] = _NONE
            continue
        parts[i] = merged
        del parts[i + 1], agenda[i]
        if i < len(agenda):
            agenda[i] = cost.get(merged + parts[i + 1], _NONE)
        if i:
            agenda[i - 1] = cost.get(parts[i - 1] + merged, _NONE)
    return parts


def _merged_long(word: str, cost: dict[str, float], skipped: Callable[[], bool]) -> list[str]:
    parts: list[str | None] = list(word)
    size = len(parts)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    agenda = [(cost[pair], i, pair) for i in range(size - 1) if (pair := word[i:i + 2]) in cost]
    heapify(agenda)
    while agenda:
        _, i, merged = heappop(agenda)
        j = after[i]
        if parts[i] is None or j >= size or parts[i] + parts[j] != merged or skipped():
            continue
        parts[i], parts[j], after[i] = merged, None, after[j]
        if after[i] < size:
            before[after[i]] = i
            if (pair := merged + parts[after[i]]) in cost:
                heappush(agenda, (cost[pair], i, pair))
        if before[i] >= 0 and (pair := parts[before[i]] + merged) in cost:
            heappush(agenda, (cost[pair], before[i], pair))
    return [part for part in parts if part is not None]


class Pieces:
    """A merge-type SentencePiece vocabulary with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in range(size)
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.cost = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.text = {i: piece.replace(_SPACE, " ").encode() for piece, i in self.ids.items()}
        self.text |= {i: bytes([b]) for b, i in self.bytes.items()}

    def split(self, word: str, skipped: Callable[[], bool]) -> list[int]:
        """Ids of ``word``, whose spaces are already marked; ``skipped`` is asked before each merge."""
        parts = (_merged_short if len(word) <= _SHORT else _merged_long)(word, self.cost, skipped)
        found = []
        for part in parts:
            known = self.ids.get(part)
            found += [known] if known is not None else [self.bytes[b] for b in part.encode()]
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded; the space put before it goes."""
        return b"".join(map(self.text.__getitem__, ids))[1:].decode()


def _drawn(key: list[int], count: int, dropout: float) -> np.ndarray:
    """``count`` numbers of 64 bits, each bit set with chance ``dropout``."""
    chance = round(dropout * 2**_PRECISION)
    if chance >> _PRECISION:
        return np.full(count, 2**64 - 1, np.uint64)
    found = np.zeros(count, np.uint64)
    if not chance:
        return found
    lowest = (chance & -chance).bit_length() - 1
    draw = np.random.PCG64(key).random_raw
    # Each binary digit of the chance, last first, halves what it is so far and adds a half if set.
    for i in range(lowest, _PRECISION):
        found = found | draw(count) if chance >> i & 1 else found & draw(count)
    return found


class _Runs:
    """Many short runs of ids, one after another in ``flat``."""

    def __init__(self, flat: np.ndarray, size: np.ndarray):
        self.flat, self.size, self.first = flat, size, np.cumsum(size) - size

    @classmethod
    def of(cls, runs: list[array]) -> _Runs:
        return cls(np.frombuffer(b"".join(runs), np.int32), np.fromiter(map(len, runs), np.int64, len(runs)))

    def __add__(self, other: _Runs) -> _Runs:
        return _Runs(np.concatenate([self.flat, other.flat]), np.concatenate([self.size, other.size]))

    def take(self, which: np.ndarray | slice) -> np.ndarray:
        """The ids of the runs ``which``, in that order."""
        size = self.size[which]
        return self.flat[np.repeat(self.first[which] - (np.cumsum(size) - size), size) + np.arange(size.sum())]

    def __getitem__(self, which: np.ndarray) -> _Runs:
        return _Runs(self.take(which), self.size[which])


def _spelled(runs: _Runs, spelling: np.ndarray) -> _Runs:
    """``runs`` with the bytes of each code point that stands there as -1 less its number."""
    raw = runs.flat < 0
    if not raw.any():
        return runs
    points = -1 - runs.flat[raw]
    width = np.ones(len(raw), np.int64)
    width[raw] += (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    ends, spelled = np.append(0, np.cumsum(width)), np.repeat(raw, width)
    flat = np.empty(ends[-1], np.int32)
    flat[~spelled] = runs.flat[~raw]
    flat[spelled] = spelling[np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
    return _Runs(flat, ends[runs.first + runs.size] - ends[runs.first])


class _Merger:
    """Merges many short words at once, each by draws of its own; characters that are no pieces stay alone."""

    def __init__(self, pieces: Pieces):
        ids = pieces.ids
        joins = sorted((ids[a] << 32 | ids[b], pieces.cost[whole], made) for whole, made in ids.items()
                       for k in range(1, len(whole)) if (a := whole[:k]) in ids and (b := whole[k:]) in ids)
        self.pairs, self.costs, self.made = (np.array([x[k] for x in joins] + [last], kind) for k, last, kind in
                                             ((0, np.iinfo(np.int64).max, np.int64), (1, np.inf, np.float32), (2, 0, np.int64)))

    def _join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost and id of what two neighbours become, infinite if nothing."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.costs[at], np.float32(np.inf)), self.made[at]

    def merge(self, letters: _Runs, draws: np.ndarray) -> tuple[_Runs, np.ndarray]:
        """Ids of each word, given as its characters' ids, and how many draws it took."""
        # Words of about the same length fill their table well.
        order = np.argsort(letters.size, kind="stable")
        found, sizes, taken = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], np.zeros(len(draws), np.int64)
        for at in range(0, len(draws), 8192):
            part = order[at:at + 8192]
            lengths = letters.size[part]
            count, width = len(part), int(lengths.max()) + 1
            # One row a word, laid end to end; the last column stays empty, so that every word has an end.
            table = np.arange(width) < lengths[:, None]
            inside = table.ravel()
            ids, made, cost = np.zeros(count * width, np.int64), np.zeros(count * width, np.int64), np.full(count * width, np.inf, np.float32)
            ids[inside] = letters.take(part)
            first = np.flatnonzero(inside[:-1] & inside[1:])
            cost[first], made[first] = self._join(ids[first], ids[first + 1])
            after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
            before[::width] = -1
            costs, left, live = cost.reshape(count, width), draws[part], np.arange(count)
            steps = np.zeros(count, np.int64)
            while len(live):
                best = live * width + costs[live].argmin(axis=1)
                more = cost[best] < np.inf
                live, best = live[more], best[more]
                steps[live] += 1
                kept_apart = (left[live] & 1).astype(bool)
                left[live] >>= 1
                cost[best] = np.inf
                best = best[~kept_apart]
                gone = after[best]
                ids[best], inside[gone], cost[gone] = made[best], False, np.inf
                after[best] = following = after[gone]
                ahead, leading = inside[following], before[best]
                before[following[ahead]] = best[ahead]
                behind = leading >= 0
                one, other = np.append(best[ahead], leading[behind]), np.append(following[ahead], best[behind])
                cost[one], made[one] = self._join(ids[one], ids[other])
            found.append(ids[inside].astype(np.int32))
            sizes.append(table.sum(axis=1))
            taken[part] = steps
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return _Runs(np.concatenate(found), np.concatenate(sizes))[back], taken


class _Words:
    """Words met so far: what each becomes without a skip, the draws that takes, and its characters.

    Only this is remembered, so that what is remembered never changes a result.
    """

    def __init__(self, merger: _Merger, ids_of: dict[str, int]):
        self.merger = merger
        #: The id of each code point; below 0 if it is no piece, and so never merged (see ``_spelled``).
        self.letter = -1 - np.arange(sys.maxunicode + 1, dtype=np.int32)
        for piece, i in ids_of.items():
            if len(piece) == 1:
                self.letter[ord(piece)] = i
        self.clear()

    def clear(self) -> None:
        # The first entry stands for a whole text with odd spaces.
        self.place: dict[str | None, int] = {None: 0}
        #: Whether a word may take more draws than one number holds.
        self.long, self.plain = np.ones(1, bool), np.zeros(1, np.uint64)
        self.ids = self.letters = _Runs(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def learn(self, words: set[str | None]) -> None:
        if len(self.place) + len(words) > _REMEMBERED:
            self.clear()
        new = [word for word in words if word not in self.place]
        if not new:
            return
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        size = np.fromiter(map(len, new), np.int64, len(new)) + 1
        points = np.frombuffer("".join([_SPACE + word for word in new]).encode("utf-32-le"), np.uint32)
        first = np.cumsum(size) - size
        long = (size > _DRAWN + 1) | (np.add.reduceat(points == ord(_SPACE), first) > 1)
        runs = _Runs(self.letter[points[np.repeat(~long, size)]], np.where(long, 0, size))
        ids, taken = self.merger.merge(runs, np.zeros(len(new), np.uint64))
        self.plain = np.append(self.plain, (np.uint64(1) << taken.astype(np.uint64)) - np.uint64(1))
        self.long = np.append(self.long, long)
        self.ids, self.letters = self.ids + ids, self.letters + runs


def dropout_encoder(pieces: Pieces, dropout: float) -> Callable[[list[str], list[int]], _Runs]:
    """Texts and the keys of their draws to the ids of each.

    Merges never join a space to what stands before it, so words are encoded
    apart, each with draws of its own.  Those that skip nothing become what
    they did before; the others are merged together.
    """
    merger = _Merger(pieces)
    known = _Words(merger, pieces.ids)
    mark = array("i", [pieces.bytes[b] for b in _SPACE.encode()])
    spelling = np.array([pieces.bytes[b] for b in range(256)], np.int32)

    def alone(word: str, key: list[int]) -> array:
        """Ids of a word, or of a text with odd spaces, that may take more draws than one number holds."""
        # A mark that the text itself holds is spelled in bytes, or it would come back as a space.
        first, *others = (" " + word).split(_SPACE)
        draws = np.unpackbits(_drawn(key, 3 * (len(word) + 4) // 64 + 1, dropout).astype("<u8").view(np.uint8), bitorder="little")
        skipped = iter(draws.tolist()).__next__
        found = array("i", pieces.split(first.replace(" ", _SPACE), skipped) if first else ())
        for part in others:
            found += mark
            found.extend(pieces.split(part.replace(" ", _SPACE), skipped) if part else ())
        return found

    def encode(texts: list[str], keys: list[int]) -> _Runs:
        # Spaces in a row may form one piece.
        split = [(text.split(" ") if "  " not in text and text[0] != " " != text[-1] else [None]) if text else [] for text in texts]
        words = list(chain.from_iterable(split))
        known.learn(set(words))
        place = np.fromiter(map(known.place.__getitem__, words), np.int64, len(words))
        counts = np.array([len(x) for x in split], np.int64)
        draws = np.concatenate([np.zeros(0, np.uint64), *[_drawn([key], len(x), dropout) for x, key in zip(split, keys) if x]])
        varied = np.flatnonzero(draws & known.plain[place] != 0)
        merged, _ = merger.merge(known.letters[place[varied]], draws[varied])
        odd, owner, first = np.flatnonzero(known.long[place]), np.repeat(np.arange(len(texts)), counts), np.cumsum(counts) - counts
        others = [alone(texts[text], [keys[text]]) if words[i] is None else alone(words[i], [keys[text], i - int(first[text]) + 1])
                  for i, text in zip(odd.tolist(), owner[odd].tolist())]
        every = known.ids + merged + _Runs.of(others)
        place[varied] = len(known.plain) + np.arange(len(varied))
        place[odd] = len(known.plain) + len(varied) + np.arange(len(odd))
        ends = np.append(0, np.cumsum(every.size[place]))
        return _spelled(_Runs(every.take(place), ends[first + counts] - ends[first]), spelling)

    return encode


def encode_with_dropout(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``(doc_id, ids, restored)``, one row for each row of ``docs(doc_id, text)``.

    Each occurrence of a word is split by draws of its own, which depend on
    ``seed``, ``doc_id`` and the word's place.  ``restored`` tells that decoding gave the text back.  Null
    and empty texts have no ids.  ``model_file`` is read on the driver;
    executors get a copy.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = kept("pieces", lambda: Pieces(SparkFiles.get(name)))
        encode = kept(f"dropout_{dropout}".replace(".", "_").replace("-", "_"), lambda: dropout_encoder(pieces, dropout))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = [t or "" for t in part.column(1).to_pylist()]
                found = encode(texts, [xxhash.xxh64_intdigest(str(i), seed) for i in part.column(0).to_pylist()])
                ends = np.append(found.first, len(found.flat)).astype(np.int32)
                same = [pieces.decode(found.flat[a:b].tolist()) == t for t, a, b in zip(texts, ends, ends[1:])]
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.flat)),
                                       pa.array(same)], ["doc_id", "ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, restored boolean")
