"""A trie of conversations, for what they share: how many begin alike, branch, end, and how many words that saves.

1. Every conversation becomes a path, one digest for each turn.  Equal paths are counted before anything else, so a
   crowd of copies is a few rows.
2. Paths are dealt out by ranges of their order.  A range, or a part of it that fits into memory, is a shard: all that
   begins alike lies together, and no beginning is too common to be split.
3. A shard packs its paths into a double array (``BASE`` and ``CHECK`` over dense numbers of its turns) and walks each
   path through it to sum up the nodes.
4. Only nodes on a shard's first and last path can reach into the next shard.  These alone are merged over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.llm.storage import stored

#: Bytes of a turn's digest.
_DIGEST = 16
#: Turns that a shard holds at most, unless one path alone has more.
_SHARD = 1 << 18
#: Ids of conversations that go together into one row while equal paths are counted: 2 to this power.
_IDS = 9
_WORD = r"[^\x20\x09-\x0D]+"
_NODE = ("depth int, key binary, parent_key binary, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, all_words long, own_words long, ends string")
_SCHEMA = f"{_NODE}, first binary, last binary, words array<int>"
_COLUMNS = [field.split()[0] for field in _NODE.split(", ")]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(path, words, block, n, low, ids)``: equal paths, with up to 512 neighbouring conversations in a row."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * _DIGEST)
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    paths = ordered.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words"))
    return (paths.groupBy("path", F.shiftright("conv_id", _IDS).alias("block"))
            .agg(F.any_value("words").alias("words"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low"),
                 F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))


class DoubleArray:
    """Distinct paths, in order, packed into two arrays: from node ``s``, turn ``c`` leads to ``BASE[s] + c`` if ``CHECK`` there is ``s``."""

    def __init__(self, paths: list[list[int]]):
        self.base, self.check, self._used, self._free = [0], [-1], bytearray(b"\1"), 1
        nodes = [(0, 0, len(paths), 0)]
        for node, low, high, depth in nodes:  # grows while it is read: upper nodes first
            groups, low = [], low + (low < high and len(paths[low]) == depth)
            while low < high:
                turn, start = paths[low][depth], low
                while low < high and paths[low][depth] == turn:
                    low += 1
                groups.append((turn, start, low))
            if groups:
                self._place(node, sorted(turn for turn, _, _ in groups))
                nodes += [(self.base[node] + turn, a, b, depth + 1) for turn, a, b in groups]
        self.base, self.check = np.array(self.base), np.array(self.check)

    def _next(self, at: int) -> int:
        """The first free place from ``at`` on."""
        found = self._used.find(0, at)
        return max(at, len(self._used)) if found < 0 else found

    def _place(self, node: int, turns: list[int]) -> None:
        used = self._used
        self._free = at = self._next(self._free)
        for _ in range(32):
            start = at - turns[0]
            if not any(start + c < len(used) and used[start + c] for c in turns):
                break
            at = self._next(at + 1)
        else:
            start = len(used) - turns[0]
        if (more := start + turns[-1] + 1 - len(used)) > 0:
            used += bytes(more)
            self.base += [0] * more
            self.check += [-1] * more
        self.base[node] = start
        for c in turns:
            used[start + c] = 1
            self.check[start + c] = node


def _keys(path: bytes) -> list[bytes]:
    """What tells the nodes on ``path`` from all others, the root's first."""
    state = hashlib.blake2b(digest_size=16)
    keys = [state.digest()]
    for i in range(0, len(path), _DIGEST):
        state.update(path[i:i + _DIGEST])
        keys.append(state.digest())
    return keys


def _shard(rows: list[tuple[bytes, list[int], int, int, str]]) -> pa.RecordBatch:
    """The nodes of distinct paths ``(path, words, conversations, lowest id, digest of ids)`` in order, and their first and last path."""
    dense: dict[bytes, int] = {}
    turns = [[dense.setdefault(p[i:i + _DIGEST], len(dense)) for i in range(0, len(p), _DIGEST)] for p, *_ in rows]
    trie = DoubleArray(turns)
    size, lengths = len(trie.check), np.array([len(t) for t in turns])
    starts = np.append(0, np.cumsum(lengths))[:-1]
    flat, words = (np.array([x for part in parts for x in part], np.int64) for parts in (turns, [r[1] for r in rows]))
    count, lowest = (np.array([r[i] for r in rows], np.int64) for i in (2, 3))
    n, low, weight, depth = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64), np.full(size, -1)
    node, live, levels = np.zeros(len(rows), np.int64), np.arange(len(rows)), []
    ends: dict[int, str] = {}
    while len(live):
        at = node[live]
        np.add.at(n, at, count[live])
        np.minimum.at(low, at, lowest[live])
        depth[at] = len(levels)
        levels.append(np.unique(at))
        done = lengths[live] == len(levels) - 1
        ends |= {int(node[i]): rows[i][4] for i in live[done]}
        live = live[~done]
        place = starts[live] + len(levels) - 1
        node[live] = trie.base[node[live]] + flat[place]
        weight[node[live]] = words[place]
    children = np.bincount(trie.check[trie.check >= 0], minlength=size)
    leaves, every, own = (children == 0).astype(np.int64), n * weight, weight.copy()
    for level in reversed(levels[1:]):
        for total in (leaves, every, own):
            np.add.at(total, trie.check[level], total[level])
    keys: dict[int, bytes] = {}
    for i in {0, len(rows) - 1}:
        at = 0
        for key, turn in zip(_keys(rows[i][0]), [*turns[i], None]):
            keys[at] = key
            at = at if turn is None else int(trie.base[at]) + turn
    slots = np.concatenate(levels)
    above = trie.check[slots].tolist()
    parents = [None if p < 0 or p in keys else int(low[p]) for p in above]
    columns = [depth[slots].astype(np.int32), [keys.get(s) for s in slots.tolist()], [keys.get(p) for p in above], low[slots], parents,
               n[slots], children[slots], leaves[slots], every[slots], own[slots], [ends.get(s) for s in slots.tolist()]]
    kinds = [pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]
    none = [None] * len(slots)
    made = [pa.array([*column, None], kind) for column, kind in zip(columns, kinds)]
    made += [pa.array([*none, rows[0][0]], pa.binary()), pa.array([*none, rows[-1][0]], pa.binary()), pa.array([*none, rows[0][1]], pa.list_(pa.int32()))]
    return pa.record_batch(made, [*_COLUMNS, "first", "last", "words"])


def _shards(limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, digest = [], 0, None
        for batch in batches:
            for path, words, n, low, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "n", "low", "ids"))):
                if rows and rows[-1][0] == path:
                    digest.update(f",{ids}".encode())
                    rows[-1] = (path, words, rows[-1][2] + n, min(rows[-1][3], low), "")
                    continue
                if rows:
                    rows[-1] = (*rows[-1][:4], digest.hexdigest())
                if held and held + len(words) > limit:
                    yield _shard(rows)
                    rows, held = [], 0
                rows.append((path, words, n, low, ""))
                held, digest = held + len(words) + 1, hashlib.sha256(ids.encode())
        if rows:
            rows[-1] = (*rows[-1][:4], digest.hexdigest())
            yield _shard(rows)

    return run


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What neighbouring shards both counted on nodes that they share, as negative amounts."""
    for batch in batches:
        found = []
        for last, first, words in zip(*(batch.column(c).to_pylist() for c in ("before", "first", "words"))):
            most = min(len(last), len(first)) // _DIGEST
            shared = next((i for i in range(most) if last[i * _DIGEST:(i + 1) * _DIGEST] != first[i * _DIGEST:(i + 1) * _DIGEST]), most)
            keys, below = _keys(first[:shared * _DIGEST]), 0
            for depth in range(shared, -1, -1):
                below += words[depth - 1] if depth else 0
                found.append({"depth": depth, "key": keys[depth], "parent_key": keys[depth - 1] if depth else None, "n_convs": 0,
                              "n_children": -(depth < shared), "n_leaves": -(shared * _DIGEST == len(last)), "all_words": 0, "own_words": -below})
        kinds = [pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]
        yield pa.RecordBatch.from_pylist(found, schema=pa.schema(list(zip(_COLUMNS, kinds))))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = _SHARD) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    A node stands for a sequence of ``depth`` turns, told by role and text;
    its members are the conversations that begin with it.  ``conv_id`` is the
    smallest member, so its first ``depth`` turns are the node's; the other
    columns are ``parent_conv_id`` (the parent's, null for the root),
    ``n_convs`` members, ``n_children``, ``n_leaves`` (nodes without children
    below it, itself included), ``saved_tokens`` (words that need no second
    look if every node of the subtree is read once instead of by each member)
    and ``ends_sha256``, over the ids, ascending and joined by commas, of the
    members that end here.

    Turns go by number, those without one first, equal numbers in a fixed
    order.  A null role or text is empty; turns without a ``conv_id`` count
    nowhere.  ``conversations(conv_id)`` adds those without any turn.  Without
    conversations there are no nodes, not even a root.  16 bytes for each turn
    of the longest conversation must fit into a task.  ``shard`` is how many
    turns are packed together; the result doesn't depend on it.
    """
    paths = stored(_paths(turns, conversations), "conversation-paths")
    dealt = paths.repartitionByRange("path").sortWithinPartitions("path", "block")
    found = stored(dealt.select("path", "words", "n", "low", "ids").mapInArrow(_shards(shard), _SCHEMA), "conversation-shards")
    borders = found.where("first IS NOT NULL").select("first", F.lag("last").over(Window.orderBy("first")).alias("before"), "words")
    twice = borders.where("before IS NOT NULL").mapInArrow(_counted_twice, _NODE)
    nodes = found.where("first IS NULL").select(*_COLUMNS)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "all_words", "own_words")]
    upper = stored(nodes.where("key IS NOT NULL").unionByName(twice).groupBy("depth", "key", "parent_key")
                   .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends")), "conversation-upper-nodes")
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("key IS NULL")
    below = inner.where("parent_key IS NOT NULL").drop("parent_conv_id").unionByName(upper).join(parents, "parent_key", "left")
    return inner.where("parent_key IS NULL").unionByName(below).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("all_words") - F.col("own_words")).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
