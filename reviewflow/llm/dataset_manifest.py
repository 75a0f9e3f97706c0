"""A Merkle tree over documents: one root tells whether a data set is what it was, and a short proof whether one document is.

Leaves stand by language and ascending id, but nothing is sorted for that:

1. The ids of a language form a bitmap, kept as its 64-bit words that aren't zero.  A directory holds how many bits are
   set before each word, summed up level by level.  A leaf's place is what the directory says plus the set bits before
   its own.
2. Places are keys: each task gets the slots of 4096 neighbours as an array and reduces twelve levels of it at once.  Its
   result is one slot of the next such array, until each language has a single node.  Those form the last tree.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels that one task reduces, as a power of two: so many slots make an array.
_LEVELS = 12
#: Bits by which a directory's keys shorten with each level; no level has more entries under one key than that.
_STEP = 19
#: The word of documents without an id: just before all others.
_NO_ID = -(1 << 57) - 1
_PROOF = "array<struct<left: string, right: string>>"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 over the fields, each as its length in bytes, a colon and its value, or ``-`` if null."""
    values = [F.col(c).cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _before(counts: DataFrame, levels: int = 3) -> DataFrame:
    """``counts(part, word, count)`` with ``before``: the counts of all smaller words of the part together."""
    above = F.shiftright("word", _STEP)
    within = Window.partitionBy("part", "above").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("above", above if levels else F.lit(0).cast("long"))
    summed = counts.withColumn("before", F.coalesce(F.sum("count").over(within), F.lit(0)))
    if not levels:
        return summed.drop("above")
    upper = _before(counts.groupBy("part", F.col("above").alias("word")).agg(F.sum("count").alias("count")), levels - 1)
    upper = upper.select("part", F.col("word").alias("above"), F.col("before").alias("more"))
    return summed.join(upper, ["part", "above"]).withColumn("before", F.col("before") + F.col("more")).drop("above", "more")


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves(part, id, digest)`` with ``slot``, how many smaller ids the part has, and ``size``, how many ids in all."""
    leaves = (leaves.withColumn("word", F.coalesce(F.shiftright("id", 6), F.lit(_NO_ID)))
              .withColumn("bit", F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int")))
    words = leaves.groupBy("part", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    words = stored(words.withColumn("count", F.bit_count("bits").cast("long")), "manifest-bitmaps")
    ranks = _before(words.drop("bits")).drop("count").join(words, ["part", "word"])
    sizes = words.groupBy("part").agg(F.sum("count").alias("size"))
    slot = F.col("before") + F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    return leaves.join(ranks.join(sizes, "part"), ["part", "word"]).select("part", "id", "digest", slot.alias("slot"), "size")


def _reduce(table: pa.Table) -> pa.Table:
    """One array of slots: each row's proof up to the array's top, and that top."""
    slots, digests = table["slot"].to_pylist(), table["digest"].to_pylist()
    same: dict[int, set[str]] = {}
    for slot, digest in zip(slots, digests):
        same.setdefault(slot, set()).add(digest)
    nodes, inside = [], {}
    for slot in sorted(same):
        if len(same[slot]) == 1:
            nodes += same[slot]
            continue
        several = sorted(same[slot])
        nodes.append(_sha("".join(several)))
        inside |= {(slot, d): {"left": "".join(several[:i]), "right": "".join(several[i + 1:])} for i, d in enumerate(several)}
    levels = []
    for _ in range(min(_LEVELS, (table["size"][0].as_py() - 1).bit_length())):
        levels.append([{"left": nodes[i - 1] if i & 1 else "", "right": "" if i & 1 else "".join(nodes[i + 1:i + 2])} for i in range(len(nodes))])
        nodes = [_sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    first = 1 << _LEVELS
    proofs = [[*([inside[slot, d]] if (slot, d) in inside else []), *[level[slot % first >> k] for k, level in enumerate(levels)]]
              for slot, d in zip(slots, digests)]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table([table["part"], table["array"], table["id"], table["slot"], table["size"], table["digest"], pa.array(proofs, kind),
                     pa.array(nodes * len(slots), pa.string())], ["part", "array", "id", "slot", "size", "digest", "proof", "top"])


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes(part, id, slot, size, digest)`` with each part's single node ``top`` and the ``proof`` that leads to it."""
    own = nodes.withColumn("array", F.shiftright("slot", _LEVELS)).groupBy("part", "array").applyInArrow(
        _reduce, f"part string, array long, id long, slot long, size long, digest string, proof {_PROOF}, top string")
    own = stored(own, "manifest-levels")
    if (own.agg(F.max("size")).first()[0] or 0) <= 1 << _LEVELS:
        return own.drop("array", "slot", "size")
    arrays = own.where(F.col("slot") % (1 << _LEVELS) == 0).select(
        "part", F.col("array").alias("id"), F.col("array").alias("slot"), F.ceil(F.col("size") / (1 << _LEVELS)).alias("size"), F.col("top").alias("digest")).distinct()
    upper = _climbed(arrays).select("part", F.col("id").alias("array"), F.col("proof").alias("more"), F.col("top").alias("last"))
    return own.join(upper, ["part", "array"]).select("part", "id", "digest", F.concat("proof", "more").alias("proof"), F.col("last").alias("top"))


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """``(doc_id, lang, leaf, subroot, root, proof)``, one row for each row of ``docs``.

    In each language every two neighbours become the digest of both, the last
    one alone if need be, until one is left, the language's ``subroot``; the
    subroots, by language, become the ``root`` in the same way.  ``proof``
    lists what stands left and right of the document's node on each level.

    Missing ids and languages come first.  Rows that share language and id
    form one node, the digest of their distinct leaves in ascending order if
    there are several; ids are taken to be nearly unique, so that such rows fit
    into a task.  An empty table gives an empty manifest.
    """
    lang = F.col("lang").cast("string")
    # An order-preserving form without nulls, so that plain joins work.
    part = F.coalesce(F.concat(F.lit("+"), lang), F.lit(""))
    leaves = stored(docs.select(part.alias("part"), F.col("doc_id").cast("long").alias("id"), leaf_digest(fields).alias("digest")), "manifest-leaves")
    found = stored(_climbed(_placed(leaves)), "manifest-languages")
    parts = found.groupBy("part").agg(F.min("top").alias("digest"))
    order = F.row_number().over(Window.orderBy("part")).cast("long") - 1
    numbered = stored(parts.select("part", order.alias("slot"), "digest"), "manifest-subroots")
    roots = _climbed(numbered.select(F.lit("").alias("part"), F.col("slot").alias("id"), "slot", F.count(F.lit(1)).over(Window.partitionBy()).alias("size"), "digest"))
    roots = stored(roots.select(F.col("id").alias("slot"), F.col("proof").alias("more"), F.col("top").alias("root")).join(numbered, "slot").drop("slot", "digest"), "manifest-root")
    return found.join(roots, "part").select(
        F.col("id").alias("doc_id"), F.expr("CASE WHEN part <> '' THEN substring(part, 2) END").alias("lang"), F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"), "root", F.concat("proof", "more").alias("proof"))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 over all that a proof lists, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda p: F.concat(p["left"], p["right"])), ""), 256)


def _folded(leaf: Column, proof: Column) -> Column:
    return F.aggregate(proof, leaf, lambda node, p: F.sha2(F.concat(p["left"], node, p["right"]), 256))


def verify(docs: DataFrame, manifest: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Checks documents as they are now against a manifest; one row for each row of ``docs``.

    Adds to the manifest's columns ``folded_root``, computed from the document
    and its proof, and ``verified``, whether it is the root.  A document that
    the manifest doesn't list has nulls there and isn't verified.  Where it
    lists several under one language and id, one that matches is enough.
    """
    key = F.concat(F.coalesce(F.concat(F.lit("+"), F.col("lang").cast("string")), F.lit("")), F.lit(":"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    now = docs.select(key.alias("key"), "doc_id", "lang", leaf_digest(fields).alias("now"))
    listed = (manifest.select(key.alias("key"), F.struct("leaf", "subroot", "root", "proof").alias("m")).groupBy("key")
              .agg(F.array_sort(F.collect_list("m")).alias("m")))
    folded = now.join(listed, "key", "left").select("doc_id", "lang", F.transform(
        "m", lambda m: F.struct(m.alias("m"), _folded(F.col("now"), m["proof"]).alias("folded_root"))).alias("f"))
    right = F.filter("f", lambda f: f["folded_root"] == f["m"]["root"])
    found = folded.select("doc_id", "lang", F.coalesce(F.get(right, F.lit(0)), F.get("f", F.lit(0))).alias("f"))
    return found.select("doc_id", "lang", "f.m.leaf", "f.m.subroot", "f.m.root", "f.m.proof", "f.folded_root",
                        F.coalesce(F.col("f.folded_root") == F.col("f.m.root"), F.lit(False)).alias("verified"))
