"""Suffix order of a text by two-stage sorting, as deep as repeats of a given length need."""

from __future__ import annotations

import numpy as np

_PAD = 64


def _words(text: np.ndarray) -> np.ndarray:
    """At each place the next eight bytes as one number that sorts like them; zeros follow the text."""
    word = np.append(text, np.zeros(_PAD + 8, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):
        word[:-step] = (word[:-step] << np.uint64(8 * step)) | word[step:]
    return word[:len(text) + _PAD]


def _sort_directly(word: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """``at`` in the order of the suffixes that start there, compared over at least ``depth`` bytes."""
    last = len(word) - 1
    at = at[np.argsort(word[at], kind="stable")]
    key = word[at]
    new = np.append(True, key[1:] != key[:-1])[:len(at)]
    for step in range(8, depth, 8):
        group = np.cumsum(new) - 1
        tied = np.flatnonzero(np.bincount(group)[group] > 1) if len(at) else at
        if not len(tied):
            break
        key = word[np.minimum(at[tied] + step, last)]
        order = np.lexsort((key, group[tied]))
        at[tied], key = at[tied][order], key[order]
        new[tied[1:]] |= key[1:] != key[:-1]
    return at


def suffix_order(text: np.ndarray, depth: int, word: np.ndarray | None = None) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes), ordered by their first ``depth`` bytes or more.

    Only suffixes smaller than their successor are sorted.  The others follow
    from them: buckets of equal first bytes are scanned in ascending order, and
    each suffix found puts its predecessor next in that one's bucket.
    """
    n = len(text)
    if not n:
        return np.arange(0)
    word = _words(text) if word is None else word
    ends = np.flatnonzero(np.append(text[1:] != text[:-1], True))  # last place of each run of equal bytes
    rises = np.append(text[ends[1:]] > text[ends[:-1]], False)
    smaller = np.repeat(rises, np.diff(np.append(-1, ends)))
    direct = _sort_directly(word, np.flatnonzero(smaller), depth)
    edges = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []

    def before(found: np.ndarray) -> np.ndarray:
        prior = found[found > 0] - 1
        return prior[~smaller[prior]]

    for byte in range(256):
        induced = []
        level = np.concatenate(waiting[byte]) if waiting[byte] else np.arange(0)
        while len(level):
            induced.append(level)
            prior = before(level)
            level = prior[text[prior] == byte]
        bucket = np.concatenate([*induced, direct[edges[byte]:edges[byte + 1]]])
        waiting[byte] = []
        if not len(bucket):
            continue
        out.append(bucket)
        prior = before(bucket)
        prior = prior[text[prior] > byte]
        first = text[prior]
        order = np.argsort(first, kind="stable")
        cut = np.flatnonzero(np.diff(first[order])) + 1
        for part in np.split(prior[order], cut) if len(prior) else ():
            waiting[text[part[0]]].append(part)
    return np.concatenate(out)


def repeats(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` (a mask) in suffix order, and where a new string of ``length`` bytes begins among them."""
    word = _words(text)
    order = suffix_order(text, length, word)
    order = order[starts[order]]
    a, b = order[:-1], order[1:]
    same = np.ones(len(a), bool)
    # Adjacent common prefixes, eight bytes at a time as far as the length that counts.
    for step in [*range(0, length - 8, 8), length - 8]:
        left = np.flatnonzero(same)
        same[left] = word[a[left] + step] == word[b[left] + step]
    return order, np.append(True, ~same)[:len(order)]
