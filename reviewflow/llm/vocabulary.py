"""Token ids of whole texts, with the ids of repeated words looked up instead of computed again."""

from __future__ import annotations

import base64
import os
import re
import sys
import types
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np

#: How the byte-level vocabulary splits text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A string that the vocabularies read as one token wherever it stands.
_END = "<|endoftext|>"
#: A space between white space: here a text can't be cut before the space without changing its tokens.
_BOUND = re.compile(r"\s (?:\s|\Z)")


#: Words remembered at most; then remembering starts anew, which costs time but changes nothing.
_REMEMBERED = 400_000


def _ranks(ranks_file: str) -> dict[bytes, int]:
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def kept(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once for each Python worker and kept for its later tasks."""
    shelf = sys.modules.setdefault("_kept_encoders", types.ModuleType("_kept_encoders"))
    if not hasattr(shelf, name):
        setattr(shelf, name, make())
    return getattr(shelf, name)


def byte_level_encoder(ranks_file: str) -> Callable[[str], np.ndarray]:
    """Text to unsigned 32-bit ids under a byte-level vocabulary given as a file of token ranks.

    Merges never cross a space, so a text is cut before each space, and only
    words not seen before are encoded, all of a text's in one call.  The name
    of the token after the last rank stands for that token.
    """
    import tiktoken

    ranks = _ranks(ranks_file)
    plain = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    opens = np.zeros(max(ranks.values()) + 1, bool)
    opens[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
    known: dict[str, bytes] = {}

    def whole(text: str) -> bytes:
        return array("I", plain(text)).tobytes()

    def learn(words: set[str]) -> None:
        if len(known) + len(words) > _REMEMBERED:
            known.clear()
        inner = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        ids = whole(" " + " ".join(inner)) if inner else b""
        at = (np.flatnonzero(opens[np.frombuffer(ids, "<u4")]) * 4).tolist()
        if len(at) == len(inner):
            known.update(zip(inner, [ids[a:b] for a, b in zip(at, at[1:] + [len(ids)])]))
        for word in words.difference(inner) if len(at) == len(inner) else words:
            known[word] = whole(" " + word)

    end = np.array([max(ranks.values()) + 1], "<u4")

    def encode(text: str) -> np.ndarray:
        if _END in text:
            first, *others = map(encode, text.split(_END))
            return np.concatenate([first, *[x for part in others for x in (end, part)]])
        if _BOUND.search(text):
            return np.frombuffer(whole(text), "<u4")
        first, *rest = text.split(" ")
        if new := set(rest).difference(known):
            learn(new if len(known) + len(new) <= _REMEMBERED else set(rest))
        return np.frombuffer(whole(first) + b"".join(map(known.__getitem__, rest)), "<u4")

    return encode


def sentence_ends(ranks_file: str) -> np.ndarray:
    """For each id of the vocabulary, whether its token ends a sentence or a line."""
    tokens = {rank: token for token, rank in _ranks(ranks_file).items()}
    ends = np.zeros(max(tokens) + 2, bool)
    ends[[i for i, t in tokens.items() if t.endswith((b".", b"!", b"?", b"\n"))]] = True
    return ends


def word_level_encoder(vocabulary_file: str) -> Callable[[str], bytes]:
    """Text to ids under a vocabulary that drops white space, as little-endian unsigned 16- or 32-bit numbers.

    No token reaches over white space, so words are encoded one by one, each
    distinct word once.  Strings that name special tokens stand for these.
    """
    import regex
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    tokenizer = Tokenizer.from_file(vocabulary_file)
    kind = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
    parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
    closes = np.zeros(tokenizer.get_vocab_size(), bool)
    closes[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    special = {t.content: array(kind, [i]).tobytes() for i, t in tokenizer.get_added_tokens_decoder().items()}
    around = regex.compile(f"({'|'.join(map(regex.escape, special))})").split if special else None
    known: dict[bytes, bytes] = {}
    cores: dict[str, bytes] = {}

    def learn(words: set[bytes]) -> None:
        if len(known) + len(words) > _REMEMBERED:
            known.clear()
        if len(cores) > _REMEMBERED:
            cores.clear()
        split = {w: [t] if (t := w.decode()).isalpha() else parts(t) for w in words}
        new = list({p for found in split.values() for p in found}.difference(cores))
        # One call for all: each part ends with a token that only ends words.
        ids = array(kind, tokenizer.encode(" ".join(new), add_special_tokens=False).ids)
        ends = (np.flatnonzero(closes[np.frombuffer(ids, f"u{ids.itemsize}")]) + 1).tolist()
        if len(ends) == len(new):
            ids, size = ids.tobytes(), ids.itemsize
            cores.update(zip(new, [ids[a * size:b * size] for a, b in zip([0, *ends], ends)]))
        else:
            for core, made in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                cores[core] = array(kind, made.ids).tobytes()
        for word, found in split.items():
            known[word] = b"".join([cores[p] for p in found])

    def encode(text: str) -> bytes:
        if special and "<" in text and len(found := around(text)) > 1:
            return b"".join([special[part] if i & 1 else encode(part) for i, part in enumerate(found)])
        # The vocabulary lowers each character by itself, so a final sigma is like any other.
        words = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().encode().split()
        if new := set(words).difference(known):
            learn(new if len(known) + len(new) <= _REMEMBERED else set(words))
        return b"".join(map(known.__getitem__, words))

    encode.width = 2 if kind == "H" else 4
    return encode
