"""A small bidirectional recurrent text classifier in numpy: characters make words, words make windows.

Characters run through gated recurrent units in both directions; attention
pools their states into one vector for each word, to which a vector of the
word itself is added.  Words run through a second such layer, pooled in the
same way into one score for each window of words.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Words in a window.
WINDOW = 64
#: Characters of one input word at most; longer words go in as several.
LONGEST = 20
_CHARS, _CHAR_SIZE, _CHAR_UNITS = 1024, 12, 12
_WORDS, _WORD_SIZE, _UNITS = 1 << 13, 12, 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def inputs(text: str | None) -> list[str]:
    """The input words of a text: lower case, split at white space, long ones cut into pieces."""
    words = (text or "").lower().split()
    if words and len(max(words, key=len)) > LONGEST:
        words = [w[i:i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]
    return words


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters by place and word, their number, and the words' own places in the table of words."""
    lengths = np.array([len(w) for w in words])
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4") % _CHARS
    codes = np.zeros((lengths.max(), len(words)), np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    codes[np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths), owner] = flat
    return codes, lengths, np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) % _WORDS for w in words])


def _apart(columns: np.ndarray, units: int) -> np.ndarray:
    """``columns(row, gate and unit)`` as ``(gate, row, unit)``, so that each gate is worked out in one piece of memory."""
    return np.ascontiguousarray(columns.reshape(len(columns), -1, units).swapaxes(0, 1))


class _Layer:
    """Gated recurrent units over sequences of rows of a table, in both directions, pooled by attention.

    The table ``(gate, row, unit)`` holds the inputs' share of all gates, first
    those of the way on, then those of the way back.  It may be far larger than
    what one call looks up, so it is never copied.  Sequences stand in columns,
    longest first, so that each step works on the first few of them alone.
    """

    def __init__(self, weights: dict[str, np.ndarray], name: str):
        self.weights, self.name = weights, name

    def forward(self, table: np.ndarray, ids: np.ndarray, lengths: np.ndarray, keep: bool = False) -> np.ndarray:
        """One vector for each sequence of ``ids(place, sequence)``."""
        w, name = self.weights, self.name
        units = w[f"{name}_on"].shape[0]
        places, count = ids.shape
        live = np.searchsorted(-lengths, -np.arange(places), side="left").tolist()
        states, kept = np.zeros((places, count, 2 * units), np.float32), {}
        for side, way in enumerate(("on", "back")):
            u, h = _apart(w[f"{name}_{way}"], units), np.zeros((count, units), np.float32)
            shares = table[side * 3:(side + 1) * 3]
            for t in range(places) if not side else range(places - 1, -1, -1):
                n = live[t]
                before, share = h[:n], shares.take(ids[t, :n], axis=1)
                own = before @ u
                share[:2] += own[:2]
                update, reset = _sigmoid(share[:2])
                new = np.tanh(share[2] + reset * own[2])
                if keep:
                    kept[way, t] = before.copy(), update, reset, own[2], new
                before -= new
                before *= update
                before += new
                states[t, :n, side * units:(side + 1) * units] = before
        score = np.where(np.arange(places)[:, None] < lengths, states @ w[f"{name}_look"], np.float32(-1e9))
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (states * share[:, :, None]).sum(axis=0)
        if keep:
            self.kept = kept, states, share, live, pooled, ids, table.shape[1]
        return pooled

    def backward(self, slope: np.ndarray, slopes: dict[str, np.ndarray]) -> np.ndarray:
        """Slopes of the table as ``(row, gate and unit)``, from those of the pooled vectors; adds those of the layer's weights to ``slopes``."""
        w, name = self.weights, self.name
        kept, states, share, live, pooled, ids, rows = self.kept
        units = w[f"{name}_on"].shape[0]
        look = share * ((states * slope).sum(axis=2) - (pooled * slope).sum(axis=1))
        slopes[f"{name}_look"] = look.ravel() @ states.reshape(-1, 2 * units)
        below = share[:, :, None] * slope + look[:, :, None] * w[f"{name}_look"]
        starts = np.append(0, np.cumsum(live))
        found = np.empty((starts[-1], 6 * units), np.float32)
        for side, way in enumerate(("on", "back")):
            u, total = w[f"{name}_{way}"], np.zeros_like(w[f"{name}_{way}"])
            flow = np.zeros((ids.shape[1], units), np.float32)
            for t in range(len(live) - 1, -1, -1) if not side else range(len(live)):
                n = live[t]
                h, update, reset, own, new = kept[way, t]
                step = flow[:n] + below[t, :n, side * units:(side + 1) * units]
                inner = step * (1 - update) * (1 - new * new)
                mine = np.concatenate([step * (h - new) * update * (1 - update), inner * own * reset * (1 - reset), inner], axis=1)
                found[starts[t]:starts[t + 1], side * 3 * units:(side + 1) * 3 * units] = mine
                mine[:, 2 * units:] *= reset
                total += h.T @ mine
                flow[:n] = step * update + mine @ u.T
            slopes[f"{name}_{way}"] = total
        return _summed(np.concatenate([ids[t, :n] for t, n in enumerate(live)]), found, rows)


def _summed(ids: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """A table whose row ``i`` is the sum of the values with that id."""
    order = np.argsort(ids, kind="stable")
    found, starts = np.unique(ids[order], return_index=True)
    table = np.zeros((rows, values.shape[1]), np.float32)
    table[found] = np.add.reduceat(values[order], starts)
    return table


class Classifier:
    """Scores windows of words; all state is in ``weights``."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None, seed: int = 0):
        if weights is None:
            draw = np.random.default_rng(seed)
            shapes = {"chars": (_CHARS, _CHAR_SIZE), "char_in": (_CHAR_SIZE, 6 * _CHAR_UNITS), "char_bias": (6 * _CHAR_UNITS,),
                      "char_on": (_CHAR_UNITS, 3 * _CHAR_UNITS), "char_back": (_CHAR_UNITS, 3 * _CHAR_UNITS), "char_look": (2 * _CHAR_UNITS,),
                      "words": (_WORDS, _WORD_SIZE), "word_in": (2 * _CHAR_UNITS + _WORD_SIZE, 6 * _UNITS), "word_bias": (6 * _UNITS,),
                      "word_on": (_UNITS, 3 * _UNITS), "word_back": (_UNITS, 3 * _UNITS), "word_look": (2 * _UNITS,), "out": (2 * _UNITS + 1,)}
            scale = {"chars": 0.5, "words": 0.1, "char_bias": 0, "word_bias": 0}
            weights = {k: (draw.standard_normal(s) * scale.get(k, s[0] ** -0.5)).astype(np.float32) for k, s in shapes.items()}
        self.weights = weights
        self.char, self.word = _Layer(weights, "char"), _Layer(weights, "word")

    def project(self, words: list[str], keep: bool = False) -> np.ndarray:
        """Each word's share of the second layer's gates, as ``(gate, word, unit)``, whatever stands around it; ``words`` go longest first."""
        w = self.weights
        codes, lengths, own = _codes(words)
        table = _apart(w["chars"] @ w["char_in"] + w["char_bias"], _CHAR_UNITS)
        both = np.concatenate([self.char.forward(table, codes, lengths, keep), w["words"][own]], axis=1)
        if keep:
            self.kept = own, both
        return _apart(both @ w["word_in"] + w["word_bias"], _UNITS)

    def windows(self, projected: np.ndarray, places: np.ndarray, lengths: np.ndarray, keep: bool = False) -> np.ndarray:
        """Log odds of each window, longest first; ``places(place, window)`` are words of ``projected``."""
        pooled = self.word.forward(projected, places, lengths, keep)
        if keep:
            self.pooled = pooled
        return pooled @ self.weights["out"][:-1] + self.weights["out"][-1]

    def slopes(self, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of all weights from those of the windows' log odds, after calls with ``keep``."""
        w, found = self.weights, {}
        own, both = self.kept
        found["out"] = np.append(slope @ self.pooled, slope.sum()).astype(np.float32)
        gates = self.word.backward(slope[:, None] * w["out"][:-1], found)
        found["word_in"], found["word_bias"] = both.T @ gates, gates.sum(axis=0)
        below = gates @ w["word_in"].T
        found["words"] = _summed(own, below[:, 2 * _CHAR_UNITS:], _WORDS)
        table = self.char.backward(below[:, :2 * _CHAR_UNITS], found)
        found["chars"], found["char_in"], found["char_bias"] = table @ w["char_in"].T, w["chars"].T @ table, table.sum(axis=0)
        return found


class Scorer:
    """Scores every window of whole texts; words seen before aren't worked out again."""

    def __init__(self, model: Classifier, remembered: int = 150_000):
        self.model, self.remembered = model, remembered
        self.known: dict[str, int] = {}
        self.rows = np.empty((6, 0, _UNITS), np.float32)

    def _ids(self, words: list[str]) -> np.ndarray:
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > self.remembered:
            self.known.clear()
            new = set(words)
        ordered, start = sorted(new, key=len, reverse=True), len(self.known)
        if start + len(new) > self.rows.shape[1]:
            self.rows = np.concatenate([self.rows[:, :start], np.empty((6, start // 2 + len(new), _UNITS), np.float32)], axis=1)
        for i in range(0, len(ordered), 4096):
            part = ordered[i:i + 4096]
            self.rows[:, start + i:start + i + len(part)] = self.model.project(part)
        self.known.update(zip(ordered, range(start, start + len(ordered))))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def odds(self, texts: list[list[str]], step: int) -> list[np.ndarray]:
        """Log odds of each text's windows, which start every ``step`` words."""
        ids = self._ids([w for text in texts for w in text])
        starts, owner, lengths, at = [], [], [], 0
        for i, text in enumerate(texts):
            if text:
                found = cut(len(text), step)
                starts += [at + x for x in found]
                owner += [i] * len(found)
                lengths += [min(WINDOW, len(text))] * len(found)
            at += len(text)
        begin, size = np.array(starts, np.int64), np.array(lengths, np.int64)
        order, found = np.argsort(-size, kind="stable"), np.empty(len(begin), np.float32)
        for i in range(0, len(order), 1024):
            part = order[i:i + 1024]
            reach = np.arange(size[part[0]])[:, None]
            found[part] = self.model.windows(self.rows, ids[np.minimum(begin[part] + reach, len(ids) - 1)], size[part])
        return np.split(found, np.searchsorted(owner, np.arange(1, len(texts))))


def cut(length: int, step: int) -> list[int]:
    """Where the windows of a text of ``length`` words start; together they cover it."""
    return [*range(0, max(1, length - WINDOW), step), max(0, length - WINDOW)] if length > WINDOW else [0]


def train(texts: list[list[str]], labels: np.ndarray, steps: int = 350, batch: int = 48, rate: float = 0.01, seed: int = 0) -> Classifier:
    """A classifier for lists of input words with labels 0 and 1, after ``steps`` batches.

    The odds of a text's windows are added up, so that one telling window is
    enough and nothing needs to be known about where the label comes from.
    """
    model, draw = Classifier(seed=seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    usable, done = np.array([i for i, t in enumerate(texts) if t], np.int64), 0
    while len(usable) and done < steps:
        order = draw.permutation(usable)
        for at in range(0, len(order), batch)[:steps - done]:
            rows = order[at:at + batch]
            dense = {w: i for i, w in enumerate(sorted({w for i in rows for w in texts[i]}, key=len, reverse=True))}
            parts = [(k, texts[i][at:at + WINDOW]) for k, i in enumerate(rows) for at in cut(len(texts[i]), WINDOW)]
            parts.sort(key=lambda part: -len(part[1]))
            owner, lengths = np.array([k for k, _ in parts]), np.array([len(p) for _, p in parts])
            places = np.zeros((lengths.max(), len(parts)), np.int64)
            for j, (_, part) in enumerate(parts):
                places[:len(part), j] = [dense[w] for w in part]
            odds = model.windows(model.project(list(dense), True), places, lengths, True).astype(np.float64)
            odds = np.clip(odds, -30, 30)
            summed = np.bincount(owner, np.exp(odds), len(rows))
            chance = summed / (1 + summed)
            slope = ((chance - labels[rows])[owner] * np.exp(odds) / summed[owner] / len(rows)).astype(np.float32)
            found, done = model.slopes(slope), done + 1
            size = np.sqrt(sum(float((g * g).sum()) for g in found.values()))
            pace = rate * min(1, done / 20) * (1 - 0.9 * done / steps)
            for k, w in model.weights.items():
                g = found[k] * min(1.0, 1 / max(size, 1e-9))
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                w -= pace * (first[k] / (1 - 0.9 ** done)) / (np.sqrt(second[k] / (1 - 0.99 ** done)) + 1e-6)
    return model
