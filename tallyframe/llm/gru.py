"""A small gated recurrent language model with a class-factored softmax, in NumPy."""

from __future__ import annotations

import numpy as np

HIDDEN = 32
#: Documents or text streams trained side by side, and steps back in time that a gradient takes.
STREAMS, WINDOW = 64, 24
#: Documents scored side by side, and words scored by the output layer at once.
SIDE_BY_SIDE, FLUSH = 1024, 16_384


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Changes ``x`` in place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _log_chance(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Log of the softmax of ``x`` at one column of each row. Changes ``x`` in place."""
    x -= x.max(axis=-1, keepdims=True)
    found = x[np.arange(len(x)), column]
    np.exp(x, out=x)
    return found - np.log(x @ np.ones(x.shape[1], x.dtype))


def _softmax(x: np.ndarray) -> np.ndarray:
    """Changes ``x`` in place."""
    x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


class GatedModel:
    """Predicts the class of the next symbol, and within a class of single words the word.

    Symbols 0 to ``n_words`` - 1 are words, ``width`` to a class. Each further
    symbol is a class of its own, whose members the caller tells apart.
    Symbol 0 ends a document; before it the state is empty.
    """

    def __init__(self, symbol_counts: np.ndarray, n_words: int, width: int, seed: int = 0) -> None:
        make = np.random.default_rng(seed)
        symbols = len(symbol_counts)
        self.n_words, self.width = n_words, width
        self.n_word_classes = n_words // width
        self.classes = np.concatenate([np.arange(n_words) // width, self.n_word_classes + np.arange(symbols - n_words)])
        counts = symbol_counts + 0.5
        sums = np.bincount(self.classes, counts)

        def small(*shape: int) -> np.ndarray:
            return (make.standard_normal(shape) * 0.1).astype(np.float32)

        self.weights = {
            "input": small(symbols, 3 * HIDDEN),
            "state": small(HIDDEN, 3 * HIDDEN),
            "class": small(HIDDEN, len(sums)),
            "class_bias": np.log(sums / sums.sum()).astype(np.float32),
            "word": small(self.n_word_classes, HIDDEN, width),
            "word_bias": np.log(counts[:n_words] / sums[self.classes[:n_words]]).astype(np.float32).reshape(-1, width),
        }

    def _step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        fresh, back = self.weights["input"][symbols], state @ self.weights["state"]
        gates = _sigmoid(fresh[:, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(fresh[:, 2 * HIDDEN :] + reset * back[:, 2 * HIDDEN :])
        return new + keep * (state - new), keep, reset, new, back[:, 2 * HIDDEN :]

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.reshape(-1) for w in self.weights.values()])

    def set_flat(self, row: np.ndarray) -> None:
        """Take over weights that ``flat`` gave."""
        at = 0
        for k, w in self.weights.items():
            self.weights[k] = row[at : at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def train(
        self,
        text: np.ndarray,
        begin: float = 0.0,
        end: float = 1.0,
        passes: int | None = None,
        width: int = STREAMS,
        rate: float = 4e-3,
    ) -> None:
        """Fit by truncated back-propagation on symbols of whole documents, each closed by symbol 0.

        Without ``passes`` the text is read twice, and a short one more often, up
        to ten times. The rate falls as training goes on; ``begin`` and ``end``
        say which part of the whole training this call is. ``width`` streams are
        trained side by side. The last one is
        filled up from the start of the text, so no word is left out.
        """
        width = min(width, max(len(text) // 2, 1))
        steps = -(-len(text) // width)
        if steps < 2:
            return
        streams = np.resize(text, steps * width).reshape(width, steps).T
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        windows = -(-(steps - 1) // WINDOW)
        passes = passes or min(10, max(2, 400 // windows))
        done, total = 0, passes * windows
        for _ in range(passes):
            state = np.zeros((width, HIDDEN), np.float32)
            for at in range(0, steps - 1, WINDOW):
                seen, ahead = streams[at : at + WINDOW], streams[at + 1 : at + WINDOW + 1]
                slopes, state = self._slopes(seen[: len(ahead)], ahead, state)
                done += 1
                speed = rate * (1 - 0.9 * (begin + (end - begin) * done / total))
                for k, slope in slopes.items():
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.01 * (slope * slope - second[k])
                    scale = np.sqrt(second[k] / (1 - 0.99**done)) + 1e-6
                    self.weights[k] -= (speed / (1 - 0.9**done)) * first[k] / scale

    def _slopes(self, seen: np.ndarray, ahead: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of one window's loss, and the state to carry on."""
        w = self.weights
        kept = []
        for symbols in seen:
            state = state * (symbols != 0)[:, None]
            after, *inner = self._step(symbols, state)
            kept.append((state, *inner))
            state = after
            kept[-1] += (after,)
        out = np.stack([k[-1] for k in kept]).reshape(-1, HIDDEN)
        target = ahead.reshape(-1)
        n = np.float32(len(target))
        slopes = {}
        wrong = _softmax(out @ w["class"] + w["class_bias"])
        wrong[np.arange(len(target)), self.classes[target]] -= 1
        wrong /= n
        slopes["class"], slopes["class_bias"] = out.T @ wrong, wrong.sum(axis=0)
        back = wrong @ w["class"].T
        slopes["word"], slopes["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
        for group, rows in self._by_class(target):
            wrong = _softmax(out[rows] @ w["word"][group] + w["word_bias"][group])
            wrong[np.arange(len(rows)), target[rows] % self.width] -= 1
            wrong /= n
            slopes["word"][group], slopes["word_bias"][group] = out[rows].T @ wrong, wrong.sum(axis=0)
            back[rows] += wrong @ w["word"][group].T
        back = back.reshape(len(seen), -1, HIDDEN)
        raw = np.empty((*seen.shape, 3 * HIDDEN), np.float32)
        later = np.zeros_like(state)
        for t in range(len(seen) - 1, -1, -1):
            before, keep, reset, new, old, _ = kept[t]
            slope = back[t] + later
            inner = slope * (1 - keep) * (1 - new * new)
            raw[t, :, :HIDDEN] = slope * (before - new) * keep * (1 - keep)
            raw[t, :, HIDDEN : 2 * HIDDEN] = inner * old * reset * (1 - reset)
            raw[t, :, 2 * HIDDEN :] = inner * reset
            later = (slope * keep + raw[t] @ w["state"].T) * (seen[t] != 0)[:, None]
            kept[t] = before, inner
        befores, inners = (np.stack(x).reshape(-1, HIDDEN) for x in zip(*kept, strict=True))
        raw = raw.reshape(-1, 3 * HIDDEN)
        slopes["state"] = befores.T @ raw
        raw[:, 2 * HIDDEN :] = inners
        slopes["input"] = self._sum_by_symbol(seen.reshape(-1), raw)
        size = np.sqrt(sum(float((s * s).sum()) for s in slopes.values()))
        return {k: s * np.float32(min(1, 1 / (size + 1e-9))) for k, s in slopes.items()}, state

    def _sum_by_symbol(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Add up the rows of each symbol."""
        out = np.zeros_like(self.weights["input"])
        order = np.argsort(symbols, kind="stable")
        found = symbols[order]
        starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        out[found[starts]] = np.add.reduceat(rows[order], starts, axis=0)
        return out

    def _by_class(self, target: np.ndarray):
        """The classes of single words among the targets, each with the places of its words."""
        places = np.flatnonzero(target < self.n_words)
        group = target[places] // self.width
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(self.n_word_classes + 1))
        for c in np.flatnonzero(np.diff(cuts)):
            yield c, places[order[cuts[c] : cuts[c + 1]]]

    def _log_chances(self, out: np.ndarray, target: np.ndarray) -> np.ndarray:
        w = self.weights
        scores = out @ w["class"]
        scores += w["class_bias"]
        found = _log_chance(scores, self.classes[target]).astype(np.float64)
        for group, rows in self._by_class(target):
            scores = out[rows] @ w["word"][group]
            scores += w["word_bias"][group]
            found[rows] += _log_chance(scores, target[rows] % self.width)
        return found

    def score(self, text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log of the chance of each document's symbols.

        ``text`` holds the documents one after another, each closed by symbol 0.
        ``SIDE_BY_SIDE`` documents of similar length go forward together, a symbol at a
        time, and each carries its state from its first symbol to its last.
        """
        total = np.zeros(len(lengths))
        order = np.argsort(-lengths, kind="stable")
        starts = np.cumsum(lengths) - lengths
        for at in range(0, len(order), SIDE_BY_SIDE):
            own = order[at : at + SIDE_BY_SIDE]
            total[own] = self._score_sorted(text, starts[own], lengths[own])
        return total

    def _score_sorted(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        total = np.zeros(len(lengths))
        state = np.zeros((len(lengths), HIDDEN), np.float32)
        symbols = np.zeros(len(lengths), text.dtype)
        rows = np.arange(len(lengths))
        waiting, size = [], 0
        for t in range(int(lengths[0])):
            active = int(np.searchsorted(-lengths, -t, side="left"))
            state = self._step(symbols[:active], state[:active])[0]
            symbols = text[starts[:active] + t]
            waiting.append((state, symbols, rows[:active]))
            size += active
            if size >= FLUSH or t == lengths[0] - 1:
                out, target, owner = (np.concatenate(x) for x in zip(*waiting, strict=True))
                total += np.bincount(owner, self._log_chances(out, target), minlength=len(total))
                waiting, size = [], 0
        return total
