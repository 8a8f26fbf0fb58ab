"""Character-level span tagger: a bidirectional LSTM under a CRF, in numpy.

Every character becomes one of a few classes (letter, digit, each ASCII sign),
so the tagger learns shapes, not words. Long texts are read in overlapping
windows; their scores are averaged and one best path is decoded over the whole
stretch, so a span cut by a window's edge still comes out in one piece.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SIGNS = " \n.,:;@+-_()/%#*|\"'=<>[]{}!?&$~^\\`"
CLASSES = len(SIGNS) + 5  # padding, lower-case, upper-case, digit, signs, anything else
WINDOW, STRIDE = 64, 32
_ASCII = np.full(256, CLASSES - 1, dtype=np.uint8)
for _c in range(128):
    _ASCII[_c] = (1 if chr(_c).islower() else 2 if chr(_c).isupper() else 3 if chr(_c).isdigit()
                  else 4 + SIGNS.index(chr(_c)) if chr(_c) in SIGNS else CLASSES - 1)
_ASCII[255] = 1  # letters beyond ASCII


def char_classes(text: str) -> np.ndarray:
    """Class number of every character; characters beyond ASCII count as lower-case letters."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return _ASCII[np.where(points < 128, points, 255)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SpanTagger:
    """Tags characters with ``kinds`` or nothing (tag 0)."""

    def __init__(self, kinds: Sequence[str], hidden: int = 12, seed: int = 5):
        self.kinds, self.hidden = tuple(kinds), hidden
        rng, tags = np.random.default_rng(seed), len(kinds) + 1
        draw = lambda *shape: rng.normal(0, 0.3, shape)
        self.p = {"out": draw(2 * hidden, tags), "out_b": np.zeros(tags), "next": np.zeros((tags, tags))}
        for way in "fb":
            self.p |= {f"{way}_in": draw(CLASSES, 4 * hidden), f"{way}_h": draw(hidden, 4 * hidden)}
            self.p[f"{way}_in"][:, hidden:2 * hidden] += 0.5  # remember by default

    def _run(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, window, hidden) of one direction over classes (window, time)."""
        n, steps, hid = *x.shape, self.hidden
        h, c, out = np.zeros((n, hid)), np.zeros((n, hid)), np.empty((steps, n, hid))
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            gates = self.p[f"{way}_in"][x[:, t]] + h @ self.p[f"{way}_h"]
            s, g = _sigmoid(gates[:, :3 * hid]), np.tanh(gates[:, 3 * hid:])
            i, f, o = s[:, :hid], s[:, hid:2 * hid], s[:, 2 * hid:]
            last_h, last_c = h, c
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            out[t] = h
            if keep is not None:
                keep.append((t, i, f, o, g, last_h, last_c, squashed))
        return out

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores (time, window, tag)."""
        return np.concatenate([self._run(x, "f"), self._run(x, "b")], axis=2) @ self.p["out"] + self.p["out_b"]

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of tags ``y`` (window, time)."""
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._run(x, way, kept[way]) for way in "fb"], axis=2)
        e, move = states @ self.p["out"] + self.p["out_b"], self.p["next"]
        steps, n, tags = e.shape
        ahead, back = np.empty_like(e), np.zeros_like(e)
        ahead[0] = e[0]
        for t in range(1, steps):
            ahead[t] = e[t] + _logsumexp(ahead[t - 1][:, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = _logsumexp(move + (e[t + 1] + back[t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[-1], 1)
        one = np.eye(tags)[y.T]
        d_e = (np.exp(ahead + back - total[None, :, None]) - one) / n
        pairs = np.exp(ahead[:-1, :, :, None] + move + (e[1:] + back[1:])[:, :, None, :] - total[None, :, None, None])
        grads = {"next": (pairs.sum((0, 1)) - np.einsum("tna,tnb->ab", one[:-1], one[1:])) / n,
                 "out": np.einsum("tnh,tnk->hk", states, d_e), "out_b": d_e.sum((0, 1))}
        d_states = d_e @ self.p["out"].T
        for way, part in (("f", d_states[:, :, :self.hidden]), ("b", d_states[:, :, self.hidden:])):
            d_in, d_h = np.zeros_like(self.p[f"{way}_in"]), np.zeros_like(self.p[f"{way}_h"])
            dh, dc = np.zeros((n, self.hidden)), np.zeros((n, self.hidden))
            for t, i, f, o, g, last_h, last_c, squashed in reversed(kept[way]):
                dh = dh + part[t]
                dc = dc + dh * o * (1 - squashed ** 2)
                d_gates = np.concatenate([dc * g * i * (1 - i), dc * last_c * f * (1 - f), dh * squashed * o * (1 - o),
                                          dc * i * (1 - g ** 2)], axis=1)
                np.add.at(d_in, x[:, t], d_gates)
                d_h += last_h.T @ d_gates
                dh, dc = d_gates @ self.p[f"{way}_h"].T, dc * f
            grads |= {f"{way}_in": d_in, f"{way}_h": d_h}
        return grads

    def train(self, texts: Sequence[str], spans: Sequence[Sequence[tuple[str, int, int]]], epochs: int = 8,
              batch: int = 64, rate: float = 0.02, seed: int = 11) -> SpanTagger:
        """Learn from texts with labelled spans ``(kind, start, end)``, by Adam steps over windows."""
        xs, ys = [], []
        for text, labelled in zip(texts, spans):
            x, y = char_classes(text), np.zeros(len(text), dtype=np.int64)
            for kind, start, end in labelled:
                y[start:end] = self.kinds.index(kind) + 1
            for at in range(0, max(1, len(text) - STRIDE), STRIDE):
                xs.append(np.pad(x[at:at + WINDOW], (0, max(0, WINDOW - len(x[at:at + WINDOW])))))
                ys.append(np.pad(y[at:at + WINDOW], (0, max(0, WINDOW - len(y[at:at + WINDOW])))))
        x, y, order = np.array(xs), np.array(ys), np.random.default_rng(seed)
        mean, square, step = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2)), None, 0
        mean, square = mean
        for epoch in range(epochs):
            for some in np.array_split(order.permutation(len(x)), max(1, len(x) // batch)):
                step += 1
                for k, g in self._gradients(x[some], y[some]).items():
                    g = np.clip(g, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.p[k] -= (rate * (1 - epoch / epochs) * mean[k] / (1 - 0.9 ** step)
                                  / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8))
        return self

    def _best_path(self, e: np.ndarray) -> np.ndarray:
        """Most likely tags of scores (time, stretch, tag)."""
        steps, n, _ = e.shape
        best, came = e[0], np.zeros(e.shape, dtype=np.int8)
        for t in range(1, steps):
            options = best[:, :, None] + self.p["next"]
            came[t] = options.argmax(1)
            best = options.max(1) + e[t]
        tags = np.empty((steps, n), dtype=np.int64)
        tags[-1] = best.argmax(1)
        for t in range(steps - 1, 0, -1):
            tags[t - 1] = came[t][np.arange(n), tags[t]]
        return tags

    def find(self, stretches: Sequence[str], most_windows: int = 2048) -> list[list[tuple[str, int, int]]]:
        """Spans ``(kind, start, end)`` of every stretch; each is decoded as a whole."""
        found: list[list[tuple[str, int, int]]] = [[] for _ in stretches]
        windows = [max(1, -(-(len(s) - STRIDE) // STRIDE)) for s in stretches]
        order = sorted(range(len(stretches)), key=lambda i: windows[i])
        while order:  # stretches with equally many windows go together
            take = 1
            while take < len(order) and windows[order[take]] == windows[order[0]] and (take + 1) * windows[order[0]] <= most_windows:
                take += 1
            some, order = order[:take], order[take:]
            count, size = windows[some[0]], (windows[some[0]] + 1) * STRIDE
            x = np.zeros((take, size), dtype=np.uint8)
            for row, i in enumerate(some):
                x[row, :len(stretches[i])] = char_classes(stretches[i])
            e, seen = np.zeros((size, take, len(self.kinds) + 1)), np.zeros((size, 1, 1))
            for first in range(0, count, max(1, most_windows // take)):
                at = range(first, min(count, first + max(1, most_windows // take)))
                cut = np.concatenate([x[:, k * STRIDE:k * STRIDE + WINDOW] for k in at])
                scores = self.scores(cut).reshape(WINDOW, len(at), take, -1)
                for j, k in enumerate(at):
                    e[k * STRIDE:k * STRIDE + WINDOW] += scores[:, j]
                    seen[k * STRIDE:k * STRIDE + WINDOW] += 1
            tags = self._best_path(e / seen)
            for row, i in enumerate(some):
                line = np.concatenate([[0], tags[:len(stretches[i]), row], [0]])
                edges = np.flatnonzero(line[1:] != line[:-1])
                found[i] = [(self.kinds[line[a + 1] - 1], int(a), int(b)) for a, b in zip(edges, edges[1:]) if line[a + 1]]
        return found
