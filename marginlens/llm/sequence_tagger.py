"""A bidirectional LSTM with CRF transitions, in numpy.

Rows are windows of small whole numbers (characters by class) of one length; the
tagger gives each place the tag that makes the whole row likeliest.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SequenceTagger:
    """`parameters`: for each direction inputs (class, 4 units), recurrent weights and output weights; then CRF."""

    def __init__(self, classes: int, tags: int, units: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.tags, self.units = tags, units
        self.parameters = {"bias": np.zeros(tags), "crf": np.zeros((tags, tags))}
        for way in "fb":
            self.parameters[f"in_{way}"] = rng.normal(0, 0.3, (classes, 4 * units))
            self.parameters[f"in_{way}"][:, units : 2 * units] += 1  # remember at first
            self.parameters[f"re_{way}"] = rng.normal(0, 0.25, (units, 4 * units))
            self.parameters[f"out_{way}"] = rng.normal(0, 0.3, (units, tags))

    def _run(self, rows: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states (place, row, unit) and what the gradient needs; rows are read in reading order."""
        n, length, u = len(rows), rows.shape[1], self.units
        h, c, states, kept = np.zeros((n, u)), np.zeros((n, u)), np.empty((length, n, u)), []
        for t in range(length):
            z = self.parameters[f"in_{way}"][rows[:, t]] + h @ self.parameters[f"re_{way}"]
            gates, new = _sigmoid(z[:, : 3 * u]), np.tanh(z[:, 3 * u :])
            before, last = c, h
            c = gates[:, u : 2 * u] * c + gates[:, :u] * new
            squashed = np.tanh(c)
            h = gates[:, 2 * u :] * squashed
            states[t] = h
            kept.append((gates, new, before, last, squashed))
        return states, kept

    def _back(self, rows: np.ndarray, way: str, kept: list, slope: np.ndarray, out: dict) -> None:
        """Adds the gradients of one direction, given that of its hidden states."""
        u, re = self.units, self.parameters[f"re_{way}"]
        dh, dc = np.zeros(slope.shape[1:]), np.zeros(slope.shape[1:])
        out[f"in_{way}"], out[f"re_{way}"] = np.zeros_like(self.parameters[f"in_{way}"]), np.zeros_like(re)
        for t in reversed(range(len(kept))):
            gates, new, before, last, squashed = kept[t]
            i, f, o = gates[:, :u], gates[:, u : 2 * u], gates[:, 2 * u :]
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.hstack((dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)))
            np.add.at(out[f"in_{way}"], rows[:, t], dz)
            out[f"re_{way}"] += last.T @ dz
            dh, dc = dz @ re.T, dc * f

    def emissions(self, rows: np.ndarray) -> np.ndarray:
        """Scores of the tags, by place, row and tag."""
        p = self.parameters
        return self._run(rows, "f")[0] @ p["out_f"] + self._run(rows[:, ::-1], "b")[0][::-1] @ p["out_b"] + p["bias"]

    def gradients(self, rows: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the tags, and its gradients."""
        p, n, length = self.parameters, len(rows), rows.shape[1]
        forward, kept_f = self._run(rows, "f")
        backward, kept_b = self._run(rows[:, ::-1], "b")
        backward = backward[::-1]
        scores = forward @ p["out_f"] + backward @ p["out_b"] + p["bias"]
        alpha, beta = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, length):
            alpha.append(_logsum(alpha[-1][:, :, None] + p["crf"], 1) + scores[t])
            beta.append(_logsum(p["crf"] + (scores[length - t] + beta[-1])[:, None, :], 2))
        beta = beta[::-1]
        total = _logsum(alpha[-1], 1)
        slope = np.exp(np.stack(alpha) + np.stack(beta) - total[:, None])
        at, row = np.arange(length)[:, None], np.arange(n)
        path = scores[at, row, tags.T].sum() + p["crf"][tags[:, :-1], tags[:, 1:]].sum()
        slope[at, row, tags.T] -= 1
        out = {"crf": np.zeros_like(p["crf"])}
        for t in range(1, length):
            pair = alpha[t - 1][:, :, None] + p["crf"] + (scores[t] + beta[t] - total[:, None])[:, None, :]
            out["crf"] += np.exp(pair).sum(axis=0)
        np.add.at(out["crf"], (tags[:, :-1], tags[:, 1:]), -1)
        out["bias"] = slope.sum(axis=(0, 1))
        out["out_f"], out["out_b"] = np.einsum("tnu,tnk->uk", forward, slope), np.einsum("tnu,tnk->uk", backward, slope)
        self._back(rows, "f", kept_f, slope @ p["out_f"].T, out)
        self._back(rows[:, ::-1], "b", kept_b, (slope @ p["out_b"].T)[::-1], out)
        return float(total.sum() - path) / n, {k: g / n for k, g in out.items()}

    def fit(self, rows: np.ndarray, tags: np.ndarray, steps: int = 350, batch: int = 96, rate: float = 0.02, seed: int = 0):
        """Learn from tagged rows with the Adam rule."""
        rng, first, second = np.random.default_rng(seed), {}, {}
        for step in range(1, steps + 1 if len(rows) else 1):
            chosen = rng.integers(0, len(rows), batch)
            _, slopes = self.gradients(rows[chosen], tags[chosen])
            size = np.sqrt(sum((g**2).sum() for g in slopes.values()))
            for k, g in slopes.items():
                g = g * min(1, 5 / size) if size else g
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                second[k] = 0.99 * second.get(k, 0) + 0.01 * g**2
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.parameters[k] -= rate * (1 - step / (steps + 1)) * move
        return self

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The likeliest tags of each row."""
        scores = self.emissions(rows)
        best, come = scores[0], []
        for t in range(1, len(scores)):
            paths = best[:, :, None] + self.parameters["crf"]
            come.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[t]
        tags = [best.argmax(axis=1)]
        for back in reversed(come):
            tags.append(back[np.arange(len(rows)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
