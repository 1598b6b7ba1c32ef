"""A character-level bidirectional LSTM with CRF transitions, in numpy.

It tags fixed-length windows of character classes. Spans are read from the best path
of tags (``O``, or begin and inside of a kind).
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
HIDDEN = 16
#: Characters with a class of their own; letters, digits and the rest share classes.
OWN_CLASS = "@.+-_%() \n:=\"'/|"
_LETTER_LOW, _LETTER_HIGH, _DIGIT, _OTHER, _FAR = range(len(OWN_CLASS), len(OWN_CLASS) + 5)
N_CLASSES = _FAR + 2
PADDING = _FAR + 1


def char_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    table = np.full(128, _OTHER)
    table[ord("a") : ord("z") + 1], table[ord("A") : ord("Z") + 1], table[ord("0") : ord("9") + 1] = _LETTER_LOW, _LETTER_HIGH, _DIGIT
    table[[ord(c) for c in OWN_CLASS]] = range(len(OWN_CLASS))
    return np.where(codes < 128, table[np.minimum(codes, 127)], _FAR)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharTagger:
    """Parameters and passes of the network; arrays are (windows, places, ...)."""

    def __init__(self, n_tags: int, hidden: int = HIDDEN, seed: int = 0):
        random = np.random.default_rng(seed)
        scale = 1 / np.sqrt(hidden)
        shapes = {"out": (2 * hidden, n_tags), "out_bias": (n_tags,), "moves": (n_tags, n_tags)}
        for way in "fb":
            shapes |= {f"in_{way}": (N_CLASSES, 4 * hidden), f"state_{way}": (hidden, 4 * hidden)}
        self.hidden = hidden
        self.weights = {k: random.uniform(-scale, scale, s).astype(np.float32) for k, s in shapes.items()}

    def _run(self, way: str, classes: np.ndarray) -> tuple[np.ndarray, list]:
        n, places = classes.shape
        given, state = self.weights[f"in_{way}"][classes], self.weights[f"state_{way}"]
        h = c = np.zeros((n, self.hidden), np.float32)
        outputs, steps = np.zeros((n, places, self.hidden), np.float32), []
        for t in range(places):
            i, f, o, g = np.split(given[:, t] + h @ state, 4, axis=1)
            i, f, o, g = _sigmoid(i), _sigmoid(f + 1), _sigmoid(o), np.tanh(g)
            before, h_before = c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            outputs[:, t] = h
            steps.append((i, f, o, g, before, c, h_before))
        return outputs, steps

    def emissions(self, classes: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run("f", classes)[0], self._run("b", classes[:, ::-1])[0][:, ::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"]

    def _back(self, way: str, classes: np.ndarray, steps: list, error: np.ndarray, gradients: dict) -> None:
        state = self.weights[f"state_{way}"]
        into, of_state = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(state)
        dh = dc = np.zeros((len(classes), self.hidden), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            i, f, o, g, before, c, h_before = steps[t]
            dh, top = dh + error[:, t], np.tanh(c)
            dc = dc + dh * o * (1 - top**2)
            gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * top * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            np.add.at(into, classes[:, t], gates)
            of_state += h_before.T @ gates
            dh, dc = gates @ state.T, dc * f
        gradients[f"in_{way}"], gradients[f"state_{way}"] = into, of_state

    def loss(self, classes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag paths, and its gradients."""
        forward, steps_f = self._run("f", classes)
        backward, steps_b = self._run("b", classes[:, ::-1])
        both = np.concatenate([forward, backward[:, ::-1]], axis=2)
        scores, moves = both @ self.weights["out"] + self.weights["out_bias"], self.weights["moves"]
        n, places, _ = scores.shape
        ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, places):
            ahead.append(scores[:, t] + _log_sum(ahead[-1][:, :, None] + moves, 1))
            behind.append(_log_sum(moves + (scores[:, places - t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)
        error = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - total[:, None, None])
        of_moves = np.zeros_like(moves)
        for t in range(1, places):
            of_moves += np.exp(ahead[t - 1][:, :, None] + moves + (scores[:, t] + behind[t])[:, None, :] - total[:, None, None]).sum(0)
        rows, at = np.arange(n)[:, None], np.arange(places)
        right = scores[rows, at, tags].sum() + moves[tags[:, :-1], tags[:, 1:]].sum()
        error[rows, at, tags] -= 1
        np.subtract.at(of_moves, (tags[:, :-1], tags[:, 1:]), 1)
        error /= n
        gradients = {"out": np.einsum("nth,ntk->hk", both, error), "out_bias": error.sum((0, 1)), "moves": of_moves / n}
        into = error @ self.weights["out"].T
        self._back("f", classes, steps_f, into[:, :, : self.hidden], gradients)
        self._back("b", classes[:, ::-1], steps_b, into[:, ::-1, self.hidden :], gradients)
        return float((total.sum() - right) / n), gradients

    def train(self, classes: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.02) -> None:
        """Adam over shuffled batches, with a falling rate."""
        random, step = np.random.default_rng(1), 0
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for epoch in range(epochs):
            order = random.permutation(len(classes))
            for first in range(0, len(order), batch):
                rows, step = order[first : first + batch], step + 1
                for k, g in self.loss(classes[rows], tags[rows])[1].items():
                    g = np.clip(g, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g**2
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] -= (rate * (1 - epoch / epochs) * change).astype(np.float32)

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The best tags for a stretch of emission scores of any length (Viterbi)."""
        best, before = scores[0], np.zeros((len(scores), scores.shape[1]), np.int64)
        for t in range(1, len(scores)):
            options = best[:, None] + self.weights["moves"]
            before[t] = options.argmax(0)
            best = options.max(0) + scores[t]
        tags = [int(best.argmax())]
        for t in range(len(scores) - 1, 0, -1):
            tags.append(int(before[t, tags[-1]]))
        return np.array(tags[::-1])
