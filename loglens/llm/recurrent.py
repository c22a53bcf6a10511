"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The probability of label 1 for sequences of input rows.

    Two gated recurrent layers read a sequence, one from each end.  Attention
    weighs their states, and a logistic unit judges the weighted sum.
    """

    def __init__(self, inputs: int, seed: int = 3) -> None:
        random = np.random.default_rng(seed)
        n = HIDDEN

        def part(*shape: int) -> np.ndarray:
            return random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        self.parts = {"attend": part(2 * n), "judge": part(2 * n), "level": np.zeros(1, np.float32)}
        for way in ("on", "back"):  # the update gate, the reset gate and the candidate side by side
            self.parts |= {f"{way}_in": part(inputs, 3 * n), f"{way}_bias": np.zeros(3 * n, np.float32),
                           f"{way}_gates": part(n, 2 * n), f"{way}_state": part(n, n)}

    def project(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        """What input rows add to each layer; a row that occurs often needs this once."""
        return {way: rows @ self.parts[f"{way}_in"] + self.parts[f"{way}_bias"] for way in ("on", "back")}

    def _read(self, way: str, projected: np.ndarray, places: np.ndarray, steps: list | None) -> np.ndarray:
        gates, state = self.parts[f"{way}_gates"], self.parts[f"{way}_state"]
        n, length = places.shape
        states, h = np.empty((length, n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
        for t in range(length) if way == "on" else range(length - 1, -1, -1):
            given = projected[places[:, t]]
            both = sigmoid(given[:, :2 * HIDDEN] + h @ gates)
            update, reset = both[:, :HIDDEN], both[:, HIDDEN:]
            candidate = np.tanh(given[:, 2 * HIDDEN:] + (reset * h) @ state)
            if steps is not None:
                steps.append((t, h, update, reset, candidate))
            h = h + update * (candidate - h)
            states[t] = h
        return states

    def forward(self, projected: dict[str, np.ndarray], places: np.ndarray, filled: np.ndarray,
                steps: dict[str, list] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of the sequences ``places`` (rows of ``projected``), the attention and the states."""
        states = np.concatenate([self._read(way, projected[way], places, None if steps is None else steps[way])
                                 for way in ("on", "back")], axis=2)
        weight = np.where(filled.T, states @ self.parts["attend"], -30)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return sigmoid(pooled @ self.parts["judge"] + self.parts["level"]), weight, states

    def gradients(self, rows: np.ndarray, places: np.ndarray, filled: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean log loss changes with each part."""
        steps: dict[str, list] = {"on": [], "back": []}
        probability, weight, states = self.forward(self.project(rows), places, filled, steps)
        error = ((probability - labels) / len(labels)).astype(np.float32)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        out = {"judge": pooled.T @ error, "level": error.sum(keepdims=True)}
        by_pool = error[:, None] * self.parts["judge"]
        by_weight = np.einsum("nh,tnh->tn", by_pool, states)
        by_attention = weight * (by_weight - (weight * by_weight).sum(axis=0))
        out["attend"] = np.einsum("tn,tnh->h", by_attention, states)
        by_states = weight[:, :, None] * by_pool + by_attention[:, :, None] * self.parts["attend"]
        for way, part in (("on", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
            gates, state = self.parts[f"{way}_gates"], self.parts[f"{way}_state"]
            grown = {name: np.zeros_like(self.parts[f"{way}_{name}"]) for name in ("in", "bias", "gates", "state")}
            by_h = np.zeros((len(labels), HIDDEN), np.float32)
            for t, h, update, reset, candidate in reversed(steps[way]):
                by_h = by_h + by_states[t][:, part]
                by_candidate = by_h * update * (1 - candidate**2)
                by_kept = by_candidate @ state.T
                by_gates = np.hstack([by_h * (candidate - h) * update * (1 - update), by_kept * h * reset * (1 - reset)])
                grown["state"] += (reset * h).T @ by_candidate
                grown["gates"] += h.T @ by_gates
                every = np.hstack([by_gates, by_candidate])
                grown["in"] += rows[places[:, t]].T @ every
                grown["bias"] += every.sum(axis=0)
                by_h = by_h * (1 - update) + by_kept * reset + by_gates @ gates.T
            out |= {f"{way}_{name}": value for name, value in grown.items()}
        return out

    def train(self, rows: np.ndarray, places: np.ndarray, filled: np.ndarray, labels: np.ndarray, rounds: int,
              least: int = 0, batch: int = 256, rate: float = 0.01, seed: int = 5) -> None:
        """Adam on the log loss, over all sequences ``rounds`` times, or more often until ``least`` updates are made."""
        random = np.random.default_rng(seed)
        first = {name: np.zeros_like(p) for name, p in self.parts.items()}
        second = {name: np.zeros_like(p) for name, p in self.parts.items()}
        step = 0
        for _ in range(max(rounds, -(-least // -(-len(labels) // batch)))):
            order = random.permutation(len(labels))
            for start in range(0, len(order), batch):
                some, step = order[start:start + batch], step + 1
                for name, slope in self.gradients(rows, places[some], filled[some], labels[some]).items():
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.99 * second[name] + 0.01 * slope**2
                    scale = np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7
                    self.parts[name] = self.parts[name] - (rate * first[name] / (1 - 0.9**step) / scale).astype(np.float32)
