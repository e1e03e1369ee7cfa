"""A small dense network trained data-parallel on Spark.

Network: dense 64 ReLU, dropout 0.5, dense 64 ReLU, dropout 0.5, dense 1 sigmoid,
binary cross-entropy, RMSprop (rate 0.001, rho 0.9, epsilon 1e-7), Glorot-uniform
weights and zero biases.

Training is iterative parameter mixing: every epoch the current weights and optimizer
state are broadcast, each partition of the (fixed, persisted) training rows runs one
pass of mini-batch RMSprop over its own rows, and the resulting weights and state are
averaged, weighted by the partition's row count. Only parameters travel through the
Spark driver; rows never leave their partition.

The per-partition code below uses NumPy only and is shipped to the Python workers by
value, so workers need nothing but NumPy and pandas installed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark import cloudpickle

from fixcast.schemas import FEATURES

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class NetworkSettings:
    hidden: tuple[int, ...] = (64, 64)
    dropout: float = 0.5
    epochs: int = 50
    batch_size: int = 128
    learning_rate: float = 0.001
    rho: float = 0.9
    epsilon: float = 1e-7
    seed: int = 29
    first_rows: int = 1024

    def workers(self, rows: int) -> int:
        """Partitions of the training rows, whose weights are averaged after every epoch.

        They grow with the square root of the rows: twice the workers have twice the rows each,
        so that no worker has too few steps between two averages.
        """
        return max(1, math.ceil(math.sqrt(rows / self.first_rows)))


def layer_shapes(n_in: int, hidden: tuple[int, ...]) -> list[tuple[int, int]]:
    sizes = [n_in, *hidden, 1]
    return [(sizes[i], sizes[i + 1]) for i in range(len(sizes) - 1)]


def init_params(n_in: int, settings: NetworkSettings) -> np.ndarray:
    """Glorot-uniform weights and zero biases, flattened layer by layer (W, then b)."""
    rng = np.random.RandomState(settings.seed)
    parts = []
    for fan_in, fan_out in layer_shapes(n_in, settings.hidden):
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        parts.append(rng.uniform(-limit, limit, size=(fan_in, fan_out)).ravel())
        parts.append(np.zeros(fan_out))
    return np.concatenate(parts)


def unflatten(flat: np.ndarray, n_in: int, hidden: tuple[int, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    layers, pos = [], 0
    for fan_in, fan_out in layer_shapes(n_in, hidden):
        w = flat[pos : pos + fan_in * fan_out].reshape(fan_in, fan_out)
        pos += fan_in * fan_out
        b = flat[pos : pos + fan_out]
        pos += fan_out
        layers.append((w, b))
    return layers


def forward(layers, x: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each row of ``x`` (no dropout)."""
    h = x
    for w, b in layers[:-1]:
        h = np.maximum(h @ w + b, 0.0)
    w, b = layers[-1]
    z = (h @ w + b)[:, 0]
    return 1.0 / (1.0 + np.exp(-z))


def _gradients(layers, x, y, rng, dropout):
    """Mean binary cross-entropy gradients for one mini-batch, with inverted dropout."""
    acts, masks = [x], []
    h = x
    for w, b in layers[:-1]:
        h = np.maximum(h @ w + b, 0.0)
        mask = (rng.random(h.shape, np.float32) >= dropout) * h.dtype.type(1.0 / (1.0 - dropout)) if dropout > 0 else np.ones_like(h)
        h = h * mask
        acts.append(h)
        masks.append(mask)
    w, b = layers[-1]
    p = 0.5 + 0.5 * np.tanh(0.5 * (h @ w + b)[:, 0])  # the sigmoid, without overflow
    delta = ((p - y) / len(y))[:, None]
    grads = []
    for i in range(len(layers) - 1, -1, -1):
        w, _ = layers[i]
        a = acts[i]
        grads.append((a.T @ delta, delta.sum(axis=0)))
        if i > 0:
            delta = (delta @ w.T) * masks[i - 1] * (acts[i] > 0)
    grads.reverse()
    return np.concatenate([np.concatenate([gw.ravel(), gb]) for gw, gb in grads])


def train_rows(
    params: np.ndarray, state: np.ndarray, x: np.ndarray, y: np.ndarray, n_in: int, settings: NetworkSettings, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """One epoch of mini-batch RMSprop over ``x``, in its precision; returns new params and RMS state."""
    rng = np.random.default_rng(seed)
    params, state = params.astype(x.dtype), state.astype(x.dtype)
    order = rng.permutation(len(y))
    for start in range(0, len(y), settings.batch_size):
        idx = order[start : start + settings.batch_size]
        layers = unflatten(params, n_in, settings.hidden)
        g = _gradients(layers, x[idx], y[idx], rng, settings.dropout)
        state = settings.rho * state + (1.0 - settings.rho) * g * g
        params = params - settings.learning_rate * g / (np.sqrt(state) + settings.epsilon)
    return params, state


def epoch_function(packed, n_in: int, settings: NetworkSettings, epoch: int):
    """The ``mapInPandas`` function of one epoch; ``packed`` broadcasts params and state.

    The partition is consumed one packed block of rows at a time (each shuffled with a seed
    from the epoch and its first bug id), so a task works on one block at a time
    however large its partition is.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = packed.value
        half = len(both) // 2
        params, state = both[:half], both[half:]
        seen = 0
        for first, features, labels in (block for b in batches for block in b[["first", "features", "labels"]].itertuples(index=False)):
            x = np.frombuffer(features, np.float32).reshape(-1, n_in)
            y = np.frombuffer(labels, np.float32)
            seed = (settings.seed * 1000003 + epoch * 7919 + first) % (2**31 - 1)
            params, state = train_rows(params, state, x, y, n_in, settings, seed)
            seen += len(y)
        if seen:
            yield pd.DataFrame({"rows": [float(seen)], "packed": [np.concatenate([params, state]).astype(float)]})

    return run


def score_function(packed, n_in: int, hidden: tuple[int, ...]):
    """The ``mapInPandas`` function that adds the network's ``score`` to each row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        layers = unflatten(np.asarray(packed.value), n_in, hidden)
        for b in batches:
            if not len(b):
                continue
            out = b[["bug_id", "split", "label"]].copy()
            out["score"] = forward(layers, b[list(FEATURES)].to_numpy(np.float64))
            yield out

    return run
