"""A small convolutional network over bytes, trained and applied with numpy.

A window of bytes becomes one vector a byte; filters of several widths slide over it, the largest response of each
filter is kept, and a softmax over these gives the classes.  All filters share one matrix product: narrower ones
have zeros where they do not reach.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 16
DEPTH = 8
REACH = max(WIDTHS)
#: Windows in one matrix product: few enough for the processor's cache.
STEP = 32


@dataclass
class ByteNetwork:
    """Weights of a network for ``classes``."""

    classes: list[str]
    vectors: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # REACH * DEPTH x filters
    offsets: np.ndarray
    dense: np.ndarray  # filters x classes
    bias: np.ndarray

    def _columns(self, windows: np.ndarray) -> np.ndarray:
        """The vectors of every ``REACH`` neighbouring bytes, side by side."""
        flat = self.vectors[windows].reshape(len(windows), -1)
        places = np.lib.stride_tricks.sliding_window_view(flat, REACH * DEPTH, axis=1)[:, ::DEPTH]
        return np.ascontiguousarray(places)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """A row of class probabilities for each window."""
        out = np.zeros((len(windows), len(self.classes)), np.float32)
        for at in range(0, len(windows), STEP):
            part = self._columns(windows[at:at + STEP])
            response = (part.reshape(-1, REACH * DEPTH) @ self.filters).reshape(*part.shape[:2], -1).max(axis=1)
            out[at:at + STEP] = _softmax(np.maximum(response + self.offsets, 0) @ self.dense + self.bias)
        return out


def _softmax(values: np.ndarray) -> np.ndarray:
    odds = np.exp(values - values.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts in windows, the last one of each text filled up with zeros, and each text's first window."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // WINDOW)
    padded = b"".join([t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, counts, strict=True)])
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), np.concatenate([[0], np.cumsum(counts)])


def train(windows: np.ndarray, labels: np.ndarray, classes: list[str], passes: int, seed: int,
          batch: int = 64, rate: float = 0.004) -> ByteNetwork:
    """Fit a network by Adam on the cross entropy; ``labels`` are positions in ``classes``."""
    rng, total = np.random.default_rng(seed), FILTERS * len(WIDTHS)
    reaches = np.repeat(WIDTHS, FILTERS)
    inside = (np.arange(REACH * DEPTH)[:, None] // DEPTH < reaches).astype(np.float32)
    net = ByteNetwork(
        classes, rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
        (rng.normal(0, 1, (REACH * DEPTH, total)) / np.sqrt(reaches * DEPTH)).astype(np.float32) * inside,
        np.zeros(total, np.float32), (rng.normal(0, 1, (total, len(classes))) / np.sqrt(total)).astype(np.float32),
        np.zeros(len(classes), np.float32))
    net.vectors[0] = 0
    weights = [net.vectors, net.filters, net.offsets, net.dense, net.bias]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            mine = order[at:at + batch]
            for w, slope, m, s in zip(weights, _slopes(net, windows[mine], labels[mine]), means, squares, strict=True):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                w -= rate * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(s / (1 - 0.999 ** (step + 1))) + 1e-7)
            step += 1
            net.filters *= inside
            net.vectors[0] = 0
    return net


def _slopes(net: ByteNetwork, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """The slope of the mean loss in each weight; only the place of a filter's largest response counts."""
    part, n = net._columns(windows), len(windows)
    response = (part.reshape(-1, REACH * DEPTH) @ net.filters).reshape(n, part.shape[1], -1)
    place = response.argmax(axis=1)
    held = np.maximum(np.take_along_axis(response, place[:, None], 1)[:, 0] + net.offsets, 0)
    error = _softmax(held @ net.dense + net.bias)
    error[np.arange(n), labels] -= 1
    error /= n
    back = (error @ net.dense.T) * (held > 0)
    chosen = part[np.arange(n)[:, None], place]  # window x filter x the bytes' vectors
    filters = np.einsum("nfk,nf->kf", chosen, back)
    vectors = np.zeros_like(net.vectors)
    spread = (back[:, :, None] * net.filters.T).reshape(-1, DEPTH)
    np.add.at(vectors, windows[np.arange(n)[:, None, None], place[:, :, None] + np.arange(REACH)].ravel(), spread)
    return [vectors, filters, back.sum(axis=0), held.T @ error, error.sum(axis=0)]
