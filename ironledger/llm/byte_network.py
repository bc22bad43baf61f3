"""A small convolutional classifier over windows of bytes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 12


@dataclass
class ByteNetwork:
    """Filters of several widths over one-hot bytes, their maxima over a window, and a softmax.

    As a byte selects one row of a filter, convolution is adding rows of
    ``filters[width][offset]``, which has a row per byte value."""

    labels: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def pooled(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Each filter's largest response per window and, if asked for, where it lies."""
        best, where = [], {}
        across = np.ascontiguousarray(windows.T).astype(np.intp)  # positions first, so that maxima run over whole rows
        for width, rows in self.filters.items():
            reach = len(across) - width + 1
            total = rows[0].take(across[:reach], axis=0)
            for k in range(1, width):
                total += rows[k].take(across[k:k + reach], axis=0)
            if places:
                where[width] = total.argmax(axis=0)
            best.append(total.max(axis=0))
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0), where

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.pooled(windows)[0] @ self.dense + self.offset)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def trained(windows: np.ndarray, labels: list[str], epochs: int = 8, batch: int = 256, rate: float = 0.01,
            seed: int = 7) -> ByteNetwork:
    """Fits a network to labelled windows with Adam on the cross entropy; repeatable for the same rows."""
    names = sorted(set(labels))
    truth = np.searchsorted(names, labels)
    random = np.random.default_rng(seed)
    filters = {w: random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    size = FILTERS * len(WIDTHS)
    net = ByteNetwork(names, filters, np.zeros(size, np.float32),
                      random.normal(0, 0.1, (size, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    weights = [*net.filters.values(), net.bias, net.dense, net.offset]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    # Languages count alike, however many windows each of them has.
    share = np.bincount(truth, minlength=len(names))
    balance = (len(truth) / len(names) / np.maximum(share, 1)).astype(np.float32)
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            own, step = windows[rows], step + 1
            hidden, where = net.pooled(own, places=True)
            error = softmax(hidden @ net.dense + net.offset)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error *= balance[truth[rows], None] / len(rows)
            back = (error @ net.dense.T) * (hidden > 0)
            slopes = []
            for n, (width, place) in enumerate(where.items()):
                part = back[:, n * FILTERS:(n + 1) * FILTERS]
                slope = np.zeros_like(net.filters[width])
                for k in range(width):
                    np.add.at(slope[k], (own[np.arange(len(rows))[:, None], place + k], np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for weight, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


def text_windows(raw: np.ndarray, offsets: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All texts as neighbouring windows, the last of each filled up with zero bytes, and each text's number of them."""
    lengths = np.diff(offsets)
    count = -(-lengths // size)
    filled = np.zeros(int(count.sum()) * size, dtype=np.uint8)
    shift = (np.cumsum(count) - count) * size - offsets[:-1]
    filled[np.arange(len(raw)) + np.repeat(shift, lengths)] = raw
    return filled.reshape(-1, size), count
