"""Sets of word shingles, their similarity sketches and exact comparison."""

from __future__ import annotations

import numpy as np

from ledgerwork.llm.words import combine, mix, split_words

_ROUND = 0xA0761D6478BD642F


def shingle_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter."""
    size = min(size, len(hashes))
    n = len(hashes) - size + 1 if size else 0
    out = hashes[:n]
    for i in range(1, size):
        out = combine(out, hashes[i : i + n])
    return out


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    words = split_words(data, offsets)
    return [np.unique(shingle_runs(words.hashes[a:b], size)) for a, b in zip(words.first[:-1], words.first[1:])]


def similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Fast similarity sketches: a row of ``size`` coordinates for each non-empty set.

    In round i every element is thrown into a bin by a new hash, and a bin keeps
    its smallest value; values of later rounds are larger, so they only fill bins
    that are still empty. After ``size`` random rounds, round size + j throws
    everything into bin j, so every coordinate fills. Two sets agree in each
    coordinate with a probability of their Jaccard similarity, and the number of
    agreements is concentrated as for independent ones. Large sets need few rounds.
    """
    bins = np.full(len(sets) * size, ~np.uint64(0))
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * size):
        if not len(items):
            break
        hashed = mix(items + np.uint64((turn + 1) * _ROUND % 2**64))
        into = (hashed % np.uint64(size)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(bins, owners * size + into, np.uint64(turn << 48) | (hashed >> np.uint64(16)))
        if turn % 4 == 3 or turn < 8:
            full = (bins.reshape(-1, size) != ~np.uint64(0)).all(axis=1)
            left = ~full[owners]
            items, owners = items[left], owners[left]
    return bins.reshape(-1, size)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each sketch and band of its coordinates."""
    parts = sketches.reshape(len(sketches), bands, -1)
    keys = np.broadcast_to(mix(np.arange(bands, dtype=np.uint64) + np.uint64(_ROUND)), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = combine(keys, parts[:, :, i])
    return keys


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have 100 * intersection >= percent * union, counted exactly."""
    items = np.concatenate([*left, *right])
    sizes = np.array([len(s) for s in [*left, *right]])
    owners = np.repeat(np.arange(len(sizes)), sizes)
    _, columns, counts = np.unique(items, return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[columns]
    owners, columns = owners[keep], number[columns[keep]]
    both = np.zeros((len(left), len(right)))
    by_column = np.argsort(columns, kind="stable")
    owners, columns = owners[by_column], columns[by_column]
    width = 4096
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(columns, (low, low + width))
        held = np.zeros((len(sizes), width), dtype=np.float32)
        held[owners[a:b], columns[a:b] - low] = 1
        both += held[: len(left)] @ held[len(left) :].T
    union = sizes[: len(left), None] + sizes[None, len(left) :] - both
    return (100 * both >= percent * union) & (both > 0)
