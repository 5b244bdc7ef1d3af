"""A compact hash table from 64-bit hashes to small integers, used in bulk."""

from __future__ import annotations

import numpy as np


class HashTable:
    """Open addressing over two NumPy arrays; lookups and inserts take whole arrays.

    Keys are hashes already, so their low bits choose the slot. Key 0 marks a
    free slot and is stored as 1.
    """

    def __init__(self, capacity: int):
        size = 1 << max(4, int(capacity * 2 - 1).bit_length())
        self.keys = np.zeros(size, dtype=np.uint64)
        self.values = np.zeros(size, dtype=np.int32)
        self.count = 0
        self.capacity = capacity

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The value stored for each hash, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        hashes = np.maximum(hashes, np.uint64(1))
        slots = (hashes & mask).astype(np.int64)
        held = self.keys[slots]
        out = np.where(held == hashes, self.values[slots], np.int32(-1))
        left = np.flatnonzero((held != hashes) & (held != 0))
        while len(left):
            slots[left] = (slots[left] + 1) & int(mask)
            held = self.keys[slots[left]]
            found = held == hashes[left]
            out[left[found]] = self.values[slots[left[found]]]
            left = left[~found & (held != 0)]
        return out

    def insert(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Store values for distinct hashes that the table does not hold yet."""
        if self.count + len(hashes) > self.capacity:
            raise ValueError("the hash table is full")
        mask = len(self.keys) - 1
        hashes = np.maximum(hashes, np.uint64(1))
        slots = (hashes & np.uint64(mask)).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            free = left[self.keys[slots[left]] == 0]
            self.keys[slots[free]] = hashes[free]
            # Of several hashes that wrote to one slot the last one stands.
            won = free[self.keys[slots[free]] == hashes[free]]
            self.values[slots[won]] = values[won]
            lost = np.ones(len(hashes), dtype=bool)
            lost[won] = False
            left = left[lost[left]]
            slots[left] = (slots[left] + 1) & mask
        self.count += len(hashes)
