"""Static binary-fuse filters: a byte and a little per key, built once for a fixed set of keys.

A key's fingerprint is the XOR of three cells in neighbouring segments. Construction peels the
cells that a single key uses, a whole layer at a time, and fills them in the opposite order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
        for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        return h ^ (h >> np.uint64(33))


@dataclass(frozen=True)
class FuseFilter:
    """May answer yes for one in 256 keys that aren't in the set, never no for one that is."""

    seed: int
    segment: int
    cells: np.ndarray

    @staticmethod
    def places(hashes: np.ndarray, segment: int, size: int) -> np.ndarray:
        """(3, key): the cells of each key."""
        span = np.uint64(size - 2 * segment)
        first = ((hashes >> np.uint64(32)) * span) >> np.uint64(32)
        inside = np.uint64(segment - 1)
        second = (first + np.uint64(segment)) ^ ((hashes >> np.uint64(18)) & inside)
        third = (first + np.uint64(2 * segment)) ^ (hashes & inside)
        return np.stack([first, second, third]).astype(np.int64)

    @staticmethod
    def build(keys: np.ndarray) -> FuseFilter:
        """A filter of distinct 64-bit keys; sizes follow the published construction."""
        n = max(len(keys), 2)
        segment = 1 << max(2, int(np.floor(np.log(n) / np.log(3.33) + 2.25)))
        wanted = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        size = (max(1, int(np.ceil(wanted / segment)) - 2) + 2) * segment
        seed = 0
        while True:
            seed += 1
            hashes = mixed(keys, seed)
            places = FuseFilter.places(hashes, segment, size)
            if (layers := peel(places, size)) is not None:
                break
            size += segment if seed % 8 == 0 else 0
        cells = np.zeros(size, np.uint8)
        marks = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint8)
        for own, cell in reversed(layers):
            a, b, c = places[:, own]
            cells[cell] = marks[own] ^ cells[a] ^ cells[b] ^ cells[c]  # the cell itself is still 0
        return FuseFilter(seed, segment, cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        hashes = mixed(keys, self.seed)
        a, b, c = FuseFilter.places(hashes, self.segment, len(self.cells))
        return self.cells[a] ^ self.cells[b] ^ self.cells[c] == (hashes ^ (hashes >> np.uint64(32))).astype(np.uint8)


def peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Layers of (keys, the cell that each has to itself), or None if some keys never get one."""
    count = np.bincount(places.ravel(), minlength=size)
    holder = np.zeros(size, np.int64)  # the XOR of the numbers of a cell's keys
    numbers = np.arange(places.shape[1])
    for row in places:
        np.bitwise_xor.at(holder, row, numbers)
    layers, left = [], places.shape[1]
    while left:
        cell = np.flatnonzero(count == 1)
        own, first = np.unique(holder[cell], return_index=True)
        if not len(own):
            return None
        layers.append((own, cell[first]))
        for row in places[:, own]:
            np.subtract.at(count, row, 1)
            np.bitwise_xor.at(holder, row, own)
        left -= len(own)
    return layers
