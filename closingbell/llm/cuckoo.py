"""Cuckoo filters over 64-bit hashes: sets that take two bytes or so for each member and allow removals."""

from __future__ import annotations

import numpy as np

from closingbell.llm.hashing import mix

SLOTS = 4
# Moves tried before a filter counts as full.
MAX_MOVES = 500


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; each hash may lie in one of two buckets.

    A member is always found; one in several thousand other hashes is found by mistake. Remove only members.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells.reshape(-1, SLOTS)

    @classmethod
    def room_for(cls, n: int) -> CuckooFilter:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, n) / (SLOTS * 0.8)))))
        return cls(np.zeros(buckets * SLOTS, np.uint16))

    @classmethod
    def read(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).copy())

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = mix(hashes.astype(np.int64).view(np.uint64))
        prints = np.maximum(h >> np.uint64(48), np.uint64(1)).astype(np.uint16)  # 0 marks a free slot
        home = (h & np.uint64(len(self.cells) - 1)).astype(np.int64)
        return prints, home, self._other(home, prints)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, one, two = self._places(hashes)
        return ((self.cells[one] == prints[:, None]) | (self.cells[two] == prints[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Adds distinct hashes; if they do not all fit, adds none and returns False."""
        if len(hashes) > np.count_nonzero(self.cells == 0):
            return False
        cells, rng = self.cells.copy(), np.random.default_rng(len(hashes))
        prints, at, _ = self._places(hashes)
        for _ in range(MAX_MOVES):
            order = np.argsort(at, kind="stable")
            prints, at = prints[order], at[order]
            nth = np.arange(len(at)) - np.searchsorted(at, at)
            free = cells[at] == 0
            slot = free & (np.cumsum(free, axis=1) == nth[:, None] + 1)
            fits = slot.any(axis=1)
            cells[at[fits], slot[fits].argmax(axis=1)] = prints[fits]
            prints, at = prints[~fits], at[~fits]
            if not len(at):
                self.cells = cells
                return True
            # One fingerprint for each full bucket takes the slot of a stored one, which moves on; the rest move on themselves.
            _, first = np.unique(at, return_index=True)
            taken = rng.integers(0, SLOTS, len(first))
            cells[at[first], taken], prints[first] = prints[first], cells[at[first], taken]
            at = self._other(at, prints)
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Removes one fingerprint for each of the given members."""
        for p, one, two in zip(*self._places(hashes)):
            for bucket in (one, two):
                slot = np.flatnonzero(self.cells[bucket] == p)
                if len(slot):
                    self.cells[bucket, slot[0]] = 0
                    break
