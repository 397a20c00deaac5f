"""A minimal perfect hash: distinct keys get the numbers 0 to n - 1, without gaps or clashes."""

from __future__ import annotations

import numpy as np

from tripyard.llm.words import mix

ROOM = 2


class PairHash:
    """Numbers for a fixed set of 64-bit keys.

    Keys are dealt into a table with ``ROOM`` places for each.  Those alone
    in their place are numbered there; the others go on to a smaller table.
    A key of the set never stops early, since the place it shared stays
    empty.  Keys outside the set are told apart by comparing the stored key.
    """

    def __init__(self, keys: np.ndarray):
        left, numbered = np.unique(keys.astype(np.uint64)), []
        self.tables: list[np.ndarray] = []
        n = 0
        while len(left):
            place = self._places(left, len(self.tables), ROOM * len(left))
            alone = np.bincount(place, minlength=ROOM * len(left))[place] == 1
            table = np.full(ROOM * len(left), -1, np.int32)
            table[place[alone]] = np.arange(n, n + alone.sum(), dtype=np.int32)
            n += int(alone.sum())
            self.tables.append(table)
            numbered.append(left[alone])
            left = left[~alone]
        self.keys = np.concatenate(numbered) if numbered else left

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each of ``keys``, -1 for a key outside the set."""
        keys = keys.astype(np.uint64)
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, table in enumerate(self.tables):
            number = table[self._places(keys[open_], level, len(table))]
            found[open_[number >= 0]] = number[number >= 0]
            open_ = open_[number < 0]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
