"""A minimal perfect hash over distinct 256-bit digests, built and queried in numpy."""

from __future__ import annotations

import numpy as np

ROOM = 2  # positions offered per key at each level
STEP = 0x9E3779B97F4A7C15


def as_words(digests: list[bytes]) -> np.ndarray:
    """32-byte digests as rows of four unsigned 64-bit integers."""
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each key falls at a level; digest bits are uniform, so mixing them is enough."""
    step, turn = np.uint64(STEP), np.uint64(level * STEP % (1 << 64))
    x = keys[:, level % 4] ^ (keys[:, (level + 1) % 4] * step + turn)
    x = (x ^ (x >> np.uint64(31))) * step
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps n distinct digests to the slots 0 to n-1, one each.

    A key that is alone at its position of a level takes it; the others go on to the
    next level. A key's slot is the number of taken positions before its own. Any other
    digest gets no slot or some key's slot, so a lookup compares the slot's digest."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        before = 0
        while len(keys):
            size = ROOM * len(keys)
            at = _positions(keys, len(self.levels), size)
            taken = np.bincount(at, minlength=size) == 1
            self.levels.append((taken, before + np.cumsum(taken) - taken))
            before += int(taken.sum())
            keys = keys[~taken[at]]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for those that fall on no taken position."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (taken, rank) in enumerate(self.levels):
            at = _positions(keys[open_], level, len(taken))
            hit = taken[at]
            found[open_[hit]] = rank[at[hit]]
            open_ = open_[~hit]
        return found
