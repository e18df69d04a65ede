"""A read-only hash table backed by two flat arrays, for cheap broadcasting and vectorized lookups."""

import numpy as np


class HashIndex:
    """An index of uniformly distributed 64-bit ``keys``, using open addressing with linear probing."""

    def __init__(self, keys: np.ndarray):
        # Empty slots hold -1, which indexes the sentinel key appended here.
        self._keys = np.append(keys, np.uint64(0))
        self._slots = np.full(4 << len(keys).bit_length(), -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._homes(keys)
        while len(pending):
            is_empty = self._slots[slots] < 0
            self._slots[slots[is_empty]] = pending[is_empty]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def __len__(self) -> int:
        return len(self._keys) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the array the index was built from, or -1 if it is missing."""
        slots = self._homes(keys)
        positions = self._slots[slots]
        active = np.flatnonzero((positions >= 0) & (self._keys[positions] != keys))
        while len(active):
            slots[active] = (slots[active] + 1) % len(self._slots)
            positions[active] = next_positions = self._slots[slots[active]]
            active = active[
                (next_positions >= 0) & (self._keys[next_positions] != keys[active])
            ]
        return positions

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._slots) - 1)
