"""Per-shard cuckoo filter (Fan et al., CoNEXT 2014): a compact probabilistic set with deletion.

Each 64-bit key is stored as a 16-bit fingerprint in one of two buckets. Lookups can return false
positives but never false negatives. The filter grows by adding a slot to every bucket, which needs
no rehashing and therefore none of the original keys.
"""

import math
import random

import numpy as np

NUM_BUCKETS = 2**14
_MIN_SLOTS = 4
_MAX_LOAD_FACTOR = 0.9
_MAX_EVICTIONS = 200
_EMPTY_SLOT = 0


class CuckooFilter:
    def __init__(self, serialized: bytes | None = None):
        serialized = serialized or bytes(2 * NUM_BUCKETS * _MIN_SLOTS)
        self._slots = np.frombuffer(serialized, "<u2").reshape(NUM_BUCKETS, -1).copy()

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = _fingerprint_and_bucket(keys)
        return self._holds(buckets, fingerprints) | self._holds(
            _alternate_bucket(buckets, fingerprints), fingerprints
        )

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys, which must not already be in the filter."""
        n_entries = np.count_nonzero(self._slots) + len(keys)
        self._widen_to(math.ceil(n_entries / (_MAX_LOAD_FACTOR * NUM_BUCKETS)))
        rng = random.Random(0)
        for fingerprint, bucket in zip(
            *(column.tolist() for column in _fingerprint_and_bucket(np.sort(keys)))
        ):
            self._place(fingerprint, bucket, rng)

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Any other key could remove a colliding fingerprint."""
        for fingerprint, bucket in zip(
            *(column.tolist() for column in _fingerprint_and_bucket(keys))
        ):
            if not self._replace(
                fingerprint, _EMPTY_SLOT, bucket, _alternate_bucket(bucket, fingerprint)
            ):
                raise KeyError("only members can be deleted from a cuckoo filter")

    def _place(self, fingerprint: int, bucket: int, rng: random.Random) -> None:
        evictions = 0
        while not self._replace(
            _EMPTY_SLOT, fingerprint, bucket, _alternate_bucket(bucket, fingerprint)
        ):
            slot = bucket, rng.randrange(self._slots.shape[1])
            fingerprint, self._slots[slot] = int(self._slots[slot]), fingerprint
            bucket = _alternate_bucket(bucket, fingerprint)
            evictions += 1
            if evictions == _MAX_EVICTIONS:
                self._widen_to(self._slots.shape[1] + 1)

    def _replace(self, old: int, new: int, *buckets: int) -> bool:
        for bucket in buckets:
            entries = self._slots[bucket].tolist()
            if old in entries:
                self._slots[bucket, entries.index(old)] = new
                return True
        return False

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self._slots[buckets] == fingerprints[:, None]).any(axis=1)

    def _widen_to(self, n_slots: int) -> None:
        self._slots = np.pad(
            self._slots, [(0, 0), (0, max(0, n_slots - self._slots.shape[1]))]
        )


def _fingerprint_and_bucket(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's fingerprint (never ``_EMPTY_SLOT``) and primary bucket."""
    return (keys >> 40) % 0xFFFF + 1, (keys >> 24) % NUM_BUCKETS


def _alternate_bucket(bucket, fingerprint):
    return bucket ^ ((fingerprint * 0x5BD1E995 >> 8) % NUM_BUCKETS)
