"""A cuckoo filter over SHA-256 digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from array import array
from collections.abc import Collection

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_EMPTY = 0


class CuckooFilter:
    """Approximate membership test for digests, with no false negatives and about one false positive in 8,000.

    Each digest is stored as a 16-bit fingerprint in one of two candidate buckets, and either bucket can be computed
    from the other and the fingerprint. Fingerprints can therefore be relocated and removed, but resizing requires
    rebuilding the filter from the original digests.
    """

    def __init__(self, slots: bytes) -> None:
        self._slots = array("H", slots)
        self._nest_mask = len(self._slots) - _SLOTS_PER_BUCKET

    @classmethod
    def empty(cls, capacity: int) -> "CuckooFilter":
        """Create an empty filter with at least ``capacity`` slots. It overflows at a load factor of about 95%."""
        return cls(bytes(2 << (max(capacity, _SLOTS_PER_BUCKET) - 1).bit_length()))

    @classmethod
    def holding(cls, digests: Collection[bytes]) -> "CuckooFilter":
        """Build a filter from distinct digests, with a load factor of at most 50%."""
        cuckoo_filter = cls.empty(2 * len(digests))
        while not all(map(cuckoo_filter.add, digests)):
            cuckoo_filter = cls.empty(2 * cuckoo_filter.capacity)
        return cuckoo_filter

    @property
    def capacity(self) -> int:
        return len(self._slots)

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        return self._find(*self._locate(digest)) is not None

    def add(self, digest: bytes) -> bool:
        """Add a digest. On overflow, roll back all evictions and return ``False``."""
        fingerprint, *buckets = self._locate(digest)
        evicted_slots = []
        while (free_slot := self._find(_EMPTY, *buckets)) is None:
            if len(evicted_slots) == _MAX_KICKS:
                for slot in reversed(evicted_slots):
                    fingerprint, self._slots[slot] = self._slots[slot], fingerprint
                return False
            slot = (
                buckets[0] + (fingerprint + len(evicted_slots) // 3) % _SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            evicted_slots.append(slot)
            buckets = [self._other_nest(buckets[0], fingerprint)]
        self._slots[free_slot] = fingerprint
        return True

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest. Removing any other digest may delete a colliding fingerprint."""
        slot = self._find(*self._locate(digest))
        if slot is None:
            raise KeyError(digest.hex())
        self._slots[slot] = _EMPTY

    def _locate(self, digest: bytes) -> tuple[int, int, int]:
        """Return the digest's fingerprint and the first slot of each of its two candidate buckets."""
        fingerprint = int.from_bytes(digest[:2], "big") or 1
        bucket = int.from_bytes(digest[2:10], "big") & self._nest_mask
        return fingerprint, bucket, self._other_nest(bucket, fingerprint)

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 24) & self._nest_mask

    def _find(self, value: int, *buckets: int) -> int | None:
        for bucket in buckets:
            if value in self._slots[bucket : bucket + _SLOTS_PER_BUCKET]:
                return self._slots.index(value, bucket)
        return None
