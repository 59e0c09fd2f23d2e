"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

from collections.abc import Mapping
from itertools import count

from xxhash import xxh64_intdigest


class PerfectHashMap:
    """A read-only map that stores `n` keys in exactly `n` slots, with one probe per lookup.

    The first hash selects a bucket. Each bucket stores the seed of a second hash that maps its keys
    to free slots. A single-key bucket stores the bitwise complement of its slot index instead.
    """

    def __init__(self, items: Mapping[bytes, int]):
        self._size = size = max(1, len(items))
        self._seeds = [0] * size
        self.keys: list[bytes | None] = [None] * size
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in items:
            buckets[xxh64_intdigest(key) % size].append(key)
        free_slots = (slot for slot in range(size) if self.keys[slot] is None)
        for index, bucket in sorted(enumerate(buckets), key=lambda item: -len(item[1])):
            if len(bucket) > 1:
                self._seeds[index] = self._place(bucket)
            elif bucket:
                slot = next(free_slots)
                self._seeds[index], self.keys[slot] = ~slot, bucket[0]
        self._values = [items.get(key) for key in self.keys]

    def _place(self, bucket: list[bytes]) -> int:
        for seed in count(1):
            slots = {xxh64_intdigest(key, seed) % self._size: key for key in bucket}
            if len(slots) == len(bucket) and all(
                self.keys[slot] is None for slot in slots
            ):
                for slot, key in slots.items():
                    self.keys[slot] = key
                return seed

    def get(self, key: bytes) -> int | None:
        seed = self._seeds[xxh64_intdigest(key) % self._size]
        slot = ~seed if seed < 0 else xxh64_intdigest(key, seed) % self._size
        return self._values[slot] if self.keys[slot] == key else None
