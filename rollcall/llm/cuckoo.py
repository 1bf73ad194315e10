"""A cuckoo filter over arrays of 64-bit keys: which keys were added, with rare false alarms."""

from __future__ import annotations

import numpy as np

from rollcall.llm.hashing import mixed

SLOTS = 4
#: Moves before a key without room goes to the stash, which is searched as well.
MOVES = 100


class CuckooFilter:
    """16-bit marks of keys in buckets of four; each key has two possible buckets, so marks can move and leave."""

    def __init__(self, slots: np.ndarray, stash: np.ndarray):
        self.slots, self.stash = slots, stash

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(keys, 1) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16), np.zeros(0, np.uint64))

    def room(self) -> int:
        return int(self.slots.size * 0.85) - int(np.count_nonzero(self.slots))

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(mark.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (keys & np.uint64(0xFFFF)).astype(np.uint16)
        mark[mark == 0] = 1
        first = ((keys >> np.uint64(16)) & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return mark, first, self._other(first, mark)

    def _settle(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Put marks into free slots of their buckets; says which found none."""
        order = np.argsort(bucket, kind="stable")
        own = bucket[order]
        rank = np.arange(len(own)) - np.searchsorted(own, own)
        taken = self.slots[own] != 0
        fits = rank < SLOTS - taken.sum(axis=1)
        slot = np.argsort(taken[fits], axis=1, kind="stable")[np.arange(fits.sum()), rank[fits]]
        self.slots[own[fits], slot] = mark[order[fits]]
        left = np.zeros(len(mark), bool)
        left[order[~fits]] = True
        return left

    def add(self, keys: np.ndarray) -> None:
        mark, bucket, other = self._places(keys)
        left = self._settle(mark, bucket)
        mark, bucket = mark[left], other[left]
        for move in range(MOVES):
            left = self._settle(mark, bucket)
            mark, bucket = mark[left], bucket[left]
            if not len(mark):
                return
            _, one = np.unique(bucket, return_index=True)  # one newcomer a bucket takes over a slot
            slot = (mark[one].astype(np.int64) + move) % SLOTS
            moved = self.slots[bucket[one], slot]
            self.slots[bucket[one], slot] = mark[one]
            mark[one] = moved
            bucket = self._other(bucket, mark)
        self.stash = np.concatenate([self.stash, self._name(mark, bucket)])

    def _name(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """A number that is the same for both buckets of a mark."""
        least = np.minimum(bucket, self._other(bucket, mark))
        return (least.astype(np.uint64) << np.uint64(16)) | mark.astype(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        mark, first, other = self._places(keys)
        found = (self.slots[first] == mark[:, None]).any(axis=1) | (self.slots[other] == mark[:, None]).any(axis=1)
        return found | np.isin(self._name(mark, first), self.stash) if len(self.stash) else found

    def remove(self, keys: np.ndarray) -> None:
        """Take out one mark for each key; only keys that were added may be removed."""
        mark, first, other = self._places(keys)
        while len(mark):
            here = self.slots[first] == mark[:, None]
            there = self.slots[other] == mark[:, None]
            bucket = np.where(here.any(axis=1), first, other)
            match = np.where(here.any(axis=1)[:, None], here, there)
            stored = match.any(axis=1)
            for name in self._name(mark[~stored], first[~stored]):
                at = np.flatnonzero(self.stash == name)[:1]
                self.stash = np.delete(self.stash, at)
            mark, first, other, bucket = mark[stored], first[stored], other[stored], bucket[stored]
            place = bucket * SLOTS + match[stored].argmax(axis=1)
            _, one = np.unique(place, return_index=True)
            self.slots.reshape(-1)[place[one]] = 0
            rest = np.ones(len(mark), bool)
            rest[one] = False
            mark, first, other = mark[rest], first[rest], other[rest]
