"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

A key is a pair of independent 64-bit hashes, ``(hash1, hash2)``. The first selects a bucket. Each bucket stores one
*pilot*, which either seeds a hash that maps all its keys to free slots or, if negative, encodes the slot of its only
key. The n keys occupy slots 0 to n - 1, and looking up a key's slot takes one read.
"""

import numpy as np

from eventledger.llm.words import mix64

PILOT = np.dtype("<i4")

_KEYS_PER_BUCKET = 2
_MAX_PILOT = 1 << 16


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``num_keys`` keys."""
    return num_keys // _KEYS_PER_BUCKET + 1


def bucket_of(hash1: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot array."""
    return (hash1 % np.uint64(bucket_count(num_keys))).astype(np.int64)


def slot_of(
    hash1: np.ndarray, hash2: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. An unknown key maps to the slot of an arbitrary known key."""
    hashed_slots = mix64(mix64(hash1 + pilots.astype(np.uint64)) ^ hash2) % np.uint64(
        num_keys
    )
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(hash1: np.ndarray, hash2: np.ndarray) -> np.ndarray:
    """Find pilots that map the keys to distinct slots. Raise ``ValueError`` on duplicate keys.

    The largest buckets are placed first, while most slots are free. Each pilot is tried on all buckets of a size at once.
    """
    num_keys = len(hash1)
    buckets = bucket_of(hash1, num_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    by_bucket = np.argsort(buckets)
    starts = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT)
    occupied = np.zeros(num_keys, bool)

    for size in range(sizes.max(), 1, -1):
        pending, pilot = np.flatnonzero(sizes == size), 0
        while len(pending):
            if pilot == _MAX_PILOT:
                raise ValueError("The keys of a perfect hash must be distinct.")
            key_indices = by_bucket[starts[pending, None] + np.arange(size)]
            slots = slot_of(
                hash1[key_indices], hash2[key_indices], np.full((1, 1), pilot), num_keys
            )
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_occurrence.reshape(slots.shape) & ~occupied[slots]).all(
                axis=1
            )
            pilots[pending[placed]], occupied[slots[placed]] = pilot, True
            pending, pilot = pending[~placed], pilot + 1

    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
