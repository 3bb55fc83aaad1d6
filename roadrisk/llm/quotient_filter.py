"""Counting quotient filters: exact counters of 64-bit keys in little space.

Keys are scattered by an invertible permutation.  The leading bits of a
scattered key, its quotient, name a slot; only the rest, the remainder, is
stored, and one bit for each slot and key says how many keys a slot has.
Nothing is lost: quotient and remainder give the key back.  All filters
scatter keys alike and keep them in order, so filters of different shards
merge like sorted lists.
"""

from __future__ import annotations

import numpy as np

from roadrisk.llm.hashes import mix, unmix

#: A filter as columns of a row.
COLUMNS = "size long, runs binary, remainders binary, counts binary"


def sliced(numbers: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of 64-bit numbers, equal places together."""
    return np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T[:width]).tobytes()


def unsliced(data: bytes, size: int) -> np.ndarray:
    places = np.zeros((8, size), np.uint8)
    if size:
        found = np.frombuffer(data, np.uint8).reshape(-1, size)
        places[: len(found)] = found
    return np.ascontiguousarray(places.T).view(np.uint64).ravel()


def shards_of(keys: np.ndarray, shard_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct scattered keys in order, their counts, and where each of the 2**shard_bits shards begins."""
    scattered, counts = np.unique(mix(keys), return_counts=True)
    first = np.arange(1, 1 << shard_bits, dtype=np.uint64) << np.uint64(64 - shard_bits) if shard_bits else np.zeros(0, np.uint64)
    return scattered, counts, np.concatenate([[0], np.searchsorted(scattered, first), [len(scattered)]])


def packed_filter(scattered: np.ndarray, counts: np.ndarray, shard_bits: int) -> tuple[int, bytes, bytes, bytes]:
    """The filter of one shard's scattered keys, which are distinct and in order, as size, runs, remainders and counts."""
    size = len(scattered)
    slot_bits = size.bit_length()
    width = 64 - shard_bits - slot_bits
    within = scattered & np.uint64((1 << (64 - shard_bits)) - 1)
    quotients = (within >> np.uint64(width)).astype(np.int64)
    runs = np.zeros(size + (1 << slot_bits), bool)
    runs[np.arange(size) + quotients] = True
    most = int(counts.max()) if size else 0
    remainders = within & np.uint64((1 << width) - 1)
    return size, np.packbits(runs).tobytes(), sliced(remainders, -(-width // 8)), sliced(counts, -(-most.bit_length() // 8))


def unpacked_filter(size: int, runs: bytes, remainders: bytes, counts: bytes, shard: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Scattered keys in order, and their counts."""
    width = 64 - shard_bits - size.bit_length()
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8))) - np.arange(size)
    within = quotients.astype(np.uint64) << np.uint64(width) | unsliced(remainders, size)
    return within | np.uint64(shard << (64 - shard_bits) if shard_bits else 0), unsliced(counts, size).astype(np.int64)


def merged(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys of several unpacked filters with their summed counts, and the places of each filter's keys among them."""
    keys, place = np.unique(np.concatenate([x for x, _ in filters]), return_inverse=True)
    totals = np.zeros(len(keys), np.int64)
    places = np.split(place, np.cumsum([len(x) for x, _ in filters])[:-1])
    for at, (_, counts) in zip(places, filters):
        totals[at] += counts
    return keys, totals, places


def keys_of(scattered: np.ndarray) -> np.ndarray:
    """The keys as they were before they were scattered."""
    return unmix(scattered)
