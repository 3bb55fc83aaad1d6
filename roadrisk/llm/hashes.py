"""64-bit hashes of words, of stretches of a sequence, and of numbers in arrays."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Base of the polynomial that hashes a stretch, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 - 2
INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmix(x: np.ndarray) -> np.ndarray:
    """The numbers that ``mix`` scattered."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * np.uint64(pow(0x94D049BB133111EB, -1, 2**64))
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 2**64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


#: A scattered number for each byte, and whether it belongs to a word.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
IN_WORD = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2**bits powers of ``base``, modulo 2**64."""
    return np.cumprod(np.full(1 << bits, base, dtype=np.uint64))


def stretch_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch ``codes[start:end]``; equal stretches have equal hashes wherever they stand."""
    bits = len(codes).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(BASE, bits)[: len(codes)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _powers(INVERSE, bits)[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of all words of a text in UTF-8, which ASCII white space separates."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    inside = IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    return stretch_hashes(BYTE_CODES[data], edges[::2], edges[1::2])
