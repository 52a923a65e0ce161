"""Hashing the words of a text with numpy, a few operations per text.

A token is a run of bytes of one class.  Its 64-bit hash is a polynomial in
its bytes, which prefix sums give for all tokens of a text at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PIECE = 1 << 20  # bytes hashed at once, which bounds the memory a long text takes
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def byte_classes(*groups: str | bytes | range) -> np.ndarray:
    """A class per byte value: 1 for the first group, 2 for the second, 0 for separators."""
    table = np.zeros(256, np.uint8)
    for number, group in enumerate(groups, 1):
        table[list(group.encode() if isinstance(group, str) else group)] = number
    return table


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = []
    for base in (BASE, INVERSE):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def scramble(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit hashes, so that any of them can pick a bucket."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def _hash_piece(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    kinds = classes[data]
    edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
    if not len(edges):
        return np.empty(0, np.uint64)
    starts, ends = edges[:-1], edges[1:]
    tokens = kinds[starts] > 0
    starts, ends = starts[tokens], ends[tokens]
    powers, inverses = _powers(max(PIECE, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * inverses[starts])


def hash_tokens(text: bytes | None, classes: np.ndarray) -> np.ndarray:
    """The hash of each token of ``text``, in order; NULL has none.

    A long text is hashed in pieces that end between tokens.
    """
    data = np.frombuffer(text or b"", np.uint8)
    hashes, start = [], 0
    while len(data) - start > PIECE:
        gaps = np.flatnonzero(classes[data[start : start + PIECE]] == 0)
        if len(gaps):
            end = start + int(gaps[-1]) + 1
        else:  # one token fills the piece: it ends at the next separator
            later = next(
                (i + int(np.argmax(hit)) for i in range(start + PIECE, len(data), PIECE)
                 if (hit := classes[data[i : i + PIECE]] == 0).any()),
                len(data),
            )
            end = later
        hashes.append(_hash_piece(data[start:end], classes))
        start = end
    hashes.append(_hash_piece(data[start:], classes))
    return np.concatenate(hashes)
