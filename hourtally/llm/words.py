"""Words of a text as 64-bit hashes, computed on whole byte arrays.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Texts are UTF-8, where those
characters never occur inside another one, so splitting bytes splits text.

Each word's hash is a polynomial in its bytes modulo 2**64 with a final mix.
Long texts are walked in blocks cut at white space, so working memory follows
the block, not the text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SPACE_BYTES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACE_BYTES)] = True

# Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def word_spans(data: np.ndarray, gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the words in ``data``; ``gaps`` marks the bytes between words."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    np.logical_not(gaps[data], out=inside[1:-1].view(bool))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def blocks(data: np.ndarray, size: int = BLOCK):
    """Cut ``data`` at white space into slices of about ``size`` bytes.

    A word longer than a block is kept whole in a longer slice.
    """
    at = 0
    while at < len(data):
        end = at + size
        if end < len(data):
            gaps = np.flatnonzero(IS_SPACE[data[at:end]])
            while not len(gaps) and end < len(data):
                more = np.flatnonzero(IS_SPACE[data[end:end + size]])
                gaps, end = more + (end - at), end + size
            end = at + int(gaps[-1]) + 1 if len(gaps) else len(data)
        yield data[at:end]
        at = end


def _hash_block(data: np.ndarray) -> np.ndarray:
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    size = BLOCK if len(data) <= BLOCK else 1 << (len(data) - 1).bit_length()
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of ``data``, in text order."""
    if len(data) <= BLOCK:
        return _hash_block(data)
    return np.concatenate([_hash_block(b) for b in blocks(data)] or [np.zeros(0, dtype=np.uint64)])


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words; with fewer words, one for the whole sequence."""
    if not len(words):
        return words
    k = min(n, len(words))
    out = np.zeros(len(words) - k + 1, dtype=np.uint64)
    for i in range(k):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i:len(words) - k + 1 + i]
    return mix(out + np.uint64(k))


def text_bytes(value) -> np.ndarray:
    """The UTF-8 bytes of an Arrow string scalar without a copy; none for null."""
    buffer = value.as_buffer() if value.is_valid else None
    return np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, dtype=np.uint8)


def distinct(h: np.ndarray) -> np.ndarray:
    """The different values of ``h`` in ascending order."""
    if len(h) < 2:
        return h
    h = np.sort(h)
    return h[np.concatenate(([True], h[1:] != h[:-1]))]
