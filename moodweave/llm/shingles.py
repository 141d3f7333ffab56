"""Texts as sets of word shingles: sorted, distinct 48-bit hashes."""

from __future__ import annotations

import numpy as np

#: A-Z in lower case; every other byte stays.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words; a shorter text is one shingle, an empty one has none.

    Words are runs without ASCII white space, A-Z in lower case.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    found = hashes[:len(words) - width + 1]
    for i in range(1, width):
        found = mix(found) + hashes[i:len(words) - width + 1 + i]
    return np.unique(mix(found + np.uint64(width)) >> np.uint64(16))


def packed(shingles: np.ndarray) -> bytes:
    """Six bytes for each shingle."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()
