"""64-bit hashes of the words and word windows of a text, computed with NumPy.

Words are runs of bytes other than space and the control characters tab to
carriage return.  A text's bytes are hashed once as a running polynomial
modulo 2**64, a word's hash follows from the values at its ends, and a
window's from those of its words.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = 0x9E3779B97F4A7C15 | 1
_PLACES = (_RANDOM.integers(1, 2**63, 64, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


#: Powers kept from call to call; longer data get theirs anew, so workers hold no large tables.
_KEPT = 1 << 21
_POWERS = {"up": _powers(_BASE, 1 << 16), "down": _powers(pow(_BASE, -1, 2**64), 1 << 16)}


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def polynomial(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running sums of byte values times powers, and the powers up and down.

    The difference of two sums times the downward power of the first place
    depends only on the bytes between them.
    """
    powers = _POWERS
    if len(data) >= len(powers["up"]):
        size = len(data) + 1 if len(data) >= _KEPT else 1 << (len(data) + 1).bit_length()
        powers = {"up": _powers(_BASE, size), "down": _powers(pow(_BASE, -1, 2**64), size)}
        if size <= _KEPT:
            _POWERS.update(powers)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers["up"][:len(data)], out=running[1:])
    return running, powers["up"], powers["down"]


def word_hashes(text: bytes, breaks: np.ndarray = SPACE) -> np.ndarray:
    """The hash of each word in order; ``breaks`` marks the byte values between words."""
    data = np.frombuffer(text, np.uint8)
    running, _, down = polynomial(data)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], breaks[data], [True]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    return mixed((running[ends] - running[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` words, in order."""
    if len(words) < n:
        return words[:0]
    count = len(words) - n + 1
    total = words[:count] * _PLACES[0]
    for k in range(1, n):
        total = total + words[k:k + count] * _PLACES[k]
    return mixed(total)


def shingle_set(text: bytes, n: int = 5) -> np.ndarray:
    """Sorted distinct ``n``-word shingles; a text of fewer words is one shingle, one without words none."""
    words = word_hashes(text)
    if 0 < len(words) < n:
        return window_hashes(words, len(words)) + np.uint64(len(words))
    return np.unique(window_hashes(words, n))
