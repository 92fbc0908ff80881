"""Anchors that equal strings share, and a blockwise suffix comparison with a difference cover."""

from __future__ import annotations

import numpy as np

from rollcall.llm.hashing import mixed, polynomial

#: Residues modulo 31 whose pairwise differences take every value.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Bytes hashed at an anchor; compared blocks of a suffix.
ANCHOR, BLOCK = 40, 32
_SHIFT = np.array([[next(d for d in range(PERIOD) if (i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER)
                    for j in range(PERIOD)] for i in range(PERIOD)])
_POSITION = np.uint64(2**31 - 1)


def anchors(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, their hashes, and the first start that each serves.

    The anchor of a ``depth``-byte string is its position with the least hash
    of the next bytes, the leftmost of equals, so equal strings have the same
    anchor hash at the same distance.  An anchor serves a run of starts; the
    next anchor's run follows it.
    """
    n_starts = len(text) - depth + 1
    if n_starts < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    running, _, down = polynomial(np.frombuffer(text, np.uint8))
    hashes = mixed((running[ANCHOR:] - running[:-ANCHOR]) * down[:len(text) - ANCHOR + 1])
    least = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, depth - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    at = (least & _POSITION).astype(np.int64)
    firsts = np.flatnonzero(np.diff(at, prepend=-1))
    return at[firsts], hashes[at[firsts]], firsts


def _rank(block: np.ndarray, places: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Equal numbers for places whose blocks at all offsets are equal."""
    key = block[places + offsets[0]]
    for offset in offsets[1:]:
        key = mixed(key) + block[places + offset]
    return np.unique(key, return_inverse=True)[1]


def repeated_starts(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Whether the ``depth`` bytes at each start also stand at another of the starts.

    Suffixes are sorted by their first and last block.  Ties are resolved by
    the ranks of the positions in the difference cover: for any two suffixes
    some shift below the period leads both into the cover, where a rank of
    the bytes between the blocks is known.  Blocks are told apart by 64-bit
    hashes.  Memory is a few numbers for each byte of ``data``.
    """
    running, _, down = polynomial(data)
    block = mixed((running[BLOCK:] - running[:-BLOCK]) * down[:len(data) - BLOCK + 1])
    middle = depth - BLOCK
    offsets = [*range(0, middle - BLOCK, BLOCK), middle - BLOCK]
    place = np.arange(len(block) - offsets[-1])
    place = place[np.isin(place % PERIOD, COVER)]
    cover = np.full(len(data), -1, np.int64)
    cover[place] = _rank(block, place, offsets)

    ends = _rank(block, starts, [0, middle])
    order = np.argsort(ends, kind="stable")
    repeated = np.zeros(len(starts), bool)
    while len(order) > 1:
        # Compare each suffix with the first of its ties; those that differ from it go on.
        new = np.diff(ends[order], prepend=-1) != 0
        first = order[new][np.cumsum(new) - 1]
        a, b = starts[order], starts[first]
        shift = _SHIFT[a % PERIOD, b % PERIOD]
        same = cover[a + shift] == cover[b + shift]
        equal = same & (order != first)
        repeated[order[equal]] = repeated[first[equal]] = True
        order = order[~same]
    return repeated
