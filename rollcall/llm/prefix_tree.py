"""Which sets of one group are similar, found with matrix products.

A row of a table holds how many elements of a set fall into each column: the
common elements have columns of their own, the others share some.  The product
of two rows is then never less than the number of elements that the sets share,
so it rules most pairs out at once.  Pairs that remain are counted exactly,
unless other links connect them already.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Similar sets share at least this percentage of their union.
PERCENT = 80
#: Sets that are compared with all others of like size in one product.
ROWS = 256


def _columns(elements: np.ndarray, own: int) -> np.ndarray:
    """The column of each element: the first ``own`` elements have one each, the others share as many."""
    return np.where(elements < own, elements, own + elements % own)


def similar_links(sets: Sequence[np.ndarray], groups: Sequence[int] | None = None,
                  stored: Sequence[bool] | None = None) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that any links connect.

    Equal ``groups`` mark sets that are connected from the start.  With
    ``stored``, pairs without any of these sets are not compared.
    """
    # Partners differ little in size, so in this order they stand close together.
    order = np.array(sorted((i for i in range(len(sets)) if len(sets[i])), key=lambda i: len(sets[i])), np.int64)
    if len(order) < 2:
        return []
    size = np.array([len(sets[i]) for i in order])
    component = np.unique(np.asarray(groups)[order], return_inverse=True)[1] if groups is not None else np.arange(len(order))
    kept = np.asarray(stored, bool)[order] if stored is not None else np.ones(len(order), bool)
    _, place, times = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(times))
    flat, owner = rank[place], np.repeat(np.arange(len(order)), size)
    shared = flat < np.count_nonzero(times > 1)  # elements of a single set are in no intersection
    flat, owner = flat[shared], owner[shared]
    start = np.searchsorted(owner, np.arange(len(order) + 1))
    inside, links = np.zeros(len(times), bool), []

    begin = 0
    while begin < len(order):
        end = min(begin + ROWS, int(np.searchsorted(size, 1.25 * size[begin], "right")))
        first = int(np.searchsorted(100 * size, PERCENT * size[begin]))
        own = 2 * int(size[end - 1])
        part = slice(start[first], start[end])
        table = np.zeros((end - first, 2 * own), np.float32)
        np.add.at(table, (owner[part] - first, _columns(flat[part], own)), 1)
        most = table[begin - first:] @ table.T
        # Sets of a and b elements are similar when they share this part of a + b.
        least = -(-PERCENT * (size[begin:end, None] + size[None, first:end]) // (100 + PERCENT))
        hopeful = (most >= least) & (kept[begin:end, None] | kept[None, first:end])
        for x in range(begin, end):
            others = first + np.flatnonzero(hopeful[x - begin, :x - first])
            others = others[component[others] != component[x]]
            if not len(others):
                continue
            others = others[np.argsort(-most[x - begin, others - first], kind="stable")]
            mine = flat[start[x]:start[x + 1]]
            inside[mine] = True
            while len(others):
                y, others = others[0], others[1:]
                if np.count_nonzero(inside[flat[start[y]:start[y + 1]]]) >= least[x - begin, y - first]:
                    links.append((int(order[x]), int(order[y])))
                    component[component == component[y]] = component[x]
                    others = others[component[others] != component[x]]
            inside[mine] = False
        begin = end
    return links
