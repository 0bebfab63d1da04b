"""NumPy implementation of multikey quicksort for byte strings (Bentley and Sedgewick, 1997)."""

import numpy as np

from paceline.llm.arrays import concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix, whose width must be a multiple of 8.

    Each partition is split three ways on one 8-byte key of a random pivot, and only strings with an
    equal key advance to the next one. All partitions at a recursion level are split together.
    """
    keys = np.ascontiguousarray(strings).view(">u8").astype(np.uint64)
    n_rows, width = keys.shape
    keys = keys.ravel()
    rng = np.random.default_rng(0)
    order = np.arange(n_rows)
    partitions = np.array([[0], [n_rows], [0]])
    while (
        partitions := partitions[:, (partitions[1] > 1) & (partitions[2] < width)]
    ).size:
        starts, sizes, depths = partitions
        rows = order[concat_ranges(starts, sizes)]
        values = keys[rows * width + np.repeat(depths, sizes)]
        offsets = np.cumsum(sizes) - sizes
        pivots = np.repeat(values[offsets + rng.integers(sizes)], sizes)
        children = []
        for mask, depth_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            sizes = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[concat_ranges(starts, sizes)] = rows[np.flatnonzero(mask)]
            children.append(np.stack([starts, sizes, depths + depth_step]))
            starts = starts + sizes
        partitions = np.hstack(children)
    return order


def sort_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and each sorted string's common prefix length with the previous one."""
    order = multikey_quicksort(strings)
    sorted_strings = strings[order]
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(sorted_strings[1:], sorted_strings[:-1], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1)
