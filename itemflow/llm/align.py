"""Local alignment of many word sequences at once."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, 1, 1
# A cell holds its score above the column where its alignment starts.
START_BITS = 32
ONE = np.int64(1) << START_BITS


def smith_waterman(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``items`` with the same row of ``texts``.

    Both hold word hashes and end in zeros where a row is shorter. Returns the
    score and the first and last+1 aligned column of ``texts``. A row of the
    score table is made in one step: the best way to reach a cell through gaps
    is a running maximum.
    """
    rows, width = texts.shape
    columns = np.arange(width, dtype=np.int64)
    slope = columns * (GAP * ONE)
    above = np.tile(np.arange(width + 1, dtype=np.int64), (rows, 1))
    best = np.zeros(rows, np.int64)
    end = np.zeros(rows, np.int64)
    for i in range(items.shape[1]):
        word = items[:, i : i + 1]
        same = (texts == word) & (word != 0)
        cell = above[:, :-1] + np.where(same, MATCH * ONE, -MISMATCH * ONE)
        np.maximum(cell, above[:, 1:] - GAP * ONE, out=cell)
        # A score below zero starts afresh after its column.
        np.maximum(cell, columns + 1, out=cell)
        cell = np.maximum.accumulate(cell + slope, axis=1) - slope
        np.maximum(cell, columns + 1, out=cell)
        above[:, 1:] = cell
        at = cell.argmax(axis=1)
        top = cell[np.arange(rows), at]
        better = (top >> START_BITS) > (best >> START_BITS)
        best[better], end[better] = top[better], at[better] + 1
    return best >> START_BITS, best & (ONE - 1), end
