"""Reduce the links found in a block to those that connect the same rows."""

from __future__ import annotations

import numpy as np


def spanning_links(rows: np.ndarray, columns: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Fewer links than ids that connect whatever the matrix ``linked`` connects.

    ``rows`` and ``columns`` are the ids of its two sides, which may overlap."""
    new_rows, new_columns, found = linked.any(axis=1), np.ones(len(columns), dtype=bool), []
    for start in np.flatnonzero(new_rows):
        queue = [start] if new_rows[start] else []
        new_rows[start] = False
        while queue:
            at = queue.pop()
            reached = np.flatnonzero(linked[at] & new_columns)
            new_columns[reached] = False
            found.extend((int(rows[at]), int(columns[k])) for k in reached if rows[at] != columns[k])
            for k in reached:
                more = np.flatnonzero(linked[:, k] & new_rows)
                new_rows[more] = False
                found.extend((int(rows[i]), int(columns[k])) for i in more if rows[i] != columns[k])
                queue.extend(more)
    return found
