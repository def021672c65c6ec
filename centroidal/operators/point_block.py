"""Distances between a block of points and centres, in the order of the column expressions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def vectors_by_length(vectors: pa.ChunkedArray | list) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length among the vectors, shortest first: their positions and their coordinates, a row each."""
    if isinstance(vectors, list):
        lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
        values, starts = np.concatenate([*vectors, np.zeros(0)]), np.cumsum(lengths) - lengths
    else:
        array = pa.concat_arrays(vectors.chunks) if vectors.num_chunks != 1 else vectors.chunk(0)
        ends = array.offsets.to_numpy()
        values, starts, lengths = array.values.to_numpy(zero_copy_only=False), ends[:-1], np.diff(ends)
    groups = []
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        groups.append((at, values[starts[at, None] + np.arange(length)]))
    return groups


def add_squares(d2: np.ndarray, rest: np.ndarray, best: np.ndarray) -> None:
    """Add the squares of ``rest``, a centre's coordinates beyond the points' length, to distances ``d2`` from left to right.

    A distance that has passed ``best`` is not added to any more: sums only grow, so the centre is not the nearest.
    """
    at = np.flatnonzero(d2 <= best)
    part = d2[at]
    for i in range(0, len(rest), 16):
        if not len(at):
            return
        for value in rest[i:i + 16]:
            part += value * value
        d2[at] = part
        near = part <= best[at]
        at, part = at[near], part[near]


class PointBlock:
    """Some points and, for each, the nearest of the centres offered so far.

    Points are kept by length, so a few very long ones do not make every distance pay for their width.
    Squared coordinates are added from left to right, shorter vectors counting as padded with zeros: every value is
    the same double as that of the column expression.
    """

    def __init__(self, features: pa.ChunkedArray | list):
        self.n = len(features)
        self.groups = []
        for at, rows in vectors_by_length(features):
            # Coordinate by coordinate, unless there are more coordinates than points.
            columns = np.ascontiguousarray(rows.T) if len(rows) >= rows.shape[1] else None
            self.groups.append((at, rows, columns))
        self.best = np.full(self.n, np.inf)
        self.nearest = np.zeros(self.n, np.int64)

    def point(self, i: int) -> np.ndarray:
        """The coordinates of point ``i``."""
        for at, rows, _ in self.groups:
            place = int(np.searchsorted(at, i))
            if place < len(at) and at[place] == i:
                return rows[place]
        raise IndexError(i)

    def offer(self, centre_id: int, centre, first: int = 0, barred: np.ndarray | None = None) -> None:
        """Give a centre to the points from position ``first`` on that it is strictly closer to and not ``barred`` for."""
        centre = np.asarray(centre, np.float64)
        for at, rows, columns in self.groups:
            start = int(np.searchsorted(at, first)) if first else 0
            if start == len(at):
                continue
            width = min(rows.shape[1], len(centre))
            if columns is None:
                apart = rows[start:].copy()
                apart[:, :width] -= centre[:width]
                d2 = np.cumsum(apart * apart, axis=1)[:, -1]
            else:
                d2 = np.zeros(len(at) - start)
                for i, column in enumerate(columns):
                    apart = column[start:] - centre[i] if i < width else column[start:]
                    d2 += apart * apart
            place = at[start:] if len(at) < self.n else slice(start, None)
            best = self.best[place]
            if width < len(centre):
                add_squares(d2, centre[width:], best)
            closer = d2 < best
            if barred is not None:
                closer &= ~barred[place]
            won = np.flatnonzero(closer)
            if len(won):
                mine = at[start:][won]
                self.best[mine], self.nearest[mine] = d2[won], centre_id
