"""K-d tree partitioning into cells with similar point counts, so that searches can prune distant cells.

Splits are fitted on a bounded sample. They affect only the cost of a search, never its results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, shiftright

from tillbook.operators.sampling import sample_rows

MAX_DEPTH = 12
SAMPLE_PER_CELL = 32


def to_coordinate_array(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Copy a non-empty Arrow array of points into a NumPy array of shape ``(n_dimensions, n_points)``."""
    values = pa.chunked_array([points]).combine_chunks().flatten()
    return values.to_numpy(zero_copy_only=False).reshape(len(points), -1).T.copy()


def compute_tree_depth(n_points: int, leaf_size: int) -> int:
    """Return the depth at which leaves hold about ``leaf_size`` points or fewer, capped at ``MAX_DEPTH``."""
    return min((max(n_points - 1, 0) // leaf_size).bit_length(), MAX_DEPTH)


@dataclass(frozen=True)
class Cells:
    """Array-backed k-d tree with cell 1 as its root.

    Cell n has children 2n and 2n + 1. Points whose ``axis[n]`` coordinate exceeds ``threshold[n]`` go to 2n + 1.
    """

    depth: int
    axis: np.ndarray
    threshold: np.ndarray

    @classmethod
    def fit(
        cls, points_df: DataFrame, key_col: str, point_col: str, depth: int
    ) -> "Cells":
        """Fit a tree of the given ``depth``, splitting each cell at the median of its highest-variance axis.

        ``points_df`` should be materialized.
        """
        axis = np.zeros(2**depth, int)
        threshold = np.full(2**depth, np.inf)
        if depth:
            sample = (
                sample_rows(points_df, [key_col], SAMPLE_PER_CELL * 2**depth)
                .select(point_col)
                .toArrow()
            )
            coords_by_cell = {1: to_coordinate_array(sample[point_col])}
            for cell in range(1, 2**depth):
                coords = coords_by_cell.pop(cell)
                if coords.size:
                    axis[cell] = coords.var(axis=1).argmax()
                    values = coords[axis[cell]]
                    # If most points share the maximum value, a median split would leave the right child empty.
                    threshold[cell] = min(
                        np.median(values), np.nextafter(values.max(), -np.inf)
                    )
                right_mask = coords[axis[cell]] > threshold[cell]
                coords_by_cell[2 * cell], coords_by_cell[2 * cell + 1] = (
                    coords[:, ~right_mask],
                    coords[:, right_mask],
                )
        return cls(depth, axis, threshold)

    def of(self, point_col: str) -> Column:
        """Return the ID of the leaf cell containing each point."""

        @arrow_udf("long")
        def find_leaf_cells(points: pa.Array) -> pa.Array:
            coords = to_coordinate_array(points)
            indices = np.arange(len(points))
            cells = np.ones(len(points), np.int64)
            for _ in range(self.depth):
                cells = 2 * cells + (
                    coords[self.axis[cells], indices] > self.threshold[cells]
                )
            return pa.array(cells)

        return find_leaf_cells(point_col) if self.depth else lit(1).cast("long")

    def around(self, cell_col: str, depth: int) -> Column:
        """Return the ID of each leaf cell's ancestor at the given ``depth``."""
        return shiftright(cell_col, self.depth - depth)
