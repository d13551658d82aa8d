"""A binary tree for intersection and nearest-neighbour queries on an Arrow batch's bounding boxes.

Each box is a column ``left, bottom, -right, -top``, so the element-wise minimum of two bounds both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PAIRS_PER_BLOCK = 1 << 16


def _meet(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one + other[[2, 3, 0, 1]] <= 0).all(axis=0)


def _iter_pair_blocks(
    depth: int, one: np.ndarray, other: np.ndarray
) -> Iterator[tuple]:
    for start in range(0, len(one), _PAIRS_PER_BLOCK):
        yield depth, one[start : start + _PAIRS_PER_BLOCK], other[
            start : start + _PAIRS_PER_BLOCK
        ]


def _z_order(points: np.ndarray) -> np.ndarray:
    """Compute a locality-preserving Z-order sort key with a resolution of 1/64 metre."""
    bits = np.floor(np.fmod([points.real, points.imag], 2**25) * 64).astype(
        np.int64
    ) & (2**31 - 1)
    for shift in (16, 8, 4, 2, 1):
        bits = (bits | bits << shift) & (2**64 - 1) // (2**shift + 1)
    return 2 * bits[0] + bits[1]


class BoxTree:
    """A binary tree of bounding boxes, sorted by ``row`` and the Z-order of their ``centres``."""

    def __init__(self, boxes: np.ndarray, row: np.ndarray, centres: np.ndarray) -> None:
        self._order = np.lexsort((_z_order(centres), row))
        self._row, self._levels = row[self._order], []
        level = boxes[:, self._order]
        while not self._levels or level.shape[1] > 1:
            level = np.pad(
                level, [(0, 0), (0, level.shape[1] % 2)], constant_values=np.inf
            )
            self._levels.append(level)
            level = np.minimum(level[:, 0::2], level[:, 1::2])

    def pairs(
        self, finished: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of unique intersecting pairs, skipping rows once they are ``finished``."""
        stack = []
        for depth, level in reversed(list(enumerate(self._levels))):
            stack += _iter_pair_blocks(
                depth, *np.arange(level.shape[1]).reshape(-1, 2).T
            )
        while stack:
            depth, left, right = stack.pop()
            intersects = _meet(
                self._levels[depth][:, left], self._levels[depth][:, right]
            )
            left, right = left[intersects], right[intersects]
            if finished is not None:
                # The only row two subtrees can share is the first row of the right subtree.
                is_active = ~finished[self._row[right << depth]]
                left, right = left[is_active], right[is_active]
            if depth:
                children = np.add.outer(2 * left, [0, 0, 1, 1]), np.add.outer(
                    2 * right, [0, 1, 0, 1]
                )
                stack += _iter_pair_blocks(depth - 1, *map(np.ravel, children))
            else:
                yield self._order[left], self._order[right]

    def meeting(self, boxes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of index pairs matching each query box to the tree boxes it intersects."""
        stack = list(
            _iter_pair_blocks(
                len(self._levels) - 1, *np.divmod(np.arange(2 * boxes.shape[1]), 2)
            )
        )
        while stack:
            depth, query_idx, node_idx = stack.pop()
            intersects = _meet(boxes[:, query_idx], self._levels[depth][:, node_idx])
            query_idx = query_idx[intersects]
            node_idx = node_idx[intersects]
            if depth:
                children = np.add.outer(2 * node_idx, [0, 1]).ravel()
                stack += _iter_pair_blocks(depth - 1, query_idx.repeat(2), children)
            else:
                yield query_idx, self._order[node_idx]

    def nearest(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks pairing each point (a column ``x, y``) with nearest-neighbour candidate boxes.

        A box's contents touch all its sides, so any side's far endpoint bounds the distance to them.
        """
        upper_bound = np.full(points.shape[1], np.inf)
        stack = list(
            _iter_pair_blocks(
                len(self._levels) - 1, *np.divmod(np.arange(2 * len(upper_bound)), 2)
            )
        )
        while stack:
            depth, query_idx, node_idx = stack.pop()
            box = self._levels[depth].take(node_idx, axis=1)
            coords = points.take(query_idx, axis=1)
            side_offsets = box[:2] - coords, coords + box[2:]
            near = np.maximum(*side_offsets)
            far = np.minimum(*side_offsets)
            np.minimum.at(
                upper_bound, query_idx, (near**2 + far[::-1] ** 2).min(axis=0)
            )
            is_candidate = (np.maximum(near, 0) ** 2).sum(axis=0) <= upper_bound[
                query_idx
            ]
            query_idx = query_idx[is_candidate]
            node_idx = node_idx[is_candidate]
            if depth:
                children = np.add.outer(2 * node_idx, [0, 1]).ravel()
                stack += _iter_pair_blocks(depth - 1, query_idx.repeat(2), children)
            else:
                yield query_idx, self._order[node_idx]
