"""Byte-pair encoding (BPE) merges, using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a piece's tree stores ``rank * width + i`` for the pair starting at symbol ``i``,
and each internal node stores the minimum of its children. The root is therefore the leftmost pair
with the lowest rank. A merge updates three leaves in O(log n) each, so encoding a piece of n bytes
takes O(n log n).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from armsize.llm.arrays import group_indices, lengths_to_offsets

# Sentinel id for a slot with no symbol. It never matches a merge rule.
_EMPTY_SLOT = -1
# Pieces with trees up to this width are common enough to merge in vectorised NumPy batches.
_MAX_BATCH_WIDTH = 64
_PIECES_PER_BATCH = 4096


class BpeMerger:
    """Applies BPE ``merges``, given as ``(left id, right id, merged id)`` rows in rank order."""

    def __init__(self, byte_ids: Sequence[int], merges: np.ndarray) -> None:
        self._byte_ids = np.array(byte_ids, np.int64)
        self._merged = merges[:, 2]
        self._no_rank = len(merges)
        pair_keys = _pair_key(merges[:, 0], merges[:, 1]).tolist()
        self._rank_of = {key: rank for rank, key in enumerate(pair_keys)}
        rank_table = [
            *sorted(self._rank_of.items()),
            (np.iinfo(np.int64).max, self._no_rank),
        ]
        self._sorted_pairs, self._sorted_ranks = np.array(rank_table).T.copy()

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return each piece's token ids, packed as little-endian 32-bit integers."""
        merged = [b""] * len(pieces)
        # Every tree has an empty last slot, used as the "no neighbour" sentinel at both ends.
        widths = np.array([1 << len(piece).bit_length() for piece in pieces])
        for indices in group_indices(widths):
            width = int(widths[indices[0]])
            for start in range(0, len(indices), _PIECES_PER_BATCH):
                batch = indices[start : start + _PIECES_PER_BATCH].tolist()
                if width <= _MAX_BATCH_WIDTH:
                    results = self._merge_in_step([pieces[i] for i in batch], width)
                else:
                    results = [self._merge_one(pieces[i], width) for i in batch]
                for i, ids in zip(batch, results, strict=True):
                    merged[i] = ids
        return merged

    def _merge_one(self, piece: bytes, width: int) -> bytes:
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        ids += [_EMPTY_SLOT] * (width - len(ids))
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def leaf_value(pos: int) -> int:
            return (
                self._rank_of.get(
                    _pair_key(ids[pos], ids[next_pos[pos]]), self._no_rank
                )
                * width
                + pos
            )

        tree = [0] * width + [leaf_value(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < self._no_rank * width:
            rank, pos = divmod(tree[1], width)
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = int(self._merged[rank]), _EMPTY_SLOT
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (right_pos, pos, prev_pos[pos]):
                node = width + changed_pos
                min_value = leaf_value(changed_pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return np.array([i for i in ids if i != _EMPTY_SLOT], "<i4").tobytes()

    def _merge_in_step(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Vectorised ``_merge_one``: one tree per row, one merge per active row per iteration."""
        slots = np.arange(width)
        ids = np.full((len(pieces), width), _EMPTY_SLOT)
        byte_mask = slots < np.array([len(piece) for piece in pieces])[:, None]
        ids[byte_mask] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        next_pos = np.tile(np.roll(slots, -1), (len(pieces), 1))
        prev_pos = np.tile(np.roll(slots, 1), (len(pieces), 1))

        trees = np.zeros((len(pieces), 2 * width), np.int64)
        trees[:, width:] = self._ranks(ids, np.roll(ids, -1, axis=1)) * width + slots
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        nodes = trees.reshape(-1)
        rows = np.arange(len(pieces))
        while len(rows := rows[trees[rows, 1] < self._no_rank * width]):
            rank, pos = np.divmod(trees[rows, 1], width)
            right_pos = next_pos[rows, pos]
            ids[rows, pos], ids[rows, right_pos] = self._merged[rank], _EMPTY_SLOT
            next_pos[rows, pos] = next_pos[rows, right_pos]
            prev_pos[rows, next_pos[rows, pos]] = pos
            tree_offsets = rows * 2 * width
            for changed_pos in (right_pos, pos, prev_pos[rows, pos]):
                ranks = self._ranks(
                    ids[rows, changed_pos], ids[rows, next_pos[rows, changed_pos]]
                )
                node = width + changed_pos
                min_value = ranks * width + changed_pos
                for _ in range(width.bit_length()):
                    nodes[tree_offsets + node] = min_value
                    node, min_value = node >> 1, np.minimum(
                        min_value, nodes[tree_offsets + (node ^ 1)]
                    )

        token_mask = ids != _EMPTY_SLOT
        packed = ids[token_mask].astype("<i4").tobytes()
        return [
            packed[a:b]
            for a, b in pairwise(
                (4 * lengths_to_offsets(token_mask.sum(axis=1))).tolist()
            )
        ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = _pair_key(left, right)
        idx = np.searchsorted(self._sorted_pairs, pair_keys)
        return np.where(
            self._sorted_pairs[idx] == pair_keys, self._sorted_ranks[idx], self._no_rank
        )


def _pair_key[Ids: (int, np.ndarray)](left: Ids, right: Ids) -> Ids:
    """Pack two token ids into one integer key, which is negative if either slot is empty."""
    return left << 32 | right
