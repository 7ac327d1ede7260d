"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Leaf i of a pre-token's tree holds `rank * width + i` for the pair that starts at symbol i, and each internal node
holds the minimum of its children. The root is thus the leftmost pair of the lowest rank. Merging it updates three
leaves, and each update propagates to the root in logarithmic time, so a pre-token of n bytes takes O(n log n).
"""

from functools import cached_property

import numpy as np
import pandas as pd

from wayside.llm.kernels.words import counts_to_offsets

REMOVED_TOKEN = -1
MAX_SHARED_TREE_WIDTH = 256
CELLS_PER_BATCH = 1 << 15


class MergeTable:
    """A vocabulary's BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray):
        self.pairs = pd.Index(_encode_pair(merges[:, 0], merges[:, 1]))
        self.merged = merges[:, 2].astype(np.int32)
        self.no_rank = len(merges)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each pre-token `symbols[offsets[i]:offsets[i + 1]]` until no rule applies. Returns ids and offsets.

        Short pre-tokens are bucketed by length and vectorised as rows of one array. Long ones are too rare
        to benefit from batching and are processed individually.
        """
        symbols = np.append(symbols, REMOVED_TOKEN).astype(np.int32)
        lengths = np.diff(offsets)
        for width in (
            2**power for power in range(2, MAX_SHARED_TREE_WIDTH.bit_length())
        ):
            bucket = np.flatnonzero((lengths >= width // 2) & (lengths < width))
            for start in range(0, len(bucket), CELLS_PER_BATCH // width):
                batch = bucket[start : start + CELLS_PER_BATCH // width, None]
                positions = np.where(
                    np.arange(width) < lengths[batch],
                    offsets[batch] + np.arange(width),
                    -1,
                )
                symbols[positions] = self._merge_rows(symbols[positions])
        for pretoken_idx in np.flatnonzero(lengths >= MAX_SHARED_TREE_WIDTH):
            span = slice(offsets[pretoken_idx], offsets[pretoken_idx + 1])
            symbols[span] = self._merge_one(symbols[span].tolist())
        keep_mask = symbols != REMOVED_TOKEN
        return symbols[keep_mask], counts_to_offsets(keep_mask)[offsets]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(_encode_pair(left, right))
        return np.where(ranks < 0, self.no_rank, ranks)

    def _merge_rows(self, pretokens: np.ndarray) -> np.ndarray:
        """Apply merges to a batch of pre-tokens, one per row.

        Rows are padded to a power of two with at least one `REMOVED_TOKEN`. Positions index the flattened array.
        """
        n_pretokens, width = pretokens.shape
        symbols = np.append(pretokens, REMOVED_TOKEN)
        positions = np.arange(pretokens.size)
        next_pos = positions + 1
        prev_pos = positions - (positions % width > 0)
        trees = np.empty((n_pretokens, 2 * width), np.int32)
        trees[:, width:] = self._ranks(symbols[:-1], symbols[1:]).reshape(
            -1, width
        ) * width + np.arange(width)
        for size in (width >> level for level in range(1, width.bit_length())):
            children = trees[:, 2 * size : 4 * size]
            trees[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])
        nodes = trees.reshape(-1)
        starts = positions[::width]
        while len(starts := starts[nodes[2 * starts + 1] < self.no_rank * width]):
            root = nodes[2 * starts + 1]
            left = starts + (root & width - 1)
            right = next_pos[left]
            symbols[left], symbols[right] = self.merged[root // width], REMOVED_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left

            changed = np.concatenate([prev_pos[left], left, right])
            leaf = changed & width - 1
            tree_offset = 2 * (changed - leaf)
            node = leaf + width
            min_key = (
                self._ranks(symbols[changed], symbols[next_pos[changed]]) * width + leaf
            )
            for _ in range(width.bit_length()):
                flat_idx = tree_offset + node
                nodes[flat_idx] = min_key
                min_key = np.minimum(min_key, nodes[flat_idx ^ 1], dtype=np.int32)
                node = node >> 1
        return symbols[:-1].reshape(pretokens.shape)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _merge_one(self, pretoken: list[int]) -> list[int]:
        width = 1 << len(pretoken).bit_length()
        symbols = [*pretoken, REMOVED_TOKEN]
        next_pos = list(range(1, len(symbols)))
        prev_pos = [0, *range(len(pretoken))]
        rank_of_pair = self._rank_of_pair
        no_rank = self.no_rank
        tree = [no_rank * width] * (2 * width)

        def update_leaf(pos: int) -> None:
            node = width + pos
            min_key = (
                rank_of_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]], no_rank)
                * width
                + pos
            )
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node >>= 1

        for pos in range(len(pretoken)):
            update_leaf(pos)
        while tree[1] < no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self.merged[rank]), REMOVED_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                update_leaf(pos)
        return symbols[:-1]


def _encode_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack two token ids into one integer, which is negative if either is `REMOVED_TOKEN`."""
    return left.astype(np.int64) << 32 | right
