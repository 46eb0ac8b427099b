"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each piece of text is a linked list of tokens. Leaf ``i`` of its tree stores ``rank * width + i``
for the pair starting at position ``i``, and each internal node stores the minimum of its children.
The root therefore identifies the leftmost pair with the lowest rank. Merging it updates three
leaves, and each update propagates to the root in logarithmic time. This repeats until the root
shows that no pair can be merged.
"""

from __future__ import annotations

import numpy as np

from fundlake.llm.arrays import (
    RaggedArray,
    splitmix64,
    sizes_to_offsets,
    slice_by_weight,
)

# With fewer pieces of the same width, NumPy's per-call overhead outweighs the vectorisation gain.
_MIN_BATCH_PIECES = 32
_LEAVES_PER_BATCH = 1 << 16


class MergeTable:
    """Ranked merges ``(left, right) -> result``, in a hash table that supports vectorised lookup."""

    def __init__(self, left: np.ndarray, right: np.ndarray, result: np.ndarray):
        self.results = result
        self.no_rank = len(result)
        self._bits = (8 * len(result) + 1).bit_length()
        pairs = left.astype(np.int64) << 32 | right
        self._ranks = dict(zip(pairs.tolist(), range(len(pairs))))
        self._slot_pairs = np.full((1 << self._bits) + len(pairs), -1, np.int64)
        self._slot_ranks = np.full(len(self._slot_pairs), self.no_rank, np.int32)
        ranks = np.fromiter(self._ranks.values(), np.int64)
        ranks = ranks[np.argsort(self._home(pairs[ranks]))]
        # Linear probing puts each pair in its home slot, or directly after the previous pair.
        insert_order = np.arange(len(ranks))
        slots = (
            np.maximum.accumulate(self._home(pairs[ranks]) - insert_order)
            + insert_order
        )
        self._slot_pairs[slots], self._slot_ranks[slots] = pairs[ranks], ranks

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return (splitmix64(pairs.view(np.uint64)) >> (64 - self._bits)).view(np.int64)

    def rank(self, left: int, right: int) -> int:
        return self._ranks.get(left << 32 | right, self.no_rank)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        slots = self._home(pairs)
        stored_pairs = self._slot_pairs[slots]
        probing = np.flatnonzero((stored_pairs != pairs) & (stored_pairs >= 0))
        while len(probing):
            slots[probing] += 1
            stored_pairs = self._slot_pairs[slots[probing]]
            probing = probing[(stored_pairs != pairs[probing]) & (stored_pairs >= 0)]
        return self._slot_ranks[slots].astype(np.int64)


# Sentinel that pads both ends of a piece and replaces removed tokens; no merge rule contains it.
_GAP = np.iinfo(np.int32).max


def merge_pieces(pieces: RaggedArray, table: MergeTable) -> RaggedArray:
    """Apply all merges to each row of tokens."""
    widths = 1 << np.frexp(pieces.sizes + 1)[1]
    order = np.argsort(widths, kind="stable")
    merged = [RaggedArray(np.empty(0, np.int32), sizes_to_offsets([]))]
    for width in np.unique(widths).tolist():
        rows = order[widths[order] == width]
        for chunk in slice_by_weight(widths[rows], _LEAVES_PER_BATCH):
            if len(rows[chunk]) >= _MIN_BATCH_PIECES:
                merged.append(merge_batch(pieces.take(rows[chunk]), width, table))
            else:
                merged += [merge_one(pieces[row], width, table) for row in rows[chunk]]
    return RaggedArray.stacked(merged).take(np.argsort(order))


def merge_one(piece: np.ndarray, width: int, table: MergeTable) -> RaggedArray:
    """Merge a piece in a tree of ``width`` leaves, a power of two with room to pad both ends."""
    tokens = [_GAP, *piece.tolist(), *[_GAP] * (width - len(piece))]
    prev_pos = list(range(-1, width))
    next_pos = list(range(1, width + 2))
    tree = [0] * width + [
        table.rank(*tokens[i : i + 2]) * width + i for i in range(width)
    ]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < table.no_rank * width:
        rank, pos = divmod(tree[1], width)
        removed = next_pos[pos]
        tokens[pos], tokens[removed] = int(table.results[rank]), _GAP
        next_pos[pos] = next_pos[removed]
        prev_pos[next_pos[pos]] = pos
        for changed in (prev_pos[pos], pos, removed):
            node = width + changed
            tree[node] = (
                table.rank(tokens[changed], tokens[next_pos[changed]]) * width + changed
            )
            while node > 1:
                tree[node >> 1] = min(tree[node], tree[node ^ 1])
                node >>= 1
    merged = np.array([token for token in tokens if token != _GAP], np.int32)
    return RaggedArray(merged, sizes_to_offsets([len(merged)]))


def merge_batch(pieces: RaggedArray, width: int, table: MergeTable) -> RaggedArray:
    """Vectorised :func:`merge_one`, with one tree per piece and one merge per piece in each pass."""
    positions = np.arange(width)
    padded = np.full((len(pieces), width), _GAP, np.int32)
    padded[(positions > 0) & (positions <= pieces.sizes[:, None])] = pieces.values
    tokens = padded.ravel()
    prev_pos = np.arange(len(tokens)) - 1
    next_pos = np.arange(len(tokens)) + 1

    trees = np.empty((len(pieces), 2 * width), np.int64)
    trees[:, width:] = (
        table.ranks(tokens, np.roll(tokens, -1)).reshape(padded.shape) * width
        + positions
    )
    level = width
    while level := level // 2:
        children = trees[:, 2 * level : 4 * level]
        trees[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
    nodes = trees.ravel()

    def update_trees(
        offsets: np.ndarray, changed: np.ndarray, rank: np.ndarray | int
    ) -> None:
        tree_offsets, pos = 2 * offsets, changed - offsets
        node, min_value = width + pos, rank * width + pos
        for _ in range(width.bit_length() - 1):
            flat_idx = tree_offsets + node
            nodes[flat_idx] = min_value
            np.minimum(min_value, nodes[flat_idx ^ 1], out=min_value)
            node >>= 1
        nodes[tree_offsets + 1] = min_value

    offsets = np.arange(len(pieces)) * width
    while len(offsets := offsets[nodes[2 * offsets + 1] < table.no_rank * width]):
        rank, pos = np.divmod(nodes[2 * offsets + 1], width)
        pos += offsets
        previous, removed = prev_pos[pos], next_pos[pos]
        following = next_pos[removed]
        tokens[pos], tokens[removed] = table.results[rank], _GAP
        next_pos[pos], prev_pos[following] = following, pos
        update_trees(offsets, previous, table.ranks(tokens[previous], tokens[pos]))
        update_trees(offsets, pos, table.ranks(tokens[pos], tokens[following]))
        update_trees(offsets, removed, table.no_rank)
    return RaggedArray(
        tokens[tokens != _GAP], sizes_to_offsets((padded != _GAP).sum(axis=1))
    )
