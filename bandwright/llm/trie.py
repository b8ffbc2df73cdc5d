"""Hamming-distance self-join over binary tries, for groups of bounded size within a single task."""

import numpy as np

# Expand node pairs depth-first in batches of at most this size to bound the search frontier.
_PAIRS_PER_STEP = 1 << 16


class Tries:
    """One path-compressed binary trie per group, over unsigned `values` sorted ascending within each group.

    Node i < n is the leaf for value i, and node n + i branches between values i and i + 1. A node covers the
    values from `first` to `last`, which agree on all bits except those in `open_bits`.
    """

    def __init__(self, values: np.ndarray, group_starts: np.ndarray) -> None:
        n = len(values)
        self.values = values
        self.first = np.tile(np.arange(n), 2)
        self.last = np.tile(np.arange(n), 2)
        self.open_bits = np.zeros(2 * n, np.uint64)
        self.children = np.zeros((2 * n, 2), np.int64)

        adjacent_xor = values ^ np.roll(values, -1)
        xor_order = np.argsort(adjacent_xor)
        xor_rank = np.argsort(xor_order)
        spans = np.column_stack([group_starts, np.append(group_starts[1:], n) - 1])
        parents = None
        while len(spans):
            nodes = spans[:, 0].copy()
            is_internal = spans[:, 0] < spans[:, 1]
            spans = spans[is_internal]
            # Split each span at its highest differing bit, which is where the XOR of adjacent values is largest.
            splits = xor_order[np.maximum.reduceat(xor_rank, spans.ravel())[::2]]
            nodes[is_internal] = n + splits
            if parents is not None:
                self.children[parents] = nodes.reshape(-1, 2)
            parents = n + splits
            self.first[parents], self.last[parents] = spans.T
            self.open_bits[parents] = np.bitwise_or.reduceat(
                adjacent_xor, spans.ravel()
            )[::2]
            spans = np.column_stack(
                [spans[:, 0], splits, splits + 1, spans[:, 1]]
            ).reshape(-1, 2)

    def link(self, budget: int) -> np.ndarray:
        """Label each value with the lowest index in its connected component.

        Two values in a group are connected if their Hamming distance is at most `budget`. The traversal starts from
        the two children of every internal node and expands the side with the higher open bit. A pair is pruned once
        the distance over the bits fixed on both sides exceeds `budget`, or all its values are already connected.
        """
        labels = np.arange(len(self.values))
        node_values = self.values[self.first]
        node_labels = np.arange(len(self.first))
        stack = [tuple(self.children[self.open_bits > 0].T)]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIRS_PER_STEP:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            open_a = self.open_bits[a]
            open_b = self.open_bits[b]
            open_mask = open_a | open_b
            min_distance = np.bitwise_count(
                (node_values[a] ^ node_values[b]) & ~open_mask
            )
            is_candidate = (min_distance <= budget) & (node_labels[a] != node_labels[b])

            if (is_match := is_candidate & (open_mask == 0)).any():
                labels = _union_components(
                    labels, self.first[a[is_match]], self.first[b[is_match]]
                )
                node_labels = self._common_labels(labels)
            if len(to_expand := np.flatnonzero(is_candidate & ~is_match)):
                a = a[to_expand]
                b = b[to_expand]
                should_split_a = open_a[to_expand] >= open_b[to_expand]
                split_nodes = np.where(should_split_a, a, b)
                other_nodes = np.where(should_split_a, b, a)
                stack.append(
                    (
                        self.children.take(split_nodes, axis=0).ravel(),
                        np.repeat(other_nodes, 2),
                    )
                )
        return labels

    def _common_labels(self, labels: np.ndarray) -> np.ndarray:
        """Return the label shared by all values under each node, or the node's own index if their labels differ."""
        run_ids = np.cumsum(labels != np.roll(labels, 1))
        return np.where(
            run_ids[self.first] == run_ids[self.last],
            labels[self.first],
            np.arange(len(self.first)),
        )


def _union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (is_disjoint := labels[a] != labels[b]).any():
        a = labels[a[is_disjoint]]
        b = labels[b[is_disjoint]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels
