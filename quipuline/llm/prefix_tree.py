"""Prefix tree similarity join for a single tile of weighted sets.

The stored sets share one global element order and form a path-compressed trie, which all probe sets
traverse together. The overlap with a path is computed once and reused for every set below it. A probe is
pruned from a subtree as soon as the remaining weight on either side is too small to reach the threshold.
"""

from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quipuline.llm import arrays

LINKS_SCHEMA = "doc_id bigint, n_links bigint, reaches bigint"


class RankedSets(NamedTuple):
    """Sets encoded as ascending ranks of their potentially shared elements. ``sizes`` includes unshared elements."""

    paths: list[list[int]]
    sizes: np.ndarray


class Node(NamedTuple):
    edge: list[int]
    ending: list[int]
    children: list["Node"]
    smallest_size: int
    most_weight_below: int


def build_trie(sets: RankedSets, weights: np.ndarray) -> Node:
    """Build a compressed trie. Each node records the sets that end there and pruning bounds for its subtree."""
    paths = sets.paths
    path_weights = np.array([weights[path].sum() for path in paths])
    roots = []
    stack = [(sorted(range(len(paths)), key=paths.__getitem__), 0, roots)]
    while stack:
        members, depth, siblings = stack.pop()
        first = paths[members[0]]
        last = paths[members[-1]]
        prefix_len = len(first) if first == last else depth
        while prefix_len < len(first) and first[prefix_len] == last[prefix_len]:
            prefix_len += 1
        terminals = [member for member in members if len(paths[member]) == prefix_len]
        max_suffix_weight = (
            path_weights[members].max() - weights[first[:prefix_len]].sum()
        )
        siblings.append(
            node := Node(
                first[depth:prefix_len],
                terminals,
                [],
                sets.sizes[members].min(),
                max_suffix_weight,
            )
        )
        for _, branch in groupby(
            members[len(terminals) :], lambda member: paths[member][prefix_len]
        ):
            stack.append((list(branch), prefix_len, node.children))
    return roots[0]


def find_similar_sets(
    stored: RankedSets, probes: RankedSets, weights: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return a stored-by-probe boolean matrix of pairs with Jaccard similarity of at least ``threshold_pct`` percent."""

    def meets_threshold(overlap: np.ndarray, combined_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= threshold_pct * (combined_size - overlap)

    all_probes = np.arange(len(probes.paths))
    lengths = np.array([len(path) for path in probes.paths])
    probe_indices = np.repeat(all_probes, lengths)
    elements = np.concatenate(probes.paths)
    membership = np.zeros((len(weights), len(all_probes)), bool)
    membership[elements, probe_indices] = True
    entry_keys = probe_indices * len(weights) + elements
    cumulative_weight = arrays.sizes_to_offsets(weights[elements])
    weight_at_end = cumulative_weight[np.cumsum(lengths)]

    is_similar = np.zeros((len(stored.paths), len(all_probes)), bool)
    stack = [
        (build_trie(stored, weights), all_probes, np.zeros(len(all_probes), np.int64))
    ]
    while stack:
        node, active, overlap = stack.pop()
        if node.edge:
            overlap = overlap + np.einsum(
                "e,ep->p", weights[node.edge], membership[node.edge][:, active]
            )
            suffix_starts = np.searchsorted(
                entry_keys, active * len(weights) + node.edge[-1], side="right"
            )
            max_remaining = np.minimum(
                weight_at_end[active] - cumulative_weight[suffix_starts],
                node.most_weight_below,
            )
            can_match = meets_threshold(
                overlap + max_remaining, probes.sizes[active] + node.smallest_size
            )
            active, overlap = active[can_match], overlap[can_match]
        if len(active):
            for member in node.ending:
                is_similar[member, active] = meets_threshold(
                    overlap, probes.sizes[active] + stored.sizes[member]
                )
            stack.extend((child, active, overlap) for child in node.children)
    return is_similar


def find_tile_links(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return each linked row's number of linked documents and the lowest id in its component within the tile.

    A pair is counted only when the larger set probes the smaller one, so it is counted in exactly one tile.
    """
    ids, sizes, copies, is_stored = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "copies", "stored")
    )
    paths, weights = _encode_as_ranks(tile["bundles"].combine_chunks())
    stored_rows = np.flatnonzero(is_stored)
    probe_rows = np.flatnonzero(~is_stored)
    adjacency = np.zeros((len(stored_rows), len(probe_rows)), bool)
    if adjacency.size:
        sides = (
            RankedSets([paths[row] for row in rows], sizes[rows])
            for rows in (stored_rows, probe_rows)
        )
        size_diff = sizes[probe_rows] - sizes[stored_rows, None]
        probe_is_larger = np.where(
            size_diff == 0, ids[probe_rows] > ids[stored_rows, None], size_diff > 0
        )
        adjacency = find_similar_sets(*sides, weights, threshold_pct) & probe_is_larger

    n_links = np.append(adjacency @ copies[probe_rows], copies[stored_rows] @ adjacency)
    min_ids = _propagate_min_ids(adjacency, ids[stored_rows], ids[probe_rows])
    rows = pa.table(
        {
            "doc_id": ids[np.append(stored_rows, probe_rows)],
            "n_links": n_links,
            "reaches": min_ids,
        }
    )
    return rows.filter(n_links > 0)


def _encode_as_ranks(bundle_lists: pa.ListArray) -> tuple[list[list[int]], np.ndarray]:
    """Return each row's bundles as ranks in the global order, along with the weight of each rank."""
    frequency, bundle, weight = (
        field.to_numpy() for field in bundle_lists.flatten().flatten()
    )
    order = np.lexsort((weight, bundle, frequency))
    is_run_start = arrays.run_start_mask(bundle[order], weight[order])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    paths = np.split(ranks, np.cumsum(bundle_lists.value_lengths().to_numpy())[:-1])
    return [path.tolist() for path in paths], weight[order[is_run_start]]


def _propagate_min_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> np.ndarray:
    sentinel = np.iinfo(np.int64).max
    while True:
        col_ids = np.minimum(
            col_ids,
            np.where(adjacency, row_ids[:, None], sentinel).min(
                axis=0, initial=sentinel
            ),
        )
        new_row_ids = np.minimum(
            row_ids,
            np.where(adjacency, col_ids, sentinel).min(axis=1, initial=sentinel),
        )
        if np.array_equal(new_row_ids, row_ids):
            return np.append(row_ids, col_ids)
        row_ids = new_row_ids
