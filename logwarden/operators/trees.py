"""NumPy routines for the isolation forest that run inside Spark tasks.

Based on Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008).
"""

from collections.abc import Sequence

import numpy as np

EULER_GAMMA = 0.5772156649

_ROWS_PER_BLOCK = 2_048
_SIDES = ("left_id", "right_id")


def as_matrix(columns: Sequence) -> np.ndarray:
    """Convert Arrow columns to a matrix of doubles, replacing nulls with 0."""
    matrix = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
    return np.nan_to_num(matrix.astype(float))


def expected_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected number of further splits needed to isolate one of ``size`` events."""
    harmonic = np.log(np.maximum(size - 1, 1)) + EULER_GAMMA
    return np.where(size <= 2, size - 1, 2 * harmonic - 2 * (size - 1) / size)


def grow_tree(
    sample: np.ndarray, features: tuple[str, ...], seed: list[int]
) -> list[dict]:
    """Split the sample at random until a node's rows are identical or depth reaches log2(rows)."""
    rng = np.random.default_rng(seed)
    max_depth = (len(sample) - 1).bit_length()
    nodes, queue = [], [(sample, 0)]
    for node_id, (rows, depth) in enumerate(queue):
        node = {"node_id": node_id, "depth": depth, "node_size": len(rows)}
        nodes.append(node)
        if depth == max_depth or len(rows) == 1:
            continue
        min_values = rows.min(axis=0)
        max_values = rows.max(axis=0)
        varying_columns = np.flatnonzero(min_values < max_values)
        if not len(varying_columns):
            continue
        column = varying_columns[rng.integers(len(varying_columns))]
        threshold = rng.uniform(
            min_values[column], np.nextafter(max_values[column], -np.inf)
        )
        left_mask = rows[:, column] <= threshold
        node.update(
            feature=features[column],
            threshold=threshold,
            left_id=len(queue),
            right_id=len(queue) + 1,
        )
        queue += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
    return nodes


def pack(nodes: dict[str, np.ndarray]) -> dict:
    """Pack a node table, sorted by tree and node and with indexed features, into per-level arrays.

    A row's left/right branches through a tree form a binary path code, which indexes its leaf and
    path length in that tree. The result is plain data, which any executor can unpickle.
    """
    roots = np.flatnonzero(nodes["node_id"] == 0)
    tree_ids = np.cumsum(nodes["node_id"] == 0) - 1
    is_split = nodes["feature"] >= 0

    thresholds = []
    threshold_ids = np.zeros(len(is_split), int)
    for feature in range(nodes["feature"].max() + 1):
        node_idx = np.flatnonzero(nodes["feature"] == feature)
        unique_thresholds, inverse_idx = np.unique(
            nodes["threshold"][node_idx], return_inverse=True
        )
        threshold_ids[node_idx] = sum(map(len, thresholds)) + inverse_idx
        thresholds.append(unique_thresholds)

    path_lengths = nodes["depth"] + expected_path_length(nodes["node_size"])
    leaves = np.zeros((len(roots), 2 ** nodes["depth"].max()), np.int32)
    levels = []
    node_idx, path_codes = roots, np.zeros(len(roots), int)
    while len(node_idx):
        leaves[tree_ids[node_idx], path_codes] = node_idx
        tree_order = np.argsort(tree_ids[node_idx], kind="stable")
        splits = tree_order[is_split[node_idx[tree_order]]]
        node_idx, path_codes = node_idx[splits], np.concatenate(
            [path_codes[splits], path_codes[splits] + 2 ** len(levels)]
        )
        levels.append(
            (
                splits,
                threshold_ids[node_idx],
                *np.unique(tree_ids[node_idx], return_index=True),
            )
        )
        node_idx = np.concatenate(
            [roots[tree_ids[node_idx]] + nodes[side][node_idx] for side in _SIDES]
        )
    return {
        "thresholds": thresholds,
        "levels": levels[:-1],
        "leaves": leaves,
        "lengths": path_lengths[leaves],
        "typical_length": float(path_lengths[0]),
    }


def path_attributions(nodes: dict[str, np.ndarray], features: int) -> np.ndarray:
    """Sum log2(parent size / child size) per split feature along the path to each node."""
    root_idx = np.arange(len(nodes["node_id"])) - nodes["node_id"]
    attributions = np.zeros((len(root_idx), features))
    sizes = nodes["node_size"]
    for depth in range(nodes["depth"].max()):
        splits = np.flatnonzero((nodes["depth"] == depth) & (nodes["feature"] >= 0))
        for side in _SIDES:
            children = root_idx[splits] + nodes[side][splits]
            attributions[children] = attributions[splits]
            attributions[children, nodes["feature"][splits]] += np.log2(
                sizes[splits] / sizes[children]
            )
    return attributions


def mean_path_lengths(forest: dict, rows: np.ndarray) -> np.ndarray:
    """Return each row's path length in a packed forest, averaged over the trees."""
    return _mean_over_trees(forest, forest["lengths"], rows)


def mean_attributions(
    forest: dict, attributions: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Average the ``path_attributions`` of each row's leaves over the trees of a packed forest."""
    return _mean_over_trees(forest, attributions[forest["leaves"]], rows)


def _mean_over_trees(
    forest: dict, leaf_values: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Average ``leaf_values``, indexed by tree and path code, evaluating each distinct row once."""
    row_bytes = np.ascontiguousarray(rows).view(f"V{rows[0].nbytes}").ravel()
    _, unique_idx, inverse_idx = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    columns = np.pad(rows[unique_idx].T, ((0, 0), (0, -len(unique_idx) % 64)))
    block_sums = []
    for block in np.split(
        columns, range(_ROWS_PER_BLOCK, len(unique_idx), _ROWS_PER_BLOCK), axis=1
    ):
        path_codes = _traverse_trees(forest, np.ascontiguousarray(block))
        block_sums.append(
            sum(
                values.take(codes, axis=0)
                for values, codes in zip(leaf_values, path_codes)
            )
        )
    return np.concatenate(block_sums)[inverse_idx] / len(leaf_values)


def _traverse_trees(forest: dict, columns: np.ndarray) -> np.ndarray:
    """Return the path code of each row in each tree.

    The rows that reach a split are stored as a bitset, so one AND routes 64 rows left or right.
    """
    (tree_count, path_count), row_count = forest["lengths"].shape, columns.shape[1]
    above_bitsets, bitset_idx = _threshold_bitsets(forest["thresholds"], columns)
    node_bitsets = np.full((tree_count, row_count // 64), ~np.uint64(0))
    path_codes = np.zeros((tree_count, row_count), np.min_scalar_type(path_count - 1))
    for depth, (splits, threshold_ids, tree_ids, tree_offsets) in enumerate(
        forest["levels"]
    ):
        node_bitsets = node_bitsets.take(splits, axis=0)
        right_bitsets = node_bitsets & above_bitsets.take(
            bitset_idx[threshold_ids], axis=0
        )
        branch_bits = np.zeros((tree_count, row_count // 64), np.uint64)
        branch_bits[tree_ids] = np.bitwise_or.reduceat(right_bitsets, tree_offsets)
        path_codes += np.unpackbits(
            branch_bits.view(np.uint8), axis=1
        ) * path_codes.dtype.type(2**depth)
        node_bitsets = np.concatenate([node_bitsets ^ right_bitsets, right_bitsets])
    return path_codes


def _threshold_bitsets(
    thresholds: list[np.ndarray], columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitsets of the rows above each threshold, and the bitset index for each threshold."""
    bitsets = [np.zeros((0, columns.shape[1] // 8), np.uint8)]
    bitset_idx = [np.zeros(0, int)]
    for values, feature_thresholds in zip(columns, thresholds):
        unique_values = np.append(np.unique(values), np.inf)
        bitset_idx.append(
            sum(map(len, bitsets))
            + unique_values.searchsorted(feature_thresholds, "right")
        )
        bitsets.append(np.packbits(values >= unique_values[:, np.newaxis], axis=1))
    return np.concatenate(bitsets).view(np.uint64), np.concatenate(bitset_idx)
