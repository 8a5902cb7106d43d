"""Exact nearest-centroid search over codebook entries, with candidates cached per grid cell."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from logwarden.llm.kernels.arrays import to_list_array, counts_to_offsets

_PAIRS_PER_BLOCK = 1 << 19
_BOUNDS_IN_CACHE = 1 << 13
_REMEMBERED_CELLS = 100_000
# The distances to the corners of a wider cell could overflow.
_MAX_CELL_WIDTH = 1 << 20


class NearestCentroidIndex:
    """A nearest-neighbour index over integer codebook entries. Ties go to the lower index.

    The space is partitioned into grid cells. An entry is pruned from a cell if its minimum distance
    to the cell exceeds another entry's maximum distance. The remaining candidates are cached by
    cell coordinates, and exact distances are computed only for them.

    The cell width is ``relative_width`` standard deviations of the entries.
    """

    def __init__(self, entries: np.ndarray, relative_width: float):
        mean_std = entries.std(axis=0).mean() if entries.size else 0
        self._entries = entries
        self._width = min(max(1, round(mean_std * relative_width)), _MAX_CELL_WIDTH)
        self._candidates: dict[bytes, bytes] = {}

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest entry and the squared distance to it."""
        blocks = _split_into_blocks(points, _PAIRS_PER_BLOCK // len(self._entries))
        indexes, distances = zip(*map(self._nearest_in_block, blocks))
        return np.concatenate(indexes), np.concatenate(distances)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Return a (point, entry) mask of the candidate entries for each point's cell."""
        if len(self._candidates) > _REMEMBERED_CELLS:
            self._candidates.clear()
        cells = points // self._width
        keys = [cell.tobytes() for cell in cells.astype(np.int32)]
        cache_misses = {
            key: row for row, key in enumerate(keys) if key not in self._candidates
        }
        if cache_misses:
            bit_sets = np.packbits(
                self._undominated(cells[list(cache_misses.values())]), axis=1
            )
            self._candidates.update(zip(cache_misses, map(bytes, bit_sets)))
        bit_sets = np.frombuffer(b"".join(map(self._candidates.get, keys)), np.uint8)
        return np.unpackbits(
            bit_sets.reshape(len(keys), -1), 1, len(self._entries)
        ).view(bool)

    def _nearest_in_block(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        point_idx, entry_idx = np.nonzero(self.candidates(points))
        differences = points[point_idx] - self._entries[entry_idx]
        distances = np.einsum("ij,ij->i", differences, differences)
        starts = np.searchsorted(point_idx, np.arange(len(points)))
        min_distances = np.minimum.reduceat(distances, starts)
        nearest_idx = np.where(
            distances == min_distances[point_idx], entry_idx, len(self._entries)
        )
        return np.minimum.reduceat(nearest_idx, starts), min_distances

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """Return a (cell, entry) mask of the entries that the distance bounds cannot prune.

        Both bounds are sums over the axes, and each axis has few distinct coordinates, so the terms
        are computed once per (axis, coordinate).
        """
        n_dims = cells.shape[1]
        distinct, inverse = np.unique(
            cells * n_dims + np.arange(n_dims), return_inverse=True
        )
        coordinate, axis = np.divmod(distinct, n_dims)
        below = coordinate[:, np.newaxis] * self._width - self._entries.T[axis]
        above = 1 - self._width - below
        squares = (
            np.stack(
                [np.maximum(below, above).clip(min=0), np.minimum(below, above)], 1
            )
            ** 2
        )
        squares = squares.astype(np.min_scalar_type(squares.max(initial=0) * n_dims))

        masks = []
        for block in _split_into_blocks(
            inverse, _BOUNDS_IN_CACHE // len(self._entries)
        ):
            bounds = np.zeros((len(block), *squares.shape[1:]), squares.dtype)
            for term_idx in block.T:
                bounds += squares.take(term_idx, axis=0)
            lower_bounds, upper_bounds = bounds.swapaxes(0, 1)
            masks.append(lower_bounds <= upper_bounds.min(axis=1, keepdims=True))
        return np.concatenate(masks)


def entry_totals(
    batches: Iterable[pa.RecordBatch],
    codebooks: Sequence[np.ndarray],
    relative_width: float,
) -> Iterator[pa.RecordBatch]:
    """Aggregate the task's ``vector`` column into ``members`` and ``sums`` per assigned entry."""
    indexes = [NearestCentroidIndex(entries, relative_width) for entries in codebooks]
    sums = [np.zeros_like(entries) for entries in codebooks]
    member_counts = np.zeros((len(codebooks), len(codebooks[0])), np.int64)
    for batch in filter(len, batches):
        for subspace, points in enumerate(_parts(batch["vector"], codebooks)):
            assignments, _ = indexes[subspace].nearest(points)
            np.add.at(sums[subspace], assignments, points)
            np.add.at(member_counts[subspace], assignments, 1)

    for subspace, entry_sums in enumerate(sums):
        used = np.flatnonzero(member_counts[subspace])
        yield pa.record_batch(
            {
                "part": np.full(len(used), subspace),
                "entry": used,
                "members": member_counts[subspace, used],
                "sums": to_list_array(
                    np.arange(len(used) + 1) * entry_sums.shape[1],
                    entry_sums[used].ravel(),
                ),
            }
        )


def encode_vectors(
    batches: Iterable[pa.Array], codebooks: Sequence[np.ndarray], relative_width: float
) -> Iterator[pa.StructArray]:
    """Quantise each vector, yielding its ``code`` and squared ``error``. Nulls stay null."""
    indexes = [NearestCentroidIndex(entries, relative_width) for entries in codebooks]
    for vectors in batches:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        codes = np.zeros((len(vectors), len(codebooks)), np.int32)
        errors = np.zeros(len(vectors), np.int64)
        if is_valid.any():
            for subspace, points in enumerate(_parts(vectors.drop_null(), codebooks)):
                codes[is_valid, subspace], distances = indexes[subspace].nearest(points)
                errors[is_valid] += distances
        fields = (
            to_list_array(np.arange(len(vectors) + 1) * len(codebooks), codes.ravel()),
            errors,
        )
        yield pa.StructArray.from_arrays(
            fields, ["code", "error"], mask=pa.array(~is_valid)
        )


def _parts(vectors: pa.ListArray, codebooks: Sequence[np.ndarray]) -> list[np.ndarray]:
    offsets = counts_to_offsets([entries.shape[1] for entries in codebooks])
    matrix = (
        vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), offsets[-1])
    )
    return np.split(matrix, offsets[1:-1], axis=1)


def _split_into_blocks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return np.array_split(rows, -(-len(rows) // max(size, 1)))
