"""Weighted shingles, their ProbMinHash signatures, and their exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the
Jaccard Index of Probability Distributions" (2018).
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from logwarden.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    split_batches_by_size,
    gram_hashes,
    to_list_array,
    counts_to_offsets,
    segment_positions,
    run_starts,
    mix64,
    to_struct_array,
    to_utf8_bytes,
    word_hashes,
)

_BATCH_BYTES = 256 << 10
_MATRIX_CELLS = 2 << 20
# Tolerances so that rounding error never rejects a pair that is exactly at the threshold.
_SINGLE_PRECISION_SLACK = 1e-3
DOUBLE_PRECISION_SLACK = 1e-9


class Shingles(NamedTuple):
    """The sorted, distinct shingle hashes of each text, delimited by consecutive ``offsets``."""

    offsets: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    @property
    def shares(self) -> np.ndarray:
        """The weights, normalised to sum to one within each text."""
        text_idx = self.owners
        return self.weights / np.bincount(text_idx, self.weights)[text_idx]

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        segment = slice(self.offsets[text_idx], self.offsets[text_idx + 1])
        return self.hashes[segment], self.weights[segment]


def weighted_shingles(texts: pa.Array | pa.ChunkedArray, ngram_size: int) -> Shingles:
    """Build shingles of ``ngram_size`` lower-cased words, weighted by 1 + ln(count).

    A text with fewer words produces a single shingle.
    """
    lowered = [
        text.decode(errors="replace").lower().encode() for text in to_utf8_bytes(texts)
    ]
    hashes, counts = word_hashes(lowered)
    padding = np.maximum(ngram_size - counts, 0)
    hashes = np.insert(hashes, np.repeat(counts_to_offsets(counts)[1:], padding), 0)
    shingle_counts = counts + padding - ngram_size + 1
    text_starts = np.repeat(counts_to_offsets(counts + padding)[:-1], shingle_counts)
    ngrams = gram_hashes(hashes, ngram_size)[
        text_starts + segment_positions(shingle_counts)
    ]

    offsets = counts_to_offsets(shingle_counts)
    for start, end in pairwise(offsets):
        ngrams[start:end].sort()
    distinct_idx = run_starts(text_starts, ngrams)
    weights = 1 + np.log(np.diff(distinct_idx, append=len(ngrams)))
    return Shingles(
        np.searchsorted(distinct_idx, offsets), ngrams[distinct_idx], weights
    )


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a signature of ``size`` registers per text, each holding the first shingle to arrive.

    Each shingle is a Poisson process, seeded by its hash, whose rate is its weight and whose
    arrivals go to random registers. A shingle is dropped once its arrival time passes the maximum
    over its text's registers, since it can no longer update any. This takes about
    n + size * ln(size) arrivals for n shingles instead of n * size. The probability that two texts
    match in a register equals their probability Jaccard similarity.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * size, np.inf)
    signatures = np.zeros(n_texts * size, np.uint64)
    text_idx = shingles.owners
    hashes = shingles.hashes
    rates = shingles.weights
    elapsed, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        # Short texts need many arrivals per shingle, so later rounds draw several at once.
        steps = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 3, dtype=np.uint64)
        bits = mix64(hashes + GOLDEN_GAMMA * steps[:, None])
        wait_times = -np.log(((bits >> 32).view(np.int64) + 0.5) / 2**32)
        times = elapsed + np.cumsum(wait_times, axis=0) / rates
        registers = text_idx * size + ((bits & 0xFFFFFFFF).view(np.int64) * size >> 32)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        is_min = times == min_times[registers]
        signatures[registers[is_min]] = np.broadcast_to(hashes, is_min.shape)[is_min]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, size).max(axis=1)[text_idx]
        )
        text_idx = text_idx[active]
        hashes = hashes[active]
        rates = rates[active]
        elapsed = times[-1, active]
        n_drawn += len(steps)
    return signatures.reshape(n_texts, size)


def sketch_documents(
    batches: Iterable[pa.RecordBatch], ngram_size: int, n_bands: int, rows_per_band: int
) -> Iterator[pa.RecordBatch]:
    """Map (doc_id, text) rows to (doc_id, content, bytes, buckets), one LSH bucket per band."""
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        shingles = weighted_shingles(batch["text"], ngram_size)
        signatures = compute_signatures(shingles, n_bands * rows_per_band)
        salted = mix64(signatures + np.arange(n_bands * rows_per_band, dtype=np.uint64))
        buckets = salted.reshape(-1, rows_per_band).sum(axis=1).view(np.int64)
        contents = (
            b"".join(map(np.ndarray.tobytes, shingles.of(i))) for i in range(len(batch))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "content": pa.array(map(xxh3_128_digest, contents), pa.binary()),
                "bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "buckets": to_list_array(np.arange(len(batch) + 1) * n_bands, buckets),
            }
        )


def shingle_batches(
    batches: Iterable[pa.RecordBatch], ngram_size: int
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with ``shingles``, a list of (shingle, share) structs."""
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        shingles = weighted_shingles(batch["text"], ngram_size)
        entries = to_struct_array(
            shingle=shingles.hashes.view(np.int64), share=shingles.shares
        )
        yield batch.drop_columns("text").append_column(
            "shingles", to_list_array(shingles.offsets, entries)
        )


def probability_jaccard(shingles: Shingles, left: int, right: int) -> float:
    """Compute the exact probability Jaccard similarity of two texts.

    This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i). When
    sorted by x / y, the maximum switches arguments once, so cumulative sums give every term.
    """
    (x_hashes, all_x), (y_hashes, all_y) = shingles.of(left), shingles.of(right)
    _, x_idx, y_idx = np.intersect1d(
        x_hashes, y_hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(all_x[x_idx] / all_y[y_idx])
    x, y = all_x[x_idx[order]], all_y[y_idx[order]]
    x_remaining = all_x.sum() - np.cumsum(x)
    y_cumulative = all_y.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_remaining / x + y_cumulative / y)))


def find_spanning_edges(group: pa.Table, ngram_size: int, threshold: float) -> pa.Table:
    """Given (node, text) rows, return a minimal set of (a, b) edges connecting similar texts."""
    shingles = weighted_shingles(group["text"], ngram_size)
    is_candidate = np.triu(
        _similarity_bounds(shingles) >= threshold - _SINGLE_PRECISION_SLACK, 1
    )
    nodes = group["node"].to_numpy()
    components = nodes.copy()
    for left in np.flatnonzero(is_candidate.any(axis=1)):
        for right in np.flatnonzero(
            is_candidate[left] & (components != components[left])
        ):
            low, high = sorted((components[left], components[right]))
            if low != high and (
                probability_jaccard(shingles, left, right)
                >= threshold - DOUBLE_PRECISION_SLACK
            ):
                components[components == high] = low
    return pa.table({"a": nodes, "b": components}).filter(nodes != components)


def _similarity_bounds(shingles: Shingles) -> np.ndarray:
    """Compute upper bounds on pairwise similarity, which are exact when all weights are equal.

    If the shared shingles make up fractions a and b of the two texts' weight, the similarity is at
    most ab / (a + b - ab). One matrix product gives these fractions for all pairs.
    """
    text_idx = shingles.owners
    weights = shingles.shares
    n_texts = len(shingles.offsets) - 1
    order = np.argsort(shingles.hashes)
    doc_freqs = np.diff(run_starts(shingles.hashes[order]), append=len(order))
    shared_idx = order[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = counts_to_offsets(doc_freqs)

    overlap = np.zeros((n_texts, n_texts), np.float32)
    block_size = max(1, _MATRIX_CELLS // n_texts)
    for start in range(0, len(doc_freqs), block_size):
        counts = doc_freqs[start : start + block_size]
        block_idx = shared_idx[offsets[start] : offsets[start + len(counts)]]
        matrix = np.zeros((n_texts, len(counts)), np.float32)
        matrix[text_idx[block_idx], np.repeat(np.arange(len(counts)), counts)] = (
            weights[block_idx]
        )
        overlap += matrix @ np.sign(matrix).T
    product = overlap * overlap.T
    return np.divide(
        product, overlap + overlap.T - product, out=product, where=product > 0
    )
