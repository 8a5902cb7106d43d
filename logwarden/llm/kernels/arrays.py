"""Helpers for converting between Arrow batches and flat NumPy arrays, and for hashing words."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of the column, plus one row."""
    for batch in batches:
        # Workers are reused and would otherwise retain the peak memory of earlier tasks.
        pa.default_memory_pool().release_unused()
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = counts_to_offsets(sizes + 64)[:-1] // max_bytes
        for start, end in pairwise([*run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, replacing nulls with empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def word_bounds(text: bytes) -> np.ndarray:
    """Return the start and end byte offsets of the words delimited by ASCII whitespace."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes, in input order, and the word count of each text.

    A word of up to 16 bytes is identified by its length and its first and last eight bytes, which
    are read as two integers. Only the rare longer words are hashed individually.
    """
    joined = b" ".join([*texts, b" " * 8])
    starts, ends = word_bounds(joined)
    lengths = ends - starts

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    unused_bits = 8 * np.maximum(8 - lengths, 0).view(np.uint64)
    head, tail = (
        uint64_view[pos] << unused_bits
        for pos in (starts, np.maximum(ends - 8, starts))
    )
    hashes = mix64(mix64(head + lengths.view(np.uint64) * GOLDEN_GAMMA) + tail)
    long_idx = np.flatnonzero(lengths > 16)
    bounds = zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    hashes[long_idx] = np.fromiter(
        (xxh3_64_intdigest(joined[a:b]) for a, b in bounds), np.uint64
    )
    return hashes, np.diff(
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in texts]))
    )


def gram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    ngrams = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + len(ngrams)]
    return mix64(ngrams)


def mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment: 0 .. count - 1 for each count."""
    return np.arange(counts.sum()) - np.repeat(counts_to_offsets(counts)[:-1], counts)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from the slices of ``data`` between the byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
