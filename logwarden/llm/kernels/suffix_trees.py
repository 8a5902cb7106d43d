"""Per-batch and per-subtree kernels for finding duplicate passages with suffix trees."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from logwarden.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    split_batches_by_size,
    to_binary_array,
    gram_hashes,
    to_list_array,
    counts_to_offsets,
    segment_positions,
    run_starts,
    mix64,
    to_struct_array,
    to_utf8_bytes,
    word_bounds,
    word_hashes,
)

_BATCH_BYTES = 512 << 10
_EXCERPT_SUFFIXES = 4096


def level_depths(depth: int) -> list[int]:
    """Return the depth of each tree level, in words from the root.

    Most suffixes diverge within a few words and the rest share long prefixes, so edges get longer
    with depth.
    """
    return [n_words for n_words in (1, 2, 4, 8) if n_words < depth] + [depth]


def mark_anchors(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Map (doc_id, text) rows to (doc_id, content, n_words, bytes, anchors).

    A suffix's anchor is its minimizer: the smallest hash of the shorter n-grams within its first
    ``depth`` words. It depends only on those words, and adjacent suffixes usually share it, so
    anchors are run-length encoded as (anchor, start, count). ``recurs`` is true if the anchor occurs
    at more than one position within the run, as in repetitive text.
    """
    window_size = max(1, depth // 2)
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        texts = to_utf8_bytes(batch["text"])
        hashes, n_words = word_hashes(texts)
        ngrams = gram_hashes(hashes, depth - window_size + 1)
        counts = np.maximum(n_words - depth + 1, 0)
        text_starts = np.repeat(counts_to_offsets(n_words)[:-1], counts)
        starts = segment_positions(counts)
        candidates = ngrams[text_starts + starts + np.arange(window_size)[:, None]]
        minimizers = candidates.min(axis=0)
        runs = run_starts(text_starts, minimizers)
        run_lengths = np.diff(runs, append=len(starts))
        first, last = (
            i + candidates[:, i].argmin(axis=0) for i in (runs, runs + run_lengths - 1)
        )
        anchors = to_struct_array(
            anchor=minimizers[runs].view(np.int64),
            start=starts[runs].astype(np.int32),
            count=run_lengths.astype(np.int32),
            recurs=first != last,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "content": pa.array(map(xxh3_128_digest, texts), pa.binary()),
                "n_words": n_words,
                "bytes": pa.array(map(len, texts), pa.int64()),
                "anchors": to_list_array(
                    np.searchsorted(runs, counts_to_offsets(counts)), anchors
                ),
            }
        )


def cut_excerpts(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Explode (doc_id, text, starts, ends) rows into (doc_id, start, excerpt, likeness) rows.

    The excerpts cover the first ``depth`` words of each selected suffix, joined by single spaces.
    The ``likeness`` column is a MinHash, which heavily overlapping excerpts tend to share.
    """
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        excerpts = []
        for text, row in zip(
            to_utf8_bytes(batch["text"]), batch.drop_columns("text").to_pylist()
        ):
            words = text.split()
            for first, end in _mask_to_spans(
                _coverage_mask(len(words), row["starts"], row["ends"])
            ):
                for start in range(first, end, _EXCERPT_SUFFIXES):
                    excerpt = words[
                        start : min(start + _EXCERPT_SUFFIXES, end) + depth - 1
                    ]
                    excerpts.append((row["doc_id"], start, b" ".join(excerpt)))
        doc_ids, starts, texts = zip(*excerpts)
        hashes, counts = word_hashes(texts)
        minhashes = np.minimum.reduceat(
            gram_hashes(hashes, min(depth, 3)), counts_to_offsets(counts)[:-1]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": pa.array(starts, pa.int32()),
                "excerpt": pa.array(texts, pa.binary()),
                "likeness": minhashes.view(np.int64),
            }
        )


def list_suffixes(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Group the excerpts' suffixes by their first ``depth`` words into (path, leaves) rows.

    ``leaves`` lists the (doc_id, start) of each occurrence within the batch.
    """
    for batch in split_batches_by_size(batches, "excerpt", _BATCH_BYTES):
        data = b" ".join(to_utf8_bytes(batch["excerpt"])) + b" "
        word_ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
        word_starts = np.concatenate([[0], word_ends + 1])
        n_words = pc.count_substring(batch["excerpt"], " ").to_numpy() + 1
        counts = n_words - depth + 1
        positions = segment_positions(counts)
        first_word = np.repeat(counts_to_offsets(n_words)[:-1], counts) + positions
        bounds = zip(
            word_starts[first_word].tolist(), word_ends[first_word + depth - 1].tolist()
        )
        paths = pa.array([data[start:end] for start, end in bounds]).dictionary_encode()

        codes = paths.indices.to_numpy()
        leaves = to_struct_array(
            doc_id=np.repeat(batch["doc_id"].to_numpy(), counts),
            start=(np.repeat(batch["start"].to_numpy(), counts) + positions).astype(
                np.int32
            ),
        ).take(np.argsort(codes, kind="stable"))
        yield pa.record_batch(
            {
                "path": paths.dictionary,
                "leaves": to_list_array(counts_to_offsets(np.bincount(codes)), leaves),
            }
        )


def repeats_in_subtrees(group: pa.Table, depth: int) -> pa.Table:
    """Return (doc_id, starts) for all but the earliest leaf of each internal node at ``depth``."""
    leaves = group["leaves"].combine_chunks()
    counts = pc.list_value_length(leaves).to_numpy()
    nodes = np.repeat(
        find_deep_nodes(_edge_labels(group["path"], depth), counts), counts
    )

    doc_id, start = (
        field.to_numpy()[nodes >= 0] for field in leaves.flatten().flatten()
    )
    nodes = nodes[nodes >= 0]
    order = np.lexsort((start, doc_id, nodes))
    doc_id = doc_id[order]
    start = start[order]
    node_starts = run_starts(nodes[order])
    earliest = np.repeat(node_starts, np.diff(node_starts, append=len(order)))
    duplicates = np.flatnonzero(
        (doc_id != doc_id[earliest]) | (start != start[earliest])
    )
    doc_offsets = run_starts(earliest[duplicates], doc_id[duplicates])
    starts = to_list_array(np.append(doc_offsets, len(duplicates)), start[duplicates])
    return pa.table({"doc_id": doc_id[duplicates[doc_offsets]], "starts": starts})


def leaves_of_deep_nodes(group: pa.Table, depth: int) -> pa.Table:
    """Return a (node, doc_id, start) row for each leaf under an internal node at ``depth``.

    A node is identified by the hash of its path.
    """
    counts = pc.list_value_length(group["leaves"]).to_numpy()
    internal = group.filter(
        find_deep_nodes(_edge_labels(group["path"], depth), counts) >= 0
    )
    path_hashes = pa.array(
        map(xxh3_128_digest, to_utf8_bytes(internal["path"])), pa.binary()
    )
    leaves = internal["leaves"].combine_chunks()
    doc_id, start = leaves.flatten().flatten()
    nodes = path_hashes.take(pc.list_parent_indices(leaves))
    return pa.table({"node": nodes, "doc_id": doc_id, "start": start})


def window_labels(
    texts: pa.Array, positions: pa.ListArray, window_size: int
) -> pa.ListArray:
    """Hash the ``window_size`` words starting at each of a text's positions.

    ``window_size`` must be a power of two. Windows that extend outside the text produce null.
    """
    hashes, n_words = word_hashes(to_utf8_bytes(texts))
    for half in (1 << bit for bit in range(window_size.bit_length() - 1)):
        hashes = mix64(hashes[:-half] * GOLDEN_GAMMA + hashes[half:])
    counts = pc.list_value_length(positions).to_numpy()
    starts = positions.flatten().to_numpy()
    in_bounds = (starts >= 0) & (starts + window_size <= np.repeat(n_words, counts))
    labels = np.zeros(len(starts), np.uint64)
    labels[in_bounds] = hashes[
        (np.repeat(counts_to_offsets(n_words)[:-1], counts) + starts)[in_bounds]
    ]
    return to_list_array(
        counts_to_offsets(counts), pa.array(labels.view(np.int64), mask=~in_bounds)
    )


def find_deep_nodes(paths: np.ndarray, leaf_counts: np.ndarray) -> np.ndarray:
    """Return the internal node where each path (a row of edge labels) ends, or -1 for a leaf.

    The tree is built top-down, one level at a time (Giegerich, Kurtz and Stoye, "Efficient
    Implementation of Lazy Suffix Trees", 2003). Each node's suffixes are partitioned among its
    children by their next label. A child with a single suffix is a leaf and is not expanded.
    """
    active = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for labels in paths.T:
        _, children = np.unique(nodes << 32 | labels[active], return_inverse=True)
        is_internal = (np.bincount(children, leaf_counts[active]) > 1)[children]
        active = active[is_internal]
        nodes = children[is_internal]
    end_nodes = np.full(len(paths), -1)
    end_nodes[active] = nodes
    return end_nodes


def without_spans(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    """Remove the given word spans from each text, returning null for texts with no spans.

    Each remaining word keeps its trailing whitespace, except at the end of the text.
    """

    def remove_spans(text: bytes, starts: list[int], lengths: list[int]) -> bytes:
        word_starts = np.append(word_bounds(text)[0], len(text))
        ends = np.add(starts, lengths)
        return b"".join(
            text[word_starts[start] : word_starts[end]]
            for start, end in _mask_to_spans(
                ~_coverage_mask(len(word_starts) - 1, starts, ends)
            )
        ).rstrip()

    rows = zip(to_utf8_bytes(texts), starts.to_pylist(), lengths.to_pylist())
    cleaned = pa.array(
        [remove_spans(*row) if row[1] else None for row in rows], pa.binary()
    )
    return cleaned.view(pa.string())


def _edge_labels(paths: pa.ChunkedArray, depth: int) -> np.ndarray:
    """Dictionary-encode each path's words between consecutive tree levels as integer labels."""
    data = np.frombuffer(b" ".join([b"", *to_utf8_bytes(paths)]), np.uint8)
    depths = level_depths(depth)
    offsets = np.flatnonzero(data == ord(" ")).reshape(-1, depth)[:, [0, *depths[:-1]]]
    labels = to_binary_array(np.append(offsets, len(data)), data).dictionary_encode()
    return labels.indices.to_numpy().reshape(-1, len(depths))


def _coverage_mask(size: int, starts: Sequence[int], ends: Sequence[int]) -> np.ndarray:
    start_counts = np.bincount(starts, minlength=size + 1)
    end_counts = np.bincount(ends, minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _mask_to_spans(mask: np.ndarray) -> list[list[int]]:
    """Return the half-open [start, end) span of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()
