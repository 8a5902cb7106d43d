"""Term counting and pairwise comparison of sparse term-frequency rows using Gustavson's algorithm.

See Gustavson, "Two Fast Algorithms for Sparse Matrices" (ACM TOMS 1978).
"""

from collections.abc import Iterable, Iterator
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logwarden.llm.kernels.arrays import (
    split_batches_by_size,
    to_binary_array,
    counts_to_offsets,
    segment_positions,
    run_starts,
    to_utf8_bytes,
)

_BATCH_BYTES = 4 << 20
_PENDING_BYTES = 32 << 20
# Lowercase A-Z and map every non-letter ASCII character to the separator byte 0.
_CASE_FOLD_TABLE = bytes(
    byte * (byte >= 0x80 or chr(byte) in ascii_letters) for byte in range(256)
).lower()


class SourceBlock(NamedTuple):
    """Term frequencies in CSR layout, one row per source, with a ``baseline`` for absent terms."""

    names: pa.Array
    baseline: np.ndarray
    offsets: np.ndarray
    term: np.ndarray
    share: np.ndarray

    def rows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Iterate over the (baseline, terms, frequencies) of each source."""
        boundaries = self.offsets[1:-1]
        return zip(
            self.baseline,
            np.split(self.term, boundaries),
            np.split(self.share, boundaries),
        )


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial ``count`` and ``documents`` by ``lang``, ``source`` and ``term``."""
    pending = []
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        pending.append(_count_batch_terms(batch))
        if sum(counts.nbytes for counts in pending) > _PENDING_BYTES:
            yield from _merge_counts(pending)
            pending = []
    if pending:
        yield from _merge_counts(pending)


def compare_tile(tile: pa.Table) -> pa.Table:
    """Compute a tile's contribution to the pairwise divergences between two blocks of sources.

    A row with a null ``term`` identifies a source and stores its baseline in ``share``. ``absent``
    is the number of terms for which this tile counts the baseline-to-baseline divergence.
    """
    terms = tile["term"].combine_chunks().dictionary_encode()
    tile = (
        tile.drop_columns("term").append_column("term", terms.indices).sort_by("number")
    )
    blocks = [
        _build_source_block(tile.filter(pc.field("block") == n))
        for n in pc.unique(tile["block"])
    ]
    absent_count = pc.max(tile["absent"]).as_py()
    results = []
    for sources, peers in zip(blocks, reversed(blocks)):
        divergences = compute_divergences(
            sources, peers, len(terms.dictionary), absent_count
        )
        source_idx, peer_idx = np.indices(divergences.shape).reshape(2, -1)
        pairs = {
            "source": sources.names.take(source_idx),
            "item": peers.names.take(peer_idx),
        }
        lang = pa.repeat(tile["lang"][0], divergences.size)
        results.append(pa.table({"lang": lang, **pairs, "value": divergences.ravel()}))
    return pa.concat_tables(results)


def compute_divergences(
    sources: SourceBlock, peers: SourceBlock, term_count: int, absent_count: int
) -> np.ndarray:
    """Sum ``(p - q)² // q`` over all terms for each pair of source (p) and peer (q).

    Totals are initialized as if every term were absent from both sides. Each side's terms are then
    corrected as if they were absent from the other side. Shared terms are corrected last, which is
    the only step that needs the inverted index.
    """
    baseline_scores = _chi_square_term(sources.baseline[:, np.newaxis], peers.baseline)
    posting_counts = np.diff(sources.offsets)[:, np.newaxis] + np.diff(peers.offsets)
    totals = baseline_scores * (absent_count - posting_counts)
    for column, (_, _, freqs) in zip(totals.T, peers.rows()):
        q, counts = np.unique(freqs, return_counts=True)
        column += _chi_square_term(sources.baseline[:, np.newaxis], q) @ counts

    term_order = np.argsort(peers.term)
    posting_peers = np.repeat(np.arange(len(peers.names)), np.diff(peers.offsets))[
        term_order
    ]
    posting_freqs = peers.share[term_order]
    lengths = np.bincount(peers.term, minlength=term_count)
    starts = counts_to_offsets(lengths)

    for accumulator, baseline_row, (p0, terms, freqs) in zip(
        totals, baseline_scores, sources.rows()
    ):
        p, counts = np.unique(freqs, return_counts=True)
        accumulator += counts @ _chi_square_term(p[:, np.newaxis], peers.baseline)

        postings = np.repeat(starts[terms], lengths[terms]) + segment_positions(
            lengths[terms]
        )
        peer_idx = posting_peers[postings]
        q = posting_freqs[postings]
        p = freqs.repeat(lengths[terms])
        already_counted = (
            _chi_square_term(p, peers.baseline[peer_idx])
            + _chi_square_term(p0, q)
            - baseline_row[peer_idx]
        )
        np.add.at(accumulator, peer_idx, _chi_square_term(p, q) - already_counted)
    return totals


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _build_source_block(rows: pa.Table) -> SourceBlock:
    is_posting = pc.field("term").is_valid()
    sources = rows.filter(~is_posting)
    postings = rows.filter(is_posting)
    starts = np.searchsorted(
        postings["number"].to_numpy(), sources["number"].to_numpy()
    )
    return SourceBlock(
        sources["source"].combine_chunks(),
        sources["share"].to_numpy(),
        np.append(starts, len(postings)),
        postings["term"].to_numpy(),
        postings["share"].to_numpy(),
    )


def _count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
    group_keys = (
        batch[name].dictionary_encode().indices.to_numpy()
        for name in ("lang", "source")
    )
    terms, doc_idx = _extract_terms(to_utf8_bytes(batch["text"]))

    term_doc_keys = terms.indices.to_numpy().astype(np.int64) * len(batch) + doc_idx
    unique_keys, counts = np.unique(term_doc_keys, return_counts=True)
    term_idx, doc_idx = np.divmod(unique_keys, len(batch))
    starts = run_starts(term_idx, *(key[doc_idx] for key in group_keys))
    return pa.record_batch(
        {
            "lang": batch["lang"].take(doc_idx[starts]),
            "source": batch["source"].take(doc_idx[starts]),
            "term": terms.dictionary.take(term_idx[starts]).view(pa.string()),
            "count": np.add.reduceat(counts, starts),
            "documents": np.diff(starts, append=len(term_idx)),
        }
    )


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    groups = pa.Table.from_batches(counts).group_by(
        ["lang", "source", "term"], use_threads=False
    )
    sums = groups.aggregate([("count", "sum"), ("documents", "sum")])
    return sums.rename_columns(
        {"count_sum": "count", "documents_sum": "documents"}
    ).to_batches()


def _extract_terms(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return every term occurrence and the index of the text that contains it."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_CASE_FOLD_TABLE), np.uint8
    )
    in_term = data != 0
    starts, ends = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
    terms_per_text = np.diff(
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in texts]))
    )
    terms = to_binary_array(counts_to_offsets(ends - starts), data[in_term])
    return terms.dictionary_encode(), np.repeat(np.arange(len(texts)), terms_per_text)
