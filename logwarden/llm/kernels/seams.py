"""Token counting for overlapping text chunks, aligning their encodings at a shared boundary."""

import json
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logwarden.llm.kernels.arrays import split_batches_by_size, to_utf8_bytes
from logwarden.llm.kernels.tokens import WordTokenizer

_BATCH_BYTES = 2 << 20
_MAX_CONTINUATION_BYTES = 3
# The number of surrounding characters that a normaliser or split pattern may inspect.
_CONTEXT = 8
_LOOKAHEAD_BOUNDARIES = 2


class HuggingFaceEncoder:
    """Wraps a ``tokenizers`` definition, which splits text into words and encodes each separately.

    Pre-tokenisation is stateless and runs left to right, so two encodings that start a word at the
    same position are identical from that point on.
    """

    def __init__(self, content: bytes):
        self._definition = content.decode()
        self._words = WordTokenizer(self._definition)

    def counts(self, texts: list[bytes]) -> np.ndarray:
        return np.diff(self._words.encode(texts)[1])

    def boundaries(self, text: str) -> dict[int, int]:
        """Map each position that no token can span to the number of tokens before it."""
        encoding = self._with_offsets.encode(text, add_special_tokens=False)
        return _find_token_boundaries(
            encoding.offsets, (a != b for a, b in pairwise(encoding.word_ids))
        )

    @cached_property
    def margin(self) -> int:
        """The number of characters at a chunk edge that may be tokenised incorrectly.

        This can happen, for example, when the edge splits a special token.
        """
        added_tokens = self._with_offsets.get_added_tokens_decoder().values()
        return _CONTEXT + max((len(token.content) for token in added_tokens), default=0)

    @cached_property
    def _with_offsets(self) -> Tokenizer:
        overrides = dict.fromkeys(("truncation", "padding", "post_processor"))
        return Tokenizer.from_str(json.dumps(json.loads(self._definition) | overrides))


class SentencePieceEncoder:
    """Wraps a ``sentencepiece`` model, which has no pre-tokenisation step.

    No token can span two characters that are never adjacent in a vocabulary piece, so the text on
    either side of such a boundary is encoded independently.
    """

    def __init__(self, content: bytes):
        model = self._model = SentencePieceProcessor(model_proto=content)
        self._pieces = [
            (
                ""
                if model.is_byte(token_id) or model.is_unknown(token_id)
                else model.id_to_piece(token_id)
            )
            for token_id in range(len(model))
        ]
        self._neighbours = {a + b for piece in self._pieces for a, b in pairwise(piece)}
        self.margin = _CONTEXT + max(map(len, self._pieces))

    def counts(self, texts: list[bytes]) -> np.ndarray:
        return np.array([len(self._model.encode(_decode_utf8(text))) for text in texts])

    def boundaries(self, text: str) -> dict[int, int]:
        """Map each position that no token can span to the number of tokens before it."""
        encoding = self._model.encode(text, out_type="offset_mapping")
        pieces = (self._pieces[token_id] for token_id in encoding["ids"])
        split_flags = (
            a[-1:] + b[:1] not in self._neighbours for a, b in pairwise(pieces)
        )
        return _find_token_boundaries(encoding["offsets"], split_flags)


Encoder = HuggingFaceEncoder | SentencePieceEncoder
ENCODERS = {".json": HuggingFaceEncoder, ".model": SentencePieceEncoder}


def count_texts(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    """Replace the ``bytes`` column, which holds whole texts, with their ``n_tokens``."""
    for batch in split_batches_by_size(batches, "bytes", _BATCH_BYTES):
        yield _with_counts(batch, encoder.counts(to_utf8_bytes(batch["bytes"])))


def count_chunks(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    """Replace ``bytes`` (a chunk plus its overlap) with the chunk's ``n_tokens``.

    The count is null if it cannot be verified as exact.
    """
    for batch in split_batches_by_size(batches, "bytes", _BATCH_BYTES):
        counts = []
        for chunk in batch.select(["bytes", "start", "end", "n_bytes"]).to_pylist():
            data, start = chunk["bytes"], chunk["start"]
            first_char = _character_start(data, 0) if start else 0
            split = _character_start(data, chunk["end"] - start)
            ends_text = start + len(data) == chunk["n_bytes"]
            counts.append(
                count_chunk_tokens(
                    encoder, data[first_char:split], data[split:], ends_text
                )
            )
        yield _with_counts(batch, counts)


def count_chunk_tokens(
    encoder: Encoder, chunk: bytes, overlap: bytes, ends_text: bool
) -> int | None:
    """Return the token count from this chunk onwards minus the count from the next chunk onwards.

    ``overlap`` is the start of the next chunk. The two encodings are identical after a shared
    boundary, so the result is the difference between their token counts before it. The end of the
    text is always such a boundary. Any other must lie outside the margins at both ends of the
    overlap and be followed by more shared boundaries, which shows that text beyond the overlap
    cannot shift it. Return None if there is no such boundary.
    """
    if ends_text:
        total_tokens, overlap_tokens = encoder.counts([chunk + overlap, overlap])
        return int(total_tokens - overlap_tokens)
    head = _decode_utf8(chunk)
    tail = _decode_utf8(overlap)
    left = encoder.boundaries(head + tail)
    right = encoder.boundaries(tail)
    safe_range = range(encoder.margin, len(tail) - encoder.margin)
    shared_boundaries = [
        pos for pos in right if pos in safe_range and len(head) + pos in left
    ]
    if len(shared_boundaries) <= _LOOKAHEAD_BOUNDARIES:
        return None
    return left[len(head) + shared_boundaries[0]] - right[shared_boundaries[0]]


def _find_token_boundaries(
    offsets: list[tuple[int, int]], split_flags: Iterable[bool]
) -> dict[int, int]:
    """Map each boundary position to the number of tokens before it.

    ``split_flags`` marks which pairs of adjacent tokens can be separated. Tokens that share a
    character never form a boundary.
    """
    boundaries = {}
    for token_idx, can_split in enumerate(split_flags, start=1):
        (prev_start, prev_end), (start, _) = offsets[token_idx - 1 : token_idx + 1]
        if can_split and prev_start < start and prev_end <= start:
            boundaries[start] = token_idx
    return boundaries


def _character_start(data: bytes, offset: int) -> int:
    limit = min(len(data), offset + _MAX_CONTINUATION_BYTES)
    while offset < limit and data[offset] & 0xC0 == 0x80:
        offset += 1
    return offset


def _decode_utf8(data: bytes) -> str:
    return data.decode(errors="replace")


def _with_counts(batch: pa.RecordBatch, counts: Iterable[int | None]) -> pa.RecordBatch:
    return batch.drop_columns("bytes").append_column(
        "n_tokens", pa.array(counts, pa.int64())
    )
