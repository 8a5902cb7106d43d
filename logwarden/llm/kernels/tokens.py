"""Batch tokenization and chunking of documents."""

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logwarden.llm.kernels.arrays import (
    split_batches_by_size,
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    segment_positions,
    to_utf8_bytes,
)

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 2 << 20
_REMEMBERED_BYTES = 16 << 20
# Leading bytes of all UTF-8 whitespace characters, plus the other ASCII control characters.
_MAYBE_WHITESPACE = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_RUN_OF_LETTERS = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
_get_id = attrgetter("id")


class WordTokenizer:
    """A ``tokenizers`` wrapper that produces identical ids but caches each distinct word's encoding.

    Byte-level BPE pre-tokenizes text before merging. Its split points always include: before a
    space followed by a visible character, on both sides of a newline followed by one, and between a
    letter and a period or comma. With any other tokenizer type, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._starts_word = _word_start_bytes(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = counts_to_offsets([len(text) for text in texts])
        boundaries = self._word_boundaries(data, text_offsets)
        words = to_binary_array(boundaries, data).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _word_boundaries(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True

        def find_before_word(separator: str) -> np.ndarray:
            positions = np.flatnonzero(data[:-1] == ord(separator))
            return positions[
                self._starts_word[data[positions + 1]] & ~is_boundary[positions + 1]
            ]

        if self._starts_word.any():
            spaces = find_before_word(" ")
            newlines = find_before_word("\n")
            punctuation = (
                np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
            )
            follows_letter = (data[punctuation - 1] | 0x20) - ord("a") < 26
            is_boundary[
                np.concatenate(
                    [spaces, newlines, newlines + 1, punctuation[follows_letter]]
                )
            ] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(uncached_words)])
        return self._ids.take(cache_idx)

    def _encode_each(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode each word, skipping pre-tokenization for letter runs, which need no splitting."""
        apply_bpe = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        fast_path_mask = pc.match_substring_regex(
            words.view(pa.string()), _RUN_OF_LETTERS
        )
        fast_path_mask = pc.and_(fast_path_mask, self._starts_word.any())
        ids, offsets = [], [0]
        for word, use_fast_path in zip(words.to_pylist(), fast_path_mask.to_pylist()):
            if use_fast_path:
                ids += map(
                    _get_id, apply_bpe(charmap_decode(word, "strict", _BYTE_SYMBOLS)[0])
                )
            else:
                ids += encode(
                    word.decode(errors="replace"), add_special_tokens=False
                ).ids
            offsets.append(len(ids))
        return to_list_array(offsets, pa.array(ids, pa.uint32()))

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))


def tokenize_and_split(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, eos_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize (doc_id, text) rows into (doc_id, piece, start, length, ids) chunks, remainder first."""
    tokenizer = None
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        tokenizer = tokenizer or WordTokenizer(tokenizer_json)
        ids, offsets = tokenizer.encode(to_utf8_bytes(batch["text"]))
        ids = np.insert(ids, offsets[1:], eos_id).astype(ID_TYPE, copy=False)
        token_counts = np.diff(offsets).astype(np.int64) + 1
        chunk_counts = -(-token_counts // capacity)
        chunk_idx = segment_positions(chunk_counts)
        end = (
            np.repeat(token_counts - (chunk_counts - 1) * capacity, chunk_counts)
            + chunk_idx * capacity
        )
        length = np.minimum(end, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(
                    np.repeat(np.arange(len(batch)), chunk_counts)
                ),
                "piece": chunk_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": to_binary_array(
                    counts_to_offsets(length) * ID_TYPE.itemsize, ids
                ),
            }
        )


def _word_start_bytes(config: dict) -> np.ndarray:
    """Return a mask of the byte values for which it is safe to split before a preceding space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and all(
            re.fullmatch(r"[<\[][^\s.,]+", token["content"]) for token in added_tokens
        )
    )
    starts_word = np.full(256, is_plain_byte_level)
    starts_word[
        _MAYBE_WHITESPACE + [token["content"].encode()[0] for token in added_tokens]
    ] = False
    return starts_word
