"""Language-independent, document-level features for text quality classification."""

import zlib
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from logwarden.llm.kernels.arrays import to_list_array, to_utf8_bytes

_BYTE_CLASSES = {
    "upper_share": ascii_uppercase.encode(),
    "lower_share": ascii_lowercase.encode(),
    "digit_share": digits.encode(),
    "symbol_share": b"#*$%&|<>=_~^\\{}[]",
    "stop_share": b".",
    "pause_share": b",;:",
    "exclamation_share": b"!?",
    "non_ascii_share": bytes(range(128, 256)),
}
_CLASS_MEMBERS = np.array(
    [np.isin(range(256), list(c)) for c in _BYTE_CLASSES.values()], float
)

FEATURES = (
    "words",
    "word_length",
    "words_per_line",
    "distinct_words",
    "distinct_triples",
    "distinct_lines",
    "finished_lines",
    "compressed_share",
    *_BYTE_CLASSES,
)


def describe(texts: pa.Array) -> pa.Array:
    """Compute the ``FEATURES`` vector for each text, treating null as empty."""
    values = np.array(
        [_extract_features(text) for text in to_utf8_bytes(texts)], np.float64
    )
    return to_list_array(np.arange(len(texts) + 1) * len(FEATURES), values.ravel())


def as_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _extract_features(text: bytes) -> list[float]:
    words, n_bytes = text.split(), max(len(text), 1)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        len(words),
        sum(map(len, words)) / n_words,
        len(words) / n_lines,
        len(set(words)) / n_words,
        (len(set(zip(words, words[1:], words[2:]))) + 2) / max(n_words, 2),
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
        len(zlib.compress(text, 1)) / n_bytes,
        *(_CLASS_MEMBERS @ byte_counts / n_bytes),
    ]
