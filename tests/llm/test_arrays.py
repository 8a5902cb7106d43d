import random

import pyarrow as pa

from logwarden.llm.kernels.arrays import split_batches_by_size, word_hashes


def test_word_hashes_match_iff_words_are_equal():
    rng = random.Random(16)
    alphabet = b"a" * 50 + b"b\0\x08\x0e\xff \t\n\x0b\x0c\r"
    texts = [bytes(rng.choices(alphabet, k=n % 90)) for n in range(3000)]
    texts += [b"x" * n + b"y" + b"x" * m for n in range(20) for m in range(20)]
    words = [word for text in texts for word in text.split()]

    hashes, counts = word_hashes(texts)

    assert counts.tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_splits_batches_by_byte_size_and_preserves_rows():
    texts = ["x" * 900] * 10 + [None, "y" * 9000, ""]

    batches = list(
        split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", max_bytes=3000
        )
    )

    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 4
