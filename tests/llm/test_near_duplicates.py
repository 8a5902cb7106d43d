import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from logwarden.llm import near_duplicates
from logwarden.llm.kernels.probminhash import (
    probability_jaccard,
    compute_signatures,
    find_spanning_edges,
    weighted_shingles,
)
from logwarden.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_by_key


def weights_of(text):
    words = words_of((text or "").lower())
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def reference_similarity(x, y):
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pairs.items())
        for (xi, yi), count in weight_pairs.items()
        if xi and yi
    )


def brute_force_clusters(texts):
    weights, labels = list(map(weights_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and not weights[a].keys().isdisjoint(
            weights[b].keys()
        ):
            if reference_similarity(weights[a], weights[b]) >= 0.8 - 1e-9:
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))


def test_signatures_approximate_exact_probability_jaccard():
    rng = random.Random(11)
    for _ in range(12):
        biased_weights = [1, rng.randint(1, 4)]
        texts = [
            " ".join(rng.choices("ab", weights, k=300))
            for weights in (None, biased_weights)
        ]
        shingles = weighted_shingles(pa.array(texts), 5)
        expected = reference_similarity(*map(weights_of, texts))
        signature_a, signature_b = compute_signatures(shingles, 8192)

        assert probability_jaccard(shingles, 0, 1) == pytest.approx(expected)
        assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.025)


def test_signatures_are_independent_of_batching():
    texts = make_edge_case_texts()
    batched = compute_signatures(weighted_shingles(pa.array(texts), 5), 64)

    for text, signature in zip(texts, batched):
        unbatched = compute_signatures(
            weighted_shingles(pa.array([text], pa.string()), 5), 64
        )
        assert unbatched[0].tolist() == signature.tolist()


@pytest.fixture(scope="module")
def families():
    """Return texts and their expected clusters.

    Includes groups with pairwise similarities above and below the threshold, a transitive
    chain of near-duplicates, and edge-case texts.
    """
    rng = random.Random(12)
    footer = generate_text(60, seed=50)
    texts = make_edge_case_texts() + [
        f"{generate_text(40, seed)} {footer}" for seed in range(100, 125)
    ]
    texts += [
        replace_random_words(generate_text(150, i % 3), rng.randint(1, 4), seed=i)
        for i in range(110)
    ]
    texts += [generate_text(80, seed=60)] * 40 + [
        generate_text(80, seed=60).upper(),
        "echo " * 50,
    ]
    texts.append(generate_text(150, seed=70))
    for step in range(15):
        texts.append(replace_random_words(texts[-1], 3, seed=step))
    rng.shuffle(texts)
    return texts, brute_force_clusters(texts)


def test_clusters_match_brute_force(spark, families):
    texts, expected = families

    assert (
        collect_by_key(
            cluster_near_duplicates(make_documents_df(spark, texts)),
            "doc_id",
            "class_id",
        )
        == expected
    )


def test_splitting_candidate_groups_into_blocks_preserves_clusters(
    strained_spark, families
):
    texts, expected = families
    docs = make_documents_df(strained_spark, texts)

    clusters_df = cluster_near_duplicates(docs, NearDuplicateConfig(block_documents=3))

    assert collect_by_key(clusters_df, "doc_id", "class_id") == expected


def test_documents_sharing_only_boilerplate_skip_cross_block_comparison(
    spark, monkeypatch
):
    boilerplate = generate_text(150, seed=1)
    duplicate_body = generate_text(50, seed=2)
    bodies = [generate_text(50, seed) for seed in range(100, 400)] + [
        duplicate_body,
        replace_random_words(duplicate_body, 1, seed=3),
    ]
    docs = make_documents_df(spark, [f"{boilerplate} {body}" for body in bodies])
    compared_ids = set()
    cells_across_blocks = near_duplicates._cells_across_blocks

    def cross_block_spy(members):
        compared_ids.update(row.doc_id for row in members.collect())
        return cells_across_blocks(members)

    monkeypatch.setattr(near_duplicates, "_cells_across_blocks", cross_block_spy)
    clusters_df = cluster_near_duplicates(
        docs, NearDuplicateConfig(bands=4, rows=1, block_documents=8)
    )

    assert collect_by_key(clusters_df.filter("NOT kept"), "doc_id", "class_id") == {
        301: 300
    }
    assert compared_ids <= {300, 301}


def make_templated_pages(count):
    rng = random.Random(count)
    template = generate_text(150, seed=1)
    snippets = [generate_text(25, seed) for seed in range(100, 400)]
    return [" ".join([template, *rng.sample(snippets, 3)]) for _ in range(count)]


def test_verification_rows_scale_near_linearly_with_templated_pages(spark, monkeypatch):
    row_counts, verify = [], near_duplicates._verify

    def verify_spy(cells, *args):
        row_counts[-1] += cells.count()
        return verify(cells, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    for count in (1_500, 3_000):
        row_counts.append(0)
        texts = make_templated_pages(count)
        config = NearDuplicateConfig(block_documents=128)
        clusters_df = cluster_near_duplicates(make_documents_df(spark, texts), config)

    assert row_counts[1] < 2.4 * row_counts[0]
    expected_edges = find_spanning_edges(
        pa.table({"node": range(len(texts)), "text": texts}), 5, 0.8
    )
    duplicates = collect_by_key(clusters_df.filter("NOT kept"), "doc_id", "class_id")
    assert duplicates and duplicates == dict(zip(*expected_edges.to_pydict().values()))


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_text(104, seed=1).split()
    words_b = generate_text(104, seed=2).split()
    texts = [
        " ".join(words) for words in (words_a, words_a[:84], words_b, words_b[:83])
    ]

    clusters = collect_by_key(
        cluster_near_duplicates(make_documents_df(spark, texts)), "doc_id", "class_id"
    )

    assert clusters == {0: 0, 1: 0, 2: 2, 3: 3}


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(200, seed=1)
    other_text = generate_text(200, seed=2)
    rows = [
        (5, text),
        (5, text),
        (9, replace_random_words(text, 1, seed=1)),
        (-3, other_text),
        (None, other_text),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([(*r, None) for r in rows], DOCUMENTS_SCHEMA)
    )
    docs = docs.select(docs.columns[::-1])

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        5: 1,
        -3: 1,
        None: 1,
    }


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
