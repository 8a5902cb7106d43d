"""Test product quantisation against a brute-force nearest-centroid search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from logwarden.llm import jobs
from logwarden.llm.kernels import grid_cells
from logwarden.llm.kernels.grid_cells import NearestCentroidIndex
from logwarden.llm.tables import read_table
from logwarden.llm.vector_codes import (
    Codebooks,
    QuantiserConfig,
    compress,
    decode,
    encode,
    to_integer_vectors,
    train_codebooks,
    with_label_error,
)
from tests.llm.corpora import get_physical_plan
from tests.support import assert_same_rows, collect_by_key

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_nearest(points, centroids):
    distances = ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_codes(rows):
    """Compute the expected job output for (vec_id, embedding, label) rows with distinct ids."""
    valid_rows = sorted(
        r
        for r in rows
        if r[1] and all(x is not None and math.isfinite(x) for x in r[1])
    )
    vectors = np.array(
        [[math.floor(1024 * x) for x in embedding] for _, embedding, _ in valid_rows]
    )
    codes, errors, components = [], 0, []
    for points in np.split(vectors, 4, axis=1):
        centroids = points[:256].copy()
        for _ in range(4):
            assignments, _ = brute_force_nearest(points, centroids)
            for cluster in set(assignments):
                centroids[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        assignments, distances = brute_force_nearest(points, centroids)
        codes.append(assignments)
        errors += distances
        components += centroids.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    return [
        (vec_id, bytes(map(int, code)).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(valid_rows, zip(*codes), errors)
    ]


def run_job(spark, folder, rows):
    extra_columns = [
        f"'extra' AS {name}" for name in ("vector", "code", "error", "group", "length")
    ]
    embeddings = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", *extra_columns
    )
    embeddings.write.parquet(f"{folder}/embeddings.parquet")
    return [tuple(row) for row in jobs.vector_codes(spark, str(folder)).collect()]


@pytest.mark.parametrize("width", [0.001, 0.25, 1, 50])
@pytest.mark.parametrize(("axes", "reach"), [(1, 5), (2, 3), (16, 300), (3, 2**28)])
def test_nearest_centroid_and_tie_breaking_match_brute_force_for_any_cell_width(
    width, axes, reach
):
    points = np.random.default_rng(axes).integers(-reach, reach, (2_000, axes))

    actual = NearestCentroidIndex(points[:100], width).nearest(points)

    assert np.array_equal(actual, brute_force_nearest(points, points[:100]))


def test_index_evaluates_each_cell_once_and_prunes_most_centroids(monkeypatch):
    points = np.random.default_rng(0).integers(-500, 500, (20_000, 2))
    index = NearestCentroidIndex(points[:256], 0.25)
    evaluated_cells = []
    original = NearestCentroidIndex._undominated

    def record_cells(self, cells):
        evaluated_cells.extend(map(tuple, cells))
        return original(self, cells)

    monkeypatch.setattr(NearestCentroidIndex, "_undominated", record_cells)
    index.nearest(points)

    assert len(evaluated_cells) == len(set(evaluated_cells)) < 300
    assert index.candidates(points).mean() < 0.1


def test_cell_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(grid_cells, "_REMEMBERED_CELLS", 10)
    points = np.random.default_rng(1).integers(-99, 99, (3_000, 4))

    actual = NearestCentroidIndex(points[:256], 0.25).nearest(points)

    assert np.array_equal(actual, brute_force_nearest(points, points[:256]))


def test_job_matches_reference_on_sample_embeddings(spark, sample_inputs):
    rows = [
        tuple(row) for row in read_table(spark, sample_inputs, "embeddings").collect()
    ]

    encoded_rows = jobs.vector_codes(spark, sample_inputs).collect()

    assert sorted(map(tuple, encoded_rows)) == reference_codes(rows)


def test_job_handles_ties_duplicates_null_labels_and_invalid_vectors(
    strained_spark, tmp_path
):
    vectors = (np.random.default_rng(2).integers(-9, 9, (900, 8)) / 2048).tolist()
    rows = [
        (-7 * i, vectors[i * (i % 3 > 0)], [1, 1, 2, None][i % 4]) for i in range(900)
    ]
    invalid_vectors = [
        None,
        *(
            [bad_value] + [0.0] * 7
            for bad_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    rows += [(-10_000 - i, embedding, 1) for i, embedding in enumerate(invalid_vectors)]

    assert sorted(run_job(strained_spark, tmp_path, rows)) == reference_codes(rows)


def test_unencodable_vectors_are_kept_in_output_but_excluded_from_training(spark):
    rows = [
        (1, [1.0, 2.0, 3.0], 0),
        (1, [1.0, 2.0, 3.0], 0),
        (None, [-3.0, 2.0, 3.5], 0),
    ]
    rows += [(0, [1.0], 0), (2, [], 5), (3, [1e30, 0.0, 0.0], 0)]
    config = QuantiserConfig(parts=2, entries=1, rounds=1, scale=1)
    vectors = to_integer_vectors(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), config)

    codebooks = train_codebooks(vectors, config)
    encoded_df = with_label_error(encode(vectors, codebooks, config))

    assert [centroids.tolist() for centroids in codebooks.parts] == [[[-1, 2]], [[3]]]
    assert encoded_df.count() == len(rows)
    assert collect_by_key(encoded_df.distinct(), "vec_id", "error") == {
        1: 4,
        None: 4,
        0: None,
        2: None,
        3: None,
    }
    assert dict(encoded_df.select("label", "label_error").collect()) == {0: 12, 5: None}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_table_without_vectors_produces_no_codes(spark, tmp_path, rows):
    assert run_job(spark, tmp_path, rows) == []


def test_zero_length_vectors_get_the_same_code(spark, tmp_path):
    encoded_rows = run_job(spark, tmp_path, [(1, [], 3), (2, [], 3)])

    assert sorted(row[:4] for row in encoded_rows) == [
        (1, "00000000", 0, 0),
        (2, "00000000", 0, 0),
    ]


def test_reloaded_codebooks_reproduce_codes_and_reconstruction_error(spark, tmp_path):
    points = np.random.default_rng(4).integers(-900, 900, (400, 7))
    rows = [(vec_id, (point / 512).tolist(), 0) for vec_id, point in enumerate(points)]
    embeddings = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    config = QuantiserConfig(parts=3, entries=20, rounds=2, scale=512)
    vectors = to_integer_vectors(embeddings, config)
    trained = train_codebooks(vectors, config)

    trained.save(spark, f"{tmp_path}/codebooks")
    loaded = Codebooks.load(spark, f"{tmp_path}/codebooks")
    decoded_df = decode(compress(embeddings, loaded), loaded)

    assert "Exchange" not in get_physical_plan(decoded_df)
    assert_same_rows(decoded_df.drop("embedding"), encode(vectors, trained, config))
    for row in decoded_df.collect():
        reconstructed = np.array(row.embedding) * 512 - 0.5
        assert ((points[row.vec_id] - reconstructed) ** 2).sum() == row.error
    with pytest.raises(AnalysisException, match="already exists"):
        trained.save(spark, f"{tmp_path}/codebooks")


def test_streaming_compression_uses_codebook_dimension(spark, tmp_path):
    codebooks = Codebooks((np.array([[0], [10]]), np.array([[-4], [4]])), scale=1)
    rows = [(1, [9.0, 0.0], None), (2, [1.0], 0), (3, [1.0], 0), (4, None, 0)]
    spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).write.parquet(f"{tmp_path}/in")

    codes = compress(
        spark.readStream.schema(EMBEDDINGS_SCHEMA).parquet(f"{tmp_path}/in"), codebooks
    )
    writer = codes.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()

    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_by_key(output_df, "vec_id", "code") == {1: [1, 0], 2: None, 3: None}


def test_codes_incompatible_with_codebooks_decode_to_null(spark):
    codebooks = Codebooks((np.array([[0], [10]]), np.array([[-4], [4]])), scale=2)
    codes = [[1, 0], None, [], [1], [0, 2], [-1, 0], [None, 0], [0, 0, 0]]
    encoded_df = spark.createDataFrame(list(enumerate(codes)), "i int, code array<int>")

    decoded = collect_by_key(
        decode(encoded_df.selectExpr("*", "0 AS embedding"), codebooks),
        "i",
        "embedding",
    )

    assert decoded == dict.fromkeys(range(len(codes))) | {0: [5.25, -1.75]}


def test_compress_rejects_empty_codebooks(spark):
    embeddings = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    vectors = to_integer_vectors(embeddings)
    codebooks = train_codebooks(vectors)

    assert decode(encode(vectors, codebooks), codebooks).collect() == []
    with pytest.raises(ValueError, match="trained on no vector"):
        compress(embeddings, codebooks)
