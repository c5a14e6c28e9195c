import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.distance_bounds import Neighbours, revise, search
from starsift.llm.vector_codes import VectorCodes
from tests.llm.brute_force import product_quantize, sha256
from tests.llm.corpora import write_tables
from tests.support import assert_same_rows, create_df, records, to_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def generate_clustered_vectors(seed: int, count: int, dim: int) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dim))[rng.integers(12, size=count)]
    return (centres + 0.05 * rng.normal(size=centres.shape)).astype(np.float32).tolist()


def expected_report(rows: list[tuple]) -> list[tuple]:
    """Return the expected job output for valid (id, vector, label) rows in centroid seeding order."""
    ids, vectors, labels = zip(*rows)
    codes, errors, codebooks = product_quantize(vectors)
    error_by_label = Counter()
    digest = sha256(",".join(map(str, codebooks.ravel())))
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    encoded_rows = zip(ids, codes, errors, labels)
    return [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in encoded_rows
    ]


@settings(deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([2, 40, 10**5, 5 * 10**7]),
    st.integers(1, 12),
)
def test_bounds_and_nearest_centroid_stay_correct_after_centroid_updates(
    seed, max_abs, count
):
    rng = np.random.default_rng(seed)
    points, centroids = (rng.integers(-max_abs, max_abs, (n, 3)) for n in (200, 12))
    result = search(points, centroids, count)
    for max_shift in (0, 1, max_abs // 10, max_abs, 1):
        previous_centroids = centroids
        count = rng.integers(max(1, count - 2), count + 1)
        centroids = (
            centroids + rng.integers(-max_shift, max_shift + 1, centroids.shape)
        ).clip(-max_abs, max_abs)
        result = revise(
            points,
            centroids,
            previous_centroids,
            Neighbours(*result[:2]).shortened(count),
        )
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (result.closest[:, 0] == sq_distances.argmin(axis=1)).all()
        assert (result.error == sq_distances.min(axis=1)).all()
        bounds = result.bounds.astype(np.int64)
        lower_bounds = np.repeat(bounds[:, -1:], len(centroids), axis=1)
        np.put_along_axis(lower_bounds, result.closest, bounds[:, :-1], axis=1)
        assert (lower_bounds**2 <= sq_distances).all() and (np.diff(bounds) >= 0).all()


def test_small_centroid_updates_need_few_distance_computations():
    rng = np.random.default_rng(0)
    points, centroids = (rng.integers(-500, 500, (n, 4)) for n in (2000, 64))
    neighbours = Neighbours(*search(points, centroids, 8)[:2])
    distance_counts = revise(
        points, centroids + rng.integers(-5, 6, centroids.shape), centroids, neighbours
    ).measured
    assert distance_counts.max() <= 8 and distance_counts.mean() < 1.5


@pytest.mark.parametrize(
    ("rounds", "neighbours", "tasks"), [(0, 8, 1), (2, 1, 7), (6, 8, 3)]
)
def test_codes_match_brute_force(spark, rounds, neighbours, tasks):
    vectors = generate_clustered_vectors(rounds, 500, 12)
    vectors_df = create_df(spark, enumerate(vectors), VECTORS_SCHEMA).repartition(tasks)
    model = VectorCodes.fit(
        vectors_df, parts=4, entries=16, rounds=rounds, neighbours=neighbours
    )
    codes, errors, codebooks = product_quantize(vectors, 4, 16, rounds)
    assert_same_rows(model.codes, zip(range(500), codes, errors))
    assert model.codebooks.tolist() == codebooks.tolist()
    assert model.neighbours == sorted(model.neighbours, reverse=True)
    assert (model.neighbours[-1] < neighbours) == (rounds == 6)


def test_reconstruction_error_matches_reported_error(spark):
    vectors = generate_clustered_vectors(1, 200, 32)
    model = VectorCodes.fit(create_df(spark, enumerate(vectors), VECTORS_SCHEMA))
    _, _, errors, decoded = zip(*sorted(to_tuples(model.decode(model.codes))))
    residuals = np.floor(256 * np.array(vectors)) - np.floor(256 * np.array(decoded))
    assert (residuals**2).sum(axis=1).tolist() == list(errors)


def test_saved_codebooks_encode_new_vectors(spark, tmp_path):
    vectors = generate_clustered_vectors(4, 300, 32)
    train_df = create_df(spark, enumerate(vectors[:200]), VECTORS_SCHEMA)
    VectorCodes.fit(train_df, parts=4, entries=9).save(str(tmp_path / "codes"))
    loaded = VectorCodes.load(spark, str(tmp_path / "codes"))
    assert (
        loaded.codebooks.tolist() == product_quantize(vectors[:200], 4, 9)[2].tolist()
    )
    assert_same_rows(loaded.encode(train_df), loaded.codes)

    for new_vectors in (vectors[200:], [[0.5], []], []):
        padded = np.array([vector + [0] * (32 - len(vector)) for vector in new_vectors])
        sq_distances = (
            (np.floor(256 * padded).reshape(-1, 4, 1, 8) - loaded.codebooks) ** 2
        ).sum(3)
        codes = map(bytes, sq_distances.argmin(2).tolist())
        errors = sq_distances.min(2).sum(1).astype(int)
        new_vectors_df = create_df(
            spark, enumerate([*new_vectors, None, [math.nan]]), VECTORS_SCHEMA
        )
        assert_same_rows(
            loaded.encode(new_vectors_df),
            zip(range(len(new_vectors)), codes, errors.tolist()),
        )
    with pytest.raises(ValueError, match="at most 32 components"):
        loaded.encode(create_df(spark, [(1, [0.0] * 33)], VECTORS_SCHEMA))


@pytest.mark.parametrize("codes", [[None, b"\1", None, b"\0"], [None]])
def test_null_code_decodes_to_null(spark, codes):
    codes_df = create_df(
        spark, enumerate(codes), "vec_id bigint, code binary"
    ).coalesce(1)
    model = VectorCodes(np.array([[[0, 1], [2, 3]]]), codes_df, scale=1, neighbours=[1])
    vector_by_code = {None: None, b"\0": [0.5, 1.5], b"\1": [2.5, 3.5]}
    expected = [
        (vec_id, code, vector_by_code[code]) for vec_id, code in enumerate(codes)
    ]
    assert_same_rows(model.decode(codes_df), expected)


def test_edge_case_vectors_match_brute_force(spark, tmp_path, many_tasks):
    vectors = generate_clustered_vectors(2, 70, 32)
    valid_rows = [
        (-(2**63), [-1e-30] * 32, None),
        (-1, [0.5] * 32, 1),
        (-1, [30_000.0] * 32, None),
    ]
    valid_rows += [(i, vectors[i // 2], i % 3) for i in range(140)] + [
        (None, vectors[0], 2)
    ] * 2
    short_rows = [(200, [], 1), (201, [1.0] * 17, 7)]
    invalid_rows = [
        (-5, [x] + [0.0] * 40, 1) for x in (None, math.nan, math.inf, -math.inf)
    ]
    rows = [(-6, None, 1), *invalid_rows, *short_rows, *valid_rows][::-1]
    data_dir = write_tables(tmp_path, clashing=True, embeddings=rows)
    padded_rows = [
        (vec_id, vector + [0] * (32 - len(vector)), label)
        for vec_id, vector, label in short_rows
    ]
    assert_same_rows(
        queries.compressed_vectors(spark, data_dir),
        expected_report(valid_rows + padded_rows),
    )


@pytest.mark.parametrize("count", [0, 1, 5])
def test_handles_fewer_vectors_than_centroids(spark, tmp_path, count):
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(generate_clustered_vectors(3, count, 16))
    ]
    result_df = queries.compressed_vectors(
        spark, write_tables(tmp_path, embeddings=rows)
    )
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,code:string,error:bigint,label_error:bigint,codebooks_sha256:string>"
    )
    assert_same_rows(result_df, rows and expected_report(rows))


def test_rejects_components_that_overflow_when_squared(spark):
    with pytest.raises(ValueError, match="components may reach"):
        VectorCodes.fit(create_df(spark, [(1, [-1e30] * 16)], VECTORS_SCHEMA))


def test_compressed_vectors_query_matches_brute_force(spark, medium_dir):
    rows = sorted(tuple(row.values()) for row in records(medium_dir, "embeddings"))
    assert_same_rows(
        queries.compressed_vectors(spark, medium_dir), expected_report(rows)
    )
