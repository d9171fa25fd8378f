import math

import numpy as np
import pytest

from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, frame
from weirhouse.llm.embedding_dedup import QuantisedVectors, group_similar_embeddings
from weirhouse.llm.queries import embedding_near_duplicates, load_table
from weirhouse.llm.sql import EMBEDDING_NEAR_DUPLICATES

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_groups(vectors, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in roots
    ]


@pytest.mark.parametrize("dimension", [1, 3, 64, 1_500])
def test_quantised_similarity_is_a_tight_upper_bound_on_cosine(dimension):
    vectors = np.random.default_rng(1).standard_t(5, (200, dimension))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantised = QuantisedVectors.of(unit_vectors)
    slack = quantised.highest_cosines(quantised) - unit_vectors @ unit_vectors.T
    assert quantised.codes.dtype == np.int8
    assert slack.min() >= 0 and slack.mean() < 0.05


def test_grouping_across_cells_and_tiles_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(700, 6))
    near_duplicates = base_vectors[0] + rng.normal(0, 0.1, (300, 6))
    vectors = rng.permutation(
        np.vstack([base_vectors, near_duplicates, *[base_vectors[1:4]] * 30])
    )
    df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    result_df = group_similar_embeddings(df, 0.95, cell_rows=60, tile_rows=50)
    assert_rows_equal(result_df, brute_force_groups(vectors, 0.95))


def test_handles_edge_case_vectors_and_cosines_within_quantisation_error_of_threshold(
    spark,
):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (21, make_unit_vector(0.95 + 1e-9)),
        (22, [make_unit_vector(0.95 - 1e-9)[0], -make_unit_vector(0.95 - 1e-9)[1]]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-1e200, -1e200]),
        *[(25, [-1e-200, -1e-200])] * 2,
        (None, [1.0, 0.0]),
    ]
    expected = [
        *[
            (vec_id, 0, vec_id, True)
            for vec_id in [*range(len(invalid_vectors)), 22, 23, None]
        ],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (24, 2, 24, True),
        *[(25, 2, 24, False)] * 2,
    ]
    assert_rows_equal(
        group_similar_embeddings(
            with_conflicting_columns(frame(spark, VECTOR_SCHEMA, rows))
        ),
        expected,
    )


def test_query_matches_reference_sql_with_noisy_duplicates(spark, data_dir, tmp_path):
    embeddings_pdf = (
        load_table(spark, data_dir, "embeddings")
        .select("embedding")
        .dropna()
        .toPandas()
    )
    vectors = np.stack(embeddings_pdf.embedding)
    noisy_vectors = np.repeat(vectors[:40], 6, axis=0)
    noisy_vectors += np.random.default_rng(3).normal(
        0, 0.3 * vectors.std(), noisy_vectors.shape
    )
    rows = enumerate(np.vstack([vectors, noisy_vectors]).tolist())
    df = frame(spark, "vec_id bigint, embedding array<float>", rows)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = embedding_near_duplicates(spark, str(tmp_path))
    assert_matches_sql(result_df, EMBEDDING_NEAR_DUPLICATES, tmp_path)
    assert 100 < result_df.where("NOT kept").count() < len(noisy_vectors)


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(frame(spark, VECTOR_SCHEMA, [])).collect() == []
