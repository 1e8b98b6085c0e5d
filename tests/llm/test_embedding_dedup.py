from math import cos, inf, nan, sin

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus_data import create_documents_df
from zoneplan.llm import embedding_dedup, queries
from zoneplan.llm.embedding_dedup import (
    group_similar_embeddings,
    compute_principal_axes,
)
from zoneplan.llm.queries_sql import EMBEDDING_DUPLICATES_SQL

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


@pytest.mark.parametrize("tile_rows", [90, 8192])
def test_clusters_chains_and_edge_cases_match_brute_force(spark, tmp_path, tile_rows):
    rng = np.random.default_rng(0)
    axis_scales = 0.8 ** np.arange(12)
    centroids = rng.normal(size=(150, 12)) * axis_scales
    vectors = (
        centroids[rng.integers(150, size=700)] + rng.normal(0, 0.1, (700, 12))
    ).tolist()
    vectors += [vectors[0]] * 20 + [[2 * x for x in vectors[1]]]
    vectors += [[0] * 10 + [cos(0.3 * n), sin(0.3 * n)] for n in range(12)]
    vectors += [
        None,
        [],
        [0] * 12,
        [1, None],
        [1, nan],
        [1, -inf],
        [1, 0],
        [1, 0, 0],
    ] * 2
    vectors_df = create_documents_df(
        spark, zip(rng.permutation(len(vectors)).tolist(), vectors), VECTORS_SCHEMA
    )
    pq.write_table(vectors_df.toArrow(), tmp_path / "embeddings.parquet")

    groups_df = group_similar_embeddings(vectors_df, tile_rows=tile_rows)
    assert_matches_sql(groups_df, str(tmp_path), EMBEDDING_DUPLICATES_SQL)


def test_threshold_is_inclusive_with_extreme_magnitudes_and_null_or_duplicate_ids(
    spark,
):
    rows = [
        (1, [2.0**1000, 0]),
        (2, [3 * 2.0**-1000, 4 * 2.0**-1000]),
        (3, [2.999999999, -4]),
    ]
    rows += [(4, [-1, 0]), (4, [-1, 0]), (None, [1, 0])]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    groups_df = group_similar_embeddings(
        create_documents_df(spark, rows, VECTORS_SCHEMA), threshold=0.6
    )
    assert_same_rows(groups_df, expected + [(4, 1, 4, True)] * 2)


def test_principal_axes_are_ordered_by_descending_eigenvalue(spark):
    vectors_df = create_documents_df(
        spark, enumerate([[0, 0, 1], [0, 0, -5], [1, 0, 0]]), VECTORS_SCHEMA
    )
    assert np.abs(compute_principal_axes(vectors_df)).argmax(axis=0).tolist() == [
        2,
        0,
        1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        group_similar_embeddings(
            create_documents_df(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    groups_df = queries.embedding_duplicates(spark, sample_dir)
    assert_matches_sql(groups_df, sample_dir, EMBEDDING_DUPLICATES_SQL)


def test_distinct_vectors_with_same_id_are_grouped_independently(spark):
    rows = [
        (1, [1.0, 0.0]),
        (5, [1.0, 0.1]),
        (5, [0.0, 1.0]),
        (7, [0.1, 1.0]),
        (5, [-1.0, 0.0]),
    ]
    vectors_df = create_documents_df(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(
        group_similar_embeddings(vectors_df),
        [
            (1, 1, 1, True),
            (5, 1, 1, False),
            (5, 1, 5, True),
            (7, 1, 5, False),
            (5, 0, 5, True),
        ],
    )


def test_tile_size_is_maximized_within_parallelism_and_memory_limits():
    assert embedding_dedup._choose_tile_size(40_000, width=64, cores=8) == 10_000
    assert embedding_dedup._choose_tile_size(10**8, width=64, cores=8) == 65_536
    assert embedding_dedup._choose_tile_size(10**8, width=4096, cores=8) == 1024
