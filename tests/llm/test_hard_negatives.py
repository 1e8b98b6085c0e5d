from itertools import pairwise
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.builders import create_df
from tests.compare import assert_same_rows
from zoneplan.llm.angle_index import Vectors, index_vectors
from zoneplan.llm.corpus import SCHEMAS, read_table
from zoneplan.llm.hard_negatives import MiningRules, _TopKSearch, mine_hard_negatives
from zoneplan.llm.search import HIGHEST, LOWEST, TopKAccumulator


def build_test_index(spark, rows):
    conflicting_columns = {
        name: lit("in the way")
        for name in "vector norm angles cell score query".split()
    }
    embeddings = create_df(spark, SCHEMAS["embeddings"], rows).repartition(3)
    return index_vectors(embeddings.withColumns(conflicting_columns))


def reference_hard_negatives(rows, every, rules=MiningRules()):
    valid_rows = [
        (vec_id, label, [floor(256 * float(np.float32(x))) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and None not in vector
        and all(map(isfinite, vector))
    ]
    for anchor_id, anchor_label, anchor_vector in (
        row for row in valid_rows if row[0] % every == 0
    ):
        ranking = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in valid_rows
        )
        positives = [
            (-s, n) for s, n, same_label in ranking if same_label and n != anchor_id
        ]
        for positive_score, positive_id in positives[: rules.positives]:
            low, high = (
                rules.min_percent * positive_score,
                rules.max_percent * positive_score,
            )
            negatives = [
                (n, -s)
                for s, n, same_label in ranking
                if not same_label and low <= -100 * s <= high
            ]
            for rank, (negative_id, negative_score) in enumerate(
                negatives[: rules.negatives], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def generate_clustered_vectors(count, width, clusters, noise):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(clusters, width))
    cluster_ids = rng.integers(clusters, size=count)
    vectors = centroids[cluster_ids] + noise * rng.normal(size=(count, width))
    return [
        (n, vector.tolist(), int(rng.integers(3))) for n, vector in enumerate(vectors)
    ]


def test_matches_hand_computed_example(spark):
    x_by_id = {0: 10, 1: 100, 2: 91, 3: 90, 4: 50, 5: 50, 6: 30, 7: 29}
    rows = [(n, [x / 256, n / 256], int(n > 1)) for n, x in x_by_id.items()]
    mined_df = mine_hard_negatives(build_test_index(spark, rows), col("vec_id") == 0)
    assert_same_rows(
        mined_df, [(0, 1, n - 2, n, 1000, 10 * x_by_id[n]) for n in (3, 4, 5, 6)]
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 40_000], ids=["one block", "three blocks"]
)
def test_edge_case_vectors_match_brute_force(spark, block_bytes):
    rows = generate_clustered_vectors(300, width=6, clusters=5, noise=0.3)
    rows += [(n, rows[0][1], n % 2) for n in range(300, 450)]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [None] * 6,
        [nan] * 6,
        [inf] * 6,
        [1.0],
        [0.5] * 40,
        [-1e-9] * 6,
    ]
    rows += [
        (500 + 10 * n + k, vector, k)
        for n, vector in enumerate(edge_cases)
        for k in range(2)
    ]
    rows += [
        (None, [1.0] * 6, 1),
        (700, [1.0] * 6, None),
        (-10, [1.0] * 6, -4),
        (-9, [-1.0], -4),
    ]
    rows += [(2**63 - 1, [2.0] * 6, 0), (-(2**63), [2.0] * 6, 0), *rows[10:14]]
    index = build_test_index(spark, rows)
    mined_df = mine_hard_negatives(
        index, col("vec_id") % 10 == 0, block_bytes=block_bytes
    )
    assert_same_rows(mined_df, reference_hard_negatives(rows, every=10))


def test_sample_embeddings_match_brute_force_with_custom_rules(spark, sample_dir):
    embeddings = read_table(spark, sample_dir, "embeddings")
    rules = MiningRules(2, 25, 0, 110)
    index = index_vectors(embeddings, n_references=3, sample_rows=50)
    expected = list(reference_hard_negatives(embeddings.collect(), 25, rules))
    assert len(expected) > 500
    assert_same_rows(
        mine_hard_negatives(index, col("vec_id") % 25 == 0, rules), expected
    )


def test_scores_are_exact_beyond_double_precision_and_overflow_raises(spark):
    rows = [(n, [4e6 if n < 2 else 3e6, (n + 1) / 256], int(n > 1)) for n in range(6)]
    mined_df = mine_hard_negatives(build_test_index(spark, rows), col("vec_id") == 0)
    assert_same_rows(mined_df, reference_hard_negatives(rows, every=100))
    assert len({row.negative_score for row in mined_df.collect()}) == 4
    with pytest.raises(Exception, match="would not fit 64 bits"):
        build_test_index(spark, [(1, [1e30], 1)])


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 1)], [(0, [1.0], 1)], [(0, [], 1), (1, [], 1)]]
)
def test_result_is_empty_without_rows_anchors_positives_or_negatives(spark, rows):
    mined_df = mine_hard_negatives(build_test_index(spark, rows), col("vec_id") == 0)
    assert mined_df.collect() == [] and dict(mined_df.dtypes)["rank"] == "int"


def test_score_bounds_hold_when_triangle_inequality_is_tight(spark):
    small_angles = 1e-7 * np.arange(50)
    angles = np.r_[np.linspace(0, 2 * np.pi, 200), small_angles, np.pi + small_angles]
    rows = [
        (n, [9e3 * np.cos(angle), 9e3 * np.sin(angle)], 0)
        for n, angle in enumerate(angles)
    ]
    (batch,) = build_test_index(spark, rows).toArrow().combine_chunks().to_batches()
    all_vectors = Vectors.of(batch, width=2)
    for start, end in [*pairwise(range(len(rows) + 1)), (0, 7), (0, len(rows))]:
        tile = Vectors.of(batch[start:end], width=2)
        low, high = all_vectors.score_bounds(tile)
        scores = all_vectors.scores(np.arange(len(rows)), tile)
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
        assert end - start > 1 or np.median(high - scores[:, 0]) < 1e-3 * scores.max()


@pytest.fixture
def scored(monkeypatch):
    """Record the number of pairs scored by each call to ``Vectors.scores``."""
    pair_counts, original_scores = [], Vectors.scores

    def scores_spy(self, indices, tile):
        pair_counts.append(len(indices) * len(tile.ids))
        return original_scores(self, indices, tile)

    monkeypatch.setattr(Vectors, "scores", scores_spy)
    return pair_counts


def test_search_prunes_most_tiles_for_clustered_vectors(spark, scored):
    rows = generate_clustered_vectors(3000, width=32, clusters=20, noise=0.05)
    index = build_test_index(spark, rows).toArrow().combine_chunks()
    anchors = Vectors.of(index.take(np.arange(0, 3000, 100)).to_batches()[0], width=32)
    self_scores = (anchors.norms[:, None] ** 2).astype(np.int64)
    search = _TopKSearch(
        anchors, self_scores * 3 // 4, self_scores, count=10, same_label=False
    )
    (matches,) = search.scan(index.to_batches())
    assert len(matches) > 250 and sum(scored) < 0.1 * 30 * 3000


def test_positive_search_prunes_tiles_by_label_without_losing_matches(spark, scored):
    vectors = np.random.default_rng(0).normal(size=(12_000, 16)).tolist()
    rows = [(n, vector, n % 7) for n, vector in enumerate(vectors)]
    index = index_vectors(
        create_df(spark, SCHEMAS["embeddings"], rows).coalesce(1), n_references=2
    )
    table = index.toArrow().combine_chunks()
    anchors = Vectors.of(
        table.take(np.arange(0, 12_000, 600)).to_batches()[0], width=16
    )
    full_range = (np.full((20, 1), bound) for bound in (LOWEST, HIGHEST))
    (matches,) = _TopKSearch(anchors, *full_range, count=5, same_label=True).scan(
        table.to_batches()
    )
    assert len(matches) == 100 and sum(scored) < 0.25 * 20 * 12_000
    assert_same_rows(
        mine_hard_negatives(index, col("vec_id") % 1000 == 0),
        reference_hard_negatives(rows, 1000),
    )


BOUNDARY_VALUES = st.sampled_from([LOWEST, -1, 0, 1, 2, HIGHEST])


@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 2), BOUNDARY_VALUES, BOUNDARY_VALUES), min_size=1
        )
    )
)
def test_top_k_accumulator_matches_full_sort(batches):
    top_k = TopKAccumulator(np.full(3, LOWEST), count=2)
    for batch in batches:
        top_k.offer(*np.array(batch, np.int64).T)
    sorted_rows = sorted(sum(batches, []), key=lambda row: (-row[1], row[2]))
    expected = [
        row
        for query in range(3)
        for row in [r for r in sorted_rows if r[0] == query][:2]
    ]
    assert [tuple(row.values()) for row in top_k.found().to_pylist()] == expected
