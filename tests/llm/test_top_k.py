"""Tests that histogram-based top-k selection matches a full sort of the scores."""

import random
from operator import mul

import pytest

from reviewtone.llm import queries, queries_sql
from reviewtone.llm.top_k import TopK, quantize
from reviewtone.runtime import create_small_df
from tests.llm.corpora import with_conflicting_columns
from tests.support.compare import assert_same_rows, assert_same_table, run_sql


def assert_matches_brute_force(spark, top_k, query_rows, candidate_rows):
    expected = []
    for query_id, query in (row for row in query_rows if None not in row):
        candidates = (
            row for row in candidate_rows if None not in row and row[0] != query_id
        )
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id) for vec_id, vector in candidates
        )
        ranked = enumerate(scored[: top_k.k], start=1)
        expected += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    schema = "vec_id bigint, vector array<bigint>"
    dfs = (
        with_conflicting_columns(create_small_df(spark, rows, schema))
        for rows in (query_rows, candidate_rows)
    )
    assert_same_rows(top_k.search(*dfs).collect(), expected)


def test_ties_duplicates_and_edge_case_vectors_across_blocks(spark):
    rng = random.Random(4)
    rows = [
        (i, [rng.randint(-2, 2) for _ in range(3)] if i % 3 else [2, 2, 1])
        for i in range(150)
    ]
    rows += [rows[0], rows[7], (200, []), (201, [0, 0, 0]), (202, [3])]
    rows += [(203, None), (None, [1, 1, 1])]
    assert_matches_brute_force(
        spark, TopK(k=4, bins=3, block_rows=25), rows[::7] + rows[-7:], rows
    )


def test_scores_exceeding_double_precision(spark):
    rows = [(i, [2**29, i]) for i in range(9)]
    assert_matches_brute_force(spark, TopK(k=2, bins=2**15), rows[1:3], rows)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_candidates_than_k(spark, n_rows):
    rows = [(i, [5 - 4 * i, 1]) for i in range(n_rows)]
    assert_matches_brute_force(spark, TopK(k=5), rows, rows)


def test_raises_on_potential_score_overflow(spark):
    with pytest.raises(OverflowError):
        assert_matches_brute_force(spark, TopK(), [(0, [2**40])], [(1, [2**40])])


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [[0.999, -0.001], None, [0.5, None], [float("nan")], [float("-inf")], []]
    df = create_small_df(
        spark, enumerate(vectors), "vec_id bigint, embedding array<float>"
    )
    assert_same_rows(quantize(df).collect(), [(0, [255, -1]), (5, [])])


def test_nearest_embeddings_query_matches_sql(spark, large_dir):
    expected = run_sql(large_dir, queries_sql.NEAREST_EMBEDDINGS)
    assert_same_table(queries.nearest_embeddings(spark, large_dir), expected)
