"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewtone.llm import queries, queries_sql
from reviewtone.llm.components import connected_components
from reviewtone.llm.jaccard_join import JaccardJoin
from reviewtone.llm.prefixes import PrefixFilterScheme
from reviewtone.runtime import create_small_df, work_area
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
)
from tests.support.compare import assert_same_rows, assert_same_table, run_sql


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def similar_pairs(shingle_sets, threshold_pct):
    return [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def expected_components(texts, shingle_size, threshold_pct):
    shingle_sets = [shingle_set(text, shingle_size) for text in texts]
    labels = list(range(len(texts)))
    for i, j, _ in similar_pairs(shingle_sets, threshold_pct):
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    sizes = Counter(labels)
    return [
        (i, len(shingle_sets[i]), label, sizes[label]) for i, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def texts():
    """Corpus of near-duplicates, exact duplicates and edge-case texts.

    The near-duplicates form star and chain graphs, with similarities on both sides of the threshold.
    """
    rng, corpus = random.Random(1), []
    for n_words in (3, 9, 20, 40, 70, 130, 260):
        original = mutated = random_words(rng, n_words)
        for _ in range(18):
            mutated = apply_random_edits(rng, mutated, 1 + n_words // 70)
            corpus += [
                apply_random_edits(rng, original, rng.randrange(2 + n_words // 20)),
                mutated,
            ]
    rng.shuffle(corpus)
    return [*map(" ".join, corpus), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(words=4, percent=85, rare=3, common=12, tile_shingles=1000),
    ],
    ids=["defaults", "small tiles and combinations"],
)
def test_components_match_brute_force(spark, texts, join):
    expected = expected_components(texts, join.words, join.percent)
    assert_same_rows(join.components(documents(spark, texts)).collect(), expected)


def test_finds_all_similar_pairs_of_distinct_sets(spark, texts):
    join = JaccardJoin(words=3, percent=70, rare=2, common=8, tile_shingles=2000)
    edges, members = join.links(documents(spark, texts))

    shingle_sets = [shingle_set(text, 3) for text in texts]
    canonical_ids = [
        shingle_sets.index(s) if s else i for i, s in enumerate(shingle_sets)
    ]
    pairs = [
        pair
        for pair in similar_pairs(shingle_sets, 70)
        if {*pair[:2]} <= {*canonical_ids}
    ]
    assert_same_rows(members.collect(), enumerate(canonical_ids))
    assert_same_rows(edges.collect(), pairs)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    docs = documents(
        spark, [" ".join(subset) for subset in (words, words[:17], words[4:])]
    )
    result = JaccardJoin(words=1, percent=85).components(docs)
    assert_same_rows(result.collect(), [(0, 20, 0, 2), (1, 17, 0, 2), (2, 16, 2, 1)])


def test_keeps_one_row_per_component(spark):
    rows = [
        *[(None, "a b c"), (7, "A b c"), (7, "A b c"), (9, "a  b c")],
        *[(None, "only unnamed"), (None, "only unnamed"), (7, "same id, other text")],
        *[(1, None), (1, None), (2, "")],
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    deduplicated = JaccardJoin().keep_one_per_component(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text").collect(), [rows[1], *rows[5:]]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_handles_empty_input_and_empty_documents(spark, texts):
    result = JaccardJoin().components(documents(spark, texts))
    assert_same_rows(result.collect(), [(i, 0, i, 1) for i in range(len(texts))])


@settings(max_examples=400, deadline=None)
@given(st.integers(1, 100), st.integers(1, 300), st.floats(0, 1), st.integers(0, 2**32))
def test_sets_at_threshold_share_signature_within_size_bound(
    threshold_pct, n_shared, skew, seed
):
    rng = np.random.default_rng(seed)
    n_unshared = min(n_shared * 100 // threshold_pct - n_shared, 1000)
    tokens = np.unique(rng.integers(2**64, size=n_shared + n_unshared, dtype=np.uint64))
    membership = rng.permutation(
        np.append(np.full(n_shared, 2), rng.random(n_unshared) < skew)
    )
    counts = rng.integers(2, 12, len(tokens)) - (membership < 2) * rng.integers(2)
    scheme = PrefixFilterScheme(
        threshold_pct, rare=int(rng.integers(1, 4)), common=int(rng.integers(4, 13))
    )

    eligible_signatures = []
    for mask, other_mask in (
        (membership != 0, membership != 1),
        (membership != 1, membership != 0),
    ):
        signatures, size_bounds = scheme.signatures(tokens[mask], counts[mask])
        eligible_signatures.append(set(signatures[size_bounds >= other_mask.sum()]))
    assert eligible_signatures[0] & eligible_signatures[1]


def test_long_shuffled_chain_forms_single_component(spark):
    nodes = random.Random(2).sample(range(60), 60)
    edges = create_small_df(spark, zip(nodes, nodes[1:]), "node bigint, other bigint")
    with work_area(spark, "test") as workspace:
        roots = connected_components(edges, workspace).collect()
    assert_same_rows(roots, [(node, 0) for node in range(1, 60)])


def test_near_duplicate_components_query_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
    assert_same_table(queries.near_duplicate_components(spark, sample_dir), expected)
