"""Tests that top-k search with the threshold algorithm matches brute-force scoring."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from chromatally.llm import queries, queries_sql
from chromatally.llm.tables import read_corpus
from chromatally.llm.top_k import (
    SortedListIndex,
    quantise_embeddings,
    top_inner_products,
)
from tests.llm.support import EMBEDDINGS_SCHEMA, run_sql, table
from tests.support.compare import assert_same_rows


@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 60), st.integers(1, 4)),
        elements=st.integers(-3, 3),
    ),
    st.integers(1, 6),
)
@settings(deadline=None, database=None)
def test_search_is_exact_with_many_ties(vectors, k):
    ids = np.arange(len(vectors))[::-1]
    top_ids, scores, _ = SortedListIndex(ids, vectors).search(vectors[0], k, ids[0])
    assert (
        list(zip(-scores, top_ids))
        == sorted(zip(-vectors[1:] @ vectors[0], ids[1:]))[:k]
    )


def test_search_terminates_early_at_threshold():
    vectors = np.random.default_rng(1).normal(0, 100, (20_000, 3)).astype(np.int64)
    query = np.array([9, -4, 1])
    _, scores, num_visited = SortedListIndex(np.arange(len(vectors)), vectors).search(
        query, 5
    )
    assert scores.tolist() == sorted(vectors @ query)[:-6:-1]
    assert num_visited < len(vectors) / 20


def test_threshold_search_matches_brute_force_sql(spark, corpus_dir):
    expected = run_sql(queries_sql.TOP_INNER_PRODUCTS, corpus_dir)
    assert_same_rows(queries.threshold_search(spark, corpus_dir).toArrow(), expected)


def test_results_are_independent_of_block_size(spark, odd_corpus, scattered):
    vectors_df = quantise_embeddings(read_corpus(spark, odd_corpus, "embeddings"))
    queries_df = vectors_df.where("vec_id % 50 = 0")
    result_df = top_inner_products(
        queries_df, vectors_df, 5, candidates_per_block=4, queries_per_block=2
    )
    assert_same_rows(
        result_df.toArrow(), run_sql(queries_sql.TOP_INNER_PRODUCTS, odd_corpus)
    )


def test_drops_duplicate_null_id_and_out_of_range_vectors(spark):
    rows = [(1, [1.0]), (1, [1.0]), (None, [2.0]), (2, [-0.001]), (3, [1e30])]
    vectors_df = quantise_embeddings(
        table(spark, rows, EMBEDDINGS_SCHEMA, clashing=True)
    )
    assert sorted(top_inner_products(vectors_df, vectors_df, 5).collect()) == [
        (1, 1, 2, -256),
        (2, 1, 1, -256),
    ]
    with pytest.raises(ValueError):
        top_inner_products(vectors_df, vectors_df, 0)
