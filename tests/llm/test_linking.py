"""Test connected components and check bucket linking against all-pairs verification within each bucket."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chromatally.llm import linking
from chromatally.sources.staging import StagedTable, stage
from tests.llm.support import reference_connected_components


def min_node_by_component(rows):
    groups = defaultdict(list)
    for node, component in rows:
        groups[component].append(node)
    return {node: min(group) for group in groups.values() for node in group}


def link_nodes(spark, members, values, **options):
    """Link nodes in the same bucket whose values differ by at most 1; the sketch prefilter allows up to 3."""
    items_df = spark.createDataFrame(
        [*values.items()], "node long, content long"
    ).selectExpr("*", "content AS sketch")
    staged_members = stage(
        spark.createDataFrame(members, "bucket long, node long"), "members"
    )
    predicates = (lambda left, right: F.abs(left - right) <= 3), (
        lambda left, right: F.abs(left - right) <= 1
    )
    return min_node_by_component(
        linking.find_connected_components(
            staged_members, stage(items_df, "items").rows, *predicates, **options
        ).rows.collect()
    )


def test_long_chain_and_star_graphs_contract_in_few_iterations(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(500, 900)]
        + [(2000, 2000), (7, 6)]
    )
    relabellings = linking.contract_graph(
        spark.createDataFrame(edges, "left long, right long")
    )
    nodes_df = spark.range(2001).selectExpr("id", "id AS component")
    assert min_node_by_component(
        linking.apply_relabellings(nodes_df, "component", relabellings).collect()
    ) == reference_connected_components(range(2001), edges)
    assert len(relabellings) < 20


@pytest.mark.parametrize("broadcasts", [True, False])
def test_mixed_buckets_match_all_pairs_reference(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("scattered")
    rng = random.Random(3)
    values = {node: 0 if node < 40 else rng.randrange(200) for node in range(120)}
    members = [(bucket, node) for node in values for bucket in rng.sample(range(3), 2)]
    pairs = (
        (a, b)
        for (bucket_a, a), (bucket_b, b) in combinations(members, 2)
        if bucket_a == bucket_b
    )
    expected = reference_connected_components(
        values, ((a, b) for a, b in pairs if abs(values[a] - values[b]) <= 1)
    )
    assert link_nodes(spark, members, values, tile=16) == expected


def test_large_bucket_of_near_duplicates_needs_one_comparison_per_node(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = linking._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", count_and_verify)
    values = {node: node % 2 for node in range(3000)}
    assert set(link_nodes(spark, [(0, node) for node in values], values).values()) == {
        0
    }
    assert sum(pair_counts) == len(values) - 1


def link_nodes_in_loose_buckets(spark, members, values, **options):
    """Link nodes as in ``link_nodes``, but using ``find_components_in_noisy_buckets``."""
    items_df = spark.createDataFrame(
        [*values.items()], "node long, content long"
    ).selectExpr("*", "content AS sketch")
    bucket_sizes = Counter(bucket for bucket, _ in members)
    members_df = spark.createDataFrame(
        [(*row, bucket_sizes[row[0]]) for row in members],
        "bucket long, node long, size long",
    )
    predicates = (lambda left, right: F.abs(left - right) <= 3), (
        lambda left, right: F.abs(left - right) <= 1
    )
    components = linking.find_components_in_noisy_buckets(
        stage(members_df, "members"), stage(items_df, "items"), *predicates, **options
    )
    return min_node_by_component(
        ({node: node for node in values} | dict(components.rows.collect())).items()
    )


def test_preserves_edges_across_passes_and_bucket_sizes(spark, monkeypatch):
    monkeypatch.setattr(StagedTable, "passes", lambda *_: 2)
    rng = random.Random(4)
    values = {node: 0 if node < 20 else rng.randrange(150) for node in range(120)}
    members = [
        (bucket, node)
        for node in values
        for bucket in (node % 2, *rng.sample(range(2, 40), 3))
    ]
    pairs = (
        (a, b)
        for (bucket_a, a), (bucket_b, b) in combinations(members, 2)
        if bucket_a == bucket_b
    )
    expected = reference_connected_components(
        values, ((a, b) for a, b in pairs if abs(values[a] - values[b]) <= 1)
    )
    assert link_nodes_in_loose_buckets(spark, members, values, tile=16) == expected


def test_near_duplicates_sharing_many_buckets_need_one_comparison_per_node(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = linking._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", count_and_verify)
    values = {node: node % 2 for node in range(40)}
    members = [(bucket, node) for bucket in range(50) for node in values]
    assert set(link_nodes_in_loose_buckets(spark, members, values).values()) == {0}
    assert sum(pair_counts) == len(values) - 1


def test_large_bucket_of_dissimilar_nodes_is_compared_to_one_pivot(spark, monkeypatch):
    pair_counts = []
    original_verified = linking._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", count_and_verify)
    values = {node: 10 * node for node in range(100)}
    assert link_nodes_in_loose_buckets(
        spark, [(0, node) for node in values], values, tile=16
    ) == {node: node for node in values}
    assert sum(pair_counts) == len(values) - 1


def test_small_graph_contracts_without_shuffle(spark, plans):
    edges = [(n, n + 1) for n in range(20)]
    relabellings = linking.contract_graph(
        spark.createDataFrame(edges, "left long, right long")
    )
    assert len(relabellings) > 1 and "hashpartitioning" not in plans()
