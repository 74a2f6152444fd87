"""Test that BagMinHash estimates weighted Jaccard similarity and clusters match an all-pairs reference."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from chromatally.llm import near_duplicates, queries
from chromatally.llm.bag_minhash import compute_bag_signatures, mix64
from chromatally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    make_documents,
    reference_connected_components,
    random_text,
    load_texts,
)


def count_shingles(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def is_near_duplicate(left, right):
    return 5 * (left & right).total() >= 4 * (left | right).total()


def expected_classes(texts):
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in bags.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    clusters = reference_connected_components(
        texts, ((a, b) for a, b in pairs if is_near_duplicate(bags[a], bags[b]))
    )
    cluster_sizes = Counter(clusters.values())
    return sorted(
        (doc_id, cluster_id, cluster_sizes[cluster_id])
        for doc_id, cluster_id in clusters.items()
    )


def make_near_duplicates(words, edit_counts):
    """Yield one synthetic near-duplicate per edit count, replacing that many words with a variant-specific token."""
    rng = np.random.default_rng(len(words))
    for variant_id, num_edits in enumerate(edit_counts):
        edit_positions = set(rng.choice(len(words), num_edits, replace=False))
        yield " ".join(
            f"edit{variant_id}" if i in edit_positions else word
            for i, word in enumerate(words)
        )


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [1]),
        ([3], [4]),
        ([1, 1, 0], [0, 1, 1]),
        ([1000, 5, 1], [700, 9, 0]),
        ([1] * 900, [2] * 300 + [1] * 600),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    one, other = np.array(one), np.array(other)
    hashes = mix64(np.arange(40 * len(one), dtype=np.uint64)).reshape(40, -1)
    left_sigs, right_sigs = (
        compute_bag_signatures([(row[w > 0], w[w > 0]) for row in hashes], 256)
        for w in (one, other)
    )
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (left_sigs == right_sigs).mean() == pytest.approx(similarity, abs=0.02)


def test_signatures_are_independent_of_batching():
    bags = [
        (mix64(np.arange(size, dtype=np.uint64)), np.arange(size) % 7 + 1)
        for size in (1, 30, 2000)
    ]
    assert (
        compute_bag_signatures(bags, 64)
        == np.vstack([compute_bag_signatures([bag], 64) for bag in bags])
    ).all()


def test_near_duplicates_job_matches_all_pairs_reference(spark, corpus_dir):
    assert sorted(
        queries.near_duplicates(spark, corpus_dir).collect()
    ) == expected_classes(load_texts(corpus_dir))


def test_clustering_handles_near_threshold_pairs_and_shingle_weights(spark):
    words = random_text(2, 104).split()
    phrase = random_text(3, 10) + " "
    texts = [
        *make_near_duplicates(random_text(1, 100).split(), [0, 1, 2, 3] * 40),
        phrase * 10,
        phrase * 11,
        phrase * 30,
    ]
    texts += [" ".join(words), " ".join(words[:84]).upper(), " ".join(words[21:])]
    actual = sorted(cluster_near_duplicates(make_documents(spark, texts)).collect())
    assert actual == expected_classes(dict(enumerate(texts)))
    assert [row.class_id for row in actual[160:]] == [160, 160, 162, 163, 163, 165]


def test_sketch_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    words = random_text(1, 140).split()
    texts = [
        *make_near_duplicates(words, [0, 1, 2, 3, 4] * 4),
        *make_near_duplicates(words[:125], [0, 1, 2] * 4),
        None,
        "a",
    ]
    config = SimilarityConfig()
    bags_df = near_duplicates._with_shingle_bags(
        make_documents(spark, texts).fillna(""), config
    )
    left_df = bags_df.toDF("n1", "c1", "s1")
    right_df = bags_df.toDF("n2", "c2", "s2")
    match_columns = config.is_match(left_df.c1, right_df.c2), config.could_match(
        left_df.s1, right_df.s2
    )
    confusion_matrix = Counter(
        map(tuple, left_df.crossJoin(right_df).select(*match_columns).collect())
    )
    assert confusion_matrix[True, False] == 0 < confusion_matrix[True, True]
    assert confusion_matrix[False, True] < confusion_matrix[False, False] / 10


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rows = [
        (4, random_text(1)),
        *[(2, random_text(1) + " end")] * 2,
        (None, random_text(2)),
        (7, None),
        (8, " "),
        (9, "a"),
    ]
    docs_df = make_documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.collect()) == sorted(
        {row for row in docs_df.collect() if row.doc_id in (2, 7, 9)}
    )
