"""Test Order MinHash n-gram selection on synthetic texts."""

import math

import xxhash

from chromatally.llm import edit_buckets
from chromatally.sources.staging import stage
from chromatally.workspace import default_settings
from tests.llm.support import random_text


def reference_minhashes(text, size):
    padded = f"{' ' * (size - 1)}{text}{' ' * (size - 1)}"
    span = len(text) + size
    ngram_hashes = [
        xxhash.xxh64_intdigest(padded[i : i + size].encode("utf-32-be"), seed=42)
        for i in range(span - 1)
    ]
    return [
        min(
            ngram_hash * multiplier % 2**24 << 8 | i * 256 // span
            for i, ngram_hash in enumerate(ngram_hashes)
        )
        for multiplier in edit_buckets._MULTIPLIERS
    ]


def test_signatures_match_reference_without_interpreted_lambdas(spark, plans):
    ngram_sizes = {
        "a": [2],
        "été 日本語 𠀀": [2],
        random_text(1)[:70]: [3, 4],
        random_text(2)[:300]: [5],
    }
    staged_texts = stage(
        spark.createDataFrame([*enumerate(ngram_sizes)], "node long, content string"),
        "texts",
    )
    with edit_buckets.picked_grams(staged_texts, 0.8) as signatures:
        assert spark.conf.get("spark.sql.ansi.enabled") == "true"
        actual = sorted(map(tuple, signatures.rows.collect()))
    cases = [
        (node, size, text)
        for node, text in enumerate(ngram_sizes)
        for size in ngram_sizes[text]
    ]
    assert actual == [
        (node, size, *reference_minhashes(text, size)) for node, size, text in cases
    ]
    assert "lambdafunction" not in plans()


def test_minhash_generates_one_row_per_eight_ngrams_without_overflow(spark):
    texts = [random_text(length)[:length] for length in range(100, 109)]
    texts_df = spark.createDataFrame([*enumerate(texts)], "node long, content string")
    with default_settings(
        spark, {"spark.sql.ansi.enabled": "true", "spark.sql.adaptive.enabled": "false"}
    ):
        signatures_df = edit_buckets._compute_minhash_signatures(texts_df, 0.8)
        actual = sorted(map(tuple, signatures_df.collect()))
    assert actual == [
        (node, 4, *reference_minhashes(text, 4)) for node, text in enumerate(texts)
    ]
    plan_node = signatures_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Generate":
        plan_node = plan_node.children().head()
    assert plan_node.longMetric("numOutputRows").value() == sum(
        math.ceil((len(text) + 3) / 8) for text in texts
    )
