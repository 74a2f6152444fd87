"""Test the quality filter cascade: metrics, rejections, rule ordering and short-circuiting."""

import re

from pyspark.sql import functions as F

from chromatally.llm import queries, queries_sql
from chromatally.llm.quality import (
    RULES,
    QualityRule,
    filter_documents,
    first_rejection,
    evaluate_documents,
    profile_rules,
)
from tests.llm.support import make_documents, load, random_text, run_sql
from tests.support.compare import assert_same_rows

# Synthetic low-quality texts. Each violates only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_few_words": random_text(1, 19),
    "repeated_passages": f"{random_text(1, 10)} {random_text(2, 20)} {random_text(1, 10)}",
    "too_many_symbols": random_text(1).replace(" ", "# "),
    "odd_word_length": " ".join(
        random_text(seed, 5).replace(" ", "") for seed in range(30)
    ),
    "repeated_lines": "\n".join([random_text(1, 200), *["menu", "home", "menu"] * 5]),
    "repeated_words": " ".join(
        f"{word} {word} {word}" for word in random_text(1, 20).split()
    ),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "mostly_capitals": random_text(1).upper(),
}


def test_quality_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(queries_sql.QUALITY_VERDICTS, corpus_dir)
    assert_same_rows(queries.quality_cascade(spark, corpus_dir).toArrow(), expected)


def test_metrics_match_hand_computed_values(spark):
    passage = "a b c d e f g h"
    cases = {
        "é😀 <b> #\n\n \né😀 <b> #\n \né😀 <b> # ": (6, 21, 9, 1, 0),
        "a " * 8: (8, 8, 0, 0, 0),
        "a " * 9: (9, 9, 0, 0, 9),
        f"x {passage} i y {passage}\ti z": (21, 21, 0, 0, 18),
        f"{passage} x {passage.upper()}": (17, 17, 0, 0, 0),
    }
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert [
        row[1:6]
        for row in sorted(
            evaluate_documents(make_documents(spark, cases), metric_names).collect()
        )
    ] == [*cases.values()]


def test_each_rule_rejects_its_low_quality_example(spark):
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]
    rows = sorted(
        evaluate_documents(
            make_documents(spark, [*LOW_QUALITY_TEXTS.values(), random_text(1, 20)])
        ).collect()
    )
    assert [row.rejected_by for row in rows] == [*LOW_QUALITY_TEXTS, None]


def test_filter_results_agree_with_quality_labels(spark, ordinary_dir):
    results = queries.quality_cascade(spark, ordinary_dir).collect()
    passed_by_doc_id = {row.doc_id: row.kept for row in results if not row.base_failed}
    labels = [
        row
        for row in load(ordinary_dir, "labels").to_pylist()
        if row["doc_id"] in passed_by_doc_id
    ]
    assert all(passed_by_doc_id[row["doc_id"]] for row in labels if row["quality"])
    low_quality_passed = [
        passed_by_doc_id[row["doc_id"]] for row in labels if not row["quality"]
    ]
    assert sum(low_quality_passed) <= len(low_quality_passed) / 10


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_predicate(metrics):
        slow_sum = F.aggregate(
            F.sequence(metrics["n_words"], F.lit(30_000)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return (slow_sum > 0) & (metrics["n_words"] < 25)

    rules = [
        QualityRule("costly", expensive_predicate),
        QualityRule("idle", lambda m: expensive_predicate(m) & (m["n_words"] > 99)),
        RULES[0],
    ]
    profiles = profile_rules(
        make_documents(spark, [random_text(n, n % 40) for n in range(400)]),
        rules,
        sample_rows=200,
    )
    assert [profile.rule.name for profile in profiles] == [
        "too_few_words",
        "costly",
        "idle",
    ]
    assert 0.35 < profiles[0].rejection_rate < profiles[1].rejection_rate < 0.8


def test_short_circuits_after_first_rejection(spark):
    rules = [
        RULES[0],
        QualityRule("fatal", lambda m: F.raise_error("reached").isNull()),
    ]
    assert (
        spark.range(3)
        .select(first_rejection(rules, {"n_words": F.col("id")}))
        .first()[0]
        == "too_few_words"
    )


def test_filter_preserves_full_rows_without_python_udfs(spark, plans):
    docs_df = make_documents(
        spark,
        [
            (1, random_text(1)),
            (1, random_text(1)),
            (None, random_text(2)),
            (2, None),
            (3, ""),
        ],
        clashing=True,
    )
    filtered_df = filter_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
    ]
    assert not re.search("EvalPython|InPandas|InArrow", plans())
