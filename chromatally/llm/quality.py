"""Heuristic text quality filters, run as a short-circuit cascade of DataFrame functions.

A document is kept if no rule rejects it, so rule order affects the cost but not which documents pass. Each rule's cost
and rejection rate are profiled on a sample, and rules with the most rejections per unit of cost run first. Evaluation
stops at the first rule that rejects a document. The cascade requires no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromatally.functions.columns import array_sum, bind_once
from chromatally.llm.tables import WORD_CHARACTER, sanitise_text, split_words

SAMPLE_ROWS = 1000
WINDOW_WORDS = 8

Metrics = Mapping[str, Column]


class QualityRule(NamedTuple):
    """A named rejection predicate over a document's metrics from :func:`compute_text_metrics`."""

    name: str
    rejects: Callable[[Metrics], Column]


class RuleProfile(NamedTuple):
    """A rule's rejection rate and cost in nanoseconds per document, measured on a sample."""

    rule: QualityRule
    rejection_rate: float
    cost: float


BASE_RULES = (
    QualityRule("too_few_words", lambda m: m["n_words"] < 20),
    QualityRule(
        "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
    ),
)

RULES = (
    *BASE_RULES,
    QualityRule("too_many_symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    QualityRule(
        "odd_word_length",
        lambda m: ~F.try_divide(m["word_chars"], m["n_words"]).between(2, 15),
    ),
    QualityRule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule("repeated_words", lambda m: 2 * m["n_echoes"] > m["n_words"]),
    QualityRule("few_letters", lambda m: 2 * m["n_non_letters"] > m["word_chars"]),
    QualityRule("mostly_capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
)


def compute_text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Return the text metrics available to rules. Each is evaluated only when a rule that uses it is reached.

    ``n_words`` counts words and ``word_chars`` counts their code points. ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_non_letters`` and ``n_capitals`` count subsets of those code points. ``n_lines`` counts non-blank lines and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated
    word 8-gram. ``n_echoes`` counts words equal to the previous word.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))

    def count_chars(pattern: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all(text, F.lit(f"{pattern}+"), 0), "")
        )

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_non_letters": count_chars(r"[^\p{L}\s\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_dup_lines": bind_once(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_echoes": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    }
    return {name: metric.cast("bigint") for name, metric in metrics.items()}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    A hash check rules out most texts. For the rest, the n-grams are sorted so that duplicates are adjacent.
    """
    ngram_count = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(1), ngram_count)

    def has_duplicate_hashes(word_hashes: Column) -> Column:
        ngrams = F.arrays_zip(
            *(
                F.slice(word_hashes, offset + 1, ngram_count)
                for offset in range(WINDOW_WORDS)
            )
        )
        return (
            F.size(
                F.array_distinct(F.transform(ngrams, lambda ngram: F.xxhash64(ngram)))
            )
            < ngram_count
        )

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(F.get(words, start + (offset - 1)) for offset in range(WINDOW_WORDS))
        )
        return F.struct(ngram.alias("window"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry["window"] == F.get(sorted_ngrams, i - 1)["window"]) | (
                entry["window"] == F.get(sorted_ngrams, i + 1)["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        ngram_size = F.lit(WINDOW_WORDS)
        return array_sum(
            F.transform(
                dup_starts,
                lambda start, i: F.least(F.get(dup_starts, i + 1) - start, ngram_size),
            )
        )

    may_repeat = (ngram_count > 1) & bind_once(
        F.transform(words, lambda word: F.xxhash64(word)), has_duplicate_hashes
    )
    exact_count = bind_once(
        bind_once(
            F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts
        ),
        count_covered_words,
    )
    return F.when(may_repeat, exact_count).otherwise(0)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Profile ``rules`` on about ``sample_rows`` documents and sort them by rejection rate per unit cost, descending.

    Executors record timestamps between rules within each row, so costs exclude scan and scheduling overhead. A rule
    with no rejections in the sample gets a pseudocount of 0.5, so that such rules are still ordered by cost.
    """

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")

    def trace_rules(text: Column, words: Column) -> Column:
        metrics = compute_text_metrics(text, words)
        return F.array(
            nano_time(),
            *(
                step
                for rule in rules
                for step in (rule.rejects(metrics).cast("bigint"), nano_time())
            ),
        )

    sample = docs.select("text").sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    steps = F.col("steps")
    rule_indices = range(len(rules))
    n_sampled, rejection_counts, costs_ns = (
        sample.select(_with_words(trace_rules).alias("steps"))
        .agg(
            F.count("*"),
            F.array(*(F.sum(steps[2 * i + 1]) for i in rule_indices)),
            F.array(*(F.avg(steps[2 * i + 2] - steps[2 * i]) for i in rule_indices)),
        )
        .first()
    )
    profiles = [
        RuleProfile(
            rule, (n_rejected or 0.5) / max(n_sampled, 1), max(cost or 0.0, 1.0)
        )
        for rule, n_rejected, cost in zip(rules, rejection_counts, costs_ns)
    ]
    return sorted(profiles, key=lambda profile: -profile.rejection_rate / profile.cost)


def first_rejection(rules: Sequence[QualityRule], metrics: Metrics) -> Column:
    """Return the name of the first rule that rejects the document, or null. Later rules are not evaluated."""
    return F.coalesce(
        *(F.when(rule.rejects(metrics), rule.name) for rule in rules),
        F.lit(None).cast("string"),
    )


def evaluate_documents(
    docs: DataFrame,
    metric_names: Sequence[str] = (),
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the metrics in ``metric_names``, a ``kept`` flag and the failed rule as ``rejected_by``.

    Emits one row per input row, even for a null or duplicate ``doc_id``. Null text is treated as empty, so it has too
    few words. If a document would fail several rules, ``rejected_by`` depends on the profiled rule order.
    """
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, sample_rows)
    ]

    def evaluate(text: Column, words: Column) -> Column:
        metrics = compute_text_metrics(text, words)

        def build_result(metric_values: Column) -> Column:
            reported_metrics = {
                name: metric_values[i] for i, name in enumerate(metric_names)
            }
            rejected_by = first_rejection(
                ordered_rules, metrics | reported_metrics
            ).alias("rejected_by")
            return F.struct(
                *(value.alias(name) for name, value in reported_metrics.items()),
                rejected_by,
            )

        return bind_once(
            F.array(*(metrics[name] for name in metric_names)), build_result
        )

    evaluated = docs.select("doc_id", F.inline_outer(F.array(_with_words(evaluate))))
    return evaluated.select(
        "doc_id", *metric_names, F.isnull("rejected_by").alias("kept"), "rejected_by"
    )


def filter_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` marks as kept, with all columns unchanged."""
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, sample_rows)
    ]
    return docs.where(
        _with_words(
            lambda text, words: first_rejection(
                ordered_rules, compute_text_metrics(text, words)
            )
        ).isNull()
    )


def _with_words(func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(text, words)``, sanitising and splitting the text once for all rules."""
    return bind_once(
        sanitise_text(),
        lambda text: bind_once(split_words(text), lambda words: func(text, words)),
    )
