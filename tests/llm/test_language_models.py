"""Test PPM against a pure-Python reference model and the unigram baseline against its reference SQL."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from chromatally.llm import queries, queries_sql
from chromatally.llm.ppm import PpmModel
from chromatally.llm.unigrams import UnigramModel
from tests.llm.support import make_documents, random_text, run_sql, load_texts
from tests.support.compare import assert_same_rows


def count_ngrams(text, order):
    padded = b"\xff" * order + (text or "").encode() + b"\xff"
    return Counter(padded[i : i + order + 1] for i in range(len(padded) - order))


def fit_reference_model(texts, order):
    next_byte_counts = defaultdict(Counter)
    ngram_counts = Counter()
    for text in texts:
        ngram_counts.update(count_ngrams(text, order))
    for ngram, freq in ngram_counts.items():
        for start in range(order + 1):
            next_byte_counts[ngram[start:-1]][ngram[-1]] += freq

    def probability(ngram):
        escape_probability, excluded = 1.0, set()
        for counts in filter(
            None, (next_byte_counts.get(ngram[start:-1]) for start in range(order + 1))
        ):
            total = len(counts) + sum(
                count for byte, count in counts.items() if byte not in excluded
            )
            if ngram[-1] in counts:
                return escape_probability * counts[ngram[-1]] / total
            escape_probability *= len(counts) / total
            excluded.update(counts)
        return escape_probability / (256 - len(excluded))

    return lambda text: sum(
        freq * math.log10(probability(ngram))
        for ngram, freq in count_ngrams(text, order).items()
    )


def test_scoring_job_matches_reference_models(spark, corpus_dir):
    texts = load_texts(corpus_dir)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    folds = pa.table(
        {
            "doc_id": pa.array(held_out, pa.int64()),
            "held_out": pa.array(held_out.values(), pa.bool_()),
        }
    )
    actual = queries.ppm_scores(spark, corpus_dir).toArrow().sort_by("doc_id")
    baseline = run_sql(queries_sql.UNIGRAM_SCORES, corpus_dir, folds=folds)
    assert_same_rows(actual.select(baseline.column_names), baseline)
    score = fit_reference_model(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 4
    )
    assert actual["score"].to_pylist()[:150] == pytest.approx(
        [score(text) for text in list(texts.values())[:150]]
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_scores_unseen_contexts_and_bytes_without_broadcast(spark, scattered, order):
    train_texts = ["abracadabra", "abba", "", random_text(1)]
    texts = ["abracadabra", "cabra é", None, "b", random_text(2)]
    rows = sorted(
        PpmModel.train(make_documents(spark, train_texts), order)
        .score(make_documents(spark, texts))
        .collect()
    )
    assert [row.log10_probability for row in rows] == pytest.approx(
        [*map(fit_reference_model(train_texts, order), texts)]
    )


def test_next_byte_probabilities_sum_to_one(spark):
    model = PpmModel.train(make_documents(spark, ["abracadabra", "abba"]), order=2)
    contexts = [
        int.from_bytes(context, "big")
        for context in (b"ab", b"ra", b"zb", b"zz", b"\xff\xff")
    ]
    ngrams_df = spark.createDataFrame(
        [(context << 8 | byte,) for context in contexts for byte in range(256)],
        "item long",
    )
    totals = Counter()
    for row in model.with_probabilities(ngrams_df).collect():
        totals[row.item >> 8] += 10**row.log10_probability
    assert totals == pytest.approx(dict.fromkeys(contexts, 1.0))


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark, ordinary_dir):
    texts = [text for text in load_texts(ordinary_dir).values() if len(text) > 500]
    shuffled = [
        "".join(random.Random(0).sample(text, len(text))) for text in texts[:20]
    ]
    model = PpmModel.train(make_documents(spark, texts[20:300]))
    bits_per_byte = [
        row.bits_per_byte
        for row in sorted(
            model.score(make_documents(spark, texts[:20] + shuffled)).collect()
        )
    ]
    assert max(bits_per_byte[:20]) < 4 < min(bits_per_byte[20:])


def test_models_trained_on_empty_corpus_handle_null_and_duplicate_doc_ids(spark):
    empty_df = make_documents(spark, [], clashing=True)
    docs_df = make_documents(
        spark, [(1, "a b"), (1, "a b"), (None, "c"), (2, None)], clashing=True
    )
    bits_per_byte = dict(
        PpmModel.train(empty_df)
        .score(docs_df)
        .select("doc_id", "bits_per_byte")
        .collect()
    )
    assert bits_per_byte == pytest.approx({1: 8, 2: 8})
    assert sorted(UnigramModel.train(empty_df).score(docs_df).collect()) == [
        (1, 3, 0, 0.0),
        (2, 1, 0, 0.0),
    ]
