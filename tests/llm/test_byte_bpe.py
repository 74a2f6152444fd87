"""Test that byte-level BPE encoding matches ``tiktoken`` and decoding restores the original bytes."""

import base64
import hashlib
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chromatally.llm import queries
from chromatally.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from chromatally.llm.tokenising import resolve_vocabulary_path
from tests.llm.support import make_documents, pack_ids, load_texts

RANK_FILE = resolve_vocabulary_path(queries.BYTE_VOCABULARY_FILE)


def make_tiktoken_encoder(rank_data, pattern=SPLIT_PATTERN):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, rank_data.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    return make_tiktoken_encoder(Path(RANK_FILE).read_text())


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, min_size=1),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=5),
    st.sampled_from([1, 20]),
)
@settings(deadline=None, database=None)
def test_small_and_large_batches_match_tiktoken_for_any_ranks(
    tokens, pieces, num_copies
):
    token_bytes = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    rank_data = "\n".join(
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(token_bytes)
    )
    actual = Vocabulary(rank_data).encode_pieces(pa.array(pieces * num_copies))
    assert (
        actual.to_pylist()
        == [*map(make_tiktoken_encoder(rank_data, ".+"), pieces)] * num_copies
    )


def test_round_trip_job_matches_tiktoken(spark, corpus_dir, expected_ids):
    expected = []
    for doc_id, text in load_texts(corpus_dir).items():
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (pack_ids(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.byte_bpe_round_trip(spark, corpus_dir).collect()) == expected


def test_encodes_assigned_unicode_characters_and_long_pieces(spark, expected_ids):
    characters = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "".join(f"a{c}1{c} {c}{c}." for c in characters[offset::4])
        for offset in range(4)
    ]
    texts += [
        "a" * 50_001,
        " " * 20_000,
        "".join(random.Random(0).choices("etaoin", k=40_000)),
    ]
    rows = sorted(encode_texts(make_documents(spark, texts), RANK_FILE).collect())
    assert [
        row.doc_id
        for row, text in zip(rows, texts, strict=True)
        if row.ids != pack_ids(expected_ids(text))
    ] == []


def test_round_trips_rows_with_null_or_duplicate_doc_ids(spark):
    docs_df = make_documents(spark, [(None, "é!"), (1, None), (1, None)], clashing=True)
    rows = (
        decode_ids(encode_texts(docs_df, RANK_FILE), RANK_FILE)
        .orderBy("doc_id")
        .select("doc_id", "decoded")
        .collect()
    )
    assert rows == [(None, "é!".encode()), (1, b""), (1, b"")]


def test_null_truncated_or_unknown_token_ids_decode_to_null(spark, expected_ids):
    rows = enumerate(
        [None, b"\1\0\0", pack_ids([5, 2**32 - 1]), pack_ids(expected_ids("fine"))]
    )
    encoded_df = (
        spark.createDataFrame(list(rows), "n int, ids binary")
        .selectExpr("*", "'stale' AS decoded")
        .coalesce(1)
    )
    assert [
        row.decoded for row in sorted(decode_ids(encoded_df, RANK_FILE).collect())
    ] == [None, None, None, b"fine"]


def test_decodes_arrow_slice_with_nonzero_offset(expected_ids):
    encoded = pa.array(
        [pack_ids(expected_ids(text)) for text in ("first", "second one", "third")]
    )
    assert Vocabulary(Path(RANK_FILE).read_text()).decode(encoded[1:]).to_pylist() == [
        b"second one",
        b"third",
    ]
