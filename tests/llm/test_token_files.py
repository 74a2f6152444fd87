"""Tests for tokenisation, Elias-Fano encoding and token file round trips."""

import math
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chromatally.llm import queries
from chromatally.llm.elias_fano import EliasFanoReader, encode_sorted
from chromatally.llm.token_files import read_token_files, write_token_files
from chromatally.llm.tokenising import PieceCache, TextEncoder, resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    library_ids,
    pack_ids,
    random_text,
    load_texts,
)

WORD_VOCABULARY_PATH = resolve_vocabulary_path(queries.WORD_VOCABULARY_FILE)


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), min_size=1).map(sorted))
@settings(deadline=None, database=None)
def test_elias_fano_round_trips_sorted_values(values):
    assert list(EliasFanoReader(encode_sorted(np.array(values, np.uint64)))) == values


def test_elias_fano_is_compact_and_selects_ranges_across_sample_boundaries():
    values = np.random.default_rng(0).geometric(0.001, 5000).cumsum()
    encoded = encode_sorted(values)
    assert 8 * len(encoded) / len(values) < 2.25 + math.log2(values[-1] / len(values))
    for start, stop in [
        (0, 5000),
        (0, 256),
        (255, 257),
        (256, 512),
        (1000, 1001),
        (4863, 5000),
    ]:
        assert (
            EliasFanoReader(encoded).select(start, stop).tolist()
            == values[start:stop].tolist()
        )


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_library_token_ids(name):
    encoder = TextEncoder(
        Path(resolve_vocabulary_path(name)).read_text("utf-8"), end_id=7
    )

    @given(
        st.lists(
            st.sampled_from(EDGE_CASE_TEXTS[1:-1])
            | st.text()
            | st.text("aJ'sΣ.1 \ń̌"),
            min_size=1,
        )
    )
    @settings(deadline=None, database=None)
    def assert_matches_library(texts):
        offsets, ids = encoder.encode(pa.array(texts))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            [*library_ids(t, name), 7] for t in texts
        ]

    assert_matches_library()


def test_full_cache_reencodes_uncached_pieces():
    cache_misses = []

    def encode_as_lengths(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [[len(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    cache = PieceCache(encode_as_lengths, capacity=2)
    for _ in range(2):
        offsets, ids = cache.encode(pa.array([["a", "bb", "a"], [], ["ccc"]]))
        assert (offsets.tolist(), ids.tolist()) == ([0, 3, 3, 4], [1, 2, 1, 3])
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_token_files_contain_all_documents_in_order(spark, corpus_dir):
    expected, start = [], 0
    for doc_id, text in load_texts(corpus_dir).items():
        ids = [*library_ids(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_ids(ids))))
        start += len(ids)
    assert sorted(queries.token_files(spark, corpus_dir).collect()) == expected


def test_range_read_skips_files_outside_range(spark, tmp_path):
    texts = {3 * i: random_text(i, 9) for i in range(200)}
    manifest = write_token_files(
        make_documents(spark, texts.items()),
        str(tmp_path),
        WORD_VOCABULARY_PATH,
        70_000,
        tokens_per_file=500,
    )
    files = manifest.orderBy("start").collect()
    assert len(files) > 5
    (tmp_path / files[0].file).write_bytes((tmp_path / files[0].file).read_bytes()[:-4])

    rows = sorted(read_token_files(spark, str(tmp_path), 301, 450).collect())
    assert [(row.doc_id, row.ids) for row in rows] == [
        (doc_id, pack_ids([*library_ids(texts[doc_id]), 70_000]))
        for doc_id in range(303, 451, 3)
    ]
    assert rows[0].start == sum(
        len(library_ids(texts[doc_id])) + 1 for doc_id in range(0, 303, 3)
    )
    with pytest.raises(Exception, match="not as long as its boundaries say"):
        read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, []), str(tmp_path), WORD_VOCABULARY_PATH, 2
        )


def test_write_deduplicates_documents_and_drops_null_ids(spark, tmp_path):
    docs_df = make_documents(
        spark, [(1, "a"), (1, "a"), (None, "b"), (2, None), (2, "c")], clashing=True
    )
    write_token_files(docs_df, str(tmp_path), WORD_VOCABULARY_PATH, 2)
    expected = [
        (1, 0, pack_ids([*library_ids("a"), 2])),
        (2, 2, pack_ids([*library_ids("c"), 2])),
    ]
    assert sorted(read_token_files(spark, str(tmp_path)).collect()) == expected
