"""Test that packing places each piece exactly once, without gaps, in a near-minimal number of sequences."""

import math
import zlib
from collections import defaultdict
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chromatally.llm import queries
from chromatally.llm.packing import (
    SubsetSumIndex,
    assemble_sequences,
    split_documents,
    pack_pieces,
    plan_sequences,
)
from chromatally.llm.tokenising import resolve_vocabulary_path
from tests.llm.support import (
    make_documents,
    library_ids,
    pack_ids,
    random_text,
    load_texts,
)

WORD_VOCABULARY_PATH = resolve_vocabulary_path(queries.WORD_VOCABULARY_FILE)


def count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@given(
    st.lists(st.integers(1, 20), min_size=1, max_size=12),
    st.integers(0, 6),
    st.integers(1, 20),
)
@settings(deadline=None, database=None, max_examples=400)
def test_subset_sum_index_finds_smallest_available_complement(
    lengths, num_taken, target_sum
):
    index = SubsetSumIndex(np.array(lengths), 20)
    for length in lengths[:num_taken]:
        index.take(length)
    solutions = [
        c
        for size in (1, 2, 3)
        for c in combinations(sorted(lengths[num_taken:]), size)
        if sum(c) == target_sum
    ]
    actual = index.complement(target_sum)
    assert (
        (actual in solutions and len(actual) == len(solutions[0]))
        if solutions
        else actual is None
    )


@given(st.lists(st.integers(1, 30), min_size=1))
@settings(deadline=None, database=None)
def test_plan_places_each_piece_once_within_capacity(lengths):
    plan = plan_sequences(np.array(lengths), 30)
    assert sorted(chain(*plan)) == sorted(lengths)
    assert max(map(sum, plan)) <= 30


def test_subset_sum_fills_gaps_left_by_best_fit():
    assert sorted(map(sorted, plan_sequences(np.array([5, 4, 3, 3, 3, 2]), 10))) == [
        [2, 3, 5],
        [3, 3, 4],
    ]
    assert plan_sequences(np.array([1] * 25), 10) == [[1] * 10, [1] * 10, [1] * 5]


def test_packing_job_places_all_pieces_with_near_minimal_sequence_count(
    spark, corpus_dir
):
    expected = []
    for doc_id, text in load_texts(corpus_dir).items():
        ids = [*library_ids(text), 1]
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append(
                (doc_id, piece_index, start, len(piece), zlib.crc32(pack_ids(piece)))
            )
    result_df = queries.sequence_packing(spark, corpus_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>"
    )
    rows = result_df.collect()
    assert sorted(row[:5] for row in rows) == expected
    assert count_sequences(rows, 4096) <= math.ceil(
        1.005 * sum(row.length for row in rows) / 4096
    )


def test_assembled_sequences_preserve_token_ids(spark, scattered):
    texts = {i: random_text(i, i % 9) for i in range(60)} | {
        60: "a " * 15,
        61: "a " * 16,
    }
    docs_df = make_documents(
        spark, [*texts.items(), (5, texts[5]), (None, "lost")], clashing=True
    )
    packed_df = pack_pieces(
        split_documents(docs_df, WORD_VOCABULARY_PATH, 1, capacity=16),
        capacity=16,
        pieces_per_group=30,
    )
    rows = sorted(packed_df.collect())
    for doc_id, text in texts.items():
        assert b"".join(row.ids for row in rows if row.doc_id == doc_id) == pack_ids(
            [*library_ids(text), 1]
        )
    assert [(row.doc_id, row.length) for row in rows[-3:]] == [
        (60, 16),
        (61, 16),
        (61, 1),
    ]
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(rows, 16)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
    assert sorted(pack_pieces(packed_df.repartition(5), 16, 30).collect()) == rows


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="1 to 8 tokens"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        ).collect()
