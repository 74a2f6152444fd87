"""Exact and fuzzy line deduplication across a corpus, using only DataFrame functions.

Each line is normalised to lower-case alphanumeric words and fingerprinted with a 64-bit SimHash. Lines with identical
words are deduplicated first. Fingerprints within a small Hamming distance must match on most of their blocks, so a join
on blocks finds all such pairs. One changed word can exceed that distance, so lines are also bucketed by their
characters with :mod:`chromatally.llm.edit_buckets`. Two lines are linked if they share a bucket and meet the edit
similarity threshold. Only the first occurrence in each connected component is kept, by ``doc_id`` and line number.

Similar lines always become a candidate pair if they are within ``max_hamming_distance`` or very short. Otherwise,
recall increases with their n-gram overlap. It is lowest for lines near the threshold with typos in most words.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromatally.functions.columns import array_sum, bind_once
from chromatally.llm.edit_buckets import (
    BAND_COUNT,
    max_edit_distance,
    deletion_buckets,
    ngram_buckets,
    picked_grams,
)
from chromatally.llm.linking import find_components_in_noisy_buckets
from chromatally.llm.tables import deduplicate_by_id
from chromatally.operators.joins import BROADCAST_LIMIT_KEY
from chromatally.sources.staging import (
    SHUFFLE_CLEANUP_CONF,
    StagedTable,
    stage,
    stage_parts,
    staged_briefly,
)
from chromatally.workspace import default_settings

MIN_SIMILARITY = 0.8
MAX_HAMMING_DISTANCE = 3

LETTER_OR_DIGIT = r"[\p{L}\p{N}\p{M}]"

_FINGERPRINT_BITS = 64
_NODE_KEY_COLUMNS = ("line_hash", "fingerprint")
# Bucket keys are sized so that a line collides by chance with at most about this many others per key.
_MAX_RANDOM_COLLISIONS = 64
# Blocks are always sized for this many lines, so that candidate pairs do not depend on the corpus size.
_EXPECTED_LINE_COUNT = 10**9
_ENTRY_BYTES = 32
# Cap the broadcast size: the search runs many lookups in a row, and each broadcast stays in memory for a while after use.
_SEARCH_CONF = SHUFFLE_CLEANUP_CONF | {BROADCAST_LIMIT_KEY: str(16 << 20)}
# The staged tables hold hashes and distinct lines, for which Parquet dictionary encoding is slow and saves little space.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
# Unrelated text needs about two edits per three characters, so this many prefix characters per allowed edit reject it.
_PREFIX_CHARS_PER_EDIT = 1.6
# Short prefixes have higher variance and need a few extra characters.
_PREFIX_MARGIN = 3
_MAX_PREFIX_FILTER_LENGTH = 2048
_SEGMENT_LENGTH = 4
# In longer lines the search window is so wide that many segments match by chance.
_MAX_SEGMENT_FILTER_LENGTH = 1024
# Lines within this Hamming distance are mostly near duplicates. They share many buckets, so go straight to verification.
_LIKELY_DUPLICATE_BITS = 16
_MAX_DIRECT_COMPARISON_LENGTH = 256
_WORDS_PER_CHUNK = (12, 128)
_MAX_CHUNK_LENGTH = 4096
_PHRASE_WORDS = 4
_PHRASES_PER_CUT = 32


def remove_duplicate_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    max_hamming_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Remove exact and near-duplicate lines from ``text`` and record their count in ``removed_lines``.

    Lines are split on ``\\n``. Lines without a letter or digit are always kept, and kept lines are not modified. Null
    and empty texts are unchanged, and a document may have all its lines removed. Other columns are preserved, but an
    existing ``removed_lines`` is overwritten. Rows with a null ``doc_id`` are excluded and the rest are deduplicated
    by ``doc_id``. Empty input returns no rows.
    """
    joined, kept_lines, lookup_cols = _join_first_occurrences(
        docs, min_similarity, max_hamming_distance
    )
    removed_count = F.zeroifnull(
        F.array_size(_split_lines()) - F.array_size(kept_lines)
    )
    return joined.withColumns(
        {
            "text": F.array_join(kept_lines, "\n"),
            "removed_lines": removed_count.cast("bigint"),
        }
    ).drop(*lookup_cols)


def drop_duplicate_lines_and_docs(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    max_hamming_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Like :func:`remove_duplicate_lines`, but add no count column and drop documents that contain only duplicates."""
    joined, kept_lines, lookup_cols = _join_first_occurrences(
        docs, min_similarity, max_hamming_distance
    )
    has_no_words = ~F.coalesce(F.col("text").rlike(LETTER_OR_DIGIT), F.lit(False))
    kept_docs = joined.where(lookup_cols[0].isNotNull() | has_no_words)
    return kept_docs.withColumn("text", F.array_join(kept_lines, "\n")).drop(
        *lookup_cols
    )


def _join_first_occurrences(
    docs: DataFrame, min_similarity: float, max_hamming_distance: int
) -> tuple[DataFrame, Column, list[Column]]:
    """Left-join ``docs`` to the line numbers of their first occurrences.

    Returns the joined DataFrame, an expression for the lines to keep, and the columns added by the join.
    """
    docs = deduplicate_by_id(docs)
    with default_settings(docs.sparkSession, _SEARCH_CONF | _NO_DICTIONARY_OPTIONS):
        locations = _find_first_occurrences(
            docs.select("doc_id", "text"), min_similarity, max_hamming_distance
        )
        by_document = _group_by_document(locations, F.col("place.line_number"))
    first_occurrences = by_document.lookup

    def select_kept_lines(lines: Column) -> Column:
        wordless_numbers = F.transform(
            lines,
            lambda line, line_number: F.when(~line.rlike(LETTER_OR_DIGIT), line_number),
        )
        line_numbers = F.concat(
            F.array_compact(wordless_numbers),
            F.coalesce(first_occurrences["lines"], F.array()),
        )
        return F.transform(
            F.sort_array(line_numbers), lambda line_number: lines[line_number]
        )

    joined = docs.join(
        first_occurrences, docs["doc_id"] == first_occurrences["doc_id"], "left"
    )
    return (
        joined,
        bind_once(_split_lines(), select_kept_lines),
        [first_occurrences["doc_id"], first_occurrences["lines"]],
    )


def _find_first_occurrences(
    docs: DataFrame, min_similarity: float, max_hamming_distance: int
) -> DataFrame:
    """Return the location (``place``) of the first line in each component. Lines are keyed by hash and fingerprint."""
    spark = docs.sparkSession
    first_location = F.min(F.struct("doc_id", "line_number")).alias("place")
    distinct_lines = (
        compute_line_fingerprints(docs).groupBy(*_NODE_KEY_COLUMNS).agg(first_location)
    )
    lines = stage(
        distinct_lines.select(
            F.monotonically_increasing_id().alias("node"), "fingerprint", "place"
        ),
        "lines",
    ).rows
    with staged_briefly(
        spark, [_fetch_line_content(docs, lines)], "line-texts"
    ) as texts:
        with picked_grams(texts, min_similarity) as signatures:
            entries = _iter_bucket_entries(
                lines, texts, signatures, min_similarity, max_hamming_distance
            )
            members = stage_parts(
                spark, map(_drop_singleton_buckets, entries), "members"
            )
        sketch = line_sketch(F.col("content"), F.col("fingerprint"), min_similarity)
        items = replace(texts, rows=texts.rows.withColumn("sketch", sketch))
        predicates = (
            partial(predicate, min_similarity=min_similarity)
            for predicate in (could_be_similar, is_similar)
        )
        components = find_components_in_noisy_buckets(members, items, *predicates)

    singletons = lines.join(components.lookup, "node", "left_anti")
    representatives = (
        lines.join(components.lookup, "node")
        .groupBy("component")
        .agg(F.min("place").alias("place"))
    )
    return singletons.select("place").union(representatives.select("place"))


def _iter_bucket_entries(
    lines: DataFrame,
    texts: StagedTable,
    signatures: StagedTable,
    min_similarity: float,
    max_hamming_distance: int,
) -> Iterator[DataFrame]:
    """Yield all (``bucket``, ``node``) rows in parts with disjoint buckets, as in total they are larger than the texts."""
    yield _block_buckets(lines, max_hamming_distance).union(
        deletion_buckets(texts.rows, min_similarity)
    )
    num_parts = min(
        texts.passes(signatures.count * BAND_COUNT * _ENTRY_BYTES), BAND_COUNT
    )
    for part_index in range(num_parts):
        yield ngram_buckets(signatures.rows, part_index, num_parts)


def _fetch_line_content(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up ``lines`` in ``docs`` and return their ``node``, ``fingerprint`` and normalised ``content``."""
    lines_by_doc = _group_by_document(
        lines, F.struct("node", "fingerprint", "place.line_number")
    )

    def attach_text(all_lines: Column) -> Column:
        return F.transform(
            "lines", lambda line: line.withField("text", all_lines[line["line_number"]])
        )

    fetched = (
        lines_by_doc.narrow(docs, "doc_id")
        .join(lines_by_doc.lookup, "doc_id")
        .select(F.inline(bind_once(_split_lines(), attach_text)))
    )
    content = F.array_join(_extract_words(F.col("text")), " ")
    return fetched.select("node", "fingerprint", content.alias("content"))


def _group_by_document(locations: DataFrame, line: Column) -> StagedTable:
    grouped = locations.groupBy(F.col("place.doc_id").alias("doc_id"))
    return stage(grouped.agg(F.collect_list(line).alias("lines")), "lines-by-document")


def _split_lines() -> Column:
    return F.split("text", "\n")


def _extract_words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(f"{LETTER_OR_DIGIT}+"), 0)


def compute_line_fingerprints(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``line_number``, ``line_hash`` and the SimHash ``fingerprint`` of each line containing a word.

    Each bit is a majority vote over the hashes of the line's distinct words. Two counters are packed into each sum, and
    no line can overflow them. Votes are aggregated map-side, so words are never shuffled.
    """
    half_bits = _FINGERPRINT_BITS // 2
    lane_mask = 1 << half_bits | 1
    lines = docs.select(
        "doc_id", F.posexplode_outer(_split_lines()).alias("line_number", "line")
    )
    tokenised = lines.select(
        "doc_id", "line_number", _extract_words(F.col("line")).alias("words")
    )
    hashed = tokenised.withColumn("line_hash", F.xxhash64("words"))
    # Use explode_outer: for a plain explode, Spark infers a filter that tokenises each line a second time.
    words = hashed.withColumn("word", F.explode_outer(F.array_distinct("words"))).where(
        F.isnotnull("word")
    )
    counters = (
        F.expr(f"sum(shiftright(vote, {bit}) & {lane_mask}) AS votes_{bit}")
        for bit in range(half_bits)
    )
    # With this bias added, a counter reaches 2 ** 30 if and only if it has a majority.
    bias = F.expr(
        f"({2**30 - 1} - shiftright(count(*), 1)) * {lane_mask} AS head_start"
    )
    key_columns = ("doc_id", "line_number", "line_hash")
    vote_counts = (
        words.withColumn("vote", F.xxhash64("word"))
        .groupBy(*key_columns)
        .agg(bias, *counters)
    )
    majority_bits = (
        f"shiftleft(shiftright(votes_{bit} + head_start, 30) & {lane_mask}, {bit})"
        for bit in range(half_bits)
    )
    return vote_counts.select(
        *key_columns, F.expr(" | ".join(majority_bits)).alias("fingerprint")
    )


def block_masks(num_lines: int, max_hamming_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_hamming_distance`` match under at least one.

    With b blocks and Hamming distance d, at most d blocks differ, so some combination of b - d blocks matches. More
    blocks give wider keys but more combinations, so this uses the fewest that bound the random collisions per line.
    """
    min_key_bits = min(
        math.log2(max(num_lines / _MAX_RANDOM_COLLISIONS, 1)), _FINGERPRINT_BITS * 2 / 3
    )
    num_blocks = next(
        b
        for b in count(max_hamming_distance + 1)
        if _FINGERPRINT_BITS * (b - max_hamming_distance) / b >= min_key_bits
    )
    masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        reduce(operator.or_, subset)
        for subset in combinations(masks, num_blocks - max_hamming_distance)
    ]


def _block_buckets(lines: DataFrame, max_hamming_distance: int) -> DataFrame:
    """Return a (``bucket``, ``node``) row for each block mask applied to each line's fingerprint."""
    signed_masks = (
        mask - (mask >> _FINGERPRINT_BITS - 1 << _FINGERPRINT_BITS)
        for mask in block_masks(_EXPECTED_LINE_COUNT, max_hamming_distance)
    )
    buckets = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in signed_masks
    )
    return lines.select(F.explode(F.array(*buckets)).alias("bucket"), "node")


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep the ``entries`` whose ``bucket`` has more than one member, and add the bucket's ``size``."""
    bucket_sizes = stage(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"),
        "shared-buckets",
    )
    return bucket_sizes.narrow(entries, "bucket").join(bucket_sizes.lookup, "bucket")


def _passes_length_filter(one: Column, other: Column, min_similarity: float) -> Column:
    """Check whether lines of these two lengths can be similar. The length difference is a lower bound on edit distance."""
    return F.abs(one - other) <= max_edit_distance(
        F.greatest(one, other), min_similarity
    )


def line_sketch(line: Column, fingerprint: Column, min_similarity: float) -> Column:
    """Build the sketch of a normalised line that :func:`could_be_similar` compares.

    ``rest`` is the number of characters after the prefix. ``codes`` holds the low byte of each character, and covers
    only the prefix for long lines.
    """
    length = F.length(line)
    capped_prefix_length = F.least(
        _prefix_length(max_edit_distance(length, min_similarity)), length
    )
    prefix_length = F.when(length > _MAX_PREFIX_FILTER_LENGTH, 0).otherwise(
        capped_prefix_length
    )
    sketch_text = F.when(
        length > _MAX_SEGMENT_FILTER_LENGTH, F.left(line, prefix_length)
    ).otherwise(line)
    fields = {
        "length": length,
        "rest": length - prefix_length,
        "fingerprint": fingerprint,
        "codes": _char_low_bytes(sketch_text),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _char_low_bytes(line: Column) -> Column:
    """Return the low byte of each character. This never increases edit distance and allows slicing by byte offset."""
    low_bytes = F.unhex(
        F.regexp_replace(F.hex(F.encode(line, "UTF-32")), ".{6}(..)", "$1")
    )
    return F.when(
        line.rlike(r"\A[\x00-\xFF]*+\z"), F.encode(line, "ISO-8859-1")
    ).otherwise(low_bytes)


def could_be_similar(one: Column, other: Column, min_similarity: float) -> Column:
    """Prefilter a pair of sketches, with no false negatives and few false positives.

    Applies the length, segment and prefix filters, as in :func:`is_similar`. Close fingerprints skip the last two.
    """
    max_length = F.greatest(one["length"], other["length"])
    max_edits = max_edit_distance(max_length, min_similarity)
    is_likely_duplicate = (
        F.bit_count(one["fingerprint"].bitwiseXOR(other["fingerprint"]))
        <= _LIKELY_DUPLICATE_BITS
    )
    suffix_length = F.greatest(one["rest"], other["rest"])
    prefixes = (
        F.decode(
            F.left(sketch["codes"], sketch["length"] - suffix_length), "ISO-8859-1"
        )
        for sketch in (one, other)
    )
    passes_content_filters = _passes_segment_filter(
        one["codes"], other["codes"], max_length, max_edits
    ) & (F.levenshtein(*prefixes) <= max_edits)
    return _passes_length_filter(one["length"], other["length"], min_similarity) & (
        is_likely_duplicate | passes_content_filters
    )


def is_similar(one: Column, other: Column, min_similarity: float) -> Column:
    """Check whether two normalised lines satisfy ``1 - edit distance / max length >= min_similarity``.

    Edit distance takes quadratic time, so for long lines it is computed only as a last resort. Common leading and
    trailing words do not affect it and are stripped, and the sum of chunk-wise distances gives an upper bound. Lines
    are also chunked at shared phrases, so that an inserted passage does not misalign all later chunks.

    Trimming the same number of characters from the end of both lines cannot increase their distance, so pairs whose
    prefixes already exceed the edit budget are rejected before the expensive steps, as are those sharing too few segments.
    """
    max_length = F.greatest(F.length(one), F.length(other))
    max_edits = max_edit_distance(max_length, min_similarity)
    passes_segment = _passes_segment_filter(
        _char_low_bytes(one), _char_low_bytes(other), max_length, max_edits
    )
    passes_prefix = _passes_prefix_filter(one, other, max_edits)

    def is_within_max_edits(trimmed: Column) -> Column:
        max_words = F.greatest(F.size(trimmed[0]), F.size(trimmed[1]), F.lit(1))

        def fixed_boundaries(chunk_size: int) -> Column:
            return F.array_repeat(
                F.sequence(F.lit(1), max_words + chunk_size, F.lit(chunk_size)), 2
            )

        def passes_upper_bound(boundaries: Column) -> Column:
            return (
                bind_once(
                    boundaries,
                    lambda positions: _edit_distance_upper_bound(trimmed, positions),
                )
                <= max_edits
            )

        small_chunk, large_chunk = _WORDS_PER_CHUNK
        passes_exact = (
            F.call_function(
                "levenshtein",
                _concat_words(trimmed[0]),
                _concat_words(trimmed[1]),
                max_edits,
            )
            >= 0
        )
        passes_coarse = (max_words > large_chunk) & (
            passes_upper_bound(_shared_phrase_boundaries(trimmed))
            | passes_upper_bound(fixed_boundaries(large_chunk))
        )
        return passes_upper_bound(fixed_boundaries(small_chunk)) | (
            passes_prefix & (passes_coarse | passes_exact)
        )

    both = F.array(F.split(one, " "), F.split(other, " "))
    trimmed = bind_once(
        bind_once(both, _strip_common_prefix_and_reverse),
        _strip_common_prefix_and_reverse,
    )
    is_short = F.length(one) <= _MAX_DIRECT_COMPARISON_LENGTH
    when_short = F.when(
        is_short,
        passes_prefix & (F.call_function("levenshtein", one, other, max_edits) >= 0),
    )
    passes_length = _passes_length_filter(
        F.length(one), F.length(other), min_similarity
    )
    return (
        passes_length
        & passes_segment
        & when_short.otherwise(bind_once(trimmed, is_within_max_edits))
    )


def _passes_segment_filter(
    one: Column, other: Column, max_length: Column, max_edits: Column
) -> Column:
    """Check whether two byte-encoded lines, the longer of ``max_length``, share enough segments to be similar.

    The longer line is split into segments, and each edit affects at most one. Every other segment appears intact in the
    shorter line at one of ``max_edits`` + 1 offsets, since both shifting it and realigning the line ends cost edits.
    """

    def count_missing(longer: Column, padded: Column, window: Column) -> Column:
        def is_missing(pos: Column) -> Column:
            return ~F.contains(
                F.substring(padded, pos, window),
                F.substring(longer, pos, _SEGMENT_LENGTH),
            )

        return F.size(
            F.filter(
                F.sequence(F.lit(1), F.length(longer), F.lit(_SEGMENT_LENGTH)),
                is_missing,
            )
        )

    def count_unmatched_segments(both: Column) -> Column:
        longer_index = (F.length(both[0]) < F.length(both[1])).cast("int")
        padded_length = F.shiftright(
            F.length(both[0]) + F.length(both[1]) + max_edits, 1
        )
        lines = F.array(both[longer_index]), F.array(
            F.lpad(both[1 - longer_index], padded_length, F.lit(b"\0"))
        )
        return bind_once(
            max_edits + _SEGMENT_LENGTH,
            lambda window: F.zip_with(*lines, lambda a, b: count_missing(a, b, window))[
                0
            ],
        )

    is_applicable = max_length.between(
        max_edits.cast("bigint") * _SEGMENT_LENGTH + 1, _MAX_SEGMENT_FILTER_LENGTH
    )
    return F.when(
        is_applicable,
        bind_once(F.array(one, other), count_unmatched_segments) <= max_edits,
    ).otherwise(True)


def _prefix_length(max_edits: Column) -> Column:
    return (max_edits * _PREFIX_CHARS_PER_EDIT).cast("int") + _PREFIX_MARGIN


def _passes_prefix_filter(one: Column, other: Column, max_edits: Column) -> Column:
    max_length = F.greatest(F.length(one), F.length(other))
    suffix_length = max_length - _prefix_length(max_edits)
    prefixes = (F.left(line, F.length(line) - suffix_length) for line in (one, other))
    return F.when(max_length > _MAX_PREFIX_FILTER_LENGTH, True).otherwise(
        F.levenshtein(*prefixes) <= max_edits
    )


def _edit_distance_upper_bound(both: Column, boundaries: Column) -> Column:
    """Sum the edit distances of corresponding chunks. Both lines must have the same number of ascending ``boundaries``."""

    def get_chunk(side: int, i: Column) -> Column:
        return _concat_words(
            F.slice(
                both[side],
                boundaries[side][i],
                boundaries[side][i + 1] - boundaries[side][i],
            )
        )

    def chunk_distance(pair: Column) -> Column:
        lengths = F.length(pair[0]), F.length(pair[1])
        is_long = F.least(*lengths) > _MAX_CHUNK_LENGTH
        fast_path = F.when(pair[0] == pair[1], 0).when(is_long, F.greatest(*lengths))
        return fast_path.otherwise(F.levenshtein(pair[0], pair[1]))

    indices = F.sequence(F.lit(0), F.size(boundaries[0]) - 2)
    return array_sum(
        F.transform(
            indices,
            lambda i: bind_once(
                F.array(get_chunk(0, i), get_chunk(1, i)), chunk_distance
            ),
        )
    )


def _shared_phrase_boundaries(both: Column) -> Column:
    """Return each line's chunk boundaries: its start, its end and the first position of each shared, hash-sampled phrase."""

    def sample_phrases(words: Column) -> Column:
        def hash_phrase(_: Column, i: Column) -> Column:
            return F.struct(
                F.xxhash64(F.slice(words, i + 1, _PHRASE_WORDS)).alias("hash"),
                (i + 1).alias("start"),
            )

        phrases = F.filter(
            F.transform(words, hash_phrase),
            lambda phrase: phrase["hash"] % _PHRASES_PER_CUT == 0,
        )
        return bind_once(
            phrases,
            lambda sampled: F.struct(
                sampled["hash"].alias("hashes"), sampled["start"].alias("starts")
            ),
        )

    def find_boundaries(phrases: Column) -> Column:
        shared_hashes = F.array_intersect(phrases[0]["hashes"], phrases[1]["hashes"])

        def line_boundaries(sampled: Column, words: Column) -> Column:
            starts = F.transform(
                shared_hashes,
                lambda phrase_hash: sampled["starts"][
                    F.array_position(sampled["hashes"], phrase_hash) - 1
                ],
            )
            return F.concat(
                F.array(F.lit(1)), F.sort_array(starts), F.array(F.size(words) + 1)
            )

        return F.zip_with(phrases, both, line_boundaries)

    return bind_once(F.transform(both, sample_phrases), find_boundaries)


def _strip_common_prefix_and_reverse(both: Column) -> Column:
    matches = F.zip_with(both[0], both[1], lambda left, right: left.eqNullSafe(right))
    first_mismatch = F.array_position(F.array_append(matches, False), False).cast("int")
    return F.transform(
        both, lambda words: F.reverse(F.slice(words, first_mismatch, F.size(words)))
    )


def _concat_words(words: Column) -> Column:
    """Join words with a space after each, so that a line's chunks concatenate to the line plus a trailing space."""
    return F.array_join(F.array_append(words, ""), " ")
