"""Locality-sensitive bucketing of texts by edit distance, using only DataFrame functions.

Uses Order MinHash. Each of 64 hash functions selects one character n-gram of a text, and a bucket key combines four
of these n-grams with their order in the text. Edits preserve most n-grams and their order, while unrelated texts
rarely match on both. Texts too short for this to be reliable are also bucketed by deletion variants, which is exact.

Inputs have a numeric ``node`` id and ``content``; outputs have ``bucket`` and ``node``. A text's buckets do not depend
on any other text.
"""

import random
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromatally.sources.staging import StagedTable, split_by_key, staged_briefly
from chromatally.workspace import default_settings

_ROWS_PER_BAND = 4
_NUM_HASHES = _ROWS_PER_BAND**3
# The hashes are arranged in a cube and each axis-aligned row is a band, so any two bands share at most one hash.
_BANDS = [
    range(first, first + _ROWS_PER_BAND * step, step)
    for step in (1, _ROWS_PER_BAND, _ROWS_PER_BAND**2)
    for first in range(_NUM_HASHES)
    if first // step % _ROWS_PER_BAND == 0
]
BAND_COUNT = len(_BANDS)
_MULTIPLIERS = random.Random(0).sample(range(2**30 + 1, 2**31, 2), _NUM_HASHES)
_HASH_BITS = 24
_POSITION_BITS = 8
# Longer texts share more n-grams by chance, so n grows by one whenever the length grows by this factor.
_LENGTH_STEP = 3
_MAX_SHORT_TEXT_LENGTH = 14
_SIGNATURE_BYTES_PER_TEXT = 2 * _NUM_HASHES * 8
# Updating an aggregate costs more than hashing, so each row pre-aggregates the minimum over this many n-grams.
_NGRAMS_PER_ROW = 8
# A hash times a multiplier cannot overflow, and the ANSI overflow check costs more than the multiplication.
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}


def max_edit_distance(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between two similar texts, given the ``length`` of the longer one."""
    return F.floor(length * (1 - min_similarity) + 1e-9).cast("int")


def deletion_buckets(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Bucket short texts by every deletion variant within their edit budget. Similar texts always share a variant."""

    def single_deletions(text: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(text)),
            lambda pos: F.overlay(text, F.lit(""), pos, 1),
        )

    def expand_variants(acc: Column, _: Column) -> Column:
        return F.array_union(acc, F.flatten(F.transform(acc, single_deletions)))

    steps = F.array_repeat(
        F.lit(0), max_edit_distance(F.length("content"), min_similarity)
    )
    variants = F.aggregate(steps, F.array("content"), expand_variants)
    short_texts = texts.where(F.length("content") <= _MAX_SHORT_TEXT_LENGTH)
    return short_texts.select(
        F.explode_outer(F.transform(variants, lambda x: F.xxhash64(x))).alias("bucket"),
        "node",
    )


@contextmanager
def picked_grams(texts: StagedTable, min_similarity: float) -> Iterator[StagedTable]:
    """Stage the MinHash signatures of ``texts`` for the duration of the ``with`` block."""
    spark = texts.rows.sparkSession
    parts = split_by_key(
        texts.rows, "node", texts.passes(texts.count * _SIGNATURE_BYTES_PER_TEXT)
    )
    with ExitStack() as stack:
        with default_settings(spark, _ANSI_DISABLED_CONF):
            signature_parts = [
                _compute_minhash_signatures(part, min_similarity) for part in parts
            ]
            signatures = stack.enter_context(
                staged_briefly(spark, signature_parts, "picks")
            )
        yield signatures


def ngram_buckets(
    signatures: DataFrame, part_index: int = 0, num_parts: int = 1
) -> DataFrame:
    """Return one bucket per signature and band.

    The bands are split into ``num_parts`` (at most ``BAND_COUNT``), and only those in ``part_index`` are used.
    """
    band_ids = range(
        part_index * BAND_COUNT // num_parts, (part_index + 1) * BAND_COUNT // num_parts
    )
    hash_columns = ", ".join(
        f"pick_{hash_index}" for band_id in band_ids for hash_index in _BANDS[band_id]
    )
    hash_arrays = signatures.selectExpr(
        "node", "gram_size", f"array({hash_columns}) AS picks"
    )
    bands = hash_arrays.select(
        "*", F.posexplode(F.lit([*band_ids])).alias("band", "number")
    )
    minhashes = [
        F.col("picks")[F.col("band") * _ROWS_PER_BAND + i]
        for i in range(_ROWS_PER_BAND)
    ]
    ngram_hashes = (F.shiftright(minhash, _POSITION_BITS) for minhash in minhashes)
    order = (
        left < right
        for left, right in combinations(
            [minhash % 2**_POSITION_BITS for minhash in minhashes], 2
        )
    )
    return bands.select(
        F.xxhash64("number", "gram_size", *ngram_hashes, *order).alias("bucket"), "node"
    )


def _compute_minhash_signatures(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Compute each text's minimum n-gram hash per hash function, with the n-gram's relative position in the low bits.

    A text gets a signature for its own n-gram size and for that of every longer text it could still be similar to.
    """

    def get_ngram_size(length: Column) -> Column:
        return F.greatest(
            F.floor(F.log(float(_LENGTH_STEP), length + 0.5)), F.lit(2)
        ).cast("int")

    length = F.length("content")
    ngram_size = F.col("gram_size")
    max_similar_length = F.least(
        F.try_divide(length, F.lit(min_similarity)), F.lit(2**31)
    )
    with_sizes = texts.withColumn(
        "gram_size",
        F.explode_outer(
            F.sequence(get_ngram_size(length), get_ngram_size(max_similar_length))
        ),
    )
    padding = F.repeat(F.lit(" "), ngram_size - 1)
    # UTF-32 is fixed-width, so an n-gram can be sliced by offset without scanning from the start of the text.
    utf32 = F.encode(F.concat(padding, "content", padding), "UTF-32")
    encoded = with_sizes.select(
        "node", ngram_size, (length + ngram_size).alias("span"), utf32.alias("wide")
    )
    chunks = encoded.withColumn(
        "start",
        F.explode_outer(
            F.sequence(F.lit(0), F.col("span") - 2, F.lit(_NGRAMS_PER_ROW))
        ),
    )
    slots = range(_NGRAMS_PER_ROW)
    columns = ["node", "gram_size"]
    for slot in slots:
        # Pad the last row by repeating the final n-gram, which does not affect any minimum.
        position = f"least(start + {slot}, span - 2)"
        ngram_hash = f"xxhash64(substring(wide, 4 * {position} + 1, 4 * gram_size)) & {2**_HASH_BITS - 1}"
        columns.append(f"shiftleft({ngram_hash}, {_POSITION_BITS}) AS gram_{slot}")
        columns.append(
            f"coalesce(bigint({position}) * {2**_POSITION_BITS} div span, 0) AS place_{slot}"
        )

    def minhash_agg(hash_index: int) -> Column:
        mask = 2 ** (_HASH_BITS + _POSITION_BITS) - 1
        hashes = ", ".join(
            f"(gram_{slot} * {_MULTIPLIERS[hash_index]} + place_{slot}) & {mask}"
            for slot in slots
        )
        return F.expr(f"min(least({hashes})) AS pick_{hash_index}")

    return (
        chunks.selectExpr(*columns)
        .groupBy("node", ngram_size)
        .agg(*map(minhash_agg, range(_NUM_HASHES)))
    )
