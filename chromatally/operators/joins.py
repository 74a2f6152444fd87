"""Joins that handle skewed keys and minimise shuffling of image bytes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromatally.functions.columns import integer_divide
from chromatally.workspace import materialise_measured

BROADCAST_LIMIT_KEY = "spark.chromatally.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20

ROWS_PER_SHARD = 10_000

# Maximum number of keys to salt. Any remaining key holds under 1 / _MAX_HOT_KEYS of all rows and is joined unsalted.
_MAX_HOT_KEYS = 50_000

_LOOKUP_SHARDS = 64

# This many keys per 64-bit word gives the Bloom filter a false positive rate of about 1%.
_KEYS_PER_BLOOM_WORD = 5
_ROW_OVERHEAD_BYTES = 48


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)))


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join ``df``, which may be a stream, to a ``lookup`` that is usually small, such as saved runs or swatches.

    The lookup is broadcast if its measured size is within the limit. Otherwise it is replicated across a fixed
    number of shards, and ``df`` is salted with a hash of ``spread_by``.
    """
    lookup, metrics = materialise_measured(
        lookup, bytes=F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    )
    if metrics["bytes"] <= get_broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup), key)
    salted = df.withColumn(
        "shard", F.pmod(F.xxhash64(spread_by), _LOOKUP_SHARDS).cast("int")
    )
    replicated = lookup.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(_LOOKUP_SHARDS - 1)))
    )
    return salted.join(replicated.hint("merge"), [key, "shard"]).drop("shard")


def semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows of ``df`` whose string ``key`` is in the distinct ``keys``, with minimal shuffling.

    The keys are broadcast if their measured size is within the limit. Otherwise a Bloom filter drops most
    unmatched rows before the shuffle for the exact sort-merge join.
    """
    limit = get_broadcast_limit(df.sparkSession)
    row_bytes = F.octet_length(key) + _ROW_OVERHEAD_BYTES
    keys, metrics = materialise_measured(
        keys.select(key), keys=F.count("*"), bytes=F.zeroifnull(F.sum(row_bytes))
    )
    if metrics["bytes"] <= limit:
        return df.join(F.broadcast(keys), key, "left_semi")
    return prefilter_by_keys(df, keys, key, metrics["keys"]).join(
        keys.hint("merge"), key, "left_semi"
    )


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Call :func:`apply_bloom_filter` with a filter sized for ``key_count``, capped by the broadcast limit."""
    bloom_words = min(
        key_count // _KEYS_PER_BLOOM_WORD + 1,
        get_broadcast_limit(df.sparkSession) // _ROW_OVERHEAD_BYTES,
    )
    return apply_bloom_filter(df, keys, key, bloom_words) if bloom_words else df


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, bloom_words: int
) -> DataFrame:
    """Keep all rows whose ``key`` is in ``keys``, plus Bloom filter false positives, without shuffling ``df``."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    word_index = F.shiftrightunsigned(key_hash, 32) % bloom_words
    bits = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    might_contain = (word_index == F.col("bloom_word")) & (
        mask.bitwiseAND(F.col("bloom_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    size: str,
    spread_by: str,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one row per ``key`` and that key's row count in the ``size`` column.

    Hot keys are salted into shards with a hash of ``spread_by``, and their lookup rows are replicated per shard.
    Other keys are not replicated. Only the list of hot keys is broadcast.
    """
    shard_count = (integer_divide(F.col(size) - 1, rows_per_shard) + 1).cast("int")
    hot_keys = (
        lookup.where(shard_count > 1)
        .select(key, shard_count.alias("shards"))
        .orderBy(F.desc("shards"), key)
    )
    salted = (
        df.join(F.broadcast(hot_keys.limit(_MAX_HOT_KEYS)), key, "left")
        .withColumn(
            "shard", F.zeroifnull(F.pmod(F.xxhash64(spread_by), "shards")).cast("int")
        )
        .drop("shards")
    )
    replicated = lookup.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), shard_count - 1))
    )
    return salted.join(replicated.hint("merge"), [key, "shard"]).drop("shard")
