"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Each document is represented as a bag (multiset) of lower-cased five-word shingles. Two documents match if their
similarity is at least 0.8, and clusters are the connected components of these matches. Exact duplicates are collapsed
first. The remaining texts become candidates if their BagMinHash signatures share an LSH band, which misses 1 in 17,000
pairs at similarity 0.8 and 1 in 30 billion at 0.9. Every match is verified against the full bags.

One pass over the texts computes the bands. A second builds bags only for candidates, so other texts are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromatally.functions.columns import array_sum
from chromatally.llm.arrays import to_list_array, lengths_to_offsets, chunk_ranges
from chromatally.llm.bag_minhash import compute_bag_signatures, positions_in_runs, mix64
from chromatally.llm.linking import find_connected_components
from chromatally.llm.tables import digest, deduplicate_by_id, sanitise_text, split_words
from chromatally.operators.joins import join_salted
from chromatally.sources.staging import stage

_WORDS_PER_BATCH = 1 << 19
_SKETCH_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    slots_per_band: int = 6

    def is_reached(self, intersection_size: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold using integer arithmetic. ``total_size`` is the sum of both bag sizes."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return (
            intersection_size.cast("bigint") * ratio.denominator
            >= (total_size - intersection_size).cast("bigint") * ratio.numerator
        )

    def is_match(self, one: Column, other: Column) -> Column:
        """Check whether the exact similarity of two bags meets the threshold."""
        return self.is_reached(
            F.size(F.array_intersect(one, other)), F.size(one) + F.size(other)
        )

    def could_match(self, one: Column, other: Column) -> Column:
        """Check whether two sketches could belong to matching bags.

        There are no false negatives, because each differing bit implies a shingle that is in only one of the bags.
        """
        num_words = F.least(F.size(one["parities"]), F.size(other["parities"]))

        def xor_fold(parities: Column) -> Column:
            halves = F.slice(parities, 1, num_words), F.slice(
                parities, num_words + 1, num_words
            )
            return F.when(F.size(parities) == num_words, parities).otherwise(
                F.zip_with(*halves, _xor)
            )

        distance = array_sum(
            F.zip_with(
                xor_fold(one["parities"]),
                xor_fold(other["parities"]),
                _hamming_distance,
            )
        )
        total_size = one["shingles"] + other["shingles"]
        cannot_fold = (
            F.size(one["parities"]) + F.size(other["parities"]) > 3 * num_words
        )
        return self.is_reached(
            F.least(one["shingles"], other["shingles"]), total_size
        ) & (cannot_fold | self.is_reached((total_size - distance) / 2, total_size))


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def _hamming_distance(one: Column, other: Column) -> Column:
    return F.bit_count(one.bitwiseXOR(other))


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the lowest ``doc_id`` in its cluster) and ``class_size``.

    A text shorter than the shingle size counts as one shingle, so null, empty and blank texts form one cluster. Rows
    with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Empty input returns no rows.
    """
    return _compute_clusters(deduplicate_by_id(docs.select("doc_id", "text")), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` per :func:`cluster_near_duplicates` cluster, with all columns."""
    docs = deduplicate_by_id(docs)
    clusters = _compute_clusters(docs, config)
    duplicates = stage(
        clusters.where(F.col("doc_id") != F.col("class_id")).select("doc_id"), "copies"
    ).lookup
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitise_text())
    signatures = stage(_with_lsh_buckets(texts, config), "signatures").rows
    deduplicated = signatures.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    distinct_texts = stage(deduplicated, "distinct-texts")

    representatives = signatures.join(
        distinct_texts.lookup.select("doc_id"), "doc_id", "left_semi"
    )
    entries = representatives.select(
        F.explode("buckets").alias("bucket"), "node", "doc_id"
    )
    shared_buckets = stage(
        entries.groupBy("bucket").count().where(F.col("count") > 1).select("bucket"),
        "shared-buckets",
    )
    members = stage(
        entries.join(shared_buckets.lookup, "bucket", "left_semi"), "members"
    )
    candidate_ids = stage(
        members.rows.select("doc_id").distinct().coalesce(members.tasks), "candidates"
    )
    candidates = candidate_ids.narrow(texts, "doc_id").join(
        candidate_ids.lookup, "doc_id", "left_semi"
    )
    bags = stage(_with_shingle_bags(candidates, config), "bags").rows
    components = find_connected_components(
        members, bags, config.could_match, config.is_match
    )

    labelled = distinct_texts.rows.join(components.lookup, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    aggregates = F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    clusters = stage(
        labelled.groupBy("component").agg(*aggregates).coalesce(distinct_texts.tasks),
        "classes",
    ).rows
    doc_components = signatures.join(components.lookup, "node", "left")
    doc_components = doc_components.select(
        "doc_id", F.coalesce("component", "node").alias("component")
    )
    assignments = join_salted(
        doc_components, clusters, "component", size="class_size", spread_by="doc_id"
    )
    return assignments.select("doc_id", "class_id", "class_size")


def _hash_words(texts: DataFrame) -> DataFrame:
    hashes = F.transform(split_words(F.lower("text")), lambda word: F.xxhash64(word))
    return texts.select(
        "doc_id", digest(F.col("text")).alias("node"), hashes.alias("words")
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield size-bounded batches without the ``words`` column, along with each row's distinct shingles and counts."""
    for input_batch in batches:
        for start_row, end_row in chunk_ranges(
            input_batch["words"].value_lengths().to_numpy(), _WORDS_PER_BATCH
        ):
            batch = input_batch.slice(start_row, end_row - start_row)
            lengths = batch["words"].value_lengths().to_numpy()
            # Pad each text by one shingle length, so that a short text still produces one full shingle.
            offsets = lengths_to_offsets(lengths + size)
            words = np.zeros(offsets[-1] + size, np.uint64)
            positions = np.repeat(offsets[:-1], lengths) + positions_in_runs(lengths)
            words[positions] = batch["words"].flatten().to_numpy().view(np.uint64)
            shingles = np.ones(offsets[-1], np.uint64)
            for shift in range(size):
                shingles = mix64(shingles + words[shift : shift + len(shingles)])
            spans = (
                shingles[start : max(stop - 2 * size, start) + 1]
                for start, stop in pairwise(offsets.tolist())
            )
            yield batch.drop_columns("words"), [
                np.unique(span, return_counts=True) for span in spans
            ]


def _with_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, the text digest as ``node``, and ``buckets`` with one LSH bucket per band."""

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bags in _shingle_batches(batches, config.shingle_words):
            signatures = compute_bag_signatures(
                bags, config.bands * config.slots_per_band
            )
            buckets = mix64(
                np.tile(np.arange(config.bands, dtype=np.uint64), len(bags))
            )
            for slot in signatures.reshape(-1, config.slots_per_band).T:
                buckets = mix64(buckets + slot)
            offsets = np.arange(len(bags) + 1) * config.bands
            yield batch.append_column(
                "buckets", to_list_array(offsets, buckets.view(np.int64))
            )

    return _hash_words(texts).mapInArrow(
        compute_buckets, "doc_id bigint, node binary, buckets array<bigint>"
    )


def _with_shingle_bags(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each text's ``node``, shingle bag (``content``) and parity ``sketch``.

    The content has one hash per (shingle, occurrence index), so set intersection equals multiset intersection. The
    sketch distributes these hashes over a power-of-two number of bins and stores one parity bit per bin.
    """

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bags in _shingle_batches(batches, config.shingle_words):
            contents, parities = [], []
            for shingles, counts in bags:
                content = mix64(
                    np.repeat(shingles, counts)
                    + positions_in_runs(counts).astype(np.uint64)
                )
                num_bits = max(
                    1 << (_SKETCH_BITS_PER_SHINGLE * len(content)).bit_length(), 64
                )
                parity_bits = (
                    np.bincount((content % num_bits).view(np.int64), minlength=num_bits)
                    % 2
                )
                contents.append(content.view(np.int64))
                parities.append(np.packbits(parity_bits).view(np.int64))
            yield pa.record_batch(
                {"node": batch["node"], "content": contents, "parities": parities}
            )

    bags = _hash_words(texts).mapInArrow(
        build_bags, "node binary, content array<bigint>, parities array<bigint>"
    )
    return bags.select(
        "node",
        "content",
        F.struct(F.size("content").alias("shingles"), "parities").alias("sketch"),
    )
