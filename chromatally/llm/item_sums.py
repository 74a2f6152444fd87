"""Count items in texts, such as words or byte n-grams, and sum a model's per-item values for each document.

A model grows with its corpus, so it is kept as a table. Only a bounded set of the most frequent items is broadcast.
These cover nearly all of any text and would be hot keys in a join. The remaining items are joined, and no text is shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.functions.columns import sum_columns
from chromatally.llm.arrays import (
    split_batches_by_bytes,
    filter_list_items,
    lengths_to_offsets,
)
from chromatally.llm.tables import sanitise_text
from chromatally.operators.joins import get_broadcast_limit, join_salted
from chromatally.sources.staging import stage

_MAX_BROADCAST_BYTES = 32 << 20
_VALUE_BYTES = 24


class ItemSplitter(NamedTuple):
    """A function that splits each text into one or more items, and the SQL type of those items."""

    split: Callable[[pa.Array], pa.ListArray]
    sql_type: str


def count_items(docs: DataFrame, splitter: ItemSplitter) -> DataFrame:
    """Return each distinct ``item`` and its ``count``, pre-aggregating per batch and per task before the shuffle."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            yield pa.record_batch(
                splitter.split(batch["text"]).flatten().value_counts().flatten(),
                ["item", "count"],
            )

    partial_counts = docs.select(sanitise_text()).mapInArrow(
        count_per_batch, f"item {splitter.sql_type}, count bigint"
    )
    return partial_counts.groupBy("item").agg(*sum_columns("count"))


def sum_item_values(
    docs: DataFrame,
    splitter: ItemSplitter,
    counts: DataFrame,
    with_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``doc_id``, ``n_items`` and the sum of each value column over a document's items. ``doc_id`` must be unique.

    Args:
        counts: output of :func:`count_items`. Determines which items are broadcast and does not affect the sums.
        with_values: adds numeric columns to a table of distinct ``item`` values, including any not in ``counts``.
    """
    frequent_values = with_values(_select_frequent_items(counts))
    value_cols = [name for name in frequent_values.columns if name != "item"]
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        frequent_values.toArrow().combine_chunks()
    )

    def sum_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = {
            name: np.append(broadcast_lookup.value[name].to_numpy(), 0.0)
            for name in value_cols
        }
        for batch in split_batches_by_bytes(batches, "text"):
            item_lists = splitter.split(batch["text"])
            indices = (
                pc.index_in(item_lists.flatten(), broadcast_lookup.value["item"])
                .fill_null(-1)
                .to_numpy()
            )
            offsets = lengths_to_offsets(item_lists.value_lengths())
            totals = {
                name: np.add.reduceat(values[name][indices], offsets[:-1])
                for name in value_cols
            }
            rare_items = filter_list_items(item_lists, indices < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_items": np.diff(offsets),
                    **totals,
                    "rare": rare_items,
                }
            )

    fields = [
        "doc_id bigint",
        "n_items bigint",
        *(f"{name} double" for name in value_cols),
        f"rare array<{splitter.sql_type}>",
    ]
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitise_text())
    partial_sums = stage(
        texts.mapInArrow(sum_frequent_values, ", ".join(fields)), "frequent-sums"
    ).rows
    rare_items = partial_sums.select("doc_id", F.explode("rare").alias("item"))
    rare_values = stage(
        with_values(rare_items.groupBy("item").agg(F.count("*").alias("uses"))),
        "rare-values",
    ).rows
    joined_rare = join_salted(
        rare_items, rare_values, "item", size="uses", spread_by="doc_id"
    ).select("doc_id", *value_cols)
    combined = partial_sums.drop("rare").unionByName(
        joined_rare, allowMissingColumns=True
    )
    return combined.groupBy("doc_id").agg(*sum_columns("n_items", *value_cols))


def _select_frequent_items(counts: DataFrame) -> DataFrame:
    """Select the most frequent items, using the lowest power-of-two count threshold at which they fit in a broadcast."""
    log_count = F.floor(F.log2("count"))
    is_string = dict(counts.dtypes)["item"] == "string"
    size_bytes = F.sum(
        (F.octet_length("item") if is_string else F.lit(8)) + _VALUE_BYTES
    )
    histogram = sorted(
        counts.groupBy(log_count).agg(size_bytes).collect(), reverse=True
    )
    max_bytes = min(_MAX_BROADCAST_BYTES, get_broadcast_limit(counts.sparkSession))
    broadcast_bins = [
        row[0]
        for row, total in zip(histogram, accumulate(row[1] for row in histogram))
        if total <= max_bytes
    ]
    return counts.where(log_count >= min(broadcast_bins, default=64)).select("item")
