"""Score texts with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat's method C) over UTF-8 bytes.

Each byte is predicted from the longest context it followed in training. For a context with d distinct successor bytes
and t total occurrences, each successor has probability count / (t + d), and d / (t + d) is reserved for escaping to
the next shorter context, where those successors are excluded. After escaping the empty context, the model falls back
to a uniform distribution over unseen bytes.

The context trie is stored as two tables. Each node is a byte path packed into one integer after a leading 1 bit, with
the most recent byte least significant. A context's successors are a subset of its suffix's successors, so exclusion
only rescales the suffix's probabilities. That scale factor is folded into the stored escape probability.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromatally.functions.columns import sum_columns
from chromatally.llm.arrays import to_list_array, get_offsets_and_bytes
from chromatally.llm.item_sums import ItemSplitter, count_items, sum_item_values
from chromatally.llm.tables import deduplicate_by_id
from chromatally.sources.staging import StagedTable, stage

DEFAULT_ORDER = 4
MAX_ORDER = 6

# This byte never occurs in UTF-8. It terminates each text and pads the context before the first byte.
BOUNDARY_BYTE = 0xFF
_ALPHABET_SIZE = 256


def _extract_byte_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    """Pack each byte of each text, including the terminator, into an integer with the preceding ``order`` bytes."""
    offsets, content = get_offsets_and_bytes(texts)
    padded = np.insert(
        content, np.concatenate([np.zeros(7, np.int64), offsets[1:]]), BOUNDARY_BYTE
    )
    offsets = offsets + np.arange(len(offsets))
    mask = (1 << 8 * (order + 1)) - 1
    ngrams = np.ndarray(offsets[-1], ">i8", padded, strides=1) & mask
    for i in range(order):
        positions = offsets[:-1] + i
        ngrams[positions[positions < offsets[1:]]] |= mask & -(1 << 8 * (i + 1))
    return to_list_array(offsets, ngrams)


def _suffix_path(packed: Column, n_bytes: Column) -> Column:
    """Return the trie path for the last ``n_bytes`` bytes of ``packed``."""
    leading_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), 8 * n_bytes)
    return packed.bitwiseAND(leading_bit - 1).bitwiseOR(leading_bit)


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model, stored as a context trie.

    Attributes:
        grams: the ``count`` of each n-gram (``item``) of ``order + 1`` bytes.
        predictions: the conditional ``log10_probability`` for each ``path`` (a context plus its next byte).
        escapes: the ``log10_escape`` penalty for a byte unseen in each ``context``, adjusted for exclusion.
    """

    order: int
    grams: StagedTable
    predictions: DataFrame
    escapes: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = DEFAULT_ORDER) -> "PpmModel":
        """Train on every row's ``text`` by counting bytes in contexts of up to ``order`` bytes, without pruning."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
        ngrams = stage(
            count_items(
                docs, ItemSplitter(partial(_extract_byte_ngrams, order=order), "bigint")
            ),
            "byte-grams",
        )
        depth = F.col("depth")
        path = F.col("path")
        count = F.col("count")
        suffixes = ngrams.rows.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
        )
        path_counts = suffixes.groupBy(
            "depth", _suffix_path(F.col("item"), depth + 1).alias("path")
        ).agg(*sum_columns("count"))
        # A context has at most 256 successor bytes and 256 child contexts, so these keys cannot cause data skew.
        successors = F.collect_list(F.struct("path", "count")).alias("followers")
        by_context = path_counts.groupBy(
            "depth", F.shiftright("path", 8).alias("context")
        )
        nodes = by_context.agg(successors, F.sum(count + 1).alias("mass"))
        edges = nodes.select("depth", "context", "mass", F.inline("followers"))
        trie = stage(edges.coalesce(ngrams.tasks), "trie").rows

        suffix_stats = trie.select(
            path.alias("suffix"),
            count.alias("suffix_count"),
            F.col("mass").alias("suffix_mass"),
        )
        joined = trie.join(
            suffix_stats, _suffix_path(path, depth) == F.col("suffix"), "left"
        )
        suffix_mass = F.coalesce(F.max("suffix_mass"), F.lit(_ALPHABET_SIZE))
        excluded_mass = F.sum(F.coalesce("suffix_count", F.lit(1)))
        escape_weight = (
            F.count("*") / F.max("mass") * suffix_mass / (suffix_mass - excluded_mass)
        )
        escapes = joined.groupBy("context").agg(
            F.log10(escape_weight).alias("log10_escape")
        )
        predictions = trie.select(
            "path", F.log10(count / F.col("mass")).alias("log10_probability")
        )
        return cls(
            order,
            ngrams,
            predictions,
            stage(escapes.coalesce(ngrams.tasks), "escapes").rows,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``log10_probability`` and ``bits_per_byte`` for each text, including its terminator.

        Null or empty text is scored as the terminator alone. A model trained on no data gives eight bits per byte. Rows
        with a null ``doc_id`` are dropped and the rest are deduplicated by id. Empty input returns no rows.
        """
        splitter = ItemSplitter(
            partial(_extract_byte_ngrams, order=self.order), "bigint"
        )
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        totals = sum_item_values(
            texts, splitter, self.grams.rows, self.with_probabilities
        )
        bits_per_byte = (
            -F.col("log10_probability") / F.log10(F.lit(2)) / F.col("n_items")
        )
        return totals.select(
            "doc_id", "log10_probability", bits_per_byte.alias("bits_per_byte")
        )

    def with_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Add the ``log10_probability`` of the last byte of each distinct ``item``, given the preceding bytes."""
        item, depth = F.col("item"), F.col("depth")
        joined = ngrams.join(
            self.predictions,
            _suffix_path(item, F.lit(self.order + 1)) == F.col("path"),
            "left",
        )
        unmatched = joined.where(F.isnull("path")).select(*ngrams.columns)
        backoff_rows = (
            unmatched.withColumn(
                "depth", F.explode(F.sequence(F.lit(0), F.lit(self.order)))
            )
            .join(
                self.predictions, _suffix_path(item, depth + 1) == F.col("path"), "left"
            )
            .join(
                self.escapes,
                _suffix_path(F.shiftright(item, 8), depth) == F.col("context"),
                "left",
            )
        )
        steps = F.sort_array(
            F.collect_list(F.struct("depth", "log10_probability", "log10_escape"))
        )

        def apply_backoff(acc: Column, step: Column) -> Column:
            return F.coalesce(
                step["log10_probability"], F.zeroifnull(step["log10_escape"]) + acc
            )

        backoff_log_prob = F.aggregate(
            steps, -F.log10(F.lit(_ALPHABET_SIZE)), apply_backoff
        ).alias("log10_probability")
        matched = joined.where(F.isnotnull("path")).drop("path")
        return matched.unionByName(
            backoff_rows.groupBy(*ngrams.columns).agg(backoff_log_prob)
        )
