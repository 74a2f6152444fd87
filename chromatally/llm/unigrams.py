"""A word unigram model with additive smoothing, used as a baseline for evaluating other language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.llm.arrays import filter_list_items, lengths_to_offsets
from chromatally.llm.item_sums import ItemSplitter, count_items, sum_item_values
from chromatally.llm.tables import deduplicate_by_id
from chromatally.sources.staging import stage


def _extract_tokens(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split on whitespace and append an empty string as the end-of-text token."""
    terminated_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    tokens = pc.ascii_split_whitespace(terminated_texts)
    keep_mask = pc.binary_length(tokens.flatten()).to_numpy() > 0
    np.put(keep_mask, lengths_to_offsets(tokens.value_lengths())[1:] - 1, True)
    return filter_list_items(tokens, keep_mask)


_TOKEN_SPLITTER = ItemSplitter(_extract_tokens, "string")


@dataclass(frozen=True)
class UnigramModel:
    """Per-token training counts, with the total token count (``tokens``) and vocabulary size (``distinct``)."""

    counts: DataFrame
    tokens: int
    distinct: int
    smoothing: float

    @classmethod
    def train(cls, docs: DataFrame, smoothing: float = 0.1) -> "UnigramModel":
        """Train the model by counting the tokens in the full ``text`` of every row."""
        counts = stage(count_items(docs, _TOKEN_SPLITTER), "unigrams")
        return cls(
            counts.rows,
            counts.rows.agg(F.zeroifnull(F.sum("count"))).first()[0],
            counts.count,
            smoothing,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``log10_probability`` per document.

        Null or empty text is scored as just the end-of-text token. Rows with a null ``doc_id`` are dropped and the
        rest are deduplicated by ``doc_id``.
        """
        totals = sum_item_values(
            deduplicate_by_id(docs.select("doc_id", "text")),
            _TOKEN_SPLITTER,
            self.counts,
            self._with_values,
        )
        known_count = F.col("known").cast("bigint").alias("n_known")
        return totals.select(
            "doc_id",
            F.col("n_items").alias("n_tokens"),
            known_count,
            "log10_probability",
        )

    def _with_values(self, tokens: DataFrame) -> DataFrame:
        count = F.zeroifnull("count")
        probability = (count + self.smoothing) / (
            self.tokens + self.smoothing * (self.distinct + 1)
        )
        score_columns = {
            "known": (count > 0).cast("double"),
            "log10_probability": F.log10(probability),
        }
        return (
            tokens.join(self.counts, "item", "left")
            .withColumns(score_columns)
            .drop("count")
        )
