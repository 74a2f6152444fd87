"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Pieces are hash-partitioned into groups of bounded size, and the task that packs a group receives their lengths but not
their tokens. Each sequence starts with the longest remaining piece, and a subset-sum index finds up to three pieces
that fill the remaining capacity exactly. Pieces without an exact fit fall back to best-fit decreasing bin packing.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.functions.columns import integer_divide
from chromatally.llm.arrays import ID_BYTES
from chromatally.llm.tables import deduplicate_by_id
from chromatally.llm.tokenising import tokenise
from chromatally.sources.staging import stage

MAX_SEQUENCE_LENGTH = 4096

# Each group leaves about one sequence underfilled, which is negligible at this group size.
PIECES_PER_GROUP = 100_000

_MAX_COMBINATION_SIZE = 3


class SubsetSumIndex:
    """Index of the sums that can be formed from up to three available piece lengths.

    ``_ways[n][s]`` counts the ordered selections of n available lengths that sum to s, indexed directly by the sum.
    """

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.available = np.bincount(lengths, minlength=capacity + 1)
        self._ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for size in range(1, _MAX_COMBINATION_SIZE + 1):
            for length in np.flatnonzero(self.available):
                self._ways[size, length:] += self._ways[size - 1, :-length]

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        return int(np.flatnonzero(self.available[: max_length + 1]).max(initial=0))

    def take(self, length: int) -> None:
        """Remove one piece. If it is the last of its length, remove all combinations that use it from the index."""
        self.available[length] -= 1
        if not self.available[length]:
            empty, singles, pairs, triples = self._ways
            singles[length] = 0
            pairs -= _shift_right(2 * singles + _shift_right(empty, length), length)
            triples -= _shift_right(
                3 * pairs
                + _shift_right(3 * singles + _shift_right(empty, length), length),
                length,
            )

    def complement(self, target_sum: int) -> tuple[int, ...] | None:
        """Return the lengths of the fewest available pieces (at most three) that sum to ``target_sum``, or None."""
        for size in range(_MAX_COMBINATION_SIZE + 1):
            if self._ways[size, target_sum]:
                for lengths in self._combinations(target_sum, size, 1):
                    if all(
                        self.available[length] >= required
                        for length, required in Counter(lengths).items()
                    ):
                        return lengths
        return None

    def _combinations(
        self, target_sum: int, size: int, min_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield combinations of ``size`` lengths that sum to ``target_sum``.

        The most even splits come first, which saves short pieces for gaps that nothing else fits.
        """
        if size == 0:
            yield ()
            return
        candidates = np.arange(target_sum // size, min_length - 1, -1)
        for length in candidates[
            (self.available[candidates] > 0)
            & (self._ways[size - 1, target_sum - candidates] > 0)
        ]:
            for rest in self._combinations(target_sum - length, size - 1, length):
                yield int(length), *rest


def _shift_right(counts: np.ndarray, length: int) -> np.ndarray:
    return np.concatenate([np.zeros(length, counts.dtype), counts[:-length]])


def plan_sequences(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bin-pack ``lengths``, each between 1 and ``capacity``, into a small number of sequences."""
    index = SubsetSumIndex(lengths, capacity)
    full_sequences = []
    residuals = []
    while length := index.longest(capacity):
        sequence, gap, exact_fit = [], capacity, None
        # Keep adding the longest piece that fits until up to three pieces can fill the gap exactly.
        while length and exact_fit is None:
            index.take(length)
            sequence.append(length)
            gap -= length
            exact_fit = index.complement(gap)
            length = index.longest(gap)
        if exact_fit is None:
            residuals += sequence
        else:
            for length in exact_fit:
                index.take(length)
            full_sequences.append([*sequence, *exact_fit])
    return full_sequences + _best_fit_decreasing(residuals, capacity)


def _best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each length, longest first, to the sequence with the smallest gap that fits it."""
    sequences, gaps = [], []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(gaps, (length, 0))
        if best_fit_index == len(gaps):
            gaps.append((capacity, len(sequences)))
            sequences.append([])
        gap, sequence_index = gaps.pop(best_fit_index)
        sequences[sequence_index].append(length)
        insort(gaps, (gap - length, sequence_index))
    return sequences


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise documents and split them into pieces every ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``. Null or empty text produces one piece
    containing only ``end_id``. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``.
    """
    encoded = tokenise(
        deduplicate_by_id(docs.select("doc_id", "text")), tokenizer_path, end_id
    )
    num_tokens = integer_divide(F.octet_length("ids"), ID_BYTES)
    start = F.col("start")
    pieces = encoded.select(
        "*",
        F.posexplode(F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity))).alias(
            "piece", "start"
        ),
    )
    ids = F.substring("ids", (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES)
    length = F.least(num_tokens - start, F.lit(capacity))
    return pieces.select(
        "doc_id", "piece", "start", length.alias("length"), ids.alias("ids")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece from :func:`split_documents` a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Only ``doc_id``, ``piece`` and ``length`` are required. Other columns are passed through, but any existing
    assignment is overwritten. Pieces of equal length are assigned in document order, so the result does not depend on
    input row order. Empty input returns no rows.
    """
    staged = stage(pieces.drop("sequence_id", "offset"), "pieces")
    num_groups = staged.count // pieces_per_group + 1

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        lengths = table["length"].to_numpy()
        if not 1 <= lengths[0] <= lengths[-1] <= capacity:
            raise ValueError(f"Pieces must have 1 to {capacity} tokens.")
        sequences = plan_sequences(lengths, capacity)
        slot_lengths = np.concatenate(sequences)
        sequence_indices = np.repeat(np.arange(len(sequences)), [*map(len, sequences)])
        group_offsets = np.cumsum(slot_lengths) - slot_lengths
        offsets = (
            group_offsets
            - group_offsets[np.searchsorted(sequence_indices, sequence_indices)]
        )
        order = np.argsort(slot_lengths, kind="stable")
        columns = {
            "sequence_id": sequence_indices[order] * num_groups + key[0].as_py(),
            "offset": offsets[order],
        }
        return pa.table({"doc_id": table["doc_id"], "piece": table["piece"], **columns})

    group_id = F.pmod(F.xxhash64("doc_id", "piece"), num_groups).alias("group")
    piece_lengths = staged.rows.select(
        F.col("doc_id").cast("bigint"), F.col("piece").cast("int"), "length", group_id
    )
    assignments = piece_lengths.groupBy("group").applyInArrow(
        pack_group, "doc_id bigint, piece int, sequence_id bigint, offset bigint"
    )
    return staged.rows.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
