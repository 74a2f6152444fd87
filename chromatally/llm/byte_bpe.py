"""Rank-based byte-level BPE that produces the same token ids as ``tiktoken``.

Text is split into pieces by a regex. Within each piece, the adjacent pair of tokens with the lowest rank is merged,
leftmost first, until no mergeable pair remains. A segment tree over the byte positions keeps the next merge at its root
as the minimum of ``rank * width + position``. Each merge updates three leaves, so an n-byte piece takes O(n log n) steps.
"""

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from chromatally.llm.arrays import (
    ID_BYTES,
    ID_TYPE,
    to_list_array,
    split_batches_by_bytes,
    get_offsets_and_bytes,
    ids_to_binary,
    lengths_to_offsets,
)
from chromatally.llm.tables import sanitise_text
from chromatally.llm.tokenising import WorkerSingleton, PieceCache

# The published split pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for a position where no token starts, and for the rank of a pair that cannot be merged.
_NO_TOKEN = (1 << 24) - 1
_POSITIONS_PER_FOREST = 1 << 17
# Below this many pieces of the same width, numpy's per-call overhead outweighs the gain from vectorising.
_MIN_FOREST_SIZE = 16


class Vocabulary:
    """A BPE vocabulary parsed from a rank file, which has one base64 token and its rank per line."""

    def __init__(self, rank_file: str):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pair_ranks = {
            _pack_pair(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index([*self._pair_ranks], dtype=np.int64)
        self._ranks = np.array([*self._pair_ranks.values(), _NO_TOKEN])
        self.cache = PieceCache(self.encode_pieces)

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. A piece in the vocabulary maps directly to its id, bypassing merges."""
        offsets, content = get_offsets_and_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        exact_match_ids = (
            pc.index_in(pieces.cast(pa.binary()), self.tokens)
            .fill_null(_NO_TOKEN)
            .to_numpy()
        )
        is_token = (exact_match_ids != _NO_TOKEN) & (lengths > 0)
        ids = np.where(np.repeat(is_token, lengths), _NO_TOKEN, self._byte_ids[content])
        ids[starts[is_token]] = exact_match_ids[is_token]
        # Each tree is wider than its piece, so a padding position follows the last token and precedes the first.
        widths = np.where(is_token, 0, 1 << np.frexp(lengths)[1].astype(np.int64))
        for width in np.unique(widths[widths > 1]).tolist():
            indices = np.flatnonzero(widths == width)
            for batch in np.array_split(
                indices,
                min(len(indices), len(indices) * width // _POSITIONS_PER_FOREST + 1),
            ):
                in_bounds = np.arange(width) < lengths[batch, None]
                positions = (starts[batch, None] + np.arange(width))[in_bounds]
                padded = np.full(in_bounds.shape, _NO_TOKEN)
                padded[in_bounds] = ids[positions]
                vectorise = len(batch) >= _MIN_FOREST_SIZE
                merged = (
                    self.merge_together(padded)
                    if vectorise
                    else np.array([*map(self.merge, padded.tolist())])
                )
                ids[positions] = merged[in_bounds]
        is_token_start = ids != _NO_TOKEN
        return to_list_array(
            lengths_to_offsets(is_token_start)[offsets],
            ids[is_token_start].astype(np.int32),
        )

    def merge(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to one padded piece in place, storing each token at the position of its first byte."""
        width = len(ids)
        next_pos = [*range(1, width), width - 1]
        prev_pos = [width - 1, *range(width - 1)]

        def leaf_key(pos: int) -> int:
            return (
                self._pair_ranks.get(
                    _pack_pair(ids[pos], ids[next_pos[pos]]), _NO_TOKEN
                )
                * width
                + pos
            )

        tree = [0] * width + [*map(leaf_key, range(width))]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < _NO_TOKEN * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            ids[left], ids[right] = rank, _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                node, min_key = width + pos, leaf_key(pos)
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])
        return ids

    def merge_together(self, ids: np.ndarray) -> np.ndarray:
        """Vectorised :meth:`merge`: each row has its own segment tree, and all rows advance one merge per iteration."""
        num_rows, width = ids.shape
        positions = np.arange(width)
        rows = np.arange(num_rows)
        next_pos = np.tile(np.minimum(positions + 1, width - 1), (num_rows, 1))
        prev_pos = np.tile(np.roll(positions, 1), (num_rows, 1))

        def leaf_keys(row: np.ndarray, pos: np.ndarray) -> np.ndarray:
            pairs = _pack_pair(ids[row, pos], ids[row, next_pos[row, pos]])
            return (
                self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)
                * width
                + pos
            )

        trees = np.zeros((num_rows, 2 * width), np.int64)
        trees[:, width:] = leaf_keys(rows[:, None], positions)
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        while len(rows := rows[trees[rows, 1] < _NO_TOKEN * width]):
            rank, left = np.divmod(trees[rows, 1], width)
            right = next_pos[rows, left]
            ids[rows, left], ids[rows, right] = rank, _NO_TOKEN
            next_pos[rows, left], prev_pos[rows, next_pos[rows, right]] = (
                next_pos[rows, right],
                left,
            )
            for pos in (prev_pos[rows, left], left, right):
                node, min_key = width + pos, leaf_keys(rows, pos)
                for _ in range(width.bit_length()):
                    trees[rows, node] = min_key
                    node, min_key = node >> 1, np.minimum(
                        min_key, trees[rows, node ^ 1]
                    )
        return ids

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each packed id sequence to bytes, or to null if it is null, truncated or contains an unknown id."""
        is_complete = pc.binary_length(encoded).fill_null(1).to_numpy() % ID_BYTES == 0
        offsets, content = get_offsets_and_bytes(encoded.filter(is_complete))
        ids = content.view(ID_TYPE)
        tokens = self.tokens.take(pa.array(ids, mask=ids >= len(self.tokens)))
        decoded = pc.binary_join(to_list_array(offsets // ID_BYTES, tokens), b"")
        return decoded.take(pa.array(np.cumsum(is_complete) - 1, mask=~is_complete))


def _pack_pair(left, right):
    return left << 24 | right


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each row's full ``text`` without special tokens, returning ``doc_id`` and binary ``ids``.

    Returns one row per input row, even if ``doc_id`` is null or duplicated. Null or empty text produces no ids. There
    is no shuffle, and each worker encodes each distinct piece once. With ``round_trip``, the same task also adds the
    ``decoded`` column of :func:`decode_ids`, which avoids a second Python worker per core.
    """
    vocabulary = WorkerSingleton(docs.sparkSession, ranks_path, Vocabulary)
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError("The split pattern must have no capturing groups.")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            pieces = [
                pa.array(splitter.findall(text), pa.string())
                for text in batch["text"].to_pylist()
            ]
            split_texts = to_list_array(
                lengths_to_offsets([*map(len, pieces)]), pa.concat_arrays(pieces)
            )
            ids = ids_to_binary(*vocabulary.get().cache.encode(split_texts))
            encoded = batch.select(["doc_id"]).append_column("ids", ids)
            yield (
                encoded.append_column("decoded", vocabulary.get().decode(ids))
                if round_trip
                else encoded
            )

    schema = "doc_id bigint, ids binary" + (", decoded binary" if round_trip else "")
    return docs.select(F.col("doc_id").cast("bigint"), sanitise_text()).mapInArrow(
        encode, schema
    )


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace ``decoded`` with the bytes of each row's ``ids``, or null if they are null or invalid."""
    vocabulary = WorkerSingleton(encoded.sparkSession, ranks_path, Vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids"):
            yield batch.append_column("decoded", vocabulary.get().decode(batch["ids"]))

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(
        decode, StructType([*encoded.schema, StructField("decoded", BinaryType())])
    )
