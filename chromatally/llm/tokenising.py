"""Tokenise text with a ``tokenizers`` vocabulary, using a per-worker cache to avoid re-encoding repeated words."""

import json
import os
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from chromatally.llm.arrays import (
    to_list_array,
    split_batches_by_bytes,
    ids_to_binary,
    lengths_to_offsets,
)
from chromatally.llm.tables import sanitise_text

PIECE_CACHE_SIZE = 400_000

_PIECES_PER_CALL = 1000

# Normalisation and pre-tokenisation steps of the public word-level vocabularies. They split on whitespace and drop it,
# lowercase the text, and separate punctuation from the preceding letters.
_WORD_LEVEL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class WorkerSingleton:
    """An object built lazily from a vocabulary file, once per Python worker, and reused across tasks.

    The file contents are broadcast, so executors need no local copy. The broadcast size is independent of the corpus.
    """

    def __init__(
        self, spark: SparkSession, path: str, factory: Callable[[str], object]
    ):
        self._held: Broadcast = spark.sparkContext.broadcast(
            {"content": Path(path).read_text("utf-8")}
        )
        self._build = factory

    def get(self):
        state = self._held.value
        if "built" not in state:
            state["built"] = self._build(state["content"])
        return state["built"]


class PieceCache:
    """Caches token ids for the first ``capacity`` distinct text pieces, which in practice include the frequent ones."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        capacity: int = PIECE_CACHE_SIZE,
    ):
        self._encode, self._capacity = encode, capacity
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and concatenated token ids for texts given as lists of pieces."""
        n_cached = len(self._pieces)
        # Dictionary encoding assigns indices in order of first appearance, so cached pieces keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._pieces, texts.flatten()]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_encoded.dictionary[n_cached:])]
        )
        self._pieces, self._ids = self._within_capacity(dict_encoded.dictionary, ids)
        return _concat_piece_ids(ids.take(dict_encoded.indices[n_cached:]), texts)

    def _within_capacity(
        self, pieces: pa.Array, ids: pa.ListArray
    ) -> tuple[pa.Array, pa.ListArray]:
        """Truncate to capacity. Long pieces use several slots, which bounds memory even for texts without spaces."""
        cumulative_slots = np.cumsum(pc.binary_length(pieces).to_numpy() // 16 + 1)
        cutoff = int(np.searchsorted(cumulative_slots, self._capacity, side="right"))
        return pieces[:cutoff], ids[:cutoff]


class TextEncoder:
    """Encodes texts like ``tokenizers``, adding no special tokens and treating any in the input as plain text.

    With a word-level vocabulary, words encode independently, so their ids are cached. With any other vocabulary, each
    text is passed to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            PieceCache(self._encode_pieces)
            if _is_word_level(json.loads(tokenizer_json))
            else None
        )
        self._end_id = end_id
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and concatenated token ids for ``texts``, with the EOS id appended to each text."""
        if self._cache:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            dict_encoded = words.flatten().dictionary_encode()
            ids_per_word = to_list_array(
                *self._cache.encode(
                    _split_trailing_punctuation(dict_encoded.dictionary)
                )
            )
            offsets, ids = _concat_piece_ids(
                ids_per_word.take(dict_encoded.indices), words
            )
        else:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            offsets = lengths_to_offsets([*map(len, encoded)])
            ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return offsets + np.arange(len(offsets)), np.insert(
            ids, offsets[1:], self._end_id
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces. Those with only a-z skip normalisation and pre-tokenisation, which would not change them."""
        is_alpha = pc.ascii_is_alpha(pieces).to_numpy(zero_copy_only=False)
        other_ids = _encode_each(self._tokenizer, pieces.filter(~is_alpha))
        alpha_tokens = map(
            self._tokenizer.model.tokenize,
            pieces.filter(is_alpha).to_numpy(zero_copy_only=False),
        )
        alpha_ids = pa.array(
            ([token.id for token in tokens] for tokens in alpha_tokens),
            other_ids.type,
            size=int(is_alpha.sum()),
        )
        return pa.concat_arrays([other_ids, alpha_ids]).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )


def _is_word_level(config: dict) -> bool:
    normaliser = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = normaliser.get("normalizers", []) + pre_tokenizer.get("pretokenizers", [])
    return steps == _WORD_LEVEL_NORMALISERS and all(
        token["special"] for token in config["added_tokens"]
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.ListArray:
    """Split ``Word,`` into ``word`` and ``,`` so that its variants share a cache entry. Other words are not split."""
    stripped = pc.ascii_rtrim(words, string.punctuation)
    spaced = pc.binary_join_element_wise(
        pc.ascii_lower(stripped), pc.ascii_ltrim(words, string.ascii_letters), " "
    )
    return pc.ascii_split_whitespace(
        pc.if_else(pc.ascii_is_alpha(stripped), spaced, words)
    )


def _encode_each(tokenizer: Tokenizer, pieces: pa.Array) -> pa.ListArray:
    ids = [np.empty(0, np.int32)]
    lengths = [np.empty(0, np.int64)]
    for start in range(0, len(pieces), _PIECES_PER_CALL):
        batch = pieces[start : start + _PIECES_PER_CALL].to_pylist()
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoded.ids, np.int32))
        lengths.append(
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
        )
    return to_list_array(
        lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
    )


def _concat_piece_ids(
    ids_per_piece: pa.ListArray, texts: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated token ids for ``texts``, given the ids of their flattened pieces."""
    offsets = lengths_to_offsets(ids_per_piece.value_lengths())[
        lengths_to_offsets(texts.value_lengths())
    ]
    return offsets, ids_per_piece.flatten().to_numpy()


def create_text_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> WorkerSingleton:
    """Create a per-worker :class:`TextEncoder` for use in Spark tasks."""
    return WorkerSingleton(spark, tokenizer_path, partial(TextEncoder, end_id=end_id))


def tokenise(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return ``doc_id`` and binary ``ids`` for each full ``text``, ending in ``end_id``. Null is treated as empty."""
    encoder = create_text_encoder(docs.sparkSession, tokenizer_path, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            yield batch.select(["doc_id"]).append_column(
                "ids", ids_to_binary(*encoder.get().encode(batch["text"]))
            )

    return docs.select(docs["doc_id"].cast("bigint"), sanitise_text()).mapInArrow(
        encode_partition, "doc_id bigint, ids binary"
    )
