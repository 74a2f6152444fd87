"""Exact top-k maximum inner product search over integer vectors, using Fagin's threshold algorithm.

Candidates and queries are hash-partitioned into blocks of bounded size, and each task handles one pair of blocks. It
sorts the candidates by each dimension and scans these lists, scoring every row it visits. The values at the current
depth give an upper bound on the score of any unvisited row, and the scan stops once that bound cannot beat the k-th
result. Early termination depends on the data: it comes sooner when a few dimensions dominate and later when many
contribute equally.
"""

import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.llm.tables import deduplicate_by_id
from chromatally.operators.ranking import top_per_group

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 8192


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component x of ``embedding``.

    A row is dropped if its id or embedding is null, any component is null or non-finite, or the vector's squared norm
    could overflow 63 bits. Rows are deduplicated by ``vec_id``.
    """
    deduped = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("bigint"), "embedding"),
        "vec_id",
        "embedding",
    )
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Null, infinite and NaN components propagate to this sum, so the overflow check filters those rows out too.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    return deduped.where(squared_norm_bound < 2.0**63).select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    )


class SortedListIndex:
    """An index over a block of candidates, with one list per dimension sorted by the value in that dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.concatenate([ascending, ascending[:, ::-1]])

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` rows other than ``exclude_id``, and the number of rows visited."""
        dimensions = np.arange(len(query))
        weights = query.tolist()
        list_indices = dimensions + len(query) * (query > 0)
        visited = self._ids == exclude_id
        ids = scores = np.empty(0, np.int64)
        depth = 0
        while not visited.all():
            row_indices = self._lists[list_indices, depth : 2 * depth + k]
            depth += row_indices.shape[1]
            prev_visited = visited.copy()
            visited[row_indices] = True
            new_rows = np.flatnonzero(visited != prev_visited)
            ids, scores = _select_top_k(
                np.append(ids, self._ids[new_rows]),
                np.append(scores, self._vectors[new_rows] @ query),
                k,
            )
            threshold = sum(
                map(
                    operator.mul,
                    self._vectors[row_indices[:, -1], dimensions].tolist(),
                    weights,
                )
            )
            # The comparison is strict because a row that ties the k-th score could still win the tie-break on id.
            if len(ids) == k and threshold < int(scores[-1]):
                break
        return ids, scores, int(visited.sum())


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _to_padded_matrices(*blocks: pa.Table) -> list[np.ndarray]:
    """Convert each block to a matrix with one row per vector, zero-padded to a common width."""
    vectors = [block["vector"].combine_chunks() for block in blocks]
    lengths = np.concatenate([part.value_lengths().to_numpy() for part in vectors])
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.concatenate(
        [part.flatten() for part in vectors]
    )
    return np.split(matrix, np.cumsum([*map(len, blocks)])[:-1])


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs must be in the format returned by :func:`quantise_embeddings`. Self-matches by id are excluded. A query
    with fewer than ``k`` other candidates returns all of them, or no rows if there are none. Ties are broken by the
    smaller ``vec_id``. Shorter vectors are zero-padded. Neither input is broadcast, so both can be arbitrarily large.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    n_blocks = {
        "row": queries.count() // queries_per_block + 1,
        "column": candidates.count() // candidates_per_block + 1,
    }

    def group_by_block_pair(vectors: DataFrame, hash_axis: str, replica_axis: str):
        bucketed = vectors.select(
            "vec_id",
            "vector",
            F.pmod(F.xxhash64("vec_id"), n_blocks[hash_axis])
            .cast("int")
            .alias(hash_axis),
        )
        replicated = bucketed.withColumn(
            replica_axis,
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks[replica_axis] - 1))),
        )
        return replicated.select(
            *(F.col(name).alias(name) for name in replicated.columns)
        ).groupBy("row", "column")

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(query_block) and len(candidate_block):
            query_vectors, candidate_vectors = _to_padded_matrices(
                query_block, candidate_block
            )
            index = SortedListIndex(
                candidate_block["vec_id"].to_numpy(), candidate_vectors
            )
            for query_id, query in zip(query_block["vec_id"].to_numpy(), query_vectors):
                ids, scores, _ = index.search(query, k, query_id)
                results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
        return pa.table(
            [*np.concatenate(results, axis=1)], ["query_id", "vec_id", "score"]
        )

    cogrouped = group_by_block_pair(queries, "row", "column").cogroup(
        group_by_block_pair(candidates, "column", "row")
    )
    local_top_k = cogrouped.applyInArrow(
        search_block_pair, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_per_group(
        local_top_k, "query_id", [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
