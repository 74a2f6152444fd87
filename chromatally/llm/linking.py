"""Compute connected components from buckets of candidate matches, using only DataFrame operations.

The result is the same as verifying every pair in every bucket, but large buckets are never expanded into all their
pairs. Members are first compared with one pivot per bucket, which connects any number of duplicates with one comparison
each. After that, only members of different components are compared, in tiles of bounded size, where a cheap prefilter
on sketches rejects most pairs.

No step collects a whole bucket or component in one task. Aggregations are partial before the shuffle, and hot keys
occur only on the many side of a plain join, which Spark handles with a broadcast join or adaptive skew join.
"""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromatally.functions.columns import integer_divide
from chromatally.operators.joins import prefilter_by_keys
from chromatally.sources.staging import (
    StagedTable,
    split_by_key,
    stage,
    stage_parts,
    staged_briefly,
)

PairPredicate = Callable[[Column, Column], Column]
# Takes candidate member pairs and returns the component pairs of those that match.
Verifier = Callable[[DataFrame], DataFrame]

MEMBERS_PER_TILE = 256

# With this few sketch comparisons left per member, another pivot round is not worth the extra Spark jobs.
_CHEAP_PAIRS_PER_MEMBER = 32
_PAIR_BYTES = 32
_BUCKET_BYTES = 8
# Spark sizes tasks by input bytes, but the runtime of a join on buckets depends on the number of pairs.
_PAIRS_PER_TASK = 200_000
_SKETCH_BYTES_PER_TASK = 16 << 20


def contract_graph(edges_df: DataFrame) -> list[StagedTable]:
    """Return the ordered relabellings that map all nodes connected by ``left`` and ``right`` to one representative.

    In each iteration, a node takes the label with the lowest hash among itself and its neighbours. The graph shrinks by
    a constant factor regardless of its shape, giving a logarithmic number of progressively smaller iterations.
    """
    edges = stage(
        edges_df.select("left", "right").where(F.col("left") != F.col("right")), "links"
    )
    relabellings = []
    while edges.count:
        min_endpoint = F.when(
            F.xxhash64("left") < F.xxhash64("right"), F.col("left")
        ).otherwise(F.col("right"))
        # Coalesce so that edges that fit in one task are grouped without a shuffle.
        rows = edges.rows.coalesce(edges.tasks)
        candidates = rows.select(
            F.explode(F.array("left", "right")).alias("old_name"),
            min_endpoint.alias("offer"),
        )
        new_labels = candidates.groupBy("old_name").agg(
            F.min_by("offer", F.xxhash64("offer")).alias("new_name")
        )
        relabellings.append(stage(new_labels.coalesce(edges.tasks), "renaming"))
        relabelled = apply_relabellings(
            apply_relabellings(rows, "left", relabellings[-1:]),
            "right",
            relabellings[-1:],
        )
        edges = stage(
            _distinct_pairs(relabelled, F.col("left"), F.col("right")).coalesce(
                edges.tasks
            ),
            "links",
        )
    return relabellings


def apply_relabellings(
    rows: DataFrame, column: str, relabellings: Sequence[StagedTable]
) -> DataFrame:
    """Apply the ``relabellings`` from :func:`contract_graph` to ``column``."""
    for relabelling in relabellings:
        joined = rows.join(
            relabelling.lookup, F.col(column) == F.col("old_name"), "left"
        )
        rows = joined.withColumn(column, F.coalesce("new_name", column)).drop(
            "old_name", "new_name"
        )
    return rows


def find_connected_components(
    members: StagedTable,
    items: DataFrame,
    could_match: PairPredicate,
    is_match: PairPredicate,
    tile: int = MEMBERS_PER_TILE,
) -> StagedTable:
    """Return the ``node`` and its connected ``component`` for each row of ``items``.

    Args:
        members: ``bucket`` and ``node`` rows. Matching nodes that share a bucket are assigned the same component.
        items: one row per ``node`` in ``members``, with its ``content`` and a compact ``sketch`` of that content.
        could_match: prefilter on two sketches. Pairs that fail it can skip verification.
        is_match: exact predicate on two contents. Every edge must satisfy it.
        tile: approximate number of bucket members on each side of the comparisons done by one task.
    """
    sketch_filter = _apply_pair_predicate(could_match, "sketch")
    match_filter = _apply_pair_predicate(is_match, "content")
    unresolved, relabellings, remaining_pairs = _prune_with_pivots(
        members, lambda pairs: _verified(pairs, items, match_filter)
    )
    if remaining_pairs:
        pairs = _pairs_across_components(
            unresolved.join(items.select("node", "sketch"), "node"), sketch_filter, tile
        )
        relabellings += contract_graph(_verified(pairs, items, match_filter))
    return stage(
        apply_relabellings(
            items.select("node", F.col("node").alias("component")),
            "component",
            relabellings,
        ),
        "components",
    )


def find_components_in_noisy_buckets(
    members: StagedTable,
    items: StagedTable,
    could_match: PairPredicate,
    is_match: PairPredicate,
    tile: int = MEMBERS_PER_TILE,
) -> StagedTable:
    """Find connected components when nodes have many buckets and most collisions are false positives.

    The components are the same as for :func:`find_connected_components`, but ``members`` must also include the bucket
    ``size``, and only nodes that match another node are returned.

    Pivots are used only for buckets larger than ``tile``. Sketches are compared within the bucket join, so only
    candidate pairs are materialised. Each node is first verified against the lower-id node with which it shares the
    most buckets. This connects most near duplicates, so their other pairs can be skipped. All remaining pairs are
    verified in passes, each shuffling only the contents of its pairs and at most roughly the size of ``items``.
    """
    spark = items.rows.sparkSession
    sketch_filter = _apply_pair_predicate(could_match, "sketch")
    match_filter = _apply_pair_predicate(is_match, "content")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        with staged_briefly(spark, [pairs], "pairs-due") as pending:
            parts = split_by_key(
                pending.rows, "left.node", items.passes(pending.count * items.row_size)
            )

            def verify_part(part: DataFrame) -> DataFrame:
                nodes = part.select(
                    F.explode(F.array("left.node", "right.node")).alias("node")
                )
                part_items = prefilter_by_keys(
                    items.rows,
                    nodes,
                    "node",
                    min(2 * pending.count // len(parts), items.count),
                )
                return _verified(part.hint("merge"), part_items, match_filter)

            return stage_parts(spark, map(verify_part, parts), "matches").rows

    is_large_bucket = F.col("size") > tile
    large_bucket_members = stage(
        members.rows.where(is_large_bucket)
        .select("bucket", "node")
        .coalesce(members.tasks),
        "crowds",
    )
    pairs_per_member = (
        F.when(condition, (F.col("size") - 1) / 2)
        for condition in (~is_large_bucket, is_large_bucket)
    )
    small_bucket_pairs, large_bucket_pairs = members.rows.agg(
        *(F.zeroifnull(F.sum(expr)) for expr in pairs_per_member)
    ).first()
    unresolved, relabellings, unresolved_pairs = _prune_with_pivots(
        large_bucket_members, verify_pairs, 2 * large_bucket_pairs
    )

    def generate_candidate_pairs() -> Iterator[DataFrame]:
        small_bucket_members = members.rows.where(~is_large_bucket)
        num_members = members.count - large_bucket_members.count
        with staged_briefly(
            spark,
            _sketches_with_buckets(items, small_bucket_members, num_members),
            "sketches",
        ) as sketches:
            sketch_bytes = (sketches.size - num_members * _BUCKET_BYTES) / max(
                sketches.count, 1
            )

            def split_into_passes(
                rows: DataFrame, num_rows: int, pairs: float
            ) -> Iterator[tuple[DataFrame, int]]:
                num_passes = items.passes(num_rows * sketch_bytes + pairs * _PAIR_BYTES)
                num_tasks = max(
                    pairs / _PAIRS_PER_TASK,
                    num_rows * sketch_bytes / _SKETCH_BYTES_PER_TASK,
                )
                for part in split_by_key(rows, "bucket", num_passes):
                    yield part, int(num_tasks / num_passes) + 1

            bucket_sketches = sketches.rows.select(
                F.explode("buckets").alias("bucket"), "node", "sketch"
            )
            for part, num_partitions in split_into_passes(
                bucket_sketches, num_members, small_bucket_pairs
            ):
                yield _count_candidate_pairs(
                    part.repartition(num_partitions, "bucket"), sketch_filter
                ).coalesce(members.tasks)
            if unresolved_pairs:
                for part, num_partitions in split_into_passes(
                    unresolved, large_bucket_members.count, unresolved_pairs
                ):
                    part_sketches = prefilter_by_keys(
                        sketches.rows.drop("buckets"),
                        part,
                        "node",
                        min(large_bucket_members.count, items.count),
                    )
                    tiled_pairs = _pairs_across_components(
                        part.join(part_sketches, "node"),
                        sketch_filter,
                        tile,
                        num_partitions,
                    )
                    yield tiled_pairs.selectExpr(
                        "left.node AS left", "right.node AS right", "1L AS meetings"
                    )

    labels = _compose_relabellings(relabellings, items.rows)
    with staged_briefly(spark, generate_candidate_pairs(), "pairs") as pairs:
        repeated_pairs = pairs.rows.where(F.col("meetings") > 1).groupBy("right")
        top_pairs = stage(
            repeated_pairs.agg(F.max_by("left", "meetings").alias("left")).coalesce(
                pairs.tasks
            ),
            "likeliest",
        )
        remaining = pairs.rows.join(top_pairs.lookup, ["left", "right"], "left_anti")
        for pending, num_pairs in (
            (top_pairs.rows, top_pairs.count),
            (remaining, pairs.count - top_pairs.count),
        ):
            if num_pairs and (
                merges := contract_graph(
                    verify_pairs(
                        _filter_unconnected_pairs(pending, labels).coalesce(pairs.tasks)
                    )
                )
            ):
                labels = _compose_relabellings([labels, *merges], items.rows)
    return StagedTable(labels.rows.toDF("node", "component"), labels.count, labels.size)


def _apply_pair_predicate(predicate: PairPredicate, column: str) -> Column:
    """Apply ``predicate`` to the left and right ``column``.

    Large expressions are slow to build, so the result is reused across all passes.
    """
    return predicate(F.col(f"left_{column}"), F.col(f"right_{column}"))


def _sketches_with_buckets(
    items: StagedTable, members: DataFrame, num_members: int
) -> Iterator[DataFrame]:
    """Yield each ``node`` with its ``sketch`` and its ``buckets`` from ``members``, avoiding a join in later passes."""
    num_passes = items.passes(items.size + num_members * _PAIR_BYTES)
    for part_items, part_members in zip(
        split_by_key(items.rows, "node", num_passes),
        split_by_key(members, "node", num_passes),
    ):
        buckets = (
            part_members.repartition("node")
            .groupBy("node")
            .agg(F.collect_list("bucket").alias("buckets"))
        )
        yield part_items.select("node", "sketch").join(buckets, "node", "left")


def _compose_relabellings(
    relabellings: Sequence[StagedTable], nodes: DataFrame
) -> StagedTable:
    """Return a single mapping equivalent to applying all ``relabellings`` to ``nodes`` in order."""
    mapped_nodes = nodes.select("node").limit(0)
    for relabelling in relabellings:
        mapped_nodes = mapped_nodes.union(relabelling.rows.select("old_name"))
    relabelled = apply_relabellings(
        mapped_nodes.distinct().withColumn("component", F.col("node")),
        "component",
        relabellings,
    )
    num_partitions = max((relabelling.tasks for relabelling in relabellings), default=1)
    return stage(
        relabelled.toDF("old_name", "new_name").coalesce(num_partitions), "renaming"
    )


def _count_candidate_pairs(members: DataFrame, could_match: Column) -> DataFrame:
    """Count the shared buckets (``meetings``) of each ``left`` and ``right`` node pair that passes ``could_match``."""
    left, right = (
        members.selectExpr("bucket", f"node AS {side}", f"sketch AS {side}_sketch")
        for side in ("left", "right")
    )
    joined = left.join(right.hint("merge"), "bucket").where(
        F.col("left") < F.col("right")
    )
    return (
        joined.where(could_match)
        .groupBy("left", "right")
        .agg(F.count("*").alias("meetings"))
    )


def _filter_unconnected_pairs(pairs: DataFrame, names: StagedTable) -> DataFrame:
    """Return the distinct node ``pairs`` that ``names`` maps to different components, as (node, component) structs."""
    pairs = pairs.select("left", "right").distinct()
    member_cols = []
    for side in ("left", "right"):
        pairs = apply_relabellings(
            pairs.withColumn(f"{side}_component", F.col(side)),
            f"{side}_component",
            [names],
        )
        member_cols.append(
            F.struct(
                F.col(side).alias("node"), F.col(f"{side}_component").alias("component")
            ).alias(side)
        )
    return pairs.where(F.col("left_component") != F.col("right_component")).select(
        *member_cols
    )


def _prune_with_pivots(
    members: StagedTable, verify_pairs: Verifier, pairs: float = math.inf
) -> tuple[DataFrame, list[StagedTable], float]:
    """Run pivot rounds as long as each one at least halves the number of candidate ``pairs``.

    Returns the members of mixed buckets, the relabellings and the estimated number of remaining pairs.
    """
    unresolved = members.rows.withColumn("component", F.col("node"))
    relabellings = []
    remaining_pairs = previous_pairs = math.inf if members.count else 0
    while (
        _CHEAP_PAIRS_PER_MEMBER * members.count < remaining_pairs <= previous_pairs / 2
    ):
        mixed, merges = _compare_with_pivots(unresolved, verify_pairs, members.tasks)
        unresolved = mixed.rows
        relabellings = relabellings + merges
        previous_pairs = min(remaining_pairs, pairs)
        remaining_pairs = (
            unresolved.agg(F.sum(F.col("outsiders").cast("double"))).first()[0]
            if mixed.count
            else 0
        )
    return unresolved, relabellings, remaining_pairs


def _compare_with_pivots(
    members: DataFrame, verify_pairs: Verifier, num_partitions: int
) -> tuple[StagedTable, list[StagedTable]]:
    """Compare each bucket's members with one pivot, then remove the pivot from the bucket.

    Returns the members of mixed buckets and the relabellings.
    """
    member = F.struct("node", "component")
    pivot = F.min_by(member, F.xxhash64("bucket", "node")).alias("pivot")
    pivots = stage(
        members.groupBy("bucket").agg(pivot).coalesce(num_partitions), "pivots"
    )
    non_pivots = members.join(pivots.lookup, "bucket").where(
        F.col("node") != F.col("pivot.node")
    )
    unconnected = non_pivots.where(F.col("component") != F.col("pivot.component"))
    merges = contract_graph(
        verify_pairs(_distinct_pairs(unconnected, member, F.col("pivot")))
    )
    return (
        _find_mixed_buckets(
            apply_relabellings(
                non_pivots.select("bucket", "node", "component"), "component", merges
            ),
            num_partitions,
        ),
        merges,
    )


def _distinct_pairs(rows: DataFrame, left: Column, right: Column) -> DataFrame:
    ordered = F.least(left, right).alias("left"), F.greatest(left, right).alias("right")
    return rows.where(left != right).select(*ordered).distinct()


def _verified(pairs: DataFrame, items: DataFrame, is_match: Column) -> DataFrame:
    """Return the ``left`` and ``right`` components of the member pairs whose contents match."""
    for side in ("left", "right"):
        contents = items.select(
            F.col("node").alias(f"{side}_node"),
            F.col("content").alias(f"{side}_content"),
        )
        pairs = pairs.join(contents, F.col(f"{side}.node") == F.col(f"{side}_node"))
    matches = pairs.where(is_match)
    return matches.select(
        F.col("left.component").alias("left"), F.col("right.component").alias("right")
    )


def _find_mixed_buckets(members: DataFrame, num_partitions: int) -> StagedTable:
    """Return the members of buckets that span multiple components.

    Each row includes the bucket's ``size``, its largest component (``main``) and the number of members outside that
    component (``outsiders``).
    """
    component_counts = members.groupBy("bucket", "component").count()
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max(F.struct("count", "component"))["component"].alias("main"),
    )
    mixed = stage(
        bucket_stats.where(F.col("outsiders") > 0).coalesce(num_partitions),
        "mixed-buckets",
    )
    return (
        stage(members.join(mixed.lookup, "bucket"), "unsettled")
        if mixed.count
        else mixed
    )


def _pairs_across_components(
    members: DataFrame,
    could_match: Column,
    tile: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the candidate pairs in each bucket that could still merge two components.

    Members of a bucket's largest component are never paired with each other.
    """

    def assign_tiles(
        rows: DataFrame, side: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        max_index = {
            "tile_row": integer_divide("outsiders", tile),
            "tile_column": integer_divide("size", tile),
        }
        tiled = rows.select(
            "bucket",
            F.pmod(F.xxhash64("node"), max_index[hashed_axis] + 1).alias(hashed_axis),
            F.explode(F.sequence(F.lit(0), max_index[replicated_axis])).alias(
                replicated_axis
            ),
            F.struct("node", "component").alias(side),
            F.col("sketch").alias(f"{side}_sketch"),
            (F.col("component") == F.col("main")).alias(f"{side}_is_main"),
        )
        return (
            tiled.repartition(num_partitions, "bucket", "tile_row", "tile_column")
            if num_partitions
            else tiled
        )

    non_main_members = assign_tiles(
        members.where(F.col("component") != F.col("main")),
        "left",
        "tile_row",
        "tile_column",
    )
    all_members = assign_tiles(members, "right", "tile_column", "tile_row")
    should_compare = F.col("right_is_main") | (
        F.col("left.component") < F.col("right.component")
    )
    joined = non_main_members.join(
        all_members.hint("merge"), ["bucket", "tile_row", "tile_column"]
    )
    candidates = joined.where(should_compare & could_match)
    return _distinct_pairs(candidates, F.col("left"), F.col("right"))
