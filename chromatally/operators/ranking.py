"""Ranks and running totals that stay parallel on skewed data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chromatally.functions.columns import ColumnOrName
from chromatally.workspace import materialise


def top_per_group(
    df: DataFrame, by: str, order: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies a constant row-number limit before the shuffle, so each task shuffles at most ``k`` rows of
    a large group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(by).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= k)


def range_partition(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition ``df`` on ascending ``by`` and ``order``, adding the partition ID as ``slice``.

    Slices are similar in size, so a large group spans many of them. Spark picks the range boundaries by sampling,
    so the result is materialised to keep them stable for all downstream uses.
    """
    return materialise(
        df.repartitionByRange(*by, *order).withColumn("slice", F.spark_partition_id())
    )


def with_running_values(
    slices: DataFrame,
    order: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
    following: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Apply window functions to the output of :func:`range_partition` without shuffling a whole group to one task.

    ``sums`` and ``following`` map new column names to expressions. ``sums`` produces running sums within the group.
    ``following`` produces lead values, and its expressions may be null only in a group's first row.

    Each slice is windowed independently, then corrected with aggregates of the group's other slices, which needs a
    window over only one row per slice. At most two groups cross a slice's boundaries, so the corrections have at most
    two rows per slice and can be broadcast.
    """
    following = following or {}
    slice_keys = [*by, "slice"]
    group_window = Window.partitionBy(*by)
    cross_slice_window = group_window.orderBy("slice")
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    slice_aggregates = slices.groupBy(*slice_keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            F.min_by(value, F.struct(*order)).alias(name)
            for name, value in following.items()
        ),
    )
    corrections = slice_aggregates.select(
        *slice_keys,
        (F.count("*").over(group_window) > 1).alias("is_split"),
        *(
            (F.sum(name).over(cross_slice_window) - F.col(name)).alias(f"{name}_before")
            for name in sums
        ),
        *(
            F.lead(name).over(cross_slice_window).alias(f"{name}_after")
            for name in following
        ),
    ).where("is_split")
    # Hash partitioning on the slice ID would assign several slices to some tasks and none to others.
    windowed = slices.repartitionById(
        max(slices.rdd.getNumPartitions(), 1), "slice"
    ).select(
        "*",
        *(
            F.sum(value).over(running_window).alias(name)
            for name, value in sums.items()
        ),
        *(
            F.lead(value).over(slice_window).alias(name)
            for name, value in following.items()
        ),
    )
    return windowed.join(F.broadcast(corrections), slice_keys, "left").select(
        *(name for name in slices.columns if name != "slice"),
        *((F.col(name) + F.zeroifnull(f"{name}_before")).alias(name) for name in sums),
        *(F.coalesce(name, f"{name}_after").alias(name) for name in following),
    )
