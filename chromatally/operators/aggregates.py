"""Compute totals and percentages within the query plan, without collecting to the driver or rescanning the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chromatally.functions.columns import sum_columns
from chromatally.functions.shares import percentage
from chromatally.operators.joins import join_salted


def with_grand_totals(totals: DataFrame, *measures: str) -> DataFrame:
    """Add ``overall``, a struct with the sum of each of ``measures`` over all rows.

    The sums are computed in a scalar subquery. When ``measures`` includes every aggregate in ``totals``, the subquery
    reuses the shuffle exchange of ``totals``, which avoids recomputation.
    """
    return totals.withColumn(
        "overall", totals.select(F.struct(*sum_columns(*measures))).scalar()
    )


def with_coverage(
    totals: DataFrame,
    count_col: str,
    by: Sequence[str] = (),
    salt_col: str | None = None,
) -> DataFrame:
    """Add ``coverage_percentage``: ``count_col`` as a percentage of its ``by`` group's total, or of the grand total.

    ``totals`` is already aggregated by colour, so a group of quantised colours has at most 4096 rows regardless of the
    image count. Groups of exact colours can have millions of rows, so they are salted on ``salt_col`` to avoid skew.
    """
    if by and salt_col:
        keyed_totals = totals.withColumn("group", F.struct(*by))
        group_totals = keyed_totals.groupBy("group").agg(
            F.sum(count_col).alias("group_total"), F.count("*").alias("group_rows")
        )
        joined = join_salted(
            keyed_totals, group_totals, "group", size="group_rows", spread_by=salt_col
        )
        return joined.select(
            *totals.columns,
            percentage(count_col, "group_total").alias("coverage_percentage"),
        )
    if by:
        return totals.withColumn(
            "coverage_percentage",
            percentage(count_col, F.sum(count_col).over(Window.partitionBy(*by))),
        )
    coverage = percentage(count_col, f"overall.{count_col}")
    return (
        with_grand_totals(totals, count_col)
        .withColumn("coverage_percentage", coverage)
        .drop("overall")
    )
