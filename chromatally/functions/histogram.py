"""Expressions over a histogram: a map from colour to pixel count, in ascending order of colour."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chromatally.functions.columns import ColumnOrName, array_sum, as_column

HISTOGRAM_TYPE = "map<int,int>"


def sum_pixel_counts(histogram: ColumnOrName = "histogram") -> Column:
    """Sum the pixel counts across all colours."""
    return array_sum(F.map_values(histogram))


def dominant_colour(histogram: ColumnOrName = "histogram") -> Column:
    """Return the most frequent colour, or null for an empty histogram. Ties are broken by lowest colour value."""
    counts = F.map_values(histogram)
    return F.get(
        F.map_keys(histogram),
        F.array_position(counts, F.array_max(counts)).cast("int") - 1,
    )


def top_n_colours(n: int, histogram: ColumnOrName = "histogram") -> Column:
    """Return the top ``n`` entries as ``(colour, pixel_count)``, ordered by descending pixel count, then colour."""
    sort_keys = F.transform(
        F.map_entries(histogram),
        lambda entry: F.struct(
            (-entry.value).alias("negated"), entry.key.alias("colour")
        ),
    )
    return F.transform(
        F.slice(F.sort_array(sort_keys), 1, max(n, 0)),
        lambda entry: F.struct(
            entry.colour.alias("colour"), (-entry.negated).alias("pixel_count")
        ),
    )


def min_colours_for_coverage(
    percent: int,
    histogram: ColumnOrName = "histogram",
    total: ColumnOrName = "total_pixels",
) -> Column:
    """Return the minimum number of colours needed to cover ``percent`` of ``total`` pixels."""
    threshold = as_column(total).cast("bigint") * percent

    def accumulate(acc: Column, pixel_count: Column) -> Column:
        next_acc = F.struct(
            (acc.pixels + pixel_count).alias("pixels"),
            (acc.colours + 1).alias("colours"),
        )
        return F.when(acc.pixels * 100 >= threshold, acc).otherwise(next_acc)

    initial = F.struct(
        F.lit(0).cast("bigint").alias("pixels"), F.lit(0).alias("colours")
    )
    return F.aggregate(
        F.sort_array(F.map_values(histogram), asc=False), initial, accumulate
    ).colours


def entropy_bits(
    histogram: ColumnOrName = "histogram", total: ColumnOrName = "total_pixels"
) -> Column:
    """Return the Shannon entropy of the colour distribution, in bits."""
    total = as_column(total)
    terms = F.transform(
        F.map_values(histogram),
        lambda pixel_count: pixel_count / total * F.log2(total / pixel_count),
    )
    return array_sum(terms, "double")
