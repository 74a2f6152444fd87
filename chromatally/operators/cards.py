"""Generate test cards: synthetic images of horizontal colour bands with known colour coverage."""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from chromatally.functions.colour import (
    channel_differences,
    hex_colour,
    parse_colour,
    quantise,
    squared_norm,
)
from chromatally.functions.columns import integer_divide
from chromatally.functions.pixels import chunk_indices_by_size
from chromatally.functions.shares import percentage
from chromatally.operators.histograms import explode_histograms

# Defaults for recipes with null dimensions or bands. Each band is a (colour, fraction of the height) pair.
DEFAULT_WIDTH = 800
DEFAULT_HEIGHT = 600
DEFAULT_BANDS = (("#FF0000", 0.4), ("#00FF00", 0.3), ("#0000FF", 0.2), ("#FFFF00", 0.1))

MAX_SIDE = 10_000
NOISE_PERCENT = 1

_PIXELS_PER_TASK = 1 << 26
_PIXELS_PER_BATCH = 1 << 22


def validate_recipes(recipes: DataFrame) -> DataFrame:
    """Fill in recipe defaults and add a ``reason`` column that is set for invalid recipes."""
    return recipes.select(
        "recipe_id",
        F.coalesce("width", F.lit(DEFAULT_WIDTH)).alias("width"),
        F.coalesce("height", F.lit(DEFAULT_HEIGHT)).alias("height"),
        F.coalesce("bands", _default_bands()).alias("bands"),
    ).withColumn("reason", _recipe_validation_error())


@cache
def _default_bands() -> Column:
    return F.array(
        [
            F.struct(F.lit(colour).alias("colour"), F.lit(share).alias("height_share"))
            for colour, share in DEFAULT_BANDS
        ]
    )


@cache
def _recipe_validation_error() -> Column:
    return (
        F.when(
            (F.least("width", "height") < 1)
            | (F.greatest("width", "height") > MAX_SIDE),
            "bad_size",
        )
        .when(F.size("bands") == 0, "no_bands")
        .when(
            F.exists("bands.colour", lambda colour: parse_colour(colour).isNull()),
            "bad_colour",
        )
        .when(
            F.exists(
                "bands.height_share",
                lambda share: share.isNull() | ~share.between(0, 1),
            ),
            "bad_share",
        )
    )


def get_invalid_recipes(recipes: DataFrame) -> DataFrame:
    """Return the ``recipe_id`` and ``reason`` of each recipe that fails validation."""
    return (
        validate_recipes(recipes)
        .where(F.isnotnull("reason"))
        .select("recipe_id", "reason")
    )


def compute_card_layouts(recipes: DataFrame) -> DataFrame:
    """Return one card per valid recipe, with its dimensions and ``bands`` as ``colour, share, first_row, band_rows``.

    Bands are stacked from the top and clipped to the card's height. The last band fills any remaining rows.
    """
    return (
        validate_recipes(recipes)
        .where(F.isnull("reason"))
        .withColumn("edges", _band_start_rows())
        .select("recipe_id", "width", "height", _position_bands().alias("bands"))
    )


@cache
def _band_start_rows() -> Column:
    """Return an array expression with the start row of each band."""
    height = F.col("height")

    def add_edge(edges: Column, share: Column) -> Column:
        return F.array_append(
            edges,
            F.least(
                height, F.element_at(edges, -1) + F.floor(height * share).cast("int")
            ),
        )

    return F.aggregate("bands.height_share", F.array(F.lit(0)), add_edge)


@cache
def _position_bands() -> Column:
    edges = F.col("edges")

    def build_band_layout(band: Column, index: Column) -> Column:
        end_row = F.when(index == F.size("bands") - 1, F.col("height")).otherwise(
            edges[index + 1]
        )
        return F.struct(
            parse_colour(band.colour).alias("colour"),
            band.height_share.alias("share"),
            edges[index].alias("first_row"),
            (end_row - edges[index]).alias("band_rows"),
        )

    return F.transform("bands", build_band_layout)


def explode_bands(cards: DataFrame) -> DataFrame:
    """Return one row per band, with its row range and pixel count."""
    return cards.select(
        "recipe_id", "width", F.posexplode_outer("bands").alias("position", "band")
    ).select(
        "recipe_id",
        (F.col("position") + 1).alias("band"),
        hex_colour("band.colour"),
        "band.first_row",
        "band.band_rows",
        (F.col("band.band_rows") * F.col("width")).cast("bigint").alias("pixel_count"),
    )


def render_cards(
    cards: DataFrame, total_pixels: int, noise_percent: int = 0, seed: int = 0
) -> DataFrame:
    """Render each card to ``rgb_pixels``, setting ``noise_draws`` randomly sampled pixels to random colours.

    A card's noise depends only on the seed and its ``recipe_id``. Rendered cards are much larger than their recipes,
    so the partition count is derived from the ``total_pixels`` to be rendered.
    """
    num_partitions = max(
        cards.sparkSession.sparkContext.defaultParallelism,
        total_pixels // _PIXELS_PER_TASK,
    )
    noise_draws = integer_divide(
        F.col("width").cast("bigint") * F.col("height") * noise_percent, 100
    )
    render_specs = cards.repartition(num_partitions, "recipe_id").withColumn(
        "noise_draws", noise_draws
    )
    schema = StructType([*render_specs.schema, StructField("rgb_pixels", BinaryType())])
    return render_specs.mapInArrow(partial(_render_batches, seed=seed), schema)


def _render_batches(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pixel_counts = batch["width"].to_numpy() * batch["height"].to_numpy()
        for indices in chunk_indices_by_size(pixel_counts, _PIXELS_PER_BATCH):
            cards = batch.take(indices)
            rasters = [_render_card(card, seed) for card in cards.to_pylist()]
            yield cards.append_column("rgb_pixels", pa.array(rasters, pa.binary()))


def _render_card(card: dict, seed: int) -> bytes:
    pixel_buffer = bytearray().join(
        band["colour"].to_bytes(3, "big") * (band["band_rows"] * card["width"])
        for band in card["bands"]
    )
    pixels = np.frombuffer(pixel_buffer, np.uint8).reshape(-1, 3)
    if num_draws := card["noise_draws"]:
        rng = np.random.default_rng([seed % 2**64, card["recipe_id"] % 2**64])
        pixels[rng.integers(len(pixels), size=num_draws)] = rng.integers(
            256, size=(num_draws, 3)
        )
    return pixels.tobytes()


def compare_with_requested_coverage(cards: DataFrame, measured: DataFrame) -> DataFrame:
    """Compare requested, rendered and measured coverage for each card and quantised band colour.

    ``measured`` holds each card's ``bands`` and the histogram of its file. ``measured_percentage`` counts only pixels
    that match the band colour, as the coverage job would. Lossy compression can shift a whole band across a
    quantisation boundary, so ``nearest_percentage`` assigns every pixel to the nearest band colour, and ``deviation``
    is its difference from the rendered coverage.
    """
    requested_bands = cards.select(
        "recipe_id", "width", "height", F.inline_outer("bands")
    ).select(
        "recipe_id",
        quantise("colour").alias("colour"),
        "share",
        (F.col("band_rows") * F.col("width")).alias("drawn"),
        (F.col("height") * F.col("width")).alias("total_pixels"),
    )
    percentages = (
        percentage(F.zeroifnull(F.sum(count_col)), F.max("total_pixels")).alias(
            f"{count_col}_percentage"
        )
        for count_col in ("drawn", "measured", "nearest")
    )
    return (
        requested_bands.unionByName(
            _assign_pixels_to_bands(measured), allowMissingColumns=True
        )
        .groupBy("recipe_id", hex_colour())
        .agg((F.sum("share") * 100).alias("ordered_percentage"), *percentages)
        .withColumn(
            "deviation", F.col("nearest_percentage") - F.col("drawn_percentage")
        )
    )


def _assign_pixels_to_bands(measured: DataFrame) -> DataFrame:
    """Assign each colour's pixels to the nearest rendered band (``nearest``) and any matching band (``measured``)."""
    rendered_bands = F.filter("bands", lambda band: band.band_rows > 0)
    cards = measured.withColumns(
        {
            "ordered_colours": F.transform("bands", lambda band: quantise(band.colour)),
            "drawn_colours": F.transform(
                rendered_bands, lambda band: quantise(band.colour)
            ),
        }
    )
    band_distances = F.transform(
        "drawn_colours",
        lambda band: F.struct(
            squared_norm(channel_differences("colour", band)), band.alias("colour")
        ),
    )
    pixel_count, zero = F.col("pixel_count"), F.lit(0)
    assignments = F.array(
        F.struct(
            F.array_min(band_distances).colour.alias("colour"),
            zero.alias("measured"),
            pixel_count.alias("nearest"),
        ),
        F.struct("colour", pixel_count.alias("measured"), zero.alias("nearest")),
    )
    return (
        explode_histograms(cards, "recipe_id", "ordered_colours", "drawn_colours")
        .select("recipe_id", "ordered_colours", F.inline(assignments))
        .where(F.array_contains("ordered_colours", F.col("colour")))
        .drop("ordered_colours")
    )
