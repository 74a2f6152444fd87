"""Jobs that render the test cards defined in ``band_recipes`` and validate the analysis against them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromatally.functions.codec import encode_image
from chromatally.functions.colour import hex_colour
from chromatally.functions.shares import percentage
from chromatally.operators import cards
from chromatally.operators.cards import NOISE_PERCENT
from chromatally.operators.decoding import count_file_colours
from chromatally.operators.histograms import explode_histograms
from chromatally.sources.files import read_files, write_files
from chromatally.sources.tables import SCHEMAS, read_table
from chromatally.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Five sample cards for trying out the analysis (red, blue, green, grey and warm), as (colour, height share) pairs.
SAMPLE_BANDS = (
    (("#FF0000", 0.5), ("#800000", 0.3), ("#000000", 0.2)),
    (("#0000FF", 0.4), ("#000080", 0.3), ("#FFFFFF", 0.3)),
    (("#00FF00", 0.4), ("#008000", 0.3), ("#8B4513", 0.2), ("#87CEEB", 0.1)),
    (("#FFFFFF", 0.3), ("#808080", 0.3), ("#404040", 0.2), ("#000000", 0.2)),
    (("#FFA500", 0.4), ("#FFD700", 0.3), ("#FF4500", 0.2), ("#FFFF00", 0.1)),
)


def build_sample_recipes(spark: SparkSession) -> DataFrame:
    """Build recipes for the sample cards, with IDs 1 to 5 and the default size."""
    rows = [
        (recipe_id, None, None, list(bands))
        for recipe_id, bands in enumerate(SAMPLE_BANDS, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["band_recipes"])


def review(recipes: DataFrame) -> int:
    """Log warnings for invalid recipes and return the total pixel count of the valid ones."""
    valid_pixels = F.when(
        F.isnull("reason"), F.col("width") * F.col("height")
    ).otherwise(0)
    validation_summary = (
        cards.validate_recipes(recipes)
        .groupBy("reason")
        .agg(
            F.count("*").alias("recipes"),
            F.min("recipe_id").alias("example"),
            F.sum(valid_pixels).alias("pixels"),
        )
        .collect()
    )
    for row in validation_summary:
        if row.reason:
            log.warning(
                "Skipping %d recipes (%s), such as %d",
                row.recipes,
                row.reason,
                row.example,
            )
    return sum(row.pixels for row in validation_summary)


def draw_cards(recipes: DataFrame, noise_percent: int = 0, seed: int = 0) -> DataFrame:
    """Render a card for each valid recipe. Invalid recipes are logged and skipped."""
    return cards.render_cards(
        cards.compute_card_layouts(recipes), review(recipes), noise_percent, seed
    )


def save_cards(rendered_cards: DataFrame, output_dir: str, extension: str) -> DataFrame:
    """Lazily write each card to ``image<recipe_id>.<extension>`` when the returned DataFrame of files is evaluated."""
    image_bytes = encode_image(
        rendered_cards.sparkSession, "height", "width", "rgb_pixels", extension
    )
    path = F.concat(F.lit(f"{output_dir}/image"), "recipe_id", F.lit(f".{extension}"))
    return write_files(
        rendered_cards.withColumns(
            {"image_path": path, "image_bytes": image_bytes}
        ).drop("rgb_pixels")
    )


def measure_cards(card_files: DataFrame, *keep_columns: str) -> DataFrame:
    """Read saved cards back and count their colours. The job fails if a file cannot be decoded."""
    histograms = count_file_colours(read_files(card_files), *keep_columns)
    decode_error = F.raise_error(
        F.format_string("Cannot measure %s: %s", "image_path", "reason")
    )
    return histograms.where(F.when(F.isnull("reason"), True).otherwise(decode_error))


def band_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row range and pixel count of each band in each valid recipe. Invalid recipes are logged and skipped.

    Returns one row per band, numbered from the top, including bands less than one pixel high. Colours are not
    quantised.
    """
    recipes = read_table(spark, data_dir, "band_recipes")
    review(recipes)
    return cards.explode_bands(cards.compute_card_layouts(recipes))


def skipped_band_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid recipe with its failure reason so that it can be corrected.

    The reason is the first of ``bad_size``, ``no_bands``, ``bad_colour`` and ``bad_share`` that applies.
    """
    return cards.get_invalid_recipes(read_table(spark, data_dir, "band_recipes"))


def noisy_band_images(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Render each card as RGB pixels with 1% random noise. The output is deterministic for a given seed.

    ``noise_draws`` pixels are sampled with replacement, and each is set to a random colour.
    """
    rendered_cards = draw_cards(
        read_table(spark, data_dir, "band_recipes"), NOISE_PERCENT, seed
    )
    return rendered_cards.select(
        "recipe_id", "width", "height", "noise_draws", "rgb_pixels"
    )


def render_band_images(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write each card as a PNG file and count its colours, as a round-trip check with known expected values.

    Returns the pixel count and coverage per card and quantised colour. Bands with the same quantised colour are summed.
    """
    rendered_cards = draw_cards(read_table(spark, data_dir, "band_recipes"))
    histograms = measure_cards(
        save_cards(
            rendered_cards, output_path or new_scratch_path(spark, "cards"), "png"
        ),
        "recipe_id",
    )
    return explode_histograms(histograms, "recipe_id", "total_pixels").select(
        "recipe_id",
        hex_colour(),
        F.col("pixel_count").cast("bigint"),
        percentage("pixel_count", "total_pixels").alias("coverage_percentage"),
    )


def jpeg_band_check(
    spark: SparkSession, data_dir: str, output_path: str | None = None, seed: int = 0
) -> DataFrame:
    """Write noisy cards as JPEG files, analyse them, and compare the measured coverage with the requested coverage.

    This shows how much lossy compression can affect coverage. Returns one row per card and quantised band colour; see
    :func:`~chromatally.operators.cards.compare_with_requested_coverage`.
    """
    recipes = read_table(spark, data_dir, "band_recipes")
    card_files = save_cards(
        draw_cards(recipes, NOISE_PERCENT, seed),
        output_path or new_scratch_path(spark, "cards"),
        "jpg",
    )
    return cards.compare_with_requested_coverage(
        cards.compute_card_layouts(recipes),
        measure_cards(card_files, "recipe_id", "bands"),
    )
