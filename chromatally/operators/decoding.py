"""Decode image files to rasters or histograms. A bad file yields a row with a failure reason and never fails the job.

The format is detected from the file's content, not its name. Only the first frame is decoded, alpha is dropped, and
greyscale and palette images are converted to RGB. A failed file's ``reason`` is one of ``unreadable``, ``empty``,
``unknown_format``, ``unsupported`` (16-bit samples, or a pixel count that overflows 32 bits) or ``damaged``, and its
``cause`` is the underlying error message.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromatally.functions.codec import count_image, decode_image, measure_image
from chromatally.functions.colour import QUANTISED_STEP
from chromatally.functions.validity import file_validation_error, file_format


def _apply_codec(
    files: DataFrame,
    keep_cols: Sequence[str],
    codec_expr: Column,
    output_fields: Sequence[str],
    read_tiff: bool = False,
) -> DataFrame:
    """Return ``image_path``, ``keep_cols``, ``reason``, ``cause`` and the ``output_fields`` of ``codec_expr``."""
    read_error_cols = [name for name in files.columns if name == "read_error"]
    reason = F.coalesce("fault.reason", "reason").alias("reason")
    cause = F.coalesce(*read_error_cols, "fault.cause", "cause").alias("cause")
    return (
        files.withColumn("file_format", file_format(read_tiff))
        .withColumn("fault", file_validation_error())
        # The generator blocks predicate pushdown, so downstream filters cannot cause a file to be decoded twice.
        .select(
            "image_path",
            *keep_cols,
            *read_error_cols,
            "fault",
            F.inline_outer(F.when(F.isnull("fault"), F.array(codec_expr)))
        )
        .select("image_path", *keep_cols, reason, cause, *output_fields)
    )


def decode_files(
    files: DataFrame, *keep_cols: str, read_tiff: bool = False
) -> DataFrame:
    """Decode each file to RGB pixels.

    Returns ``image_path``, ``keep_cols``, ``reason``, ``cause``, ``height``, ``width`` and ``rgb_pixels`` for each row.
    ``keep_cols`` may include ``file_format``.
    """
    decode_expr = decode_image(files.sparkSession, "image_bytes", "file_format")
    return _apply_codec(
        files, keep_cols, decode_expr, ["height", "width", "rgb_pixels"], read_tiff
    )


def count_file_colours(
    files: DataFrame,
    *keep_cols: str,
    step: int = QUANTISED_STEP,
    read_tiff: bool = False
) -> DataFrame:
    """Compute the colour histogram of each file.

    Returns ``image_path``, ``keep_cols``, ``reason``, ``cause``, ``total_pixels`` and ``histogram`` for each row.
    Decoding and counting happen in one call within the scan's generated code, so the decoded pixels, which are many
    times larger than the file, are never materialised as a column. Also supports streaming DataFrames.
    """
    histogram_expr = count_image(files.sparkSession, "image_bytes", "file_format", step)
    return _apply_codec(
        files, keep_cols, histogram_expr, ["total_pixels", "histogram"], read_tiff
    )


def get_decode_outcomes(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Report each file's decode outcome, for jobs that do not need colour data.

    Returns ``image_path``, ``keep_cols``, ``reason``, ``cause`` and ``total_pixels`` for each row.
    """
    measure_expr = measure_image(files.sparkSession, "image_bytes", "file_format")
    return _apply_codec(files, keep_cols, measure_expr, ["total_pixels"])


def decode_to_rgb_rasters(files: DataFrame) -> DataFrame:
    """Decode ``files`` to RGB rasters, dropping failures. Deduplicate first, while the data is still compressed."""
    return (
        decode_files(files, "file_format")
        .where(F.isnull("reason"))
        .drop("reason", "cause")
    )
