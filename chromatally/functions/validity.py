"""Validation rules for files, rasters and feed events. Only the first failing rule is reported."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magic bytes of each supported format.
SIGNATURES = {
    b"\xff\xd8\xff": "jpeg",
    b"\x89PNG\r\n\x1a\n": "png",
    b"GIF87a": "gif",
    b"GIF89a": "gif",
    b"BM": "bmp",
}

# Little- and big-endian TIFF signatures. TIFF decoding is opt-in.
TIFF_SIGNATURES = {b"II*\0": "tiff", b"MM\0*": "tiff"}

LOSSLESS_FORMATS = ("png", "gif", "bmp")

RASTER_COLUMNS = ("height", "width", "n_channels", "pixels")


@cache
def file_format(read_tiff: bool = False) -> Column:
    """Detect the format of ``image_bytes`` from its magic bytes, or return ``unreadable``, ``empty`` or ``unknown``."""
    content = F.col("image_bytes")
    detected_format = F.when(content.isNull(), "unreadable").when(
        F.length(content) == 0, "empty"
    )
    for signature, format_name in (
        SIGNATURES | TIFF_SIGNATURES if read_tiff else SIGNATURES
    ).items():
        detected_format = detected_format.when(
            content.substr(1, len(signature)) == signature, format_name
        )
    return detected_format.otherwise("unknown")


def file_validation_error() -> Column:
    """Return ``(reason, cause)`` if a file fails the pre-decode checks for its ``file_format``, otherwise null.

    A PNG's 25th byte is its bit depth.
    """
    return F.expr("""CASE
            WHEN file_format = 'unreadable' THEN ('unreadable', 'The content is missing')
            WHEN file_format = 'empty' THEN ('empty', 'The file has no bytes')
            WHEN file_format = 'unknown'
                THEN ('unknown_format', concat('No format in use starts with ', hex(substring(image_bytes, 1, 8))))
            WHEN file_format = 'png' AND substring(image_bytes, 25, 1) = X'10'
                THEN ('unsupported', 'The samples have 16 bits')
        END""").cast("struct<reason:string,cause:string>")


def raster_validation_error() -> Column:
    """Validate a raster against its declared size and layout (grey, BGR or BGRA), returning an error code or null."""
    return F.expr("""CASE
            WHEN height IS NULL OR width IS NULL OR n_channels IS NULL OR pixels IS NULL THEN 'missing'
            WHEN height = -1 THEN 'undecoded'
            WHEN height < 1 OR width < 1 THEN 'bad_size'
            WHEN n_channels NOT IN (1, 3, 4) THEN 'bad_channels'
            WHEN NOT (length(pixels) <=> try_multiply(bigint(height) * width, n_channels)) THEN 'bad_length'
        END""")


def is_valid_raster() -> Column:
    """Check whether a raster passes validation. The simple comparisons are repeated to enable predicate pushdown."""
    return (
        F.expr("height > 0 AND width > 0 AND n_channels IN (1, 3, 4)")
        & raster_validation_error().isNull()
    )


@cache
def event_fault() -> Column:
    """Return the validation error code for an upload feed event, or null if the event is valid."""
    event_type = F.col("event_type")
    return (
        F.when(F.isnull("event_time"), "no_event_time")
        .when(event_type == "put", raster_validation_error())
        .when(~event_type.eqNullSafe("delete"), "unknown_type")
    )
