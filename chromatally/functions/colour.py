"""Expressions for colours stored as packed integers, ``red << 16 | green << 8 | blue``.

Jobs group and shuffle on the 4-byte value and format it only for output. Packed colours sort in the same order as
their hex strings.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from chromatally.functions.columns import ColumnOrName, as_column, integer_divide

EXACT_STEP = 1
QUANTISED_STEP = 16
VALID_STEPS = (1, 2, 4, 8, 16, 32, 64, 128)

QUANTISED_COLOUR_COUNT = (256 // QUANTISED_STEP) ** 3

CHANNELS = ("red", "green", "blue")


def get_quantisation_step(reduce_colours: bool) -> int:
    """Return the quantisation step for a job's ``reduce_colours`` flag."""
    return QUANTISED_STEP if reduce_colours else EXACT_STEP


def validate_step(step: int) -> int:
    """Return ``step`` if it is a valid quantisation step, otherwise raise ``ValueError``."""
    if step not in VALID_STEPS:
        raise ValueError(
            f"The quantising step must be a power of two from 1 to 128, not {step}."
        )
    return step


def quantisation_mask(step: int) -> int:
    """Return the bitmask that floors every channel to a multiple of ``step``."""
    return (256 - validate_step(step)) * 0x010101


def quantise(colour: ColumnOrName, step: int = QUANTISED_STEP) -> Column:
    """Floor every channel of ``colour`` to a multiple of ``step``."""
    return as_column(colour).bitwiseAND(quantisation_mask(step))


def split_channels(colour: ColumnOrName) -> tuple[Column, Column, Column]:
    """Split ``colour`` into its red, green and blue channels."""
    colour = as_column(colour)
    return (
        F.shiftright(colour, 16),
        F.shiftright(colour, 8).bitwiseAND(255),
        colour.bitwiseAND(255),
    )


def grid_cell_index(colour: ColumnOrName, step: int = QUANTISED_STEP) -> Column:
    """Return the zero-based index of ``colour`` in the RGB grid quantised by ``step``."""
    bins_per_channel = 256 // step
    red, green, blue = (
        integer_divide(channel, step) for channel in split_channels(colour)
    )
    return ((red * bins_per_channel + green) * bins_per_channel + blue).cast("int")


def channel_differences(colour: ColumnOrName, other: ColumnOrName) -> list[Column]:
    """Return ``colour`` minus ``other`` for each of the red, green and blue channels."""
    return [
        channel - other_channel
        for channel, other_channel in zip(split_channels(colour), split_channels(other))
    ]


def squared_norm(differences: list[Column]) -> Column:
    """Return the squared Euclidean norm of three channel differences."""
    red, green, blue = differences
    return red * red + green * green + blue * blue


def hex_colour(colour: ColumnOrName = "colour") -> Column:
    """Format ``colour`` as lower-case ``#rrggbb``, aliased to ``hex_colour``."""
    return F.concat(F.lit("#"), *_format_channels(colour, "02x")).alias("hex_colour")


def format_rgb(colour: ColumnOrName = "colour") -> Column:
    """Format ``colour`` as decimal ``(r,g,b)``, aliased to ``rgb``."""
    red, green, blue = _format_channels(colour, "d")
    return F.concat(
        F.lit("("), red, F.lit(","), green, F.lit(","), blue, F.lit(")")
    ).alias("rgb")


@cache
def colour_labels() -> tuple[Column, Column]:
    """Return the ``hex_colour`` and ``rgb`` columns that replace the packed ``colour`` in result tables."""
    return hex_colour(), format_rgb()


def _format_channels(colour: ColumnOrName, format_spec: str) -> list[Column]:
    """Format each channel as a string. A constant lookup array is over twice as fast as per-row formatting."""
    lookup = F.split(
        F.lit(" ".join(format(value, format_spec) for value in range(256))), " "
    )
    return [F.get(lookup, channel) for channel in split_channels(colour)]


def parse_colour(text: ColumnOrName) -> Column:
    """Parse a case-insensitive ``#RRGGBB`` string into a packed colour, or null if it is malformed."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A#[0-9a-fA-F]{6}\z"),
        F.conv(text.substr(2, 6), 16, 10).cast("int"),
    )
