"""Common table expressions shared by the DuckDB reference queries in the ``*_sql`` modules.

The queries define each job's expected result pixel by pixel and are not optimised for speed. The tests compare the
Spark jobs against them. They expect each input table to be registered as a view of the same name.
"""

IS_VALID = """coalesce(
    height > 0 AND width > 0 AND n_channels IN (1, 3, 4)
    AND octet_length(pixels) = height::HUGEINT * width * n_channels, false)"""

HEX = "printf('#%06x', colour)"
RGB = "printf('(%d,%d,%d)', colour // 65536, colour // 256 % 256, colour % 256)"
FILE_NAME = "regexp_extract(image_path, '[^/]*$')"

# The most frequent colour in a group. Expects one ``colour`` per row, with its pixel count in ``n``.
TOP_COLOUR = f"first({HEX} ORDER BY n DESC, colour)"


def explode_pixels_sql(rasters: str) -> str:
    """Build a subquery with one row per pixel: the raster's other columns, plus ``exact`` and quantised ``colour``."""
    channel_sql = (
        "('0x' || substr(digits, IF(n_channels = 1, 1, {}), 2))::INTEGER".format
    )
    return f"""(
    SELECT *, red * 65536 + green * 256 + blue AS exact,
           (red - red % 16) * 65536 + (green - green % 16) * 256 + (blue - blue % 16) AS colour
    FROM (
        SELECT * EXCLUDE (digits), {channel_sql(5)} AS red, {channel_sql(3)} AS green, {channel_sql(1)} AS blue,
               IF(n_channels = 4, ('0x' || right(digits, 2))::INTEGER, 255) AS opacity
        FROM (
            SELECT * EXCLUDE (pixels), height::BIGINT * width AS area,
                   unnest(regexp_extract_all(hex(pixels), repeat('..', n_channels))) AS digits,
                   unnest(range(height::BIGINT * width)) AS place
            FROM {rasters})))"""


IMAGES = f"""
images AS MATERIALIZED (SELECT DISTINCT * FROM rasters WHERE {IS_VALID}),
image_pixels AS {explode_pixels_sql("images")},
image_colours AS (
    SELECT image_path, folder, captured_at, area, colour, count(*) AS n FROM image_pixels GROUP BY ALL)"""

BACKDROPS = f"""
borders AS (
    SELECT image_path, colour, count(*) AS n FROM image_pixels
    WHERE place // width IN (0, height - 1) OR place % width IN (0, width - 1) GROUP BY ALL),
backdrops AS (SELECT image_path, {TOP_COLOUR} AS backdrop_colour FROM borders GROUP BY image_path)"""

EVENTS = f"""
usable AS MATERIALIZED (
    SELECT DISTINCT * FROM raster_events
    WHERE event_time IS NOT NULL AND (event_type = 'delete' OR event_type = 'put' AND {IS_VALID})),
deciding AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY image_path ORDER BY event_time DESC, event_id DESC) = 1),
puts AS MATERIALIZED (SELECT * FROM usable WHERE event_type = 'put'),
put_colours AS (
    SELECT event_id, image_path, folder, event_time, area, colour, count(*) AS n
    FROM {explode_pixels_sql("puts")} GROUP BY ALL)"""

SWATCHES = """
usable_swatches AS MATERIALIZED (
    SELECT swatch_id, chart, swatch_name,
           TRY_CAST('0x' || substr(colour, 2, 2) AS INTEGER) AS r,
           TRY_CAST('0x' || substr(colour, 4, 2) AS INTEGER) AS g,
           TRY_CAST('0x' || substr(colour, 6, 2) AS INTEGER) AS b
    FROM swatches WHERE chart IS NOT NULL AND regexp_full_match(colour, '#[0-9a-fA-F]{6}'))"""
