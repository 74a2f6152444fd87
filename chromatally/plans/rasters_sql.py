"""DuckDB reference queries for the jobs in :mod:`chromatally.plans.rasters`."""

from chromatally.plans.shared_sql import HEX, IMAGES, IS_VALID, RGB

RASTER_COVERAGE = f"""
WITH {IMAGES}
SELECT {HEX} AS hex_colour, {RGB} AS rgb, count(*) AS total_pixel_count,
       count(*) / sum(count(*)) OVER () * 100 AS coverage_percentage
FROM image_pixels GROUP BY colour
"""

RASTER_QUARANTINE = f"""
SELECT DISTINCT image_path, folder,
       CASE WHEN height IS NULL OR width IS NULL OR n_channels IS NULL OR pixels IS NULL THEN 'missing'
            WHEN height = -1 THEN 'undecoded'
            WHEN least(height, width) < 1 THEN 'bad_size'
            WHEN n_channels NOT IN (1, 3, 4) THEN 'bad_channels'
            ELSE 'bad_length' END AS reason,
       octet_length(pixels) AS actual_bytes
FROM rasters WHERE NOT {IS_VALID}
"""

NESTED_COLOUR_RESULTS = f"""
WITH {IMAGES}
SELECT image_path,
       struct_pack(
           colours := list(
               struct_pack(hex_colour := {HEX}, rgb := {RGB}, pixel_count := n::INTEGER) ORDER BY colour),
           total_pixels := sum(n)::INTEGER) AS image_data
FROM image_colours GROUP BY image_path
"""

EXACT_DETAILED_COLOURS = f"""
WITH {IMAGES}
SELECT image_path, {HEX} AS hex_colour, {RGB} AS rgb, count(*)::INTEGER AS pixel_count
FROM (SELECT image_path, exact AS colour FROM image_pixels) GROUP BY image_path, colour
"""

EXACT_COLOUR_RANKING = f"""
WITH {IMAGES}
SELECT {HEX} AS hex_colour, {RGB} AS rgb, n AS total_pixel_count,
       n / sum(n) OVER () * 100 AS coverage_percentage,
       row_number() OVER ranking AS colour_rank,
       sum(n) OVER ranking / sum(n) OVER () * 100 AS cumulative_percentage
FROM (SELECT exact AS colour, count(*) AS n FROM image_pixels GROUP BY exact)
WINDOW ranking AS (ORDER BY n DESC, colour)
"""
