"""DuckDB SQL equivalent of the final result of the raster stream in :mod:`chromatally.streaming.archive`."""

from chromatally.plans.shared_sql import HEX, IMAGES, RGB

GLOBAL_COLOURS = f"""
WITH {IMAGES}
SELECT {HEX} AS hex_colour, {RGB} AS rgb, sum(n)::BIGINT AS total_pixel_count,
       sum(n) / sum(sum(n)) OVER () * 100 AS coverage_percentage, count(*) AS images
FROM image_colours GROUP BY colour
"""
