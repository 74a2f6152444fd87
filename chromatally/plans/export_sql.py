"""DuckDB reference query for the rows that :mod:`chromatally.plans.export` reads back from the database."""

from chromatally.plans.shared_sql import HEX, IMAGES, RGB

EXPORTED_COLOURS = f"""
WITH {IMAGES}
SELECT image_path, {HEX} AS hex_colour, {RGB} AS rgb, n::INTEGER AS pixel_count,
       (sum(n) OVER (PARTITION BY colour))::BIGINT AS total_pixel_count,
       total_pixel_count / sum(n) OVER () * 100 AS coverage_percentage, area AS image_pixel_count
FROM image_colours
"""
