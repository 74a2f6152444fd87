"""DuckDB reference queries for the non-iterative jobs in :mod:`chromatally.plans.images`."""

from chromatally.plans.shared_sql import BACKDROPS, HEX, IMAGES, RGB, TOP_COLOUR

IMAGE_TOP_COLOURS = f"""
WITH {IMAGES}
SELECT image_path, (row_number() OVER (PARTITION BY image_path ORDER BY n DESC, colour))::INTEGER AS colour_rank,
       {HEX} AS hex_colour, {RGB} AS rgb, n::INTEGER AS pixel_count, n / area * 100 AS coverage_percentage
FROM image_colours QUALIFY colour_rank <= 10
"""

IMAGE_COLOUR_SUMMARY = f"""
WITH {IMAGES},
means AS (
    SELECT image_path, count(*) AS pixel_count, avg(red) AS mean_red, avg(green) AS mean_green,
           avg(blue) AS mean_blue, count(DISTINCT exact)::INTEGER AS exact_colours
    FROM image_pixels GROUP BY image_path),
variety AS (
    SELECT image_path, count(*)::INTEGER AS colours,
           (count(*) FILTER (10 * ahead < 9 * area))::INTEGER AS colours_for_90,
           sum(n / area * log2(area / n)) AS entropy_bits
    FROM (SELECT *, sum(n) OVER (PARTITION BY image_path ORDER BY n DESC, colour) - n AS ahead FROM image_colours)
    GROUP BY image_path)
SELECT * FROM means JOIN variety USING (image_path)
"""

FOREGROUND_COLOURS = f"""
WITH {IMAGES}, {BACKDROPS},
marked AS (SELECT *, {HEX} <> backdrop_colour AS in_front FROM image_colours JOIN backdrops USING (image_path))
SELECT image_path, backdrop_colour, sum(IF(in_front, n, 0))::BIGINT AS foreground_pixels,
       sum(IF(in_front, n, 0)) / sum(n) * 100 AS foreground_percentage,
       {TOP_COLOUR} FILTER (in_front) AS subject_colour, max(IF(in_front, n, 0)) AS subject_pixels
FROM marked GROUP BY image_path, backdrop_colour
"""
