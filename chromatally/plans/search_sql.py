"""DuckDB reference queries for the exact jobs in :mod:`chromatally.plans.search`."""

from chromatally.plans.shared_sql import IMAGES, IS_VALID, SWATCHES, explode_pixels_sql

SWATCH_COVERAGE = f"""
WITH {IMAGES}, {SWATCHES},
shades AS (SELECT red, green, blue, count(*) AS n FROM image_pixels GROUP BY ALL),
assigned AS (
    SELECT n, unnest((
        SELECT list(nearest) FROM (
            SELECT arg_min(swatch_id, ((red - r) ** 2 + (green - g) ** 2 + (blue - b) ** 2, swatch_id)) AS nearest
            FROM usable_swatches GROUP BY chart))) AS swatch_id
    FROM shades)
SELECT swatch_id, chart, swatch_name, coalesce(sum(n), 0)::BIGINT AS pixel_count,
       coalesce(sum(n), 0) / (SELECT sum(n) FROM shades) * 100 AS coverage_percentage
FROM usable_swatches LEFT JOIN assigned USING (swatch_id) GROUP BY swatch_id, chart, swatch_name
"""

SEARCH_BY_COLOUR = f"""
WITH {IMAGES}, {SWATCHES},
matches AS (
    SELECT swatch_id, image_path, area, count(*) AS n
    FROM image_pixels JOIN usable_swatches
        ON red BETWEEN r - 16 AND r + 16 AND green BETWEEN g - 16 AND g + 16 AND blue BETWEEN b - 16 AND b + 16
    GROUP BY ALL)
SELECT swatch_id,
       (row_number() OVER (PARTITION BY swatch_id ORDER BY (n::HUGEINT << 80) // area DESC, image_path))::INTEGER
           AS match_rank,
       image_path, n AS matching_pixels, n / area * 100 AS coverage_percentage
FROM matches QUALIFY match_rank <= 10
"""

SEARCH_BY_EXAMPLE = f"""
WITH {IMAGES},
probes AS MATERIALIZED (SELECT * FROM probe_rasters WHERE {IS_VALID}),
probe_colours AS (
    SELECT probe_id, area AS probe_area, colour, count(*) AS wanted FROM {explode_pixels_sql("probes")} GROUP BY ALL),
pairs AS (
    SELECT probe_id, image_path, sum(least(n * probe_area, wanted * area)) AS shared,
           max(area * probe_area) AS scale, count(*)::INTEGER AS shared_colours
    FROM image_colours JOIN probe_colours USING (colour) GROUP BY ALL)
SELECT probe_id,
       (row_number() OVER (PARTITION BY probe_id ORDER BY (shared << 80) // scale DESC, image_path))::INTEGER
           AS match_rank,
       image_path, shared / scale AS overlap, shared_colours
FROM pairs QUALIFY match_rank <= 10
"""
