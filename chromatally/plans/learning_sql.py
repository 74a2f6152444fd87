"""DuckDB reference query for the only job in :mod:`chromatally.plans.learning` that does not fit a model."""

from chromatally.plans.shared_sql import HEX, IMAGES

VARIETY_COLOUR_PROFILES = f"""
WITH {IMAGES},
newest AS (SELECT * FROM variety_labels QUALIFY label_id = max(label_id) OVER (PARTITION BY image_path))
SELECT variety, {HEX} AS hex_colour, count(*) AS images, sum(n)::BIGINT AS total_pixel_count,
       sum(n) / sum(sum(n)) OVER (PARTITION BY variety) * 100 AS coverage_percentage
FROM image_colours JOIN newest USING (image_path) WHERE variety IS NOT NULL GROUP BY variety, colour
"""
