"""DuckDB SQL equivalents of the noise-free jobs in :mod:`chromatally.plans.cards`."""

_RECIPES = """
filled AS (
    SELECT recipe_id, coalesce(width, 800) AS width, coalesce(height, 600) AS height,
           coalesce(bands, [
               {colour: '#FF0000', height_share: 0.4::DOUBLE}, {colour: '#00FF00', height_share: 0.3::DOUBLE},
               {colour: '#0000FF', height_share: 0.2::DOUBLE}, {colour: '#FFFF00', height_share: 0.1::DOUBLE}
           ]) AS bands
    FROM band_recipes),
stripes AS (
    SELECT recipe_id, width, height, len(bands) AS last_band, generate_subscripts(bands, 1) AS band,
           unnest(bands, max_depth := 2)
    FROM filled),
checked AS (
    SELECT recipe_id,
           CASE WHEN width NOT BETWEEN 1 AND 10000 OR height NOT BETWEEN 1 AND 10000 THEN 'bad_size'
                WHEN len(bands) = 0 THEN 'no_bands'
                WHEN recipe_id IN (SELECT recipe_id FROM stripes
                                   WHERE regexp_full_match(colour, '#[0-9a-fA-F]{6}') IS NOT TRUE)
                    THEN 'bad_colour'
                WHEN recipe_id IN (SELECT recipe_id FROM stripes WHERE (height_share BETWEEN 0 AND 1) IS NOT TRUE)
                    THEN 'bad_share' END AS reason
    FROM filled)"""

SKIPPED_BAND_RECIPES = (
    f"WITH {_RECIPES} SELECT recipe_id, reason FROM checked WHERE reason IS NOT NULL"
)

BAND_LAYOUT = f"""
WITH {_RECIPES},
drawn AS MATERIALIZED (SELECT * FROM stripes JOIN checked USING (recipe_id) WHERE reason IS NULL),
stacked AS (
    SELECT *, floor(height * height_share) AS wanted,
           least(height, sum(wanted) OVER (PARTITION BY recipe_id ORDER BY band) - wanted)::INTEGER AS first_row
    FROM drawn)
SELECT recipe_id, band::INTEGER AS band, lower(colour) AS hex_colour, first_row,
       least(height - first_row, IF(band = last_band, height, wanted))::INTEGER AS band_rows,
       band_rows::BIGINT * width AS pixel_count
FROM stacked
"""

RENDERED_BAND_COLOURS = rf"""
SELECT recipe_id, floored AS hex_colour, sum(pixels)::BIGINT AS pixel_count,
       sum(pixels) / sum(sum(pixels)) OVER (PARTITION BY recipe_id) * 100 AS coverage_percentage
FROM (
    SELECT recipe_id, regexp_replace(hex_colour, '(\w)\w', '\10', 'g') AS floored, pixel_count AS pixels
    FROM ({BAND_LAYOUT}) WHERE pixel_count > 0)
GROUP BY recipe_id, floored
"""
