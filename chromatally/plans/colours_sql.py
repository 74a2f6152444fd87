"""DuckDB SQL equivalents of the exact (non-approximate) jobs in :mod:`chromatally.plans.colours`."""

from chromatally.plans.shared_sql import HEX, IMAGES, TOP_COLOUR

DAILY_COLOUR_TREND = f"""
WITH {IMAGES},
days AS (
    SELECT make_timestamp(epoch_us(captured_at))::DATE AS capture_day, colour, count(*) AS n
    FROM image_pixels WHERE captured_at IS NOT NULL GROUP BY ALL)
SELECT capture_day, {HEX} AS hex_colour, n AS pixel_count,
       n / sum(n) OVER (PARTITION BY capture_day) * 100 AS coverage_percentage,
       sum(n) OVER (PARTITION BY colour ORDER BY capture_day RANGE INTERVAL 6 DAYS PRECEDING)
           / sum(n) OVER (ORDER BY capture_day RANGE INTERVAL 6 DAYS PRECEDING) * 100 AS week_percentage
FROM days
"""

COLOUR_PREVALENCE = f"""
WITH {IMAGES}
SELECT {HEX} AS hex_colour, count(*) AS images,
       count(*) / (SELECT count(*) FROM images) * 100 AS image_percentage,
       sum(n / area * 100) / (SELECT count(*) FROM images) AS mean_coverage,
       max(n / area * 100) AS peak_coverage,
       first(image_path ORDER BY (n::HUGEINT << 80) // area DESC, image_path) AS peak_image
FROM image_colours GROUP BY colour
"""

COLOUR_COOCCURRENCE = f"""
WITH {IMAGES},
prominent AS (
    SELECT image_path, {HEX} AS hex_colour, count(*) OVER (PARTITION BY colour) AS holders
    FROM image_colours WHERE 20 * n >= area)
SELECT a.hex_colour AS colour_a, b.hex_colour AS colour_b, count(*) AS images_both,
       a.holders AS images_a, b.holders AS images_b,
       count(*) * (SELECT count(*) FROM images) / (a.holders * b.holders) AS lift
FROM prominent AS a JOIN prominent AS b ON a.image_path = b.image_path AND a.hex_colour < b.hex_colour
GROUP BY a.hex_colour, b.hex_colour, a.holders, b.holders
"""

QUANTISATION_SWEEP = f"""
WITH {IMAGES},
floored AS (
    SELECT image_path, step,
           exact - red % step * 65536 - green % step * 256 - blue % step AS colour,
           (red % step) ** 2 + (green % step) ** 2 + (blue % step) ** 2 AS loss
    FROM (SELECT * EXCLUDE (colour), unnest([1, 2, 4, 8, 16, 32, 64, 128]) AS step FROM image_pixels)),
totals AS (
    SELECT step, colour, count(*) AS n, count(DISTINCT image_path) AS holders, sum(loss) AS loss
    FROM floored GROUP BY ALL)
SELECT step, count(*) AS colours, sum(holders)::BIGINT AS detailed_rows, {TOP_COLOUR} AS top_colour,
       max(n) / sum(n) * 100 AS top_coverage_percentage, sum(loss) / (3 * sum(n)) AS mean_squared_error
FROM totals GROUP BY step
"""

ALPHA_WEIGHTED_COVERAGE = f"""
WITH {IMAGES}
SELECT {HEX} AS hex_colour, count(*) AS total_pixel_count,
       count(*) / sum(count(*)) OVER () * 100 AS coverage_percentage, sum(opacity)::BIGINT AS opacity_sum,
       sum(opacity) / nullif(sum(sum(opacity)) OVER (), 0) * 100 AS visible_percentage
FROM image_pixels GROUP BY colour
"""
