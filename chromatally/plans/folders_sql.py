"""DuckDB reference queries for the jobs in :mod:`chromatally.plans.folders`."""

from chromatally.plans.shared_sql import BACKDROPS, HEX, IMAGES, RGB, TOP_COLOUR

FOLDER_COLOUR_COVERAGE = f"""
WITH {IMAGES}
SELECT folder, {HEX} AS hex_colour, {RGB} AS rgb, count(*) AS total_pixel_count,
       count(*) / sum(count(*)) OVER (PARTITION BY folder) * 100 AS coverage_percentage,
       (row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC, colour))::INTEGER AS colour_rank
FROM image_pixels GROUP BY folder, colour
"""

SUBJECT_COLOUR_COVERAGE = f"""
WITH {IMAGES}, {BACKDROPS}
SELECT folder, {HEX} AS hex_colour, {RGB} AS rgb, sum(n)::BIGINT AS total_pixel_count,
       sum(n) / sum(sum(n)) OVER (PARTITION BY folder) * 100 AS coverage_percentage,
       (row_number() OVER (PARTITION BY folder ORDER BY sum(n) DESC, colour))::INTEGER AS colour_rank
FROM image_colours JOIN backdrops USING (image_path) WHERE {HEX} <> backdrop_colour GROUP BY folder, colour
"""

FOLDER_TREE_ROLLUP = f"""
WITH {IMAGES},
placed AS (
    SELECT image_path, folder, left(folder, cut) AS directory
    FROM (SELECT image_path, folder, unnest(range(length(folder) + 1)) AS cut FROM images)
    WHERE cut = length(folder) OR cut > 0 AND folder[cut + 1] = '/'),
counts AS (
    SELECT directory, count(*) AS images, count(*) FILTER (folder = directory) AS own_images
    FROM placed GROUP BY directory),
totals AS (SELECT directory, colour, sum(n) AS n FROM placed JOIN image_colours USING (image_path) GROUP BY ALL)
SELECT directory, images, own_images, sum(n)::BIGINT AS total_pixels, count(*) AS colours,
       {TOP_COLOUR} AS top_colour, max(n) / sum(n) * 100 AS top_coverage_percentage
FROM counts JOIN totals USING (directory) GROUP BY ALL
"""

FOLDER_SIGNATURE_COLOURS = f"""
WITH {IMAGES},
totals AS (
    SELECT folder, colour, count(*) AS n, sum(count(*)) OVER (PARTITION BY folder) AS in_folder,
           sum(count(*)) OVER (PARTITION BY colour) AS of_colour, sum(count(*)) OVER () AS everything
    FROM image_pixels GROUP BY folder, colour)
SELECT folder,
       (row_number() OVER (PARTITION BY folder ORDER BY (n::HUGEINT << 80) // of_colour DESC, colour))::INTEGER
           AS lift_rank,
       {HEX} AS hex_colour, n / in_folder * 100 AS folder_percentage,
       of_colour / everything * 100 AS global_percentage, folder_percentage / global_percentage AS lift
FROM totals WHERE n * 100 >= in_folder QUALIFY lift_rank <= 5
"""

FOLDER_COLOUR_OUTLIERS = f"""
WITH {IMAGES},
compared AS (
    SELECT *, sum(n) OVER (PARTITION BY folder, colour) - n AS others,
           sum(n) OVER (PARTITION BY folder) - area AS rest
    FROM image_colours),
fits AS (
    SELECT folder, image_path, sum(least(n * rest, others * area)) AS shared, max(area * rest) AS scale
    FROM compared WHERE rest > 0 GROUP BY ALL)
SELECT folder,
       (row_number() OVER (PARTITION BY folder ORDER BY (shared << 76) // scale, image_path))::INTEGER
           AS outlier_rank,
       image_path, shared / scale AS overlap
FROM fits QUALIFY outlier_rank <= 3
"""

FOLDER_COLOUR_DRIFT = f"""
WITH {IMAGES},
dated AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(captured_at)))::DATE AS week_start
    FROM image_colours WHERE captured_at IS NOT NULL),
weeks AS (
    SELECT folder, week_start, count(DISTINCT image_path) AS images, sum(n)::BIGINT AS total_pixels,
           lag(week_start) OVER (PARTITION BY folder ORDER BY week_start) AS previous_week
    FROM dated GROUP BY folder, week_start),
shares AS (
    SELECT folder, week_start, colour, sum(n) / sum(sum(n)) OVER (PARTITION BY folder, week_start) AS part
    FROM dated GROUP BY folder, week_start, colour)
SELECT *, CASE WHEN previous_week IS NOT NULL THEN (
           SELECT coalesce(sum(least(now.part, earlier.part)), 0)
           FROM shares AS now JOIN shares AS earlier USING (folder, colour)
           WHERE now.folder = weeks.folder AND now.week_start = weeks.week_start
             AND earlier.week_start = weeks.previous_week) END AS overlap
FROM weeks
"""

CHANNEL_HISTOGRAMS = f"""
WITH {IMAGES},
levels AS (
    SELECT folder, unnest(['red', 'green', 'blue']) AS channel, unnest([red, green, blue]) AS channel_level
    FROM image_pixels)
SELECT folder, channel, channel_level, count(*) AS pixel_count,
       sum(count(*)) OVER (PARTITION BY folder, channel ORDER BY channel_level)
           / sum(count(*)) OVER (PARTITION BY folder, channel) * 100 AS cumulative_percentage
FROM levels GROUP BY folder, channel, channel_level
"""

HUE_COVERAGE = f"""
WITH {IMAGES},
hues AS (
    SELECT folder, greatest(red, green, blue) AS brightness, brightness - least(red, green, blue) AS spread,
           CASE WHEN spread < 16 THEN -1
                WHEN blue = brightness THEN (240 * spread + 60 * (red - green)) // (30 * spread) * 30
                WHEN green = brightness THEN (120 * spread + 60 * (blue - red)) // (30 * spread) * 30
                ELSE (360 * spread + 60 * (green - blue)) // (30 * spread) * 30 % 360 END AS hue_start
    FROM image_pixels)
SELECT folder, hue_start, count(*) AS pixel_count,
       count(*) / sum(count(*)) OVER (PARTITION BY folder) * 100 AS coverage_percentage,
       avg(brightness) AS mean_brightness
FROM hues GROUP BY folder, hue_start
"""
