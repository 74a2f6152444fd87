"""DuckDB reference queries that fully recompute the results of the jobs in :mod:`chromatally.plans.incremental`."""

from chromatally.plans.shared_sql import EVENTS, HEX, IMAGES, RGB, TOP_COLOUR

_AFTER_FEED = f"""
{IMAGES}, {EVENTS},
remaining AS (
    SELECT image_path, folder, colour, n FROM image_colours ANTI JOIN deciding USING (image_path)
    UNION ALL
    SELECT image_path, folder, colour, n FROM put_colours SEMI JOIN deciding USING (event_id))"""

MERGED_DETAILED_COLOURS = f"""
WITH {_AFTER_FEED}
SELECT image_path, {HEX} AS hex_colour, {RGB} AS rgb, n::INTEGER AS pixel_count FROM remaining
"""

GLOBAL_COLOUR_CHANGES = f"""
WITH {_AFTER_FEED},
sides AS (SELECT colour, n AS was, 0 AS now FROM image_colours UNION ALL SELECT colour, 0, n FROM remaining)
SELECT {HEX} AS hex_colour, sum(was)::BIGINT AS pixels_before, sum(now)::BIGINT AS pixels_after,
       sum(now - was)::BIGINT AS pixel_change,
       sum(now) / nullif(sum(sum(now)) OVER (), 0) * 100 AS coverage_percentage
FROM sides GROUP BY colour
"""

REFRESHED_FOLDERS = f"""
WITH {_AFTER_FEED},
changed AS (SELECT folder FROM deciding UNION SELECT folder FROM images SEMI JOIN deciding USING (image_path))
SELECT folder, folder IN (SELECT folder FROM changed) AS touched,
       count(DISTINCT colour) AS colours, coalesce(sum(n), 0)::BIGINT AS total_pixels
FROM (SELECT folder FROM changed UNION SELECT folder FROM images) LEFT JOIN remaining USING (folder)
GROUP BY folder
"""

IMAGE_VERSION_HISTORY = f"""
WITH {IMAGES}, {EVENTS},
timeline AS (
    SELECT image_path, event_id, event_time, area, {TOP_COLOUR} AS top_colour FROM put_colours GROUP BY ALL
    UNION ALL
    SELECT image_path, event_id, event_time, NULL, NULL FROM usable WHERE event_type = 'delete'
    UNION ALL
    SELECT image_path, NULL, NULL, area, {TOP_COLOUR} FROM image_colours GROUP BY image_path, area)
SELECT image_path, count(area) OVER story AS version_number, event_id, event_time AS valid_from,
       lead(event_time) OVER story AS valid_to, area AS pixel_count, top_colour
FROM timeline
WINDOW story AS (PARTITION BY image_path ORDER BY event_time NULLS FIRST, event_id)
QUALIFY area IS NOT NULL
"""
