"""DuckDB reference queries for the final results of the jobs in :mod:`chromatally.streaming.uploads`."""

from chromatally.plans.shared_sql import EVENTS, HEX, SWATCHES, TOP_COLOUR

WINDOW_TOP_COLOURS = f"""
WITH {EVENTS},
windows AS (
    SELECT to_timestamp((floor(epoch(event_time) / 21600) - back) * 21600) AS window_start, colour, sum(n) AS n
    FROM (SELECT *, unnest(range(4)) AS back FROM put_colours) GROUP BY ALL)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, colour))::INTEGER AS colour_rank,
       {HEX} AS hex_colour, n::BIGINT AS total_pixel_count,
       n / sum(n) OVER (PARTITION BY window_start) * 100 AS coverage_percentage
FROM windows QUALIFY colour_rank <= 10
"""

CURRENT_IMAGES = f"""
WITH {EVENTS}
SELECT image_path, event_id, event_time, area AS pixel_count, count(*)::INTEGER AS colours,
       {TOP_COLOUR} AS top_colour
FROM put_colours SEMI JOIN deciding USING (event_id) GROUP BY ALL
"""

UPLOAD_SESSIONS = f"""
WITH {EVENTS},
pauses AS (
    SELECT event_id, folder, event_time,
           epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY folder ORDER BY event_time) AS pause
    FROM puts),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY folder ORDER BY event_time) AS sitting
    FROM pauses),
periods AS (
    SELECT folder, sitting, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS puts
    FROM numbered GROUP BY ALL),
totals AS (
    SELECT folder, sitting, colour, sum(n) AS n FROM numbered JOIN put_colours USING (event_id, folder) GROUP BY ALL)
SELECT folder, session_start, session_end, puts, sum(n)::BIGINT AS total_pixels, {TOP_COLOUR} AS top_colour
FROM periods JOIN totals USING (folder, sitting) GROUP BY ALL
"""

SWATCH_ALERTS = f"""
WITH {EVENTS}, {SWATCHES}
SELECT event_id, swatch_id, image_path, event_time, n AS pixel_count, n / area * 100 AS coverage_percentage
FROM put_colours JOIN usable_swatches ON colour = (r // 16 * 65536 + g // 16 * 256 + b // 16) * 16
WHERE 10 * n >= area
"""
