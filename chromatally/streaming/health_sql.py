"""DuckDB SQL equivalent of the final result of the job in :mod:`chromatally.streaming.health`."""

from chromatally.plans.shared_sql import EVENTS

FEED_HEALTH = f"""
WITH {EVENTS},
judged AS (SELECT *, event_id IN (SELECT event_id FROM usable) AS is_usable FROM raster_events)
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
       count(*) AS deliveries,
       count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (is_usable AND event_type = 'put') AS puts,
       count(DISTINCT event_id) FILTER (is_usable AND event_type = 'delete') AS deletes,
       count(DISTINCT event_id) FILTER (NOT is_usable) AS rejected,
       count(DISTINCT event_id) FILTER (epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late
FROM judged GROUP BY hour_start
"""
