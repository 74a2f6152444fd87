"""DuckDB reference queries for the jobs in :mod:`chromatally.plans.runs`."""

from chromatally.plans.shared_sql import HEX, IMAGES, FILE_NAME, RGB

_RUNS = r"""
runs AS (
    SELECT *, rtrim(input_path, '/') AS folder, coalesce(file_pattern, '*.jpg') AS pattern,
           '(?s)' || coalesce(array_to_string(list_transform(
               regexp_extract_all(pattern, '(?s)\[!.[^\]]*\]|\[[^!][^\]]*\]|.'),
               lambda token: CASE WHEN token = '*' THEN '.*'
                                  WHEN token = '?' THEN '.'
                                  WHEN token LIKE '[!_%' THEN '[^' || token[3:]
                                  WHEN length(token) > 1 THEN token
                                  ELSE regexp_escape(token) END), ''), '') AS regex
    FROM run_requests)"""

_MATCHES_PATTERN = f"(regexp_full_match({FILE_NAME}, regex) AND (pattern LIKE '.%' OR {FILE_NAME} NOT LIKE '.%'))"
_IS_SELECTED = rf"({_MATCHES_PATTERN} OR regexp_full_match({FILE_NAME}, '(?s)[^.].*\.(png|jpeg|gif|bmp)'))"

RUN_FILE_LISTING = f"""
WITH {_RUNS}
SELECT DISTINCT run_id, image_path, byte_length, {_MATCHES_PATTERN} AS by_user_pattern
FROM runs JOIN image_files USING (folder) WHERE {_IS_SELECTED}
"""

RUN_INPUT_CHECK = f"""
SELECT run_id, count(image_path) AS files_found, coalesce(sum(byte_length), 0)::BIGINT AS total_bytes,
       CASE WHEN files_found = 0 THEN 'no_images'
            WHEN coalesce(output_path, '') = '' THEN 'report_only'
            ELSE 'write' END AS outcome,
       CASE WHEN files_found > 0 THEN greatest(8, files_found // 10) END AS target_partitions
FROM run_requests LEFT JOIN ({RUN_FILE_LISTING}) USING (run_id) GROUP BY run_id, output_path
"""

REQUESTED_TOP_COLOURS = f"""
WITH {IMAGES}, {_RUNS},
taken AS (
    SELECT run_id, top_colours, IF(coalesce(reduce_colours, true), colour, exact) AS colour
    FROM runs JOIN image_pixels USING (folder)
    WHERE (run_id, image_path) IN (
        SELECT run_id, image_path FROM runs JOIN images USING (folder) WHERE {_IS_SELECTED}))
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, colour))::INTEGER AS colour_rank,
       {HEX} AS hex_colour, {RGB} AS rgb, count(*) AS total_pixel_count,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) * 100 AS coverage_percentage
FROM taken GROUP BY run_id, top_colours, colour
QUALIFY colour_rank <= coalesce(top_colours, 10)
"""

COMBINED_RUN_COVERAGE = f"""
WITH {IMAGES}, {_RUNS},
taken AS (SELECT run_id, image_path FROM runs JOIN images USING (folder) WHERE {_IS_SELECTED}),
totals AS (
    SELECT colour, sum(n)::BIGINT AS n, count(*) AS images
    FROM image_colours SEMI JOIN taken USING (image_path) GROUP BY colour),
takers AS (
    SELECT colour, count(DISTINCT run_id) AS runs FROM image_colours JOIN taken USING (image_path) GROUP BY colour)
SELECT {HEX} AS hex_colour, n AS total_pixel_count, n / sum(n) OVER () * 100 AS coverage_percentage, images, runs
FROM totals JOIN takers USING (colour)
"""

RUN_COLOUR_COMPARISON = f"""
WITH {IMAGES}, {_RUNS},
taken AS (SELECT run_id, image_path FROM runs JOIN images USING (folder) WHERE {_IS_SELECTED}),
totals AS MATERIALIZED (
    SELECT run_id, colour, sum(n) AS n FROM image_colours JOIN taken USING (image_path) GROUP BY ALL),
sizes AS (SELECT run_id, sum(n) AS pixels FROM totals GROUP BY run_id),
grid AS MATERIALIZED (
    SELECT run_id, colour, pixels, coalesce(n, 0) AS n
    FROM sizes CROSS JOIN (SELECT DISTINCT colour FROM totals) LEFT JOIN totals USING (run_id, colour)),
gaps AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, colour, least(a.n / a.pixels, b.n / b.pixels) AS shared,
           a.n * b.pixels - b.n * a.pixels AS gap, a.pixels * b.pixels AS whole
    FROM grid AS a JOIN grid AS b USING (colour) WHERE a.run_id < b.run_id AND a.n + b.n > 0)
SELECT run_a, run_b, sum(shared) AS overlap, first({HEX} ORDER BY abs(gap) DESC, colour) AS gap_colour,
       first(gap / whole * 100 ORDER BY abs(gap) DESC, colour) AS gap_percentage
FROM gaps GROUP BY run_a, run_b
"""
