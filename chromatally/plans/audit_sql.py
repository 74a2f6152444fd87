"""DuckDB SQL equivalents of the jobs in :mod:`chromatally.plans.audit` that do not decode images."""

from chromatally.plans.shared_sql import FILE_NAME

FILE_FORMAT_INVENTORY = rf"""
SELECT regexp_extract({FILE_NAME}, '\.([^.]*)$', 1) AS extension,
       CASE WHEN image_bytes IS NULL THEN 'unreadable'
            WHEN octet_length(image_bytes) = 0 THEN 'empty'
            WHEN hex(image_bytes) LIKE 'FFD8FF%' THEN 'jpeg'
            WHEN hex(image_bytes) LIKE '89504E470D0A1A0A%' THEN 'png'
            WHEN left(hex(image_bytes), 12) IN (hex('GIF87a'), hex('GIF89a')) THEN 'gif'
            WHEN starts_with(hex(image_bytes), hex('BM')) THEN 'bmp'
            ELSE 'unknown' END AS file_format,
       count(*) AS files,
       count(*) FILTER (regexp_full_match({FILE_NAME}, '(?s)[^.].*\.(jpg|jpeg|png|gif|bmp)')) AS listed_files,
       sum(byte_length)::BIGINT AS total_bytes,
       max(byte_length) AS largest_bytes
FROM (SELECT DISTINCT * FROM image_files) GROUP BY ALL
"""
