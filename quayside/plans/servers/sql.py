"""DuckDB SQL for the access-log and account queries, over the ``text_lines`` view."""

from quayside.plans.text_files import TEXT_LINES_SQL

_VISITS = f"""
SELECT folder, line_no, string_split(text, '#') AS f
FROM {TEXT_LINES_SQL} WHERE file_name = 'access-log.txt' AND line_no <> 1
"""

ACCESS_LOG = rf"""
SELECT CASE WHEN f[1] >= '0001'
                 AND regexp_full_match(f[1], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN TRY_CAST(f[1] AS TIMESTAMP) END AS "timestamp",
       TRY_CAST(regexp_extract(f[2], '^ *[+-]?\d+(\.\d+)? *$') AS DOUBLE) AS latitude,
       TRY_CAST(regexp_extract(f[3], '^ *[+-]?\d+(\.\d+)? *$') AS DOUBLE) AS longitude,
       nullif(f[4], '') AS visitorid
FROM ({_VISITS})
WHERE len(f) >= 4 AND (f[1] = '' OR "timestamp" IS NOT NULL)
  AND (f[2] = '' OR latitude IS NOT NULL) AND (f[3] = '' OR longitude IS NOT NULL)
"""

VISITOR_LINES = (
    f"SELECT folder, line_no, concat(f[1], ' ', lower(f[4])) AS line FROM ({_VISITS})"
)

USERS = rf"""
SELECT folder, nullif(f[1], '') AS user_name, TRY_CAST(f[3] AS BIGINT) AS user_id,
       nullif(f[6], '') AS home_directory
FROM (
    SELECT folder, string_split(text, ':') AS f
    FROM {TEXT_LINES_SQL} WHERE file_name = 'accounts.txt'
) WHERE len(f) >= 6 AND regexp_full_match(f[3], '\d{{0,18}}')
"""
