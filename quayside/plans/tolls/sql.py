"""DuckDB SQL for the toll queries, over the ``text_lines`` and ``toll_messages`` views."""

from quayside.plans.text_files import TEXT_LINES_SQL

_ALIGNED_FILES = f"""
(SELECT folder, line_no, text AS vehicle FROM {TEXT_LINES_SQL} WHERE file_name = 'vehicle-data.csv')
FULL JOIN
(SELECT folder, line_no, text AS plaza FROM {TEXT_LINES_SQL} WHERE file_name = 'tollplaza-data.tsv')
USING (folder, line_no)
FULL JOIN
(SELECT folder, line_no, text AS payment FROM {TEXT_LINES_SQL} WHERE file_name = 'payment-data.txt')
USING (folder, line_no)
"""

CONSOLIDATED_LINES = f"""
SELECT folder, line_no, v[1] AS row_id, v[2] AS passed_at, v[3] AS vehicle_id,
       upper(v[4]) AS vehicle_type, t[5] AS axles, t[6] AS plaza_id, t[7] AS plaza_code,
       p[11] AS payment_type, p[12] AS vehicle_code
FROM (
    SELECT folder, line_no, string_split(vehicle, ',') AS v, string_split(plaza, chr(9)) AS t,
           string_split_regex(payment, ' +') AS p
    FROM {_ALIGNED_FILES}
)
"""

FOLDER_ALIGNMENT = f"""
SELECT folder, count(vehicle) AS vehicle_lines, count(plaza) AS plaza_lines,
       count(payment) AS payment_lines, count(*) FILTER (aligned IS NOT TRUE) AS misaligned_lines,
       min(line_no) FILTER (aligned IS NOT TRUE) AS first_misaligned_line
FROM (
    SELECT *, nullif(string_split(vehicle, ',')[1], '') AS row_id,
           row_id = string_split(plaza, chr(9))[1]
               AND row_id = string_split(ltrim(payment, ' '), ' ')[1] AS aligned
    FROM {_ALIGNED_FILES}
) GROUP BY folder
"""

_DECODED_CTE = r"""
split AS MATERIALIZED (
    SELECT DISTINCT partition_id, msg_offset, payload, string_split(try(decode(payload)), ',') AS f
    FROM toll_messages
), decoded AS MATERIALIZED (
    SELECT partition_id, msg_offset, payload,
           CASE WHEN NOT ends_with(f[1], '0000') AND regexp_full_match(f[1],
                    '(Mon|Tue|Wed|Thu|Fri|Sat|Sun)'
                    || ' +(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)'
                    || ' +\d\d? +\d\d:\d\d:[0-5]\d +\d{4}')
                THEN try_strptime(regexp_replace(f[1], ' +', ' ', 'g')[5:], '%b %d %H:%M:%S %Y')
           END AS "timestamp",
           TRY_CAST(regexp_extract(f[2], '^\d+$') AS INT) AS vehicle_id,
           f[3] AS vehicle_type,
           TRY_CAST(regexp_extract(f[4], '^\d+$') AS SMALLINT) AS toll_plaza_id,
           CASE WHEN f IS NULL THEN 'encoding' WHEN len(f) <> 4 THEN 'field_count'
                WHEN "timestamp" IS NULL THEN 'timestamp' WHEN vehicle_id IS NULL THEN 'vehicle_id'
                WHEN length(vehicle_type) > 15 THEN 'vehicle_type'
                WHEN toll_plaza_id IS NULL THEN 'toll_plaza_id' END AS error
    FROM split
)"""

PASSAGES = f"WITH {_DECODED_CTE} SELECT * EXCLUDE (payload, error) FROM decoded WHERE error IS NULL"

REJECTED_MESSAGES = f"""
WITH {_DECODED_CTE} SELECT partition_id, msg_offset, payload, error FROM decoded WHERE error IS NOT NULL
"""

HOURLY_COUNTS = f"""
SELECT toll_plaza_id, vehicle_type, date_trunc('hour', "timestamp") AS hour_start,
       count(*) AS vehicles
FROM ({PASSAGES}) GROUP BY ALL
"""

PUBLISHED_MESSAGES = f"""
SELECT partition_id, msg_offset,
       printf('%s %2d %s,%d,%s,%d', strftime("timestamp", '%a %b'), day("timestamp"),
              strftime("timestamp", '%H:%M:%S %Y'), vehicle_id, vehicle_type, toll_plaza_id)
           AS message
FROM ({PASSAGES})
"""
