"""DuckDB SQL for the sensor queries, over the ``text_lines`` view."""

from quayside.plans.text_files import TEXT_LINES_SQL

ROLLING_STATS = rf"""
WITH parsed AS (
    SELECT folder AS sensor, line_no,
           TRY_CAST(regexp_extract(text, '^ *[+-]?\d+(\.\d+)? *$') AS DOUBLE) AS reading
    FROM {TEXT_LINES_SQL} WHERE file_name = 'temperature.log'
)
SELECT *, (count(*) OVER recent)::INT AS readings, min(reading) OVER recent AS min_reading,
       max(reading) OVER recent AS max_reading, avg(reading) OVER recent AS avg_reading
FROM parsed WHERE reading IS NOT NULL
WINDOW recent AS (PARTITION BY sensor ORDER BY line_no ROWS 59 PRECEDING)
"""

LATEST_STATS = f"""
SELECT sensor, line_no AS last_line_no, readings, min_reading, max_reading, avg_reading
FROM ({ROLLING_STATS}) QUALIFY line_no = max(line_no) OVER (PARTITION BY sensor)
"""
