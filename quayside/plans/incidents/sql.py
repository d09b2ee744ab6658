"""DuckDB SQL versions of the incident queries, over the ``incident_lines`` view."""

from quayside.plans.incidents.layout import COLUMN_NAMES

_QUOTED_PATTERN = r' *"(?:[^"]|"")*" *'
_UNQUOTED_PATTERN = r' *(?:(?:[^ ",\\]|\\.)(?:[^,\\]|\\.)*)?'
_FIELD_PATTERN = f"(?:{_QUOTED_PATTERN}|{_UNQUOTED_PATTERN})"

# Escape any unpaired trailing backslash and append a comma so that one pattern matches every field.
_VALIDATED_CTE = rf"""
closed AS (
    SELECT file_name, line_no,
           regexp_replace(regexp_replace(line, '\r$', ''), '((?:^|[^\\])(?:\\\\)*\\)$', '\1\\')
               || ',' AS text
    FROM incident_lines WHERE line_no <> 1
), tokenized AS (
    SELECT file_name, line_no, regexp_full_match(text, '(?s)(?:{_FIELD_PATTERN},)+') AS well_formed,
           [CASE WHEN starts_with(ltrim(raw, ' '), '"')
                     THEN replace(trim(raw, ' ')[2:-2], '""', '"')
                 WHEN trim(raw, ' ') NOT IN ('', 'NULL')
                     THEN regexp_replace(ltrim(raw, ' '), '(?s)\\(.)| +$', '\1', 'g') END
            FOR raw IN regexp_extract_all(text, '(?s)({_FIELD_PATTERN}),', 1)] AS f
    FROM closed
), faults AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[7], '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
                     AND NOT contains(f[7], '/0000')
                THEN try_strptime(f[7], '%d/%m/%Y %H:%M') END AS occurred,
           [CASE WHEN f[n] IS NULL THEN if(n IN (1, 2, 3, 7, 8, 9, 10, 11), 'null', NULL)
                 WHEN length(f[n])
                     > [15, 10, 255, 255, 10, 2, NULL, NULL, NULL, 20, NULL, 10, 255][n]
                     THEN 'length'
                 WHEN n = 7 AND occurred IS NULL THEN 'type'
                 WHEN n IN (8, 9, 11) AND NOT regexp_full_match(f[n], '[+-]?\d{{1,38}}') THEN 'type'
            END FOR n IN range(1, 14)] AS fault
    FROM tokenized
), checked AS MATERIALIZED (
    SELECT file_name, line_no, f, occurred,
           CASE WHEN NOT well_formed THEN 'quote'
                WHEN len(f) <> 13 THEN 'column_count' END AS shape,
           CASE WHEN shape IS NULL
                THEN [n FOR n IN range(1, 14) IF fault[n] IS NOT NULL][1]::INT END AS field_no,
           coalesce(shape, fault[field_no]) AS error
    FROM faults
)"""

_NAMED_FIELDS = ", ".join(
    f'f[{n}] AS "{name}"' for n, name in enumerate(COLUMN_NAMES, start=1)
)

SPLIT_FIELDS = f"""
WITH {_VALIDATED_CTE} SELECT file_name, line_no, {_NAMED_FIELDS} FROM checked WHERE shape IS NULL
"""

ROW_ERRORS = f"""
WITH {_VALIDATED_CTE} SELECT file_name, line_no, error, field_no FROM checked WHERE error IS NOT NULL
"""

LOADED_INCIDENTS = f"""
WITH {_VALIDATED_CTE}
SELECT * EXCLUDE (occurred) REPLACE (
    occurred AS occurred_on_date, "year"::DECIMAL(38, 0) AS "year",
    "month"::DECIMAL(38, 0) AS "month", "hour"::DECIMAL(38, 0) AS "hour")
FROM (
    SELECT {_NAMED_FIELDS}, occurred FROM checked
    QUALIFY count(error) OVER (PARTITION BY file_name) = 0
)
"""

LOAD_HISTORY = f"""
WITH {_VALIDATED_CTE}
SELECT file_name, if(count(error) = 0, 'LOADED', 'LOAD_FAILED') AS status,
       count(line_no) AS rows_parsed, if(count(error) = 0, count(line_no), 0) AS rows_loaded,
       count(error) AS errors_seen,
       min(line_no) FILTER (error IS NOT NULL) AS first_error_line,
       min_by(error, line_no) FILTER (error IS NOT NULL) AS first_error
FROM (SELECT DISTINCT file_name FROM incident_lines) LEFT JOIN checked USING (file_name)
GROUP BY file_name
"""

LOADER_CALL_REPORT = f"""
WITH files AS MATERIALIZED (
    SELECT status = 'LOADED' AS good, rows_loaded AS size,
           arrival < TIMESTAMP '2024-03-20' AS appended,
           arrival >= TIMESTAMP '2024-03-13' AS reloaded,
           bool_and(status = 'LOADED') OVER () AS all_good
    FROM ({LOAD_HISTORY})
    JOIN (SELECT file_name, min(arrived_at) AS arrival FROM incident_lines GROUP BY ALL)
        USING (file_name)
), calls AS (
    SELECT 1 AS call_no, true AS done, count(*) AS file_count, sum(size) AS added,
           sum(size) AS total
    FROM files WHERE good AND appended
    UNION ALL
    SELECT 2, true, count(*), sum(size), sum(size) FROM files WHERE good AND reloaded
    UNION ALL
    SELECT 3, count(*) FILTER (NOT good) = 0, count(*) FILTER (all_good AND NOT reloaded),
           sum(size) FILTER (all_good AND NOT reloaded), sum(size) FILTER (all_good OR reloaded)
    FROM files
)
SELECT call_no, if(done, 'DONE', 'ABORTED') AS status, file_count AS files_loaded,
       coalesce(added, 0)::BIGINT AS rows_loaded, coalesce(total, 0)::BIGINT AS table_rows
FROM calls
"""

_EXPORTED_VALUES = ", ".join(
    (
        "strftime(occurred_on_date, '%Y-%m-%d %H:%M:%S.%g')"
        if name == "occurred_on_date"
        else f'"{name}"::VARCHAR'
    )
    for name in COLUMN_NAMES
)

UNLOADED_LINES = rf"""
SELECT array_to_string(
    [coalesce(regexp_replace(item, '[\\,]', '\\\0', 'g'), '\\N') FOR item IN [{_EXPORTED_VALUES}]],
    ',') AS line
FROM ({LOADED_INCIDENTS})
"""

DISTRICT_COUNTS = f"""
SELECT district, offense_code_group, count(*) AS offenses,
       count(DISTINCT incident_number) AS incidents, count(*) FILTER (shooting = 'Y') AS shootings,
       min(occurred_on_date) AS first_occurred, max(occurred_on_date) AS last_occurred
FROM ({LOADED_INCIDENTS}) GROUP BY ALL
"""
