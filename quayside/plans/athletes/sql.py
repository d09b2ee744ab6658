"""DuckDB reference SQL for the athlete queries, over a view named ``athlete_events``."""

_DECIMAL_PATTERN = r"' *[+-]?\d+(\.\d+)? *'"

_NUMERIC_ENTRIES = "SELECT * REPLACE ({}) FROM athlete_events".format(
    ", ".join(
        f"CASE WHEN regexp_full_match({name}, {_DECIMAL_PATTERN}) THEN {name}::DOUBLE END AS {name}"
        for name in ("age", "height", "weight")
    )
)

CLEAN_ENTRIES = f"SELECT * FROM ({_NUMERIC_ENTRIES}) WHERE COLUMNS(*) IS NOT NULL"

_MEANS = "avg(age) AS avg_age, avg(height) AS avg_height, avg(weight) AS avg_weight"

OVERALL_MEANS = f"SELECT {_MEANS} FROM ({CLEAN_ENTRIES})"

YEARLY_MEANS = f"SELECT year, {_MEANS} FROM ({CLEAN_ENTRIES}) GROUP BY year"

DROP_REPORT = f"""
WITH fates AS (
    SELECT year,
           CASE WHEN list_count(cells) < 13 THEN 1
                WHEN list_has_any([age, height, weight], ['NA', '']) THEN 2
                WHEN NOT list_bool_and([regexp_full_match(measure, {_DECIMAL_PATTERN})
                                        FOR measure IN [age, height, weight]]) THEN 3
                ELSE 4 END AS fate
    FROM (SELECT *, [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM athlete_events))
)
SELECT year::INT AS year, count(*) AS total_rows, count(*) FILTER (fate = 1) AS null_rows,
       count(*) FILTER (fate = 2) AS sentinel_rows, count(*) FILTER (fate = 3) AS unreadable_rows,
       count(*) FILTER (fate = 4) AS kept_rows
FROM fates GROUP BY 1
"""

# With one intercept per sex, the two slopes can be fitted on values mean-centered within each sex.
ESTIMATED_WEIGHTS = f"""
WITH usable AS (
    SELECT * FROM ({_NUMERIC_ENTRIES}) WHERE sex IN ('M', 'F') AND age IS NOT NULL AND height IS NOT NULL
), centres AS (
    SELECT sex, avg(age) AS a0, avg(height) AS h0, avg(weight) AS w0
    FROM usable WHERE weight IS NOT NULL GROUP BY sex
), deviations AS (
    SELECT age - a0 AS a, height - h0 AS h, weight - w0 AS w
    FROM usable JOIN centres USING (sex) WHERE weight IS NOT NULL
), slopes AS (
    SELECT sum(a * a) * sum(h * h) - sum(a * h) ^ 2 AS determinant,
           (sum(a * w) * sum(h * h) - sum(h * w) * sum(a * h)) / determinant AS per_year,
           (sum(h * w) * sum(a * a) - sum(a * w) * sum(a * h)) / determinant AS per_cm
    FROM deviations
)
SELECT athlete_id, year, event, sex, age, height,
       w0 + (SELECT per_year FROM slopes) * (age - a0) + (SELECT per_cm FROM slopes) * (height - h0)
           AS estimated_weight
FROM usable LEFT JOIN centres USING (sex) WHERE weight IS NULL
"""

SNAPSHOT_RECORDS = """
SELECT 'rds_extraction/2024/04/08/06/30/00' AS folder, concat_ws(',', *COLUMNS(*)) AS record
FROM (
    SELECT CASE WHEN COLUMNS(*) IS NULL THEN '""'
                WHEN typeof(COLUMNS(*)) <> 'VARCHAR' THEN COLUMNS(*)::VARCHAR
                ELSE '"' || replace(COLUMNS(*)::VARCHAR, '"', '""') || '"' END
    FROM athlete_events
)
"""

LOAD_MODE_REPORT = f"""
SELECT load_no, mode, status, n * times_before AS rows_before, n * times_after AS rows_after,
       n * times_inserted AS rows_inserted
FROM (
    SELECT *, (SELECT count(*) FROM ({CLEAN_ENTRIES})) AS n
    FROM (VALUES (1, 'fail', 'LOADED', 0, 1, 1), (2, 'append', 'LOADED', 1, 2, 1),
                 (3, 'fail', 'REFUSED', 2, 2, 0), (4, 'replace', 'LOADED', 2, 1, 1))
        AS loads(load_no, mode, status, times_before, times_after, times_inserted)
)
"""

INFERRED_TYPES = rf"""
WITH cells AS (
    SELECT column_name,
           CASE WHEN cell IN ('', 'NA') THEN 'null'
                WHEN regexp_full_match(cell, ' *[+-]?\d+ *') THEN 'integer'
                WHEN regexp_full_match(cell, {_DECIMAL_PATTERN}) THEN 'decimal' ELSE 'text' END AS class
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM athlete_events)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT column_name, count(*) FILTER (class = 'null') AS null_count,
           count(*) FILTER (class = 'integer') AS integer_count,
           count(*) FILTER (class = 'decimal') AS decimal_count,
           count(*) FILTER (class = 'text') AS text_count
    FROM (DESCRIBE athlete_events) LEFT JOIN cells USING (column_name) GROUP BY column_name
)
SELECT column_name,
       CASE WHEN text_count > 0 OR integer_count + decimal_count = 0 THEN 'text'
            WHEN decimal_count > 0 THEN 'decimal' ELSE 'integer' END AS kind,
       * EXCLUDE (column_name)
FROM counts
"""
