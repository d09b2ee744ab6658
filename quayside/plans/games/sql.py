"""DuckDB SQL versions of the game log queries, over views ``game_logs`` and ``ip_locations``."""

_LOGS_CTE = r"""
documents AS MATERIALIZED (
    SELECT * FROM game_logs
    WHERE CASE WHEN json_valid(raw_log) THEN json_type(raw_log) = 'OBJECT' END
), texts AS (
    SELECT file_name, row_no, arrived_at, raw_log,
           raw_log ->> '$.agent' AS agent,
           raw_log ->> '$.ip_address' AS ip_address,
           raw_log ->> '$.user_event' AS user_event,
           raw_log ->> '$.user_login' AS user_login,
           raw_log ->> '$.datetime_iso8601' AS time_text,
           TRY_CAST(string_split(ip_address, '.') AS BIGINT[]) AS octets
    FROM documents
), logs AS MATERIALIZED (
    SELECT *,
           CASE WHEN time_text >= '0001' AND regexp_full_match(time_text,
                    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z?')
                THEN TRY_CAST(left(rtrim(time_text, 'Z'), 26) AS TIMESTAMP) END AS datetime_iso8601,
           CASE WHEN regexp_full_match(ip_address, '\d{1,3}(\.\d{1,3}){3}')
                     AND list_max(octets) < 256
                THEN ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4]
           END AS ip_int
    FROM texts
)"""

# Avoid a nested loop join by exploding each range into the 65,536-address blocks it overlaps.
_LOGS_IN_RANGES = """
logs JOIN (
    SELECT *, unnest(range(greatest(start_ip_int >> 16, 0), least(end_ip_int >> 16, 65535) + 1))
           AS block
    FROM ip_locations WHERE start_ip_int <= end_ip_int
) ON block = ip_int >> 16 AND ip_int BETWEEN start_ip_int AND end_ip_int"""

_EVENTS_CTE = f"""{_LOGS_CTE}, placed AS MATERIALIZED (
    SELECT file_name, arrived_at, ip_address, user_login AS gamer_name,
           user_event AS game_event_name, datetime_iso8601 AS game_event_utc,
           city, region, country, timezone
    FROM {_LOGS_IN_RANGES}
    WHERE datetime_iso8601 IS NOT NULL AND timezone IN (SELECT name FROM pg_timezone_names())
), traced AS MATERIALIZED (
    SELECT *, timezone(timezone, timezone('UTC', game_event_utc)) AS gamer_ltz_name,
           strftime(gamer_ltz_name, '%a') AS dow_name,
           CASE WHEN hour(gamer_ltz_name) < 3 THEN 'Late at night'
                WHEN hour(gamer_ltz_name) < 6 THEN 'Toward morning'
                WHEN hour(gamer_ltz_name) < 9 THEN 'Early morning'
                WHEN hour(gamer_ltz_name) < 11 THEN 'Mid-morning'
                WHEN hour(gamer_ltz_name) < 13 THEN 'Late morning'
                WHEN hour(gamer_ltz_name) < 15 THEN 'Early afternoon'
                WHEN hour(gamer_ltz_name) < 17 THEN 'Mid-afternoon'
                WHEN hour(gamer_ltz_name) < 19 THEN 'Late afternoon'
                WHEN hour(gamer_ltz_name) < 21 THEN 'Early evening'
                ELSE 'Late evening' END AS tod_name
    FROM placed
), enriched AS (SELECT * EXCLUDE (file_name, arrived_at) FROM traced)"""

TYPED_LOGS = f"""
WITH {_LOGS_CTE}
SELECT file_name, row_no, agent, ip_address, user_event, user_login, datetime_iso8601 FROM logs
"""

LOGS_WITHOUT_AGENT = f"{TYPED_LOGS} WHERE agent IS NULL"

ENRICHED_EVENTS = f"WITH {_EVENTS_CTE} SELECT * FROM enriched"

EVENTS_AFTER_TWO_MERGES = f"""
WITH {_EVENTS_CTE}, first_run AS (
    SELECT * EXCLUDE (file_name, arrived_at) FROM traced WHERE arrived_at < TIMESTAMP '2024-03-20'
)
SELECT * FROM first_run
UNION ALL
SELECT * FROM enriched ANTI JOIN first_run USING (gamer_name, game_event_utc, game_event_name)
"""

TYPED_LANDING = f"""
WITH {_LOGS_CTE}
SELECT file_name AS log_file_name, row_no AS log_file_row_id,
       date_trunc('second', arrived_at) AS load_ltz,
       datetime_iso8601, user_event, user_login, ip_address
FROM logs
WHERE coalesce(length(user_event), 0) <= 25
  AND greatest(length(file_name), length(user_login), length(ip_address)) <= 100
"""

REJECTED_LINES = f"""
WITH {_LOGS_CTE}
SELECT file_name, row_no AS line_no, staged.arrived_at,
       CASE WHEN logs.row_no IS NULL THEN 'not a JSON object'
            WHEN length(file_name) > 100 THEN 'log_file_name is longer than 100'
            WHEN length(user_event) > 25 THEN 'user_event is longer than 25'
            WHEN length(user_login) > 100 THEN 'user_login is longer than 100'
            WHEN length(ip_address) > 100 THEN 'ip_address is longer than 100' END AS error,
       staged.raw_log AS rejected_text
FROM game_logs AS staged LEFT JOIN logs USING (file_name, row_no) WHERE error IS NOT NULL
"""

RAW_WITHOUT_TEST_RECORDS = f"""
WITH {_LOGS_CTE} SELECT file_name, row_no, user_login FROM logs WHERE NOT contains(raw_log, 'fake user')
"""

EVENTS_WITHOUT_TEST_GAMER = (
    f"{ENRICHED_EVENTS} WHERE gamer_name IS DISTINCT FROM 'fake user'"
)

SESSION_LENGTHS = f"""
WITH {_EVENTS_CTE}, gaps AS (
    SELECT gamer_name, tod_name, gamer_ltz_name AS login,
           lead(gamer_ltz_name) OVER (PARTITION BY gamer_name ORDER BY gamer_ltz_name) AS logout
    FROM enriched
)
SELECT gamer_name, login, logout,
       date_sub('minute', date_trunc('minute', login), date_trunc('minute', logout))
           AS game_session_length,
       CASE WHEN game_session_length < 10 THEN '< 10 mins'
            WHEN game_session_length < 20 THEN '10 to 19 mins'
            WHEN game_session_length < 30 THEN '20 to 29 mins'
            WHEN game_session_length < 40 THEN '30 to 39 mins'
            ELSE '> 40 mins' END AS session_length,
       tod_name
FROM gaps WHERE logout IS NOT NULL
"""

SESSIONS_BY_TIME_OF_DAY = f"""
SELECT tod_name, session_length, count(*) AS sessions, avg(game_session_length) AS avg_minutes,
       count(*) / sum(count(*)) OVER (PARTITION BY tod_name) AS share
FROM ({SESSION_LENGTHS}) GROUP BY tod_name, session_length
"""

GAMER_CITIES = f"WITH {_EVENTS_CTE} SELECT DISTINCT gamer_name, city FROM enriched"

TIME_OF_DAY_RANKING = f"""
WITH {_EVENTS_CTE}
SELECT tod_name AS time_of_day, count(*) AS tally,
       row_number() OVER (ORDER BY count(*) DESC, tod_name)::INT AS place
FROM enriched GROUP BY tod_name
"""

EXACT_DAILY_GAMERS = f"""
WITH {_EVENTS_CTE}
SELECT country, gamer_ltz_name::DATE AS local_day, count(*) AS event_count,
       count(DISTINCT gamer_name) AS gamers
FROM enriched GROUP BY ALL
"""

PLAY_TIME = f"""
WITH {_LOGS_CTE}, steps AS (
    SELECT DISTINCT user_login, datetime_iso8601 AS moment, user_event FROM logs
    WHERE user_login IS NOT NULL AND moment IS NOT NULL AND user_event IN ('login', 'logoff')
), paired AS (
    SELECT user_login,
           CASE WHEN user_event = 'login' AND lead(user_event) OVER later = 'logoff'
                THEN epoch_us(lead(moment) OVER later) - epoch_us(moment) END AS micros
    FROM steps WINDOW later AS (PARTITION BY user_login ORDER BY moment, user_event)
)
SELECT user_login AS gamer_name, count(micros) AS sessions,
       count(*) - 2 * count(micros) AS unpaired_events,
       coalesce(sum(micros), 0) / 1e6 AS played_seconds,
       coalesce(max(micros), 0) / 1e6 AS longest_seconds
FROM paired GROUP BY user_login
"""

ADDRESS_GROUPS = f"""
WITH RECURSIVE {_LOGS_CTE}, uses AS (
    SELECT DISTINCT user_login, min(user_login) OVER (PARTITION BY ip_int) AS hub
    FROM logs WHERE user_login IS NOT NULL AND ip_int IS NOT NULL
), links AS MATERIALIZED (
    SELECT user_login AS here, hub AS there FROM uses UNION SELECT hub, user_login FROM uses
), reached(gamer_name, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING here <= min(there)
    UNION
    SELECT there, origin FROM reached JOIN links ON gamer_name = here WHERE origin < there
)
SELECT gamer_name, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY gamer_name
"""

LAYER_COUNTS = f"""
WITH {_EVENTS_CTE}
SELECT file_name, count(*) AS staged_lines,
       (SELECT count(*) FROM logs WHERE file_name = staged.file_name) AS raw_rows,
       (SELECT count(ip_address) FROM logs WHERE file_name = staged.file_name) AS view_rows,
       (SELECT count(*) - count(ip_address) FROM logs WHERE file_name = staged.file_name)
           AS filtered_rows,
       (SELECT count(*) FROM traced WHERE file_name = staged.file_name) AS enriched_rows
FROM game_logs AS staged GROUP BY file_name
"""

DATA_CHECKS = f"""
WITH {_EVENTS_CTE}, outcomes(step, actual, expected, description) AS (
    SELECT 'typed_times', count(datetime_iso8601), count(*), 'Every raw row has a readable time'
    FROM logs
    UNION ALL
    SELECT 'view_filtered', count(*) - count(ip_address), count(agent),
           'The rows without an address are those of the first feed'
    FROM logs
    UNION ALL
    SELECT 'saturday_evening', least(count(*), 1), 1,
           'A known gamer played early on a Saturday evening, local time'
    FROM enriched
    WHERE dow_name = 'Sat' AND tod_name = 'Early evening' AND ends_with(gamer_name, 'guest')
    UNION ALL
    SELECT 'unique_keys', count(*) - count(DISTINCT (gamer_name, game_event_utc, game_event_name)),
           0, 'No gamer, time and event occurs twice'
    FROM enriched
)
SELECT step, actual = expected AS passed, actual, expected, description FROM outcomes
"""

FEED_VERSIONS = f"""
WITH {_LOGS_CTE}
SELECT datetime_iso8601::DATE AS event_day,
       CASE WHEN agent IS NULL THEN if(ip_address IS NULL, 'neither', 'address')
            ELSE if(ip_address IS NULL, 'agent', 'both') END AS feed,
       count(*) AS row_count, count(DISTINCT user_login) AS gamers
FROM logs GROUP BY ALL
"""

LATE_ARRIVALS = f"""
WITH {_LOGS_CTE}
SELECT arrived_at::DATE AS arrival_day, count(*) AS event_count,
       count(*) FILTER (arrived_at > datetime_iso8601 + INTERVAL 24 HOURS) AS late_over_day,
       count(*) FILTER (arrived_at > datetime_iso8601 + INTERVAL 168 HOURS) AS late_over_week,
       min(datetime_iso8601) AS oldest_event, count(DISTINCT datetime_iso8601::DATE) AS event_days
FROM logs WHERE datetime_iso8601 IS NOT NULL GROUP BY ALL
"""

UNMATCHED_ADDRESSES = f"""
WITH {_LOGS_CTE}, covered AS (
    SELECT ip_address FROM {_LOGS_IN_RANGES}
)
SELECT ip_address, if(ip_int IS NULL, 'invalid', 'no_range') AS reason, ip_int,
       ip_int // 65536 AS join_key, count(*) AS event_count
FROM logs ANTI JOIN covered USING (ip_address) WHERE ip_address IS NOT NULL GROUP BY ALL
"""

RANGE_OVERLAPS = """
WITH spans AS (
    SELECT start_ip_int AS low, end_ip_int AS high, count(*) AS copies
    FROM ip_locations WHERE start_ip_int <= end_ip_int GROUP BY ALL
)
SELECT a.low AS a_start, a.high AS a_end, b.low AS b_start, b.high AS b_end,
       least(a.high, b.high) - greatest(a.low, b.low) + 1 AS shared_addresses
FROM spans AS a JOIN spans AS b ON a.low <= b.high AND b.low <= a.high
WHERE (a.low, a.high) < (b.low, b.high) OR ((a.low, a.high) = (b.low, b.high) AND a.copies > 1)
"""
