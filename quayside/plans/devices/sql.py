"""DuckDB SQL equivalents of the telemetry queries, run against a view named ``device_docs``."""


def _extract_integer(json_expr: str, path: str) -> str:
    text_sql = f"({json_expr} ->> '{path}')"
    return rf"""
        CASE WHEN json_type({json_expr}, '{path}') = 'DOUBLE'
                  OR regexp_full_match({text_sql}, '[+-]?\d+(\.\d+)?')
             THEN TRY_CAST({text_sql} AS DECIMAL(38, 0)) END"""


def _extract_text(json_expr: str, path: str) -> str:
    return rf"""
        CASE WHEN json_type({json_expr}, '{path}') IN ('OBJECT', 'ARRAY')
                  THEN json_normalize({json_expr} -> '{path}')::VARCHAR
             WHEN json_type({json_expr}, '{path}') = 'DOUBLE'
                  THEN regexp_replace({json_expr} ->> '{path}', '\.0$', '')
             ELSE {json_expr} ->> '{path}' END"""


def _kind(json_type: str) -> str:
    return f"""
        CASE WHEN {json_type} IS NULL THEN 'missing'
             WHEN {json_type} = 'VARCHAR' THEN 'string'
             WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower({json_type}) END"""


_DEVICE_TYPE = (
    "if(json_type(doc, '$.device_type') = 'VARCHAR', doc ->> '$.device_type', NULL)"
)

_DOCS_CTE = """
docs AS MATERIALIZED (
    SELECT * FROM device_docs WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END
)"""

_EVENTS_CTE = f"""{_DOCS_CTE}, lists AS (
    SELECT file_name, doc_no, {_extract_text("doc", "$.device_type")} AS device_type,
           {_extract_text("doc", "$.version")} AS version, json_extract(doc, '$.events[*]') AS items
    FROM docs
), elements AS MATERIALIZED (
    SELECT * EXCLUDE (items), (generate_subscripts(items, 1) - 1)::INT AS event_index,
           unnest(items) AS item
    FROM lists
)"""

FLATTENED_EVENTS = f"""
WITH {_EVENTS_CTE}
SELECT device_type, version,
       {_extract_integer("item", "$.f")} AS f,
       {_extract_text("item", "$.rv")} AS rv,
       {_extract_integer("item", "$.t")} AS t,
       {_extract_integer("item", "$.v.ACHZ")} AS achz,
       {_extract_integer("item", "$.v.ACV")} AS acv,
       {_extract_integer("item", "$.v.DCA")} AS dca,
       {_extract_integer("item", "$.v.DCV")} AS dcv,
       {_extract_integer("item", "$.v.ENJR")} AS enjr,
       {_extract_integer("item", "$.v.ERRS")} AS errs,
       {_extract_integer("item", "$.v.MXEC")} AS mxec,
       {_extract_integer("item", "$.v.TMPI")} AS tmpi,
       {_extract_integer("item", "$.vd")} AS vd,
       {_extract_integer("item", "$.z")} AS z
FROM elements
"""

DAILY_HEALTH = f"""
SELECT device_type, version,
       CASE WHEN t BETWEEN 0 AND 253402300799999 THEN epoch_ms(t::BIGINT)::DATE END AS event_day,
       count(*) AS event_count, count(*) FILTER (errs > 0) AS error_events,
       max(tmpi) AS max_tmpi, avg(tmpi::DOUBLE) AS avg_tmpi
FROM ({FLATTENED_EVENTS}) GROUP BY ALL
"""

SELECTED_DOCUMENTS = f"""
WITH {_DOCS_CTE}
SELECT file_name, doc_no, {_DEVICE_TYPE} AS device_type,
       CASE WHEN json_type(doc, '$.events') = 'ARRAY'
            THEN json_array_length(doc, '$.events')::INT END AS event_count
FROM docs WHERE starts_with(file_name, 'server/2.6/2024/03/') AND ends_with(file_name, '.json')
"""

SECOND_EVENT_LOOKUP = f"""
WITH {_DOCS_CTE}
SELECT file_name, doc_no, {_DEVICE_TYPE} AS device_type,
       {_kind("json_type(doc, '$.events[1].f')")} AS second_f_kind,
       {_extract_integer("doc", "$.events[1].f")} AS second_f
FROM docs
"""

RAW_VALUE_TOKENS = f"""
WITH {_EVENTS_CTE}, samples AS (
    SELECT *, string_split(item ->> '$.rv', ',') AS tokens
    FROM elements WHERE json_type(item, '$.rv') = 'VARCHAR'
)
SELECT file_name, doc_no, event_index, (generate_subscripts(tokens, 1) - 1)::INT AS token_index,
       unnest(tokens) AS value
FROM samples
"""

PATH_PROFILE = f"""
WITH RECURSIVE {_DOCS_CTE}, visited AS (
    SELECT file_name, doc_no, arrived_at, '$' AS path, doc::JSON AS item FROM docs
    UNION ALL
    SELECT file_name, doc_no, arrived_at,
           visited.path || if(json_type(item) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM visited, json_each(item) AS child WHERE json_type(item) IN ('OBJECT', 'ARRAY')
)
SELECT path, {_kind("json_type(item)")} AS kind, count(*) AS value_count,
       count(DISTINCT (file_name, doc_no)) AS doc_count, min(arrived_at) AS first_arrived_at
FROM visited GROUP BY ALL
"""
