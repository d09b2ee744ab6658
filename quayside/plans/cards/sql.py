"""DuckDB SQL equivalents of the card queries, run against a view named ``card_files``."""


def _extract_text(path: str, *json_types: str) -> str:
    allowed_types = ", ".join(f"'{json_type}'" for json_type in json_types)
    return f"CASE WHEN json_type(item, '$.{path}') IN ({allowed_types}) THEN item ->> '$.{path}' END"


def _extract_identifier(path: str) -> str:
    digits_sql = rf"nullif(regexp_extract(item ->> '$.{path}', '^-?\d+$'), '')"
    return f"coalesce({_extract_text(path, 'VARCHAR')}, {digits_sql})"


_FILES_CTE = """
files AS MATERIALIZED (
    SELECT file_name, arrived_at, body,
           CASE WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM (SELECT DISTINCT * FROM card_files) WHERE contains(file_name, 'CARD_')
)"""

_LANDED_CTE = rf"""{_FILES_CTE}, elements AS (
    SELECT file_name, arrived_at, generate_subscripts(items, 1) AS element_no, unnest(items) AS item
    FROM files
), landed AS MATERIALIZED (
    SELECT file_name, arrived_at, element_no,
           {_extract_identifier("card.number")} AS card_id,
           {_extract_identifier("merchant.id")} AS merchant_id,
           {_extract_identifier("transaction.id")} AS transaction_id,
           coalesce(
               {_extract_text("transaction.amount", "BIGINT", "UBIGINT", "DOUBLE")},
               nullif(regexp_extract(item ->> '$.transaction.amount', '^[+-]?\d+(\.\d+)?$'), '')
           )::DOUBLE AS amount,
           {_extract_text("transaction.currency", "VARCHAR")} AS currency,
           {_extract_text("transaction.approved", "BOOLEAN")}::BOOLEAN AS approved,
           {_extract_text("transaction.type", "VARCHAR")} AS type,
           TRY_CAST(left(regexp_extract(item ->> '$.transaction.timestamp',
               '^(\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)Z?$', 1), 26)
               AS TIMESTAMP) AS "timestamp"
    FROM elements
), refined AS (SELECT * EXCLUDE (file_name, arrived_at, element_no) FROM landed)"""

REFINED_TRANSACTIONS = f"WITH {_LANDED_CTE} SELECT * FROM refined"

TRANSACTIONS_AFTER_STREAM_START = f"""
WITH {_LANDED_CTE}
SELECT * EXCLUDE (file_name, arrived_at, element_no) FROM landed
WHERE arrived_at >= TIMESTAMP '2024-03-20'
"""

PENDING_COUNTS = f"""
WITH {_LANDED_CTE}, cycles(cycle, until) AS (
    VALUES (1, TIMESTAMP '2024-03-15'), (2, TIMESTAMP '2024-03-15'),
           (3, TIMESTAMP '2024-03-29'), (4, TIMESTAMP 'infinity')
), sizes AS (
    SELECT cycle, (SELECT count(*) FROM landed WHERE arrived_at < until) AS landed_rows FROM cycles
)
SELECT cycle, landed_rows,
       landed_rows - lag(landed_rows, 1, 0) OVER (ORDER BY cycle) AS pending_before,
       pending_before > 0 AS refine_ran, 0::BIGINT AS pending_after, landed_rows AS refined_rows
FROM sizes
"""

LANDING_AFTER_PURGE = f"""
WITH {_LANDED_CTE}
SELECT file_name, element_no, arrived_at AS loaded_at, transaction_id FROM landed
WHERE arrived_at >= TIMESTAMP '2024-03-25'
"""

LOAD_HISTORY = f"""
WITH {_FILES_CTE}
SELECT file_name, if(items IS NULL, 'LOAD_FAILED', 'LOADED') AS status,
       coalesce(len(items), 0) AS row_count, arrived_at AS last_load_time,
       if(items IS NULL, 'not a JSON array', NULL) AS error_message
FROM files
"""

LANDING_MANIFEST = """
SELECT DISTINCT file_name AS source_key,
       'source/' || strftime(arrived_at, '%Y-%m-%d-%H-%M-%S/') || string_split(file_name, '/')[-1]
           AS landed_key,
       strlen(body) AS size_bytes, sha256(body) AS sha256
FROM card_files
"""

STAGE_LISTING = f"""
WITH {_FILES_CTE}
SELECT file_name AS name, strlen(body) AS size_bytes, arrived_at AS last_modified FROM files
"""

SMALL_AMOUNTS = f"{REFINED_TRANSACTIONS} WHERE amount < 600"

LATEST_TRANSACTION = f"""
WITH {_LANDED_CTE}
SELECT * EXCLUDE (file_name, arrived_at, element_no) FROM landed WHERE "timestamp" IS NOT NULL
ORDER BY "timestamp" DESC, file_name, element_no LIMIT 1
"""

DUPLICATE_TRANSACTIONS = f"""
WITH {_LANDED_CTE}
SELECT transaction_id, card_id, count(*) AS copies, count(DISTINCT file_name) AS files,
       count(DISTINCT (merchant_id, amount, currency, approved, type, "timestamp")) > 1
           AS conflicting
FROM landed WHERE transaction_id IS NOT NULL AND card_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

SORTED_AMOUNTS = f"""
WITH {_LANDED_CTE}
SELECT currency, type, list(amount ORDER BY amount) AS amounts
FROM refined WHERE amount IS NOT NULL GROUP BY ALL
"""

MERCHANT_DAILY_TOTALS = f"""
WITH {_LANDED_CTE}
SELECT merchant_id, "timestamp"::DATE AS transaction_day, currency, count(*) AS transactions,
       count(*) FILTER (NOT approved) AS declined,
       coalesce(sum(amount) FILTER (approved AND type = 'PURCHASE'), 0) AS purchase_amount,
       coalesce(sum(amount) FILTER (approved AND type = 'REFUND'), 0) AS refund_amount
FROM refined GROUP BY ALL
"""
