"""DuckDB SQL for the store queries, over the ``store_changes`` view."""

_ATTRIBUTES = (
    "s_store_name",
    "s_manager",
    "s_number_employees",
    "s_floor_space",
    "s_city",
)
_COLUMNS = ", ".join(_ATTRIBUTES)


def _snapshot_sql(predicate: str) -> str:
    return f"""
    SELECT s_store_sk, {_COLUMNS} FROM store_changes WHERE {predicate}
    QUALIFY op <> 'delete'
        AND row_number() OVER (PARTITION BY s_store_sk ORDER BY changed_at DESC, change_id DESC) = 1
    """


CURRENT_STORES = _snapshot_sql("true")
STORES_AT_REPORTING_DATE = _snapshot_sql(
    "changed_at <= TIMESTAMP '2024-03-15 00:00:00'"
)
STORES_BEFORE_ACCIDENT = _snapshot_sql("changed_at < TIMESTAMP '2024-03-25 12:00:00'")
STORES_A_MINUTE_AGO = _snapshot_sql("changed_at <= TIMESTAMP '2024-03-25 11:59:30'")

STORES_WITHOUT_MANAGERS = f"""
SELECT * REPLACE (NULL::VARCHAR AS s_manager), stores.s_manager AS manager_before
FROM ({CURRENT_STORES}) AS stores
"""

RESTORED_STORES = f"""
SELECT stores.* REPLACE (coalesce(stores.s_manager, backup.s_manager) AS s_manager),
       stores.s_manager IS NULL AND backup.s_manager IS NOT NULL AS restored
FROM ({CURRENT_STORES}) AS stores LEFT JOIN ({STORES_BEFORE_ACCIDENT}) AS backup USING (s_store_sk)
"""

VERSIONS = f"""
WITH effective AS (
    SELECT * FROM store_changes
    QUALIFY row_number() OVER (PARTITION BY s_store_sk, changed_at ORDER BY change_id DESC) = 1
)
SELECT s_store_sk, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY s_store_sk ORDER BY changed_at) AS valid_to, {_COLUMNS}
FROM effective QUALIFY op <> 'delete'
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(past.{name} IS DISTINCT FROM present.{name}, '{name}', NULL)"
    for name in _ATTRIBUTES
)

DIFFERENCES = f"""
SELECT s_store_sk,
       CASE WHEN past.s_store_sk IS NULL THEN 'added' WHEN present.s_store_sk IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       if(change = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
       past.s_manager AS old_manager, present.s_manager AS new_manager
FROM ({STORES_AT_REPORTING_DATE}) AS past FULL JOIN ({CURRENT_STORES}) AS present USING (s_store_sk)
WHERE changed_columns IS DISTINCT FROM ''
"""
