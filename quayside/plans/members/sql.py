"""DuckDB SQL for the legislator queries, over ``persons``, ``memberships`` and ``organizations``."""

HISTORY = """
SELECT p.*, m.* EXCLUDE (person_id), o.name AS org_name, o.classification, o.type, o.seats
FROM persons AS p
JOIN memberships AS m ON m.person_id = p.id
JOIN organizations AS o ON o.id = m.organization_id
"""

ORGANIZATION_FOLDERS = f"""
SELECT nullif(org_name, '') AS org_name, count(*) AS row_count, count(DISTINCT id) AS person_count
FROM ({HISTORY}) GROUP BY 1
"""

COMPACTED_TOTALS = f"""
SELECT least(count(*), 1)::INT AS file_count, count(*) AS row_count,
       count(DISTINCT id) AS person_count,
       coalesce(sum(len(contact_details)), 0)::BIGINT AS contact_count
FROM ({HISTORY})
"""

REBUILT_CONTACTS = f"""
SELECT id, given_name, family_name, org_name, legislative_period_id,
       [struct_pack(type := contact.type, value := contact.value)
        FOR contact IN coalesce(contact_details, [])] AS contact_details
FROM ({HISTORY})
"""

CATALOG_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
           CASE WHEN ends_with(column_type, '[]') THEN 'list'
                WHEN column_type = 'VARCHAR' THEN 'text' ELSE 'integer' END AS kind,
           (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table}) - filled AS null_count
    FROM (DESCRIBE {table})
    JOIN (SELECT * FROM (SELECT count(COLUMNS(*)) FROM {table})
          UNPIVOT (filled FOR column_name IN (COLUMNS(*)))) USING (column_name)
    """ for table in ("persons", "memberships", "organizations"))

ORPHAN_MEMBERSHIPS = """
SELECT person_id, organization_id, legislative_period_id,
       CASE WHEN has_person THEN 'organization' WHEN has_organization THEN 'person'
            ELSE 'both' END AS missing
FROM (
    SELECT *, EXISTS (FROM persons WHERE id = person_id) AS has_person,
           EXISTS (FROM organizations WHERE id = organization_id) AS has_organization
    FROM memberships
) WHERE NOT (has_person AND has_organization)
"""

REFERENCED_ORGANIZATIONS = "SELECT DISTINCT organization_id FROM memberships"

PERSONS = "SELECT * FROM persons"
