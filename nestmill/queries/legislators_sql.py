"""DuckDB reference SQL for the queries in ``legislators``."""

# The two string fields selected from each array's elements.
_ELEMENT_FIELDS = {
    "links": ("e.note", "e.url"),
    "images": ("e.url", "NULL"),
    "identifiers": ("e.scheme", "e.identifier"),
    "other_names": ("e.lang", "e.name"),
    "contact_details": ("e.type", "e.value"),
}

HISTORY = """
SELECT o.name AS org_name, o.classification, o.seats, p.*, m.* EXCLUDE (person_id)
FROM memberships m
JOIN persons p ON p.id = m.person_id
JOIN organizations o ON o.id = m.organization_id
"""

HISTORY_BY_ORGANIZATION = f"""
SELECT nullif(org_name, '') AS org_name, organization_id, id, role, start_date, end_date
FROM ({HISTORY})
"""

SINGLE_FILE_STATS = f"""
SELECT CAST(1 AS BIGINT) AS data_files, count(*) AS row_count, count(DISTINCT id) AS person_count,
    count(DISTINCT organization_id) AS organization_count,
    CAST(coalesce(sum(len(contact_details)), 0) AS BIGINT) AS contact_count
FROM ({HISTORY})
"""

JOINED_CHILD_ROWS = " UNION ALL ".join(f"""
    SELECT 'hist_root_{array}' AS child_table, id AS person_id, organization_id, start_date, index,
        {first} AS first_value, {second} AS second_value
    FROM (
        SELECT *, unnest({array}) AS e, generate_subscripts({array}, 1) - 1 AS index
        FROM ({HISTORY}))
    """ for array, (first, second) in _ELEMENT_FIELDS.items())

_CHILD_STATS = " UNION ALL ".join(f"""
    SELECT 'hist_root_{array}', count(*), count(DISTINCT link),
        CAST(coalesce(sum(length(concat({first}, {second}))), 0) AS BIGINT)
    FROM (
        SELECT link, unnest({array}) AS e
        FROM (SELECT row_number() OVER () AS link, * FROM ({HISTORY})))
    """ for array, (first, second) in _ELEMENT_FIELDS.items())

DATABASE_STATS = f"""
SELECT 'hist_root' AS table_name, count(*) AS row_count, count(DISTINCT id) AS id_count,
    CAST(coalesce(sum(length(concat(given_name, family_name))), 0) AS BIGINT) AS text_chars
FROM ({HISTORY})
UNION ALL {_CHILD_STATS}
"""

_CONTACT_COLUMNS = """generate_subscripts(details, 1) - 1 AS index,
    unnest(details).type AS contact_details_val_type,
    unnest(details).value AS contact_details_val_value"""

CONTACT_LOOKUP = f"""
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY id) AS link, id, given_name, family_name,
        contact_details AS details
    FROM ({HISTORY}) WHERE len(contact_details) > 0)
SELECT link AS contact_details, index, id, given_name, family_name,
    contact_details_val_type, contact_details_val_value
FROM (SELECT *, {_CONTACT_COLUMNS} FROM numbered WHERE link IN (10, 75))
ORDER BY link, index
"""

ORDERED_CONTACTS = f"""
SELECT *, row_number() OVER (ORDER BY id, index) AS position
FROM (SELECT id, {_CONTACT_COLUMNS} FROM (SELECT id, contact_details AS details FROM persons))
ORDER BY position
"""

COLLIDING_COLUMNS = """
SELECT o.id, o.name, o.identifiers, o.other_names,
    p.id AS right_id, p.name AS right_name,
    p.identifiers AS right_identifiers, p.other_names AS right_other_names,
    m.person_id, m.organization_id, m.role, m.start_date
FROM organizations o
JOIN (persons p JOIN memberships m ON p.id = m.person_id) ON o.id = m.organization_id
"""

UNMATCHED_ROWS = f"""
SELECT 'memberships' AS source_table, person_id, organization_id,
    CASE WHEN p.id IS NOT NULL THEN 'no_organization'
        WHEN o.id IS NOT NULL THEN 'no_person' ELSE 'neither' END AS reason
FROM memberships
LEFT JOIN persons p ON p.id = person_id
LEFT JOIN organizations o ON o.id = organization_id
WHERE p.id IS NULL OR o.id IS NULL
UNION ALL
SELECT 'persons', id, NULL, 'no_history' FROM persons WHERE id NOT IN (SELECT id FROM ({HISTORY}))
UNION ALL
SELECT 'organizations', NULL, id, 'no_history' FROM organizations
WHERE id NOT IN (SELECT organization_id FROM ({HISTORY}))
"""

CAREERS = f"""
SELECT id, name, coalesce(terms, []) AS terms
FROM persons LEFT JOIN (
    SELECT id, list(
        struct_pack(start_date, end_date, organization_id, role, org_name)
        ORDER BY start_date NULLS FIRST, end_date NULLS FIRST, organization_id NULLS FIRST,
            role NULLS FIRST, org_name NULLS FIRST) AS terms
    FROM ({HISTORY}) GROUP BY id) USING (id)
"""

IDENTITY_GROUPS = """
WITH RECURSIVE held AS (
    SELECT DISTINCT id, e.scheme, e.identifier
    FROM (SELECT id, unnest(identifiers) AS e FROM persons)
    WHERE e.scheme <> '' AND e.identifier <> ''),
ties AS (SELECT DISTINCT a.id, b.id AS other FROM held a JOIN held b USING (scheme, identifier)),
reached AS (
    SELECT id, id AS other FROM persons
    UNION
    SELECT reached.id, ties.other FROM reached JOIN ties ON ties.id = reached.other)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
"""
