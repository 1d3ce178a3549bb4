"""DuckDB reference SQL for the queries in ``track_files``."""

from nestmill.queries.sql_rules import as_bigint, as_object, json_type_of

RECORDS = f"""
SELECT * FROM (SELECT line_id, file_name, {as_object("line")} AS doc FROM track_json_lines)
WHERE doc IS NOT NULL
"""

SKIPPED_LINES = rf"""
SELECT line_id, file_name, line, CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
    WHEN regexp_matches(line, '^\s*[{{]') THEN 'malformed' ELSE 'no_object' END AS reason
FROM track_json_lines ANTI JOIN ({RECORDS}) USING (line_id)
"""

FIELD_TYPES = f"""
SELECT line_id, file_name, field, {json_type_of("value")} AS kind
FROM (
    SELECT *, unnest(json_keys(doc)) AS field, unnest(json_extract(doc, '$.*')) AS value
    FROM ({RECORDS}))
WHERE kind IS NOT NULL
"""

# Every value nested in a record, with its JSON Pointer and a path that uses * for array indexes.
_NODES = f"""
WITH RECURSIVE nodes AS (
    SELECT line_id, '' AS pointer, '' AS path, CAST(0 AS BIGINT) AS depth, doc AS value
    FROM ({RECORDS})
    UNION ALL
    SELECT line_id,
        pointer || '/' || replace(replace(step, '~', '~0'), '/', '~1'),
        path || '/' || if(in_array, '*', step),
        depth + 1,
        child
    FROM (
        SELECT line_id, pointer, path, depth, json_type(value) = 'ARRAY' AS in_array,
            unnest(if(in_array,
                CAST(range(CAST(json_array_length(value) AS BIGINT)) AS VARCHAR[]),
                json_keys(value))) AS step,
            unnest(if(in_array, json_extract(value, '$[*]'), json_extract(value, '$.*'))) AS child
        FROM nodes))
SELECT *, coalesce({json_type_of("value")}, 'null') AS kind FROM nodes WHERE depth > 0
"""

MERGED_SCHEMA = f"""
SELECT path, count(*) AS occurrences, count(*) FILTER (kind = 'null') AS null_count,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (kind <> 'null'), 'null') AS kinds,
    contains(kinds, ',') AS is_choice
FROM ({_NODES})
GROUP BY path
"""

LEAVES = f"""
SELECT line_id, pointer AS path, depth, kind,
    CASE WHEN kind NOT IN ('array', 'object') THEN n.value ->> '$' END AS value
FROM ({_NODES}) n
WHERE kind NOT IN ('array', 'object') OR CAST(n.value AS VARCHAR) IN ('[]', '{{}}')
"""

UNIONED_TRACKS = f"""
SELECT 'files' AS source, doc ->> 'track_id' AS track_id, doc ->> 'track_name' AS track_name,
    doc ->> 'artist_name' AS artist_name
FROM ({RECORDS})
UNION ALL
SELECT 'catalog', CAST(track_id AS VARCHAR), track_name, artist_name FROM track_catalog
"""

RESOLVED_FIELDS = f"""
SELECT line_id, doc ->> 'track_id' AS track_id, {as_bigint("doc ->> 'duration'")} AS duration,
    {json_type_of("(doc -> 'duration')")} AS duration_kind
FROM ({RECORDS})
"""

SCHEMA_DRIFT = f"""
WITH declared(field, declared_kind) AS (
    VALUES ('track_id', 'long'), ('duration', 'long'), ('track_name', 'string'),
        ('artist_name', 'string'), ('lyrics', 'string'), ('album', 'object'),
        ('genres', 'array'), ('credits', 'array'))
SELECT file_name, field, kind AS found_kind, declared_kind, count(*) AS value_count,
    min(line_id) AS first_line_id
FROM ({FIELD_TYPES}) LEFT JOIN declared USING (field)
WHERE kind IS DISTINCT FROM declared_kind
GROUP BY file_name, field, kind, declared_kind
"""

RECONCILIATION = f"""
WITH filed AS (
    SELECT {as_bigint("doc ->> 'track_id'")} AS track_id, doc ->> 'track_name' AS track_name,
        doc ->> 'artist_name' AS artist_name, count(*) OVER (PARTITION BY track_id) AS line_count
    FROM ({RECORDS})
    WHERE track_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY track_id))
SELECT coalesce(f.track_id, c.track_id) AS track_id, coalesce(line_count, 0) AS file_lines,
    CASE WHEN c.track_id IS NULL THEN 'files_only'
        WHEN f.track_id IS NULL THEN 'catalog_only'
        WHEN f.track_name IS DISTINCT FROM c.track_name THEN 'changed'
        WHEN f.artist_name IS DISTINCT FROM c.artist_name THEN 'changed'
        ELSE 'same' END AS status
FROM filed f FULL JOIN track_catalog c ON f.track_id = c.track_id
"""
