"""DuckDB reference SQL for the queries in ``tracks``."""

from nestmill.queries.sql_rules import as_bigint
from nestmill.queries.track_files_sql import RECORDS

_LEAVES = [
    "track_id",
    "track_name",
    "artist_name",
    "duration",
    "album.title",
    "album.year",
    "album.barcode",
    "album.label.name",
    "album.label.country",
    "genres",
    "credits",
    "lyrics",
]

PROJECTED_TRACKS = """
SELECT track_id, track_name AS track_dot_name,
    CASE WHEN t.album IS NOT NULL THEN {
        'title': t.album.title,
        'released': t.album.year,
        'label': CASE WHEN t.album.label IS NOT NULL THEN {'name': t.album.label.name} END
    } END AS album,
    genres
FROM track_catalog t
"""

RELEASES = """
SELECT CAST(track_id AS VARCHAR) AS id,
    {'name': track_name, 'seconds': CAST(duration AS DOUBLE)} AS track,
    {'title': album.title, 'year': CAST(album.year AS VARCHAR), 'label': {'name': album.label.name}}
        AS release,
    album.label.country AS country
FROM track_catalog
"""

_FLAT_COLUMNS = ", ".join(f"{leaf} AS {leaf.replace('.', '_')}" for leaf in _LEAVES)

FLAT_TRACKS = f"SELECT {_FLAT_COLUMNS} FROM track_catalog"

POPULATED_FIELDS = " UNION ALL ".join(f"""
    SELECT '{leaf}' AS path, count({leaf}) AS non_null_count FROM track_catalog
    HAVING non_null_count > 0
    """ for leaf in _LEAVES)

ROOT_TABLE = f"""
SELECT * REPLACE (
    CASE WHEN genres IS NOT NULL THEN track_id END AS genres,
    CASE WHEN credits IS NOT NULL THEN track_id END AS credits)
FROM ({FLAT_TRACKS})
"""

GENRE_TABLE = """
SELECT track_id AS id, generate_subscripts(genres, 1) - 1 AS index, unnest(genres) AS genres_val
FROM track_catalog
"""

CREDITED_ROLES = """
WITH credit AS (
    SELECT track_id, generate_subscripts(credits, 1) - 1 AS credit_index, unnest(credits) AS c
    FROM track_catalog)
SELECT track_id, credit_index, c.name AS name,
    generate_subscripts(c.roles, 1) - 1 AS role_index, unnest(c.roles) AS role
FROM credit
UNION ALL
SELECT track_id, credit_index, c.name, NULL, NULL FROM credit WHERE coalesce(len(c.roles), 0) = 0
"""

REBUILT_TRACKS = """
SELECT * EXCLUDE (label) REPLACE (
    CASE WHEN album.title IS NOT NULL OR album.year IS NOT NULL OR album.barcode IS NOT NULL
            OR label IS NOT NULL
        THEN {'title': album.title, 'year': album.year, 'barcode': album.barcode, 'label': label}
    END AS album,
    [CASE WHEN c.name IS NOT NULL OR c.roles IS NOT NULL THEN c END FOR c IN credits] AS credits)
FROM (
    SELECT *,
        CASE WHEN coalesce(album.label.name, album.label.country) IS NOT NULL THEN album.label END
            AS label
    FROM track_catalog)
"""

UPDATED_CATALOG = f"""
WITH revised AS (
    SELECT {as_bigint("doc ->> 'track_id'")} AS track_id, doc ->> 'track_name' AS track_name,
        doc ->> 'artist_name' AS artist_name, {as_bigint("doc ->> 'duration'")} AS duration,
        CASE WHEN json_type(doc, '$.album') = 'OBJECT' THEN {{
            'title': doc ->> '$.album.title',
            'year': {as_bigint("doc ->> '$.album.year'")},
            'barcode': doc ->> '$.album.barcode',
            'label': CASE WHEN json_type(doc, '$.album.label') = 'OBJECT' THEN {{
                'name': doc ->> '$.album.label.name',
                'country': doc ->> '$.album.label.country'}} END}} END AS album,
        CASE WHEN json_type(doc, '$.genres') = 'ARRAY' THEN doc ->> '$.genres[*]' END AS genres,
        CASE WHEN json_type(doc, '$.credits') = 'ARRAY' THEN [
            CASE WHEN json_type(credit) = 'OBJECT' THEN {{
                'name': credit ->> 'name',
                'roles': CASE WHEN json_type(credit, '$.roles') = 'ARRAY'
                    THEN credit ->> '$.roles[*]' END}} END
            FOR credit IN json_extract(doc, '$.credits[*]')] END AS credits,
        doc ->> 'lyrics' AS lyrics
    FROM ({RECORDS})
    WHERE track_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY track_id))
SELECT * FROM revised
UNION ALL SELECT * FROM track_catalog ANTI JOIN revised USING (track_id)
"""
