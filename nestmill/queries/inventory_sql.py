"""DuckDB reference SQL for the queries in ``inventory``."""

from nestmill.queries.sql_rules import as_bigint, as_double, as_object

_REPORTS = f"SELECT *, {as_object('data')} AS doc FROM warehouse_inventory"

_CURRENT_REPORTS = f"""
SELECT * FROM ({_REPORTS})
WHERE warehouse_loc IS NOT NULL AND counted_at IS NOT NULL AND doc IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY warehouse_loc ORDER BY counted_at DESC, data DESC)
"""

_STOCK_COLUMNS = """warehouse_loc, counted_at, doc ->> 'strawberry' AS data_strawberry,
    doc ->> 'pineapple' AS data_pineapple, doc ->> 'mango' AS data_mango"""

_ENTRY_COLUMNS = (
    "unnest(json_keys(doc)) AS key, unnest(json_extract_string(doc, '$.*')) AS value"
)

FLAT_STOCK = f"SELECT {_STOCK_COLUMNS} FROM ({_REPORTS})"

CURRENT_STOCK = f"SELECT {_STOCK_COLUMNS} FROM ({_CURRENT_REPORTS})"

ENTRIES_WITHOUT_JOIN_KEYS = (
    f"SELECT warehouse_loc, counted_at, {_ENTRY_COLUMNS} FROM ({_REPORTS})"
)

PARSED_REPORTS = f"""
SELECT warehouse_loc, counted_at,
    CASE WHEN doc IS NOT NULL THEN {{
        'mango': doc ->> 'mango', 'pears': doc ->> 'pears',
        'pineapple': doc ->> 'pineapple', 'strawberry': doc ->> 'strawberry'}} END AS data,
    r.data IS NOT NULL AND doc IS NULL AS malformed
FROM ({_REPORTS}) r
"""

POPULATED_COLUMNS = f"""
SELECT * FROM (
    SELECT 'data.' || key AS column_name, count(value) AS non_null_count
    FROM ({ENTRIES_WITHOUT_JOIN_KEYS}) GROUP BY key
    UNION ALL SELECT 'warehouse_loc', count(warehouse_loc) FROM warehouse_inventory
    UNION ALL SELECT 'counted_at', count(counted_at) FROM warehouse_inventory)
WHERE non_null_count > 0
"""

COLUMN_SPLIT = f"""
SELECT 'b' AS frame, * REPLACE (NULL AS data_strawberry, NULL AS data_pineapple) FROM ({FLAT_STOCK})
UNION ALL
SELECT 'a', NULL, NULL, data_strawberry, data_pineapple, NULL FROM ({FLAT_STOCK})
"""

TEXT_ROW_SPLIT = f"""
SELECT if(data_pineapple > '100' AND data_pineapple < '200', 'pa_200_less', 'pa_200_more') AS frame,
    *
FROM ({FLAT_STOCK})
"""

NUMERIC_ROW_SPLIT = f"""
SELECT if(n > 100 AND n < 200, 'pa_200_less', 'pa_200_more') AS frame, * EXCLUDE (n)
FROM (SELECT *, {as_double("data_pineapple")} AS n FROM ({FLAT_STOCK}))
"""

STOCK_TOTALS = f"""
SELECT key AS item, count(stock) AS warehouses, CAST(sum(stock) AS BIGINT) AS total_stock,
    count(*) FILTER (value IS NOT NULL AND stock IS NULL) AS unreadable
FROM (
    SELECT *, {as_bigint("value")} AS stock
    FROM (SELECT {_ENTRY_COLUMNS} FROM ({_CURRENT_REPORTS})))
GROUP BY key
"""

RAW_REPORTS = "SELECT warehouse_loc, data, counted_at FROM warehouse_inventory"

LOW_STOCK_FIELDS = f"""
WITH marked AS (
    SELECT warehouse_loc, counted_at, list_sort([
        {{'field': 'low_' || entry[1], 'value': {as_bigint("entry[2]")}}}
        FOR entry IN list_zip(json_keys(doc), json_extract_string(doc, '$.*'))
        IF {as_bigint("entry[2]")} < 100]) AS added
    FROM ({_REPORTS}) WHERE doc IS NOT NULL)
SELECT *, (SELECT count(DISTINCT a.field) FROM (SELECT unnest(added) AS a FROM marked))
    AS added_columns
FROM marked
"""
