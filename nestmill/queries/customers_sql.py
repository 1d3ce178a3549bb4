"""DuckDB reference SQL for the queries in ``customers``."""

from nestmill.queries.orders_sql import ESSENTIAL_ORDERS, TYPED_ORDERS
from nestmill.queries.sql_rules import as_bigint, as_object

PARSED_DOCUMENTS = f"""
SELECT line_id, {as_bigint("doc ->> 'zip'")} AS zip,
    CASE WHEN json_type(doc, 'customers') = 'ARRAY' THEN [
        CASE WHEN json_type(c) = 'OBJECT'
            THEN {{'address': c ->> 'address', 'id': {as_bigint("c ->> 'id'")}}} END
        FOR c IN json_extract(doc, '$.customers[*]')] END AS customers
FROM (SELECT line_id, {as_object("json")} AS doc FROM zip_customers)
WHERE doc IS NOT NULL
"""

LISTINGS = f"""
SELECT line_id, index, zip, c.id AS customers_val_id, c.address AS customers_val_address
FROM (
    SELECT line_id, zip, unnest(customers) AS c, generate_subscripts(customers, 1) - 1 AS index
    FROM ({PARSED_DOCUMENTS}))
"""

DEDUPLICATED_DIRECTORY = f"""
WITH pairs AS (
    SELECT DISTINCT zip, customers_val_address AS address, customers_val_id AS id
    FROM ({LISTINGS}) WHERE customers_val_id IS NOT NULL),
lists AS (
    SELECT zip, list({{'address': address, 'id': id}} ORDER BY id, address NULLS FIRST) AS customers
    FROM pairs GROUP BY zip)
SELECT zip, documents, coalesce(customers, []) AS customers
FROM (SELECT zip, count(*) AS documents FROM ({PARSED_DOCUMENTS}) WHERE zip IS NOT NULL GROUP BY zip)
LEFT JOIN lists USING (zip)
"""

DOCUMENTS_OF_ESSENTIAL_ORDERS = f"""
SELECT d.*, o.zip AS right_zip FROM ({PARSED_DOCUMENTS}) d JOIN ({ESSENTIAL_ORDERS}) o ON d.zip = o.zip
"""

JOIN_FANOUT = f"""
WITH o AS (SELECT zip, count(*) AS n FROM ({ESSENTIAL_ORDERS}) GROUP BY zip),
d AS (SELECT zip, count(*) AS n, sum(len(customers)) AS listed FROM ({PARSED_DOCUMENTS}) GROUP BY zip)
SELECT zip, coalesce(o.n, 0) AS order_rows, coalesce(d.n, 0) AS documents,
    CAST(coalesce(listed, 0) AS BIGINT) AS customers,
    order_rows * documents AS joined_rows, order_rows * customers AS child_rows
FROM o FULL JOIN d USING (zip)
WHERE zip IS NOT NULL
"""

ADDRESSES_IN_ESSENTIAL_ZIPS = f"""
SELECT customers_val_address AS address, CAST(customers_val_id AS VARCHAR) AS cust_id
FROM ({LISTINGS}) JOIN ({ESSENTIAL_ORDERS}) USING (zip)
"""

DELIVERY_ADDRESSES = f"""
SELECT o.*, l.customers_val_address AS address
FROM ({TYPED_ORDERS}) o
JOIN ({LISTINGS}) l ON l.zip = o.zip AND l.customers_val_id = o.customer_id
"""

ENRICHED_ORDERS = f"""
SELECT order_id, customer_id, zip, address
FROM ({ESSENTIAL_ORDERS})
LEFT JOIN (
    SELECT zip, customers_val_id AS customer_id, min(customers_val_address) AS address
    FROM ({LISTINGS}) GROUP BY ALL) USING (zip, customer_id)
"""
