"""DuckDB reference SQL for the queries in ``orders``."""

from nestmill.queries.sql_rules import as_bigint

_TYPED_COLUMNS = f"""
    {as_bigint("f.order_id")} AS order_id,
    {as_bigint("f.customer_id")} AS customer_id,
    f.essential_item,
    {as_bigint("f.timestamp")} AS timestamp,
    {as_bigint("f.zipcode")} AS zip
"""

TYPED_ORDERS = f"SELECT {_TYPED_COLUMNS} FROM order_feed f"

LANDED_ORDERS = f"SELECT {_TYPED_COLUMNS}, landed_at FROM order_feed f"

FLAGGED_ORDERS = f"""
SELECT *, CASE WHEN zip = 75034 THEN true END AS next_day_air FROM ({TYPED_ORDERS})
"""

ESSENTIAL_ORDERS = f"SELECT * FROM ({FLAGGED_ORDERS}) WHERE essential_item = 'YES'"

_CAST_FAILURES = ", ".join(
    f"CASE WHEN f.{name} IS NOT NULL AND {as_bigint('f.' + name)} IS NULL THEN '{name}' END"
    for name in ("order_id", "customer_id", "timestamp", "zipcode")
)

VALIDATED_ORDERS = f"""
SELECT *, if(failed_fields IS NULL, 'clean', 'quarantine') AS destination
FROM (
    SELECT {_TYPED_COLUMNS}, nullif(concat_ws(',', {_CAST_FAILURES}), '') AS failed_fields
    FROM order_feed f)
"""

DEDUPLICATED_ORDERS = (
    f"SELECT DISTINCT * FROM ({TYPED_ORDERS}) WHERE order_id IS NOT NULL"
)

HOURLY_COUNTS = f"""
SELECT timestamp // 3600 * 3600 AS hour_start,
    count(*) AS order_rows,
    count(*) FILTER (essential_item = 'YES') AS essential_rows,
    count(*) FILTER (zip = 75034) AS next_day_air_rows
FROM ({TYPED_ORDERS})
WHERE timestamp BETWEEN 0 AND 9999999999
GROUP BY hour_start
"""
