"""DuckDB reference SQL for the queries in ``hospitals``."""

from nestmill.plans.hospitals import CSV_COLUMNS, INTEGER_COLUMNS
from nestmill.queries.sql_rules import as_bigint, as_double

_SPLIT_LINE = """[
    nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""

_CSV_FIELDS = f"""
SELECT {_SPLIT_LINE} AS fields
FROM charge_csv_lines
QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name) AND len(fields) = 11
"""

SKIPPED_LINES = f"""
SELECT line_id, file_name, line, if(trim(line) = '', 'blank', 'ragged') AS reason
FROM charge_csv_lines
WHERE len({_SPLIT_LINE}) <> 11
"""

_NAMED_FIELDS = ", ".join(
    f"fields[{position}] AS {name.replace(' ', '_')}"
    for position, name in enumerate(CSV_COLUMNS, start=1)
)

DELIVERED_RECORDS = f"SELECT {_NAMED_FIELDS} FROM ({_CSV_FIELDS})"

DELIVERED_COLUMN_TYPES = f"""
WITH cells AS (
    SELECT unnest(fields) AS value, generate_subscripts(fields, 1) AS position
    FROM ({_CSV_FIELDS})),
kinds AS (
    SELECT position, CASE WHEN value IS NULL THEN 'null'
        WHEN {as_bigint("value")} IS NOT NULL THEN 'bigint'
        WHEN {as_double("value")} IS NOT NULL THEN 'double' ELSE 'text' END AS kind
    FROM cells),
header AS (SELECT unnest(range(1, 12)) AS position, unnest({CSV_COLUMNS}) AS column_name)
SELECT position, column_name,
    count(*) FILTER (kind = 'null') AS null_count,
    count(*) FILTER (kind = 'bigint') AS bigint_count,
    count(*) FILTER (kind = 'double') AS double_count,
    count(*) FILTER (kind = 'text') AS text_count,
    CASE WHEN text_count > 0 OR bigint_count + double_count = 0 THEN 'string'
        WHEN double_count > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
FROM header LEFT JOIN kinds USING (position)
GROUP BY position, column_name
"""


def _cataloged_column_sql(position: int, name: str) -> str:
    value_sql = f"fields[{position}]"
    expected_type = "string"
    if name in INTEGER_COLUMNS:
        value_sql = as_bigint(value_sql)
        expected_type = "bigint"
    return f"CASE WHEN types[{position}] = '{expected_type}' THEN {value_sql} END AS {name.replace(' ', '_')}"


CATALOGED_DELIVERY = f"""
WITH records AS MATERIALIZED ({_CSV_FIELDS}),
stored AS MATERIALIZED (
    SELECT list(inferred_type ORDER BY position) AS types FROM ({DELIVERED_COLUMN_TYPES}))
SELECT {", ".join(_cataloged_column_sql(*column) for column in enumerate(CSV_COLUMNS, start=1))},
    array_to_string(types, ',') AS stored_types
FROM records, stored
"""


def _clean_rows_sql(source: str) -> str:
    return f"""
    SELECT {as_bigint("r.provider_id")} AS id, drg_definition AS drg, provider_name AS name,
        provider_city AS city, provider_state AS state,
        {as_bigint("CAST(provider_zip_code AS VARCHAR)")} AS zip,
        hospital_referral_region_description AS rr,
        {as_double("substr(average_covered_charges, 2)")} AS covered,
        {as_double("substr(average_total_payments, 2)")} AS total_pay,
        {as_double("substr(average_medicare_payments, 2)")} AS medicare_pay
    FROM {source} r WHERE id IS NOT NULL
    """


CLEAN_CHARGES = _clean_rows_sql("hospital_charges")

_CLEAN_DELIVERY = _clean_rows_sql(f"({DELIVERED_RECORDS})")

_NESTED_COLUMNS = """drg, struct_pack(id, name, city, state, zip) AS provider, rr,
    struct_pack(covered, total_pay, medicare_pay) AS charges"""

NESTED_CHARGES = f"SELECT {_NESTED_COLUMNS} FROM ({CLEAN_CHARGES})"

NESTED_DELIVERY = f"SELECT {_NESTED_COLUMNS} FROM ({_CLEAN_DELIVERY})"

UNRESOLVED_PROVIDER_IDS = f"""
SELECT count(*) AS total_rows, count(id) AS resolved,
    count(*) FILTER (provider_id IS NULL) AS missing,
    count(*) FILTER (provider_id IS NOT NULL AND id IS NULL) AS uncastable
FROM (SELECT provider_id, {as_bigint("provider_id")} AS id FROM hospital_charges)
"""

STRIPPED_AMOUNTS = """
SELECT provider_id, drg_definition,
    average_covered_charges, average_total_payments, average_medicare_payments,
    substr(average_covered_charges, 2) AS "ACC",
    substr(average_total_payments, 2) AS "ATP",
    substr(average_medicare_payments, 2) AS "AMP"
FROM hospital_charges
"""

CHARGE_SUMMARY = f"""
SELECT drg, state, count(*) AS row_count, count(DISTINCT id) AS provider_count,
    avg(covered) AS mean_covered, avg(total_pay) AS mean_total_pay,
    avg(medicare_pay) AS mean_medicare_pay
FROM ({CLEAN_CHARGES})
WHERE drg IS NOT NULL AND state IS NOT NULL
GROUP BY drg, state
"""

PROVIDER_TABLE = f"""
SELECT id AS provider_id, name, city, state, zip, rr,
    count(*) OVER (PARTITION BY id) AS variants,
    CAST(sum(copies) OVER (PARTITION BY id) AS BIGINT) AS row_count
FROM (SELECT id, name, city, state, zip, rr, count(*) AS copies FROM ({CLEAN_CHARGES}) GROUP BY ALL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY copies DESC, name NULLS LAST, city NULLS LAST, state NULLS LAST, zip NULLS LAST,
        rr NULLS LAST)
"""

DELIVERY_DIFFERENCES = f"""
SELECT id AS provider_id, drg, covered, total_pay, medicare_pay,
    count(*) FILTER (side = 'table') AS table_count,
    count(*) FILTER (side = 'delivery') AS delivery_count
FROM (
    SELECT *, 'table' AS side FROM ({CLEAN_CHARGES})
    UNION ALL SELECT *, 'delivery' FROM ({_CLEAN_DELIVERY}))
GROUP BY id, drg, covered, total_pay, medicare_pay
HAVING table_count <> delivery_count
"""
