"""Save DataFrames as named tables in the Spark catalog."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from nestmill.sinks.files import sanitize_folder_name, write_files
from nestmill.sources.catalog import (
    qualified_name,
    read_table,
    register_table,
    sql_text,
)
from nestmill.storage import generate_unique_name


def store_table(df: DataFrame, database: str, table: str, base_path: str) -> DataFrame:
    """Create or overwrite a Parquet table with ``df`` and read it back from the catalog.

    Data is written to a new subdirectory of ``base_path``, and the table location is updated only
    after the write completes. This means ``df`` can be derived from the table itself, an
    interrupted run leaves the table unchanged, and old files remain for concurrent readers.
    """
    spark = df.sparkSession
    name = qualified_name(database, table)
    table_exists = spark.catalog.tableExists(name)
    if table_exists:
        details = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
        is_supported = details.get("provider") == "parquet" and not details.get(
            "partition_columns"
        )
        if not is_supported or spark.table(name).dtypes != df.dtypes:
            raise ValueError(
                f"{name} is no unpartitioned Parquet table of the columns {df.dtypes}"
            )
    path = f"{base_path}/{generate_unique_name(sanitize_folder_name(table))}"
    written = write_files(df, path)
    if table_exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(path)}")
    else:
        register_table(spark, database, table, path, schema=written.schema)
    return read_table(spark, database, table)
