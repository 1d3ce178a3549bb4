"""File sinks for DataFrames. Nothing in this module deletes files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from urllib.parse import quote as percent_encode
from urllib.parse import unquote as percent_decode

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    lit,
    raise_error,
    regexp_extract,
    shiftleft,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from nestmill.columns import (
    Paths,
    as_list,
    disambiguate_names,
    top_level_column,
    has_name_collision,
    quote_identifier,
    unique_column_name,
)
from nestmill.operators import Tables, join_skewed
from nestmill.operators.null_fields import cast_void_to_string
from nestmill.operators.skew import add_salt
from nestmill.session import run_concurrently
from nestmill.sources import read_json
from nestmill.sources.files import CSV_QUOTING, multi_line_options
from nestmill.storage import (
    exists,
    generate_unique_name,
    list_entries,
    commit_path,
    new_scratch_path,
    stage,
)

# By default, Spark's text formats truncate timestamps to milliseconds and CSV writes trim values.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
FORMAT_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        **CSV_QUOTING,
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Rebalancing splits partitions by compressed size, so it can miss skew when rows compress well.
# Always salt the rows to spread a skewed partition value across a few tasks.
_WRITE_SALT_BUCKETS = 4

# Spark writes partitions for these values, but reads the first as null and skips the second.
_RESERVED_FOLDER_NAMES = r"\A__HIVE_DEFAULT_PARTITION__\z|\._COPYING_\z"


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    partition_by: Paths = (),
    append: bool = False,
    **options: str | int,
) -> DataFrame:
    """Write Parquet, JSON or CSV files in parallel and return a DataFrame that reads them back.

    ``partition_by`` creates one folder per value. Rows are rebalanced first, so a rare value
    produces few files rather than one per task, and a skewed value is spread across many tasks.
    Nulls and empty strings share a partition and are read back as null. All other values
    round-trip unchanged, or fail the write if they cannot be used in a folder name.

    With ``append``, files are added to an existing folder and all of its rows are returned.
    Additional ``options`` are passed to Spark's writer.

    In Parquet and CSV files, a column name that differs from an earlier one only in case gets a
    ``_`` suffix.
    """
    mode = "append" if append else "errorifexists"
    if (
        file_format == "json"
        and not partition_by
        and (has_name_collision(df.columns) or not df.columns)
    ):
        # Spark's JSON source rejects records with no keys or with keys that differ only in case.
        _to_json_lines(df).write.mode(mode).options(**options).text(path)
        return read_json(df.sparkSession, path, df.schema, one_per_line=True)
    output_df = (cast_void_to_string(df) if file_format == "csv" else df).toDF(
        *disambiguate_names(df.columns)
    )
    columns = as_list(partition_by)
    _build_writer(_rebalance_with_salt(output_df, columns), file_format, columns).save(
        path, mode=mode, **options
    )
    return read_back(df.sparkSession, path, file_format, output_df.schema).toDF(
        *df.columns
    )


def read_back(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read output with its known schema, so a partition like ``name=007`` is not inferred as 7."""
    reader = spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format])
    if file_format == "csv":
        reader.options(**multi_line_options())
    return reader.schema(schema).load(path).select(*map(quote_identifier, schema.names))


def write_single_file(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Like ``write_files``, but write exactly one data file, for consumers that require it.

    Rows are still computed in parallel; only the write runs in a single task.
    """
    return write_files(df.repartition(1), path, file_format, maxRecordsPerFile=0)


def with_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Number the rows of a single unpartitioned Parquet write by their file and row index.

    The numbers are unique and stable across reads, so they can serve as join keys without
    materializing a copy.
    """
    metadata = df.metadataColumn("_metadata")
    task_id, file_index = (
        regexp_extract(metadata["file_name"], r"^part-(\d+)-.*c(\d+)\.", group).cast(
            "bigint"
        )
        for group in (1, 2)
    )
    rows_per_file = max(
        int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")), 0
    )
    row_number = (
        shiftleft(task_id, 40) + file_index * rows_per_file + metadata["row_index"]
    )
    return df.select("*", row_number.alias(name))


def replace_partitions(
    df: DataFrame, path: str, partition_by: Paths, *, including: DataFrame | None = None
) -> None:
    """Create or overwrite the Parquet partitions present in ``df``.

    Partitions listed in ``including`` are cleared if ``df`` has no rows for them. All other
    partitions are untouched. Replaced partitions are moved to ``_replaced``, which readers skip.
    """
    spark = df.sparkSession
    columns = as_list(partition_by)
    if not columns:
        raise ValueError("name the columns that the folder is partitioned by")
    emptied = []
    if including is not None:
        # Writing the values is the only reliable way to get Spark's partition folder names.
        partitions_df = including.distinct().withColumn(
            unique_column_name(including, "row"), lit(0)
        )
        _build_writer(partitions_df, "json", columns).save(
            scratch_path := new_scratch_path(spark, "folder_names")
        )
        emptied = _list_partition_folders(spark, scratch_path, len(columns))
    writer = _build_writer(_rebalance_with_salt(df, columns), "parquet", columns)
    _stage_and_replace(spark, writer, path, len(columns), emptied)


def write_compacted(
    df: DataFrame, path: str, partition_by: str, rows_per_file: int
) -> DataFrame:
    """Like ``replace_partitions``, but compact into files of at most ``rows_per_file`` rows.

    A partition that needs k files is written by up to k tasks and gets fewer than 2k files. Returns
    a DataFrame that reads back all of ``path``.
    """
    key_col, file_count_col, salt_col = (
        unique_column_name(df, name) for name in ("key", "files", "lane")
    )
    keyed_df = df.withColumn(key_col, struct(top_level_column(partition_by)))
    file_counts_df = stage(
        keyed_df.groupBy(key_col).agg(
            ceil(count("*") / rows_per_file).alias(file_count_col)
        )
    )
    salted_df = add_salt(
        join_skewed(keyed_df, file_counts_df, key_col).drop(key_col),
        col(file_count_col),
        salt_col,
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    output_df = salted_df.repartition(
        num_partitions, top_level_column(partition_by), salt_col
    ).drop(file_count_col, salt_col)
    writer = _build_writer(output_df, "parquet", [partition_by]).option(
        "maxRecordsPerFile", rows_per_file
    )
    _stage_and_replace(df.sparkSession, writer, path, depth=1, emptied=[])
    return read_back(df.sparkSession, path, "parquet", df.schema)


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> Tables:
    """Write the tables concurrently, each to a subfolder named after it, and read them back."""
    if not tables:
        return Tables()
    writes = [
        partial(write_files, df, f"{folder}/{sanitize_folder_name(name)}", file_format)
        for name, df in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return Tables(zip(tables, run_concurrently(spark, writes)))


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the Parquet tables that ``write_tables`` wrote to a folder."""
    names = list_entries(spark, folder)
    reads = [partial(spark.read.parquet, f"{folder}/{name}") for name in names]
    return Tables(zip(map(percent_decode, names), run_concurrently(spark, reads)))


def sanitize_folder_name(table_name: str) -> str:
    """Percent-encode a table name as a single path segment that readers will not skip as hidden."""
    name = percent_encode(table_name, safe="")
    return f"%{ord(name[0]):02X}{name[1:]}" if name.startswith(("_", ".")) else name


def spigot(df: DataFrame, path: str, k: int = 1) -> DataFrame:
    """Write a sample of ``k`` arbitrary records to ``path`` as JSON and return ``df`` unchanged.

    Each task stops reading after ``k`` rows, and the sample is written by an executor.
    """
    _to_json_lines(df.limit(k)).write.text(path)
    return df


def _to_json_lines(df: DataFrame) -> DataFrame:
    return df.select(to_json(struct("*"), _TIMESTAMP_OPTIONS))


def _build_writer(
    df: DataFrame, file_format: str, partition_by: list[str]
) -> DataFrameWriter:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; use one of {list(FORMAT_OPTIONS)}"
        )
    validated_df = df.withColumns(
        {
            name: _validate_partition_value(top_level_column(name))
            for name in partition_by
        }
    )
    writer = validated_df.write.partitionBy(*partition_by)
    return writer.format(file_format).options(**FORMAT_OPTIONS[file_format])


def _rebalance_with_salt(df: DataFrame, partition_by: list[str]) -> DataFrame:
    if not partition_by:
        return df
    salt_col = unique_column_name(df, "lane")
    salted_df = df.withColumn(salt_col, spark_partition_id() % _WRITE_SALT_BUCKETS)
    return salted_df.hint(
        "rebalance", *map(top_level_column, [*partition_by, salt_col])
    ).drop(salt_col)


def _stage_and_replace(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    depth: int,
    emptied: list[str],
) -> None:
    """Write to a staging folder, then swap in the new partitions one at a time."""
    run_id = generate_unique_name("run")
    staging_path = f"{path}/_drafts/{run_id}"
    writer.save(staging_path)
    staged_folders = set(_list_partition_folders(spark, staging_path, depth))
    for folder in sorted(staged_folders.union(emptied)):
        if exists(spark, f"{path}/{folder}"):
            commit_path(
                spark, f"{path}/{folder}", f"{path}/_replaced/{run_id}/{folder}"
            )
        if folder in staged_folders:
            commit_path(spark, f"{staging_path}/{folder}", f"{path}/{folder}")


def _list_partition_folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    folders = list_entries(spark, path)
    for _ in range(1, depth):
        folders = [
            f"{f}/{name}"
            for f in folders
            for name in list_entries(spark, f"{path}/{f}")
        ]
    return folders


def _validate_partition_value(value: Column) -> Column:
    text = value.cast("string")
    error_message = concat(lit("no folder can be named for the value "), text)
    return when(
        text.rlike(_RESERVED_FOLDER_NAMES), raise_error(error_message)
    ).otherwise(value)
