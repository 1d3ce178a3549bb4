"""Parquet, JSON and CSV readers that accept a single path or a list of files and folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from nestmill.columns import FieldView, Paths, as_list
from nestmill.functions import data_type
from nestmill.functions.casts import convert_fields
from nestmill.operators import infer_column_types, json_to_table
from nestmill.sources.json_records import extract_json_records
from nestmill.storage import generate_unique_name

# Inside quoted fields, quotes are escaped by doubling and no other character is special.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Validate each file's header against the column names and drop lines with the wrong field count.
# Column pruning is disabled because the parser only detects those lines when it parses every
# field, regardless of which ones the query uses.
CSV_OPTIONS = {
    **CSV_QUOTING,
    "header": "true",
    "enforceSchema": "false",
    "mode": "DROPMALFORMED",
    "columnPruning": "false",
    "recursiveFileLookup": "true",
}


def read_parquet(
    spark: SparkSession, paths: Paths, schema: str | StructType | None = None
) -> DataFrame:
    """Read Parquet files using ``schema`` if given, or the files' own schema otherwise."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*as_list(paths))


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files recursively into a ``value`` column, one row per line."""
    return spark.read.text(as_list(paths), lineSep="\n", recursiveFileLookup=True)


def read_json(
    spark: SparkSession,
    paths: Paths,
    schema: str | StructType | None = None,
    *,
    pinned: str | StructType | None = None,
    one_per_line: bool = False,
    file_column: str | None = None,
) -> DataFrame:
    """Read files containing JSON Lines, a multiline JSON object or an array of objects.

    Each file's layout is detected from its content, which requires a staged copy. ``one_per_line``
    assumes JSON Lines and reads the files in place. Blank, truncated and other invalid lines are
    skipped. ``file_column`` names an extra column for each record's source path.

    If no schema is given, it is inferred from all records in all files, as in
    ``infer_json_schema``: mixed-type fields remain ``variant`` unless listed in ``pinned``.
    """
    lines_df = read_lines(spark, paths)
    if one_per_line or not as_list(paths):
        records_df = lines_df.select(col("_metadata.file_path").alias("file"), "value")
    else:
        records_df = extract_json_records(lines_df)
    file_cols = [col("file").alias(file_column)] if file_column else []
    return json_to_table(
        records_df.select(*file_cols, "value"), "value", schema, pinned=pinned
    )


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: str | StructType | None = None,
    *,
    infer_types: bool = False,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV files that each have a header. Empty fields are null and values are not trimmed.

    Columns are strings unless ``schema`` declares their types or ``infer_types`` infers them with
    a full scan. Values that cannot be cast to their declared type become null.

    Each line is one record unless ``multi_line`` is set. In that mode, quoted fields may contain
    line breaks and a quoted empty field is an empty string, so ``write_files`` output round-trips,
    but each file is read by a single task.
    """
    multi_line_opts = multi_line_options() if multi_line else {}
    reader = spark.read.options(**{**CSV_OPTIONS, **multi_line_opts, **options})
    if schema is not None:
        reader = reader.schema(text_schema(data_type(schema).names))
    df = reader.csv(as_list(paths))
    if schema is None and not infer_types:
        return df
    target_schema = infer_column_types(df) if schema is None else data_type(schema)
    view = FieldView(df)
    return view.frame.select(convert_fields(view.top, target_schema))


def multi_line_options() -> dict[str, str]:
    """Return CSV reader options that preserve quoted fields verbatim."""
    # With a unique sentinel as nullValue, only unquoted empty fields are read as null.
    return {"multiLine": "true", "nullValue": generate_unique_name("null")}


def text_schema(names: list[str]) -> StructType:
    """Build a schema with a string column for each name."""
    return StructType([StructField(name, StringType()) for name in names])
