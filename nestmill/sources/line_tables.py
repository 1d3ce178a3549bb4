"""Utilities for text files ingested as a table of ``file_name``, ``line_id`` and ``line``.

``line_id`` is unique across the table and orders the lines within each file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_csv,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    raise_error,
    replace,
    sequence,
    when,
    xxhash64,
)

from nestmill.columns import positional_names
from nestmill.operators import join_skewed
from nestmill.sources.files import CSV_QUOTING, text_schema
from nestmill.storage import stage

LINE_TABLE_SCHEMA = "line_id bigint, file_name string, line string"

# from_csv treats this character as a line terminator and leaks the remainder into the next row,
# so it is replaced with a placeholder during parsing.
_LINE_END, _STAND_IN = "\uffff", "\ufffe\n"


def write_line_files(
    lines_df: DataFrame,
    folder: str,
    *,
    header: bool = False,
    lines_per_part: int = 20_000,
) -> list[str]:
    """Write the lines back to text files and return ``[folder]``, or ``[]`` if the input is empty.

    Each ``file_name`` gets a subfolder. Files longer than ``lines_per_part`` are hash-partitioned
    into parts of about that size, so a large file is not handled by a single task. With ``header``,
    every part starts with the file's first line.
    """
    line_id = col("line_id")
    file_stats_df = lines_df.groupBy("file_name").agg(
        F.min(line_id).alias("first"), ceil(count("*") / lines_per_part).alias("parts")
    )
    large_files_df = stage(file_stats_df.where(col("parts") > 1))
    num_parts = coalesce("parts", lit(1))
    part_ids = array(pmod(xxhash64(line_id), num_parts))
    if header:
        part_ids = when(
            line_id == col("first"), sequence(lit(0), num_parts - 1)
        ).otherwise(part_ids)
    parts_df = join_skewed(
        lines_df, large_files_df, "file_name", keep_unmatched=True
    ).select("file_name", explode(part_ids).alias("part"), "line_id", "line")
    (
        parts_df.repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_id")
        .drop("line_id")
        .write.partitionBy("file_name", "part")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    return [] if lines_df.isEmpty() else [folder]


def parse_csv_lines(lines_df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse a table of CSV lines into the same records as ``read_csv``, without writing files.

    Every file's first line must be a header matching ``columns``, or the query fails.
    """
    escaped_names = (re.escape(name) for name in columns)
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in escaped_names)
    matches_header = col("line").rlike(rf"\A\uFEFF?{header_pattern}\z")

    # Only matching lines can be headers, so all other lines are counted as one group per file.
    groups_df = lines_df.groupBy(
        "file_name", when(matches_header, col("line")).alias("line")
    ).agg(F.min("line_id").alias("first"), count("*").alias("copies"))
    has_first_line = col("first") == F.min("first").over(
        Window.partitionBy("file_name")
    )
    error_message = concat(
        "file_name", lit(f" does not start with the header {columns}")
    )
    validated_header = coalesce("line", raise_error(error_message))
    repeated_headers_df = (
        groups_df.withColumn("opens_file", has_first_line)
        .where(isnotnull("line") | col("opens_file"))
        .select(
            "opens_file",
            posexplode(array_repeat(validated_header, col("copies").cast("int"))),
        )
        .where(~col("opens_file") | (col("pos") > 0))
        .select("col")
    )
    data_lines_df = (
        lines_df.where(~matches_header).select("line").union(repeated_headers_df)
    )

    parsed_df = data_lines_df.where(col("line") != "").select(
        inline(array(_fields(len(columns))))
    )
    fields = [
        replace(name, lit(_STAND_IN), lit(_LINE_END)) for name in parsed_df.columns[:-1]
    ]
    return parsed_df.where(isnull("ragged")).select(fields).toDF(*columns)


def skipped_csv_lines(lines_df: DataFrame, field_count: int) -> DataFrame:
    """Return the lines that the CSV readers skip, with a ``reason`` of ``blank`` or ``ragged``."""
    is_blank = col("line").rlike(r"\A\s*+\z")
    skipped_df = lines_df.where(is_blank | _fields(field_count)["ragged"].isNotNull())
    return skipped_df.withColumn("reason", when(is_blank, "blank").otherwise("ragged"))


def _fields(field_count: int) -> Column:
    """Parse a CSV line into a struct, setting ``ragged`` if it has too few or too many fields."""
    schema = text_schema([*positional_names(field_count), "ragged"])
    options = {**CSV_QUOTING, "columnNameOfCorruptRecord": "ragged"}
    escaped_line = replace("line", lit(_LINE_END), lit(_STAND_IN))
    return from_csv(escaped_line, schema.simpleString(), options)
