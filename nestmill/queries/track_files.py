"""Queries on the track JSON lines, whose schema is unknown and varies between files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nestmill.functions import json_kind
from nestmill.jobs import list_tracks
from nestmill.operators import (
    count_values,
    describe_json,
    describe_json_sample,
    drop_fields,
    flatten_json,
    json_to_table,
    relationalize_json,
    resolve_choice,
    skipped_json,
    stack_tables,
)
from nestmill.plans import tracks
from nestmill.queries.inputs import load, table_path
from nestmill.sources import temporary_database, write_line_files
from nestmill.storage import new_scratch_path

LINES = "track_json_lines"
CATALOG = "track_catalog"


def unioned_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the tracks from a list of JSON files with those from the catalog."""
    files = write_line_files(
        load(spark, data_dir, LINES), new_scratch_path(spark, "track_files")
    )
    tables = {list_tracks.CATALOG_TABLE: table_path(data_dir, CATALOG)}
    with temporary_database(spark, "music", tables) as database:
        return list_tracks.run(spark, files, database)


def skipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that do not parse as records, with the source file and reason."""
    return skipped_json(load(spark, data_dir, LINES), "line")


def merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON path found in the records, with its types and counts."""
    return describe_json(load(spark, data_dir, LINES), "line")


def sampled_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top-level fields, types and their relative frequencies from a 10% sample."""
    return describe_json_sample(load(spark, data_dir, LINES), "line", fraction=0.1)


def leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all records into a long-format table of paths and values."""
    return flatten_json(load(spark, data_dir, LINES).select("line_id", "line"), "line")


def resolved_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve mixed-type fields by casting ``track_id`` to string and ``duration`` to bigint."""
    lines = load(spark, data_dir, LINES).select("line_id", "line")
    variants = json_to_table(lines, "line", "track_id variant, duration variant")
    with_kind = variants.withColumn("duration_kind", json_kind(col("duration")))
    return resolve_choice(
        with_kind, [("track_id", "cast:string"), ("duration", "cast:long")]
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields in each file that do not match the catalog's declared schema."""
    return tracks.detect_schema_drift(load(spark, data_dir, LINES))


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the files against the catalog and return a status for each track."""
    return tracks.reconcile(
        load(spark, data_dir, LINES), load(spark, data_dir, CATALOG)
    )


def relationalized_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationalize the records with an inferred schema and list each table's populated columns."""
    tables = relationalize_json(load(spark, data_dir, LINES), "line")
    counts = {
        name: count_values(df if name == "root" else drop_fields(df, ["id", "index"]))
        for name, df in tables.items()
    }
    populated = stack_tables(counts, "table_name").where(col("non_null_count") > 0)
    return populated.withColumnRenamed("path", "column_name")
