"""Music track transforms for a typed catalog table and JSON files with schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from nestmill.columns import unique_column_name
from nestmill.operators import (
    apply_mapping,
    drop_unresolved,
    find_drift,
    json_to_table,
    latest_rows,
    union_all,
)

# The expected JSON type of each field, as declared by the catalog.
DECLARED_TYPES = {
    "track_id": "long",
    "track_name": "string",
    "artist_name": "string",
    "duration": "long",
    "album": "object",
    "genres": "array",
    "credits": "array",
    "lyrics": "string",
}

RELEASE_MAPPINGS = [
    ("track_id", "long", "id", "string"),
    ("track_name", "string", "track.name", "string"),
    ("duration", "long", "track.seconds", "double"),
    ("album.title", "string", "release.title", "string"),
    ("album.year", "long", "release.year", "string"),
    ("album.label.name", "string", "release.label.name", "string"),
    ("album.label.country", "string", "country", "string"),
]


def map_to_releases(catalog_df: DataFrame) -> DataFrame:
    """Map the catalog to the release listing schema."""
    return apply_mapping(catalog_df, RELEASE_MAPPINGS)


def reconcile(lines_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compare the files with the catalog, returning a ``file_lines`` count and status per track ID.

    ``status`` is ``files_only`` or ``catalog_only`` for unmatched tracks. Otherwise it is ``same``
    if the name and artist on the track's last line match the catalog, and ``changed`` if not.
    """
    records_df = json_to_table(
        lines_df, "line", "track_id bigint, track_name string, artist_name string"
    )
    file_tracks_df = (
        records_df.where(col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            count("*").alias("file_lines"),
            max_by(struct("track_name", "artist_name"), "line_id").alias("filed"),
        )
    )
    catalog_tracks_df = catalog_df.select(
        "track_id", struct("track_name", "artist_name").alias("listed")
    )
    status = (
        when(col("listed").isNull(), "files_only")
        .when(col("filed").isNull(), "catalog_only")
        .when(col("filed").eqNullSafe(col("listed")), "same")
        .otherwise("changed")
    )
    return file_tracks_df.join(catalog_tracks_df, "track_id", "full").select(
        "track_id",
        coalesce("file_lines", lit(0)).alias("file_lines"),
        status.alias("status"),
    )


def upsert_tracks(catalog_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Upsert each track's last JSON line into the catalog, cast to the catalog schema.

    Updates replace the entire row, including with nulls. Lines without a valid track ID are skipped.
    """
    order_col = unique_column_name(catalog_df, "line_id")
    updates_df = json_to_table(
        lines_df.selectExpr(f"line_id AS {order_col}", "line"),
        "line",
        catalog_df.schema,
    )
    # Catalog rows have a null line ID, so any update takes precedence.
    candidates_df = union_all([drop_unresolved(updates_df, "track_id"), catalog_df])
    return latest_rows(candidates_df, "track_id", [order_col]).drop(order_col)


def detect_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Return the count and first line ID of catalog schema mismatches per file, field and type."""
    return (
        find_drift(lines_df, "line", DECLARED_TYPES)
        .groupBy("file_name", "field", "found_kind", "declared_kind")
        .agg(count("*").alias("value_count"), F.min("line_id").alias("first_line_id"))
    )
