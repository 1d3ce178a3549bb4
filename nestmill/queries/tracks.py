"""Queries on the typed, nested track catalog. Dots in output column names become underscores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nestmill.columns import top_level_column, sanitize_column_names
from nestmill.jobs import update_tracks
from nestmill.operators import (
    count_values,
    drop_fields,
    drop_null_fields,
    join_tables,
    rebuild_nested,
    relationalize,
    rename_field,
    select_fields,
    unnest,
)
from nestmill.plans import tracks
from nestmill.queries.inputs import load
from nestmill.sinks import read_tables, spigot, store_table, write_tables
from nestmill.sources import read_json, temporary_database
from nestmill.storage import new_scratch_path

CATALOG = "track_catalog"


def projected_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, drop and rename track fields by path, including nested struct fields."""
    return (
        load(spark, data_dir, CATALOG)
        .transform(select_fields, ["track_id", "track_name", "album", "genres"])
        .transform(drop_fields, ["album.barcode", "album.label.country"])
        .transform(rename_field, "album.year", "released")
        .transform(rename_field, "track_name", "`track.name`")
        .transform(rename_field, "`track.name`", "track_dot_name")
    )


def releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map nested and top-level track fields to the release schema."""
    return tracks.map_to_releases(load(spark, data_dir, CATALOG))


def flat_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the tracks' struct columns, leaving arrays unchanged."""
    return sanitize_column_names(unnest(load(spark, data_dir, CATALOG)))


def populated_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-null fields, including nested ones, and return non-null counts for the rest."""
    return count_values(drop_null_fields(load(spark, data_dir, CATALOG))).drop(
        "row_count"
    )


def root_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks' flat root table, with each array replaced by a join key."""
    return sanitize_column_names(
        relationalize(load(spark, data_dir, CATALOG), key="track_id")["root"]
    )


def genre_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres child table, with the track id as its join key."""
    genres = load(spark, data_dir, CATALOG).select("track_id", "genres")
    return sanitize_column_names(relationalize(genres, key="track_id")["root_genres"])


def credited_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationalize tracks, credits and roles into three tables and join them on their keys."""
    credits = load(spark, data_dir, CATALOG).select("track_id", "credits")
    tables = relationalize(credits, key="track_id")
    joined = join_tables(tables["root"], tables["root_credits"], "credits", "id")
    roles = tables["root_credits.val.roles"]
    return join_tables(
        joined, roles, "`credits.val.roles`", "id", "left", skewed="left"
    ).select(
        "track_id",
        top_level_column("index").alias("credit_index"),
        top_level_column("credits.val.name").alias("name"),
        top_level_column(".index").alias("role_index"),
        top_level_column("credits.val.roles.val").alias("role"),
    )


def rebuilt_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the relationalized tables and rebuild the nested tracks from those files alone."""
    output_path = new_scratch_path(spark, "tracks")
    write_tables(
        relationalize(load(spark, data_dir, CATALOG), key="track_id"), output_path
    )
    return rebuild_nested(read_tables(spark, output_path))


def updated_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the tracks from the JSON files into a copy of the catalog table and return it."""
    output_path = new_scratch_path(spark, "catalog")
    table = update_tracks.CATALOG_TABLE
    with temporary_database(spark, "music", {}) as database:
        store_table(load(spark, data_dir, CATALOG), database, table, output_path)
        return update_tracks.run(
            load(spark, data_dir, "track_json_lines"), database, output_path
        )


def tracks_with_sample_flag(
    spark: SparkSession, data_dir: str, sample_size: int = 1
) -> DataFrame:
    """Return all tracks, flagging the ``sample_size`` rows that ``spigot`` wrote as a sample."""
    sample_path = new_scratch_path(spark, "sample")
    all_tracks = spigot(load(spark, data_dir, CATALOG), sample_path, sample_size)
    sampled = read_json(spark, sample_path, "track_id bigint", one_per_line=True)
    sampled = sampled.withColumn("in_sample", lit(True))
    flagged = all_tracks.join(sampled, "track_id", "left").fillna({"in_sample": False})
    return flagged.select(
        "track_id", "track_name", "artist_name", "duration", "in_sample"
    )
