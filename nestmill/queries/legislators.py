"""Queries on persons, memberships and organizations.

Queries that load a database overwrite its six tables. They read the connection settings from
``spark.nestmill.jdbc.url``, ``.user``, ``.password`` and ``.schema``. If no URL is set, they use a
new embedded database, which is only accessible from a local session.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    length,
    lit,
)

from nestmill.columns import top_level_column, sanitize_column_names
from nestmill.jobs import publish_history
from nestmill.operators import (
    child_name,
    join_tables,
    number_rows,
    relationalize,
    stack_tables,
)
from nestmill.plans import legislators
from nestmill.plans.legislators import (
    CONTACTS,
    HISTORY_ROOT,
    PERSON_ARRAYS,
    Legislators,
)
from nestmill.queries.inputs import register_temp_tables, load
from nestmill.session import run_concurrently
from nestmill.sinks import Database, embedded_database, write_files, write_single_file
from nestmill.storage import new_scratch_path

JDBC_SETTINGS = "spark.nestmill.jdbc"
TERM_COLUMNS = ["org_name", "organization_id", "id", "role", "start_date", "end_date"]


def load_legislators(spark: SparkSession, data_dir: str) -> Legislators:
    """Load the raw persons, memberships and organizations tables."""
    return Legislators(*[load(spark, data_dir, name) for name in Legislators._fields])


def published_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history to files and the database, then return the written history."""
    output_path = new_scratch_path(spark, "history")
    with register_temp_tables(spark, data_dir, *Legislators._fields) as database:
        history, _ = publish_history.run(
            spark, database, output_path, get_target_database(spark)
        )
    return history


def history_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by organization name and read back the term columns."""
    history = legislators.history(load_legislators(spark, data_dir))
    written = write_files(
        history, new_scratch_path(spark, "history"), partition_by="org_name"
    )
    return written.select(TERM_COLUMNS)


def single_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as a single Parquet file and return its summary statistics."""
    history = legislators.history(load_legislators(spark, data_dir))
    written = write_single_file(history, new_scratch_path(spark, "history"))
    return written.agg(
        lit(len(written.inputFiles())).cast("bigint").alias("data_files"),
        count("*").alias("row_count"),
        count_distinct("id").alias("person_count"),
        count_distinct("organization_id").alias("organization_count"),
        coalesce(F.sum(array_size(CONTACTS)), lit(0)).alias("contact_count"),
    )


def database_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six database tables and return row count, distinct ids and text length for each."""
    database = get_target_database(spark)
    database.write_tables(legislators.linked_history(load_legislators(spark, data_dir)))
    join_keys = {HISTORY_ROOT: PERSON_ARRAYS[0]}
    join_keys |= {child_name(HISTORY_ROOT, array): "id" for array in PERSON_ARRAYS}
    reads = [
        partial(database.read_table, name, split_by=key)
        for name, key in join_keys.items()
    ]
    root, *children = run_concurrently(spark, reads)
    stats = [_compute_table_stats(root, ["given_name", "family_name"])]
    stats += [_compute_table_stats(child, child.columns[2:]) for child in children]
    return stack_tables(dict(zip(join_keys, stats)), "table_name")


def joined_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history's five child tables and join each row to its root row."""
    tables = legislators.linked_history(load_legislators(spark, data_dir))
    root = tables.pop(HISTORY_ROOT)
    columns = ["link", "index", "first_value", "second_value"]
    children = {
        name: df.toDF(*columns[: len(df.columns)]) for name, df in tables.items()
    }
    # A root row uses the same join key for every array, so one join covers all five tables.
    terms = root.select(
        coalesce(*PERSON_ARRAYS).alias("link"),
        col("id").alias("person_id"),
        "organization_id",
        "start_date",
    )
    joined = stack_tables(children, "child_table").join(terms, "link")
    return joined.select("child_table", *terms.columns[1:], *columns[1:])


def contact_lookup(
    spark: SparkSession, data_dir: str, condition: str = "contact_details IN (10, 75)"
) -> DataFrame:
    """Look up persons and contact details for the sequential join keys matching ``condition``."""
    tables = legislators.numbered_contacts(load_legislators(spark, data_dir))
    return sanitize_column_names(legislators.look_up_contacts(tables, condition))


def ordered_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contact details ordered by person id and index, with a ``position`` row number."""
    persons = load(spark, data_dir, "persons").select("id", CONTACTS)
    contacts = relationalize(persons, key="id")[child_name("root", CONTACTS)]
    return sanitize_column_names(number_rows(contacts, ["id", "index"], "position"))


def colliding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three raw tables, keeping both sides' columns when their names collide."""
    persons, memberships, organizations = load_legislators(spark, data_dir)
    terms = join_tables(
        organizations, memberships, "id", "organization_id", skewed="right"
    )
    shared_columns = ["id", "name", "identifiers", "other_names"]
    return join_tables(terms, persons, "person_id", "id", skewed="left").select(
        *shared_columns,
        *[
            top_level_column(f".{name}").alias(f"right_{name}")
            for name in shared_columns
        ],
        "person_id",
        "organization_id",
        "role",
        "start_date",
    )


def join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all three inputs that the history joins drop, with the reason for each."""
    return legislators.join_losses(load_legislators(spark, data_dir))


def careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per person, with their terms in chronological order."""
    return legislators.careers(load_legislators(spark, data_dir))


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the records that refer to the same person (entity resolution)."""
    return legislators.identity_groups(load(spark, data_dir, "persons"))


def get_target_database(spark: SparkSession) -> Database:
    """Return the database configured on the session, or a new embedded one if no URL is set."""
    url, schema, *login = (
        spark.conf.get(f"{JDBC_SETTINGS}.{name}", None)
        for name in ("url", "schema", "user", "password")
    )
    target = (
        Database(spark, url)
        if url
        else embedded_database(spark, new_scratch_path(spark, "db"))
    )
    credentials = {
        name: value for name, value in zip(("user", "password"), login) if value
    }
    return replace(target, options=credentials, schema=schema, replace=True)


def _compute_table_stats(df: DataFrame, text_columns: list[str]) -> DataFrame:
    return df.agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("id_count"),
        coalesce(F.sum(length(concat_ws("", *text_columns))), lit(0)).alias(
            "text_chars"
        ),
    )
