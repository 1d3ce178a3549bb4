"""Report the fields and types observed in raw JSON and CSV records."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat,
    count,
    from_json,
    inline,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType

from nestmill.columns import FieldView, top_level_column
from nestmill.functions import data_type, json_kind, read_bigint, read_double
from nestmill.operators.json_paths import count_json_paths, json_members
from nestmill.operators.unboxing import unbox
from nestmill.storage import checkpoint


def describe_json(df: DataFrame, column: str) -> DataFrame:
    """Return one row per JSON path found in any record at any depth, e.g. ``/credits/*/name``.

    ``occurrences`` counts the values at the path and ``null_count`` the nulls among them. ``kinds``
    lists the JSON types of the non-null values, or is ``null`` if there are none. ``is_choice``
    flags paths with multiple types, which need ``resolve_choice``.
    """
    is_null = col("kind") == "null"
    path = concat(lit("/"), array_join("steps", "/", null_replacement="*"))
    kinds = sort_array(collect_set(when(~is_null, col("kind"))))
    return (
        count_json_paths(df, column)
        .groupBy(path.alias("path"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum(when(is_null, col("occurrences")).otherwise(0)).alias("null_count"),
            when(size(kinds) == 0, "null")
            .otherwise(array_join(kinds, ","))
            .alias("kinds"),
            (size(kinds) > 1).alias("is_choice"),
        )
    )


def describe_json_sample(
    df: DataFrame, column: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate the ``share`` of objects with each ``field`` and ``kind`` from a random sample.

    Rows are sampled independently across the whole table, so there is no bias toward early files.
    Only sampled rows are parsed. ``sampled_rows`` is the number of objects in the sample.
    """
    sample_df = df.select(top_level_column(column).alias("members")).sample(
        fraction=fraction, seed=seed
    )
    objects_df = unbox(
        sample_df, "members", MapType(StringType(), VariantType())
    ).dropna()
    entries = map_entries(
        transform_values("members", lambda _, value: json_kind(value))
    )
    # Append a null sentinel entry to each object so the same pass also counts the objects.
    entries_df = objects_df.select(inline(concat(entries, array(lit(None)))))
    counts_df = checkpoint(
        entries_df.toDF("field", "kind").groupBy("field", "kind").count()
    )
    sampled_rows = counts_df.where(col("field").isNull()).select("count").scalar()
    return counts_df.where(col("kind").isNotNull()).select(
        "field",
        "kind",
        sampled_rows.alias("sampled_rows"),
        (col("count") / sampled_rows).alias("share"),
    )


def find_drift(
    df: DataFrame, column: str, declared_kinds: Mapping[str, str]
) -> DataFrame:
    """Explode a JSON string column into one row per field that drifts from the declared types.

    Adds ``field``, ``found_kind`` and ``declared_kind``, which is null for an undeclared field.
    Null and missing fields never count as schema drift.
    """
    kind_lookup = from_json(lit(json.dumps(dict(declared_kinds))), "map<string,string>")
    return (
        json_members(df, column)
        .withColumnRenamed("kind", "found_kind")
        .withColumn("declared_kind", try_element_at(kind_lookup, col("field")))
        .where(~col("found_kind").eqNullSafe(col("declared_kind")))
    )


def describe_text_columns(df: DataFrame) -> DataFrame:
    """Count null, integer, decimal and non-numeric values per column of an all-string DataFrame.

    ``inferred_type`` is the narrowest lossless type among bigint, double and string. Every row is
    scanned, so rare non-numeric values late in a numeric column are not missed.
    """
    view = FieldView(df)
    column_stats = []
    for position, field in enumerate(view.top, start=1):
        non_null_count = count(field.value)
        integer_count = count(read_bigint(field.value))
        numeric_count = count(read_double(field.value))
        column_stats.append(
            struct(
                lit(position).cast("bigint").alias("position"),
                lit(field.name).alias("column_name"),
                (count("*") - non_null_count).alias("null_count"),
                integer_count.alias("bigint_count"),
                (numeric_count - integer_count).alias("double_count"),
                (non_null_count - numeric_count).alias("text_count"),
            )
        )
    inferred_type = (
        when(col("text_count") > 0, "string")
        .when(col("double_count") > 0, "double")
        .when(col("bigint_count") > 0, "bigint")
        .otherwise("string")
    )
    stats_df = view.frame.agg(array(*column_stats).alias("tallies")).select(
        inline("tallies")
    )
    return stats_df.withColumn("inferred_type", inferred_type)


def infer_column_types(df: DataFrame) -> StructType:
    """Return the schema that ``describe_text_columns`` infers for an all-string DataFrame."""
    columns = sorted(describe_text_columns(df).collect())
    return StructType(
        [StructField(c.column_name, data_type(c.inferred_type)) for c in columns]
    )
