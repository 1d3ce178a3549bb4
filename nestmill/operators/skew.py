"""Salted joins for skewed data, where a few hot keys account for many of the rows.

Adaptive query execution (AQE) splits a partition only when its compressed size is very large, and
never when one side of the join is an aggregate. Repeated keys compress to almost nothing, so hot
keys are detected up front and salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

from nestmill.columns import (
    Paths,
    as_list,
    top_level_column,
    row_hash,
    unique_column_name,
)

# Target number of a key's rows per salt bucket (lane). Each bucket gives the key one more task.
ROWS_PER_LANE = 2_000

# Caps the size of the broadcast hot-key table. Any remaining keys are joined without salting.
MAX_SALTED_KEYS = 1_000

_SAMPLE_FRACTION = 0.01

_LANES = "__lanes"
_LANE = "__lane"
_PARTNER_LANE = "__partner_lane"


def join_skewed(
    skewed: DataFrame, other: DataFrame, on: Paths, *, keep_unmatched: bool = False
) -> DataFrame:
    """Compute ``skewed.join(other, on)``, spreading the hot keys of ``skewed`` across many tasks.

    The inputs must share only the join key columns. Set ``keep_unmatched`` for a left join.
    """
    key_aliases = {
        key: f"__partner_{position}" for position, key in enumerate(as_list(on))
    }
    joined_df = salted_join(
        skewed,
        other.withColumnsRenamed(key_aliases),
        [top_level_column(key) for key in key_aliases],
        [top_level_column(key) for key in key_aliases.values()],
        "left" if keep_unmatched else "inner",
    )
    return joined_df.drop(*key_aliases.values())


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    skewed_keys: Sequence[Column],
    other_keys: Sequence[Column],
    how: str,
) -> DataFrame:
    """Inner or left join two DataFrames on key expressions. Column names must not overlap.

    If ``other`` is within the session's broadcast threshold, it is broadcast to avoid a shuffle.
    Otherwise hot keys are salted, and the matching rows of ``other`` are replicated to every salt
    bucket. Hot keys are detected by sampling, which affects load balancing but never the result.
    """
    key_conditions = [
        left_key == right_key for left_key, right_key in zip(skewed_keys, other_keys)
    ]
    if fits_broadcast(other):
        return skewed.join(broadcast(other), key_conditions, how)
    if how == "left" and fits_broadcast(skewed):
        # Spark cannot broadcast the preserved side, so prefilter the large side to shrink the shuffle.
        other = other.join(broadcast(skewed), key_conditions, "left_semi")
    hot_keys_df = _find_hot_keys(skewed, skewed_keys)
    if hot_keys_df is None:
        return skewed.join(other, key_conditions, how)

    all_salts = sequence(lit(0), coalesce(_LANES, lit(1)) - 1)
    salted_df = add_salt(
        _with_salt_counts(skewed, skewed_keys, hot_keys_df), col(_LANES), _LANE
    )
    replicated_df = _with_salt_counts(other, other_keys, hot_keys_df).withColumn(
        _PARTNER_LANE, explode(all_salts)
    )
    salt_condition = col(_LANE) == col(_PARTNER_LANE)
    joined_df = salted_df.drop(_LANES).join(
        replicated_df.drop(_LANES), [*key_conditions, salt_condition], how
    )
    return joined_df.drop(_LANE, _PARTNER_LANE)


def add_salt(df: DataFrame, salt_count: Column, into: str) -> DataFrame:
    """Add a salt column with values in ``[0, salt_count)``, treating a null count as 1.

    Salts are assigned round-robin, so even identical rows are spread out. Assignment follows row
    hash order rather than arrival order, so a retried task gives the same rows the same salts.
    """
    round_robin_index = (
        monotonically_increasing_id().bitwiseAND(2**33 - 1) + spark_partition_id()
    )
    salt = coalesce(round_robin_index % salt_count, lit(0)).cast("int")
    return df.sortWithinPartitions(when(salt_count > 1, row_hash(df))).withColumn(
        into, salt
    )


def repeat_rows(df: DataFrame, count_col: str, chunk_size: Column) -> DataFrame:
    """Replicate each row by its ``count_col`` value, generating copies in chunks of ``chunk_size``."""
    start_col = unique_column_name(df, "first")
    total = top_level_column(count_col)
    chunks_df = df.where(total > 0).withColumn(
        start_col, explode(sequence(lit(1), total, chunk_size))
    )
    copy_indices = sequence(
        top_level_column(start_col),
        least(top_level_column(start_col) + chunk_size - 1, total),
    )
    # Set the partition count explicitly, or AQE would coalesce these small partitions before the explode.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks_df.repartition(num_partitions)
        .withColumn(start_col, explode(copy_indices))
        .drop(start_col, count_col)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate from the input files is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[Column]) -> DataFrame | None:
    """Return the hot keys, including null, with their salt counts, or None if no key is hot.

    The result is materialized as a literal table so both sides of the join see the same keys.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt_count = least(
        ceil(col("count") / _SAMPLE_FRACTION / ROWS_PER_LANE), lit(num_partitions)
    )
    key_names = [f"__hot_{position}" for position in range(len(keys))]
    hot_keys_df = (
        df.select([key.alias(name) for key, name in zip(keys, key_names)])
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .groupBy(key_names)
        .count()
        .where(salt_count > 1)
        .orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
        .select(*key_names, salt_count.cast("int").alias(_LANES))
    )
    arrow_table = hot_keys_df.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys_df.schema)
        if arrow_table.num_rows
        else None
    )


def _with_salt_counts(
    df: DataFrame, keys: Sequence[Column], hot_keys_df: DataFrame
) -> DataFrame:
    """Add the salt count for each row's key, or null if the key is not hot."""
    key_names = hot_keys_df.columns[:-1]
    key_conditions = [key.eqNullSafe(col(name)) for key, name in zip(keys, key_names)]
    return df.join(broadcast(hot_keys_df), key_conditions, "left").drop(*key_names)
