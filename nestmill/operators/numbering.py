"""Assign global row numbers without moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from nestmill.columns import top_level_column, unique_column_name
from nestmill.storage import checkpoint

# monotonically_increasing_id stores the row offset in these low bits and the partition ID above.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Sort the DataFrame and add a column of consecutive row numbers starting at 1.

    Rows are returned in sort order. The data is range-partitioned, sorted and checkpointed once,
    so the numbers are stable across reads. Each partition is then offset by the row count of the
    preceding partitions. Only one count per partition is collected to the driver.
    """
    partition_col = unique_column_name(df, "origin")
    id_col = unique_column_name(df, "slot")
    # Break ties by source partition so that a hot key can span many partitions.
    sorted_df = (
        df.withColumn(partition_col, spark_partition_id())
        .orderBy(*order_by, partition_col)
        .drop(partition_col)
    )
    indexed_df = checkpoint(sorted_df.withColumn(id_col, monotonically_increasing_id()))
    partition_id = shiftright(top_level_column(id_col), _ROW_OFFSET_BITS).cast("int")
    row_offset = top_level_column(id_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)

    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    prefix_sums = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    partition_offsets = from_json(lit(json.dumps(list(prefix_sums))), "array<bigint>")
    return indexed_df.withColumn(
        name, partition_offsets[partition_id] + row_offset + 1
    ).drop(id_col)
