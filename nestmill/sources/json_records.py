"""Extract records from JSON files of any layout without reading a whole file in one task.

JSON strings cannot contain raw line breaks, so structural braces can be identified line by line.
Lines are grouped into chunks, a running sum of the chunks' brace counts gives each chunk's starting
depth, and each chunk is then split independently. Only records that span chunk boundaries need to
be reassembled afterwards.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    first,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from nestmill.operators import union_all
from nestmill.session import register_pickle_by_value
from nestmill.storage import stage

LINES_PER_CHUNK = 20_000

_CHUNK_KEYS = ["file", "block", "chunk"]
_FRAGMENT_SCHEMA = "file string, block bigint, chunk bigint, kind int, value string"

_NEXT_BRACE_PATTERN = re.compile(r'(?:[^"{}]+|"(?:[^"\\\n]+|\\.)*"?)*([{}]|\Z)')
_NON_BRACE_PATTERN = r'(?:[^"{}]++|"(?:[^"\\]++|\\.)*+"?+)++'

# Fragment kinds: the continuation of an earlier record, a complete record, or the start of one.
_REST, _WHOLE, _START = range(3)


def extract_json_records(lines: DataFrame) -> DataFrame:
    """Extract JSON records from text lines, returning each record's ``file`` and raw ``value``.

    If a file starts with an array or a multiline object, its records are the outermost objects.
    Otherwise, each line is a record. A file of the first kind with unbalanced braces is considered
    truncated and fails the query.
    """
    metadata = lines.metadataColumn("_metadata")
    braces = regexp_replace("value", _NON_BRACE_PATTERN, "")
    numbered_df = lines.where(col("value").rlike(r"\S")).select(
        make_valid_utf8("value").alias("value"),
        metadata["file_path"].alias("file"),
        metadata["file_block_start"].alias("block"),
        monotonically_increasing_id().alias("line"),
        braces.alias("braces"),
    )
    depth_delta = 2 * length(replace("braces", lit("}"))) - length("braces")
    numbered_df = stage(numbered_df).withColumn(
        "chunk", expr(f"line div {LINES_PER_CHUNK}")
    )
    depths_df = stage(
        _compute_start_depths(numbered_df.withColumn("rise", depth_delta))
    )
    if depths_df.isEmpty():
        return numbered_df.select("file", "value")

    register_pickle_by_value()
    chunks = (
        numbered_df.drop("braces").join(depths_df, _CHUNK_KEYS).groupBy(_CHUNK_KEYS)
    )
    fragments_df = stage(chunks.applyInArrow(_split, _FRAGMENT_SCHEMA))
    fragment_window = Window.partitionBy("file").orderBy("block", "chunk", "kind")
    sorted_fragments = sort_array(collect_list(struct("block", "chunk", "value")))
    reassembled_df = (
        fragments_df.where(col("kind") != _WHOLE)
        .withColumn("record", count_if(col("kind") == _START).over(fragment_window))
        .groupBy("file", "record")
        .agg(array_join(sorted_fragments["value"], "\n").alias("value"))
    )
    json_lines_df = numbered_df.join(depths_df, _CHUNK_KEYS, "left_anti")
    record_dfs = [
        json_lines_df,
        fragments_df.where(col("kind") == _WHOLE),
        reassembled_df,
    ]
    return union_all(df.select("file", "value") for df in record_dfs)


def _compute_start_depths(lines: DataFrame) -> DataFrame:
    """Compute the nesting ``depth`` at the start of each chunk, excluding JSON Lines files."""
    opening_token = regexp_extract(
        "value", r"\A[\s\uFEFF]*+(\[|\{(?=\s*+\z))", 1
    ).alias("opening")
    chunks_df = lines.groupBy(_CHUNK_KEYS).agg(
        F.sum("rise").alias("rise"),
        min_by(struct("rise", opening_token), "line").alias("first"),
    )
    running_window = Window.partitionBy("file").orderBy("block", "chunk")
    depths_df = chunks_df.select(
        *_CHUNK_KEYS,
        (F.sum("rise").over(running_window) - col("rise")).alias("depth"),
        (F.sum("rise").over(Window.partitionBy("file")) == 0).alias("adds_up"),
        first("first").over(running_window).alias("first"),
    )
    truncation_error = raise_error(
        concat("file", lit(" ends in the middle of a JSON record"))
    )
    is_multi_line = (
        when(col("first.opening") == "", (col("first.rise") > 0) & col("adds_up"))
        .when(col("adds_up"), True)
        .otherwise(truncation_error)
    )
    return depths_df.where(is_multi_line).select(*_CHUNK_KEYS, "depth")


def _split(chunk: pa.Table) -> pa.Table:
    text = "\n".join(chunk.sort_by("line")["value"].to_pylist())
    depth = chunk["depth"][0].as_py()
    start = None
    kinds = []
    values = []
    for match in _NEXT_BRACE_PATTERN.finditer(text):
        if match[1] == "{" and (depth := depth + 1) == 1:
            start = match.start(1)
        elif match[1] == "}" and (depth := depth - 1) == 0:
            kinds.append(_REST if start is None else _WHOLE)
            values.append(text[start : match.end()])
    if depth > 0:
        kinds.append(_REST if start is None else _START)
        values.append(text[start:])
    fragments = chunk.select(_CHUNK_KEYS).take(pa.array([0] * len(kinds), pa.int32()))
    fragments = fragments.append_column("kind", pa.array(kinds, pa.int32()))
    return fragments.append_column("value", pa.array(values, pa.string()))
