"""Table operators: functions that take DataFrames and return a DataFrame or named ``Tables``."""

from nestmill.operators.choice import count_unresolved, drop_unresolved, resolve_choice
from nestmill.operators.collection import (
    Tables,
    stack_tables,
    union_all,
    union_widening,
)
from nestmill.operators.compare import (
    count_differences,
    distinct_rows,
    latest_rows,
    most_frequent_rows,
)
from nestmill.operators.fields import (
    drop_fields,
    rename_field,
    select_fields,
    split_fields,
    unnest,
)
from nestmill.operators.groups import connected_groups
from nestmill.operators.json_paths import count_json_paths, flatten_json, json_members
from nestmill.operators.linked_json import relationalize_json
from nestmill.operators.mapping import FieldMapping, apply_mapping
from nestmill.operators.null_fields import count_values, drop_null_fields
from nestmill.operators.numbering import number_rows
from nestmill.operators.profiling import (
    frequent_values,
    group_quantiles,
    profile_columns,
)
from nestmill.operators.records import (
    filter_records,
    infer_added_fields,
    map_records,
    map_values,
)
from nestmill.operators.rows import filter_greater, label_rows, split_rows
from nestmill.operators.schema_reports import (
    describe_json,
    describe_json_sample,
    describe_text_columns,
    find_drift,
    infer_column_types,
)
from nestmill.operators.skew import join_skewed, repeat_rows
from nestmill.operators.unboxing import (
    infer_json_schema,
    infer_text_schema,
    json_to_table,
    keep_json_objects,
    skipped_json,
    unbox,
)

__all__ = [
    "FieldMapping",
    "Tables",
    "apply_mapping",
    "connected_groups",
    "count_differences",
    "count_json_paths",
    "count_unresolved",
    "count_values",
    "describe_json",
    "describe_json_sample",
    "describe_text_columns",
    "distinct_rows",
    "drop_fields",
    "drop_null_fields",
    "drop_unresolved",
    "filter_greater",
    "filter_records",
    "find_drift",
    "flatten_json",
    "frequent_values",
    "group_quantiles",
    "infer_added_fields",
    "infer_column_types",
    "infer_json_schema",
    "infer_text_schema",
    "join_skewed",
    "json_members",
    "json_to_table",
    "keep_json_objects",
    "label_rows",
    "latest_rows",
    "map_records",
    "map_values",
    "most_frequent_rows",
    "number_rows",
    "profile_columns",
    "relationalize_json",
    "rename_field",
    "repeat_rows",
    "resolve_choice",
    "select_fields",
    "skipped_json",
    "split_fields",
    "split_rows",
    "stack_tables",
    "unbox",
    "union_all",
    "union_widening",
    "unnest",
]
