"""Storage for linked tables, with schema evolution across deliveries."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.types import DataType, LongType, StructField, StructType

from nestmill.columns import FieldView, disambiguate_names
from nestmill.functions import common_type
from nestmill.operators import Tables, count_values, stack_tables, union_widening
from nestmill.sinks.files import sanitize_folder_name, write_tables
from nestmill.storage import CommitLog, generate_unique_name

DELIVERY_COLUMN = "_delivery"

_HISTORY_COLUMNS = [
    "table_name",
    "column_name",
    "first_delivery",
    "type_history",
    "data_type",
]


class LinkedStore:
    """An append-only collection of Parquet tables, loaded in named batches called deliveries.

    A delivery may add tables, add columns or change column types. It is stored as is and never
    rewritten. Schemas are merged on read: missing columns are null, and types widen from void to
    bigint to double, or to string if double would lose precision.

    Each row records its delivery in ``_delivery``. Join keys are only valid within a delivery, so
    joins between parent and child tables must also include that column.

    The commit log has one entry per delivery, which stores only previously unseen schemas in full.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._log = CommitLog(spark, f"{path}/commits")

    def deliveries(self) -> list[str]:
        """Return the names of the stored deliveries, oldest first."""
        return [entry["name"] for entry in self._log.entries()]

    def append(self, name: str, tables: Mapping[str, DataFrame]) -> None:
        """Atomically append a delivery's tables. Do nothing if ``name`` is already committed."""
        entries = self._log.entries()
        if any(entry["name"] == name for entry in entries):
            return
        if any(DELIVERY_COLUMN in df.columns for df in tables.values()):
            raise ValueError(f"the column name {DELIVERY_COLUMN!r} is reserved")
        delivery_col = lit(name).alias(DELIVERY_COLUMN)
        tagged_tables = {
            table: df.select(delivery_col, "*") for table, df in tables.items()
        }
        folder = f"data/{generate_unique_name('delivery')}"
        written_tables = write_tables(tagged_tables, f"{self.path}/{folder}")

        known_schemas = [schema for entry in entries for schema in entry["new_schemas"]]
        table_schemas = {
            table: df.schema.json() for table, df in written_tables.items()
        }
        schema_ids = {
            schema: i
            for i, schema in enumerate(
                dict.fromkeys([*known_schemas, *table_schemas.values()])
            )
        }
        entry = {
            "name": name,
            "folder": folder,
            "tables": {
                table: schema_ids[schema] for table, schema in table_schemas.items()
            },
            "new_schemas": list(schema_ids)[len(known_schemas) :],
            "large_integers": _find_large_integer_columns(written_tables),
        }
        self._log.append(len(entries) + 1, entry)

    def read(self) -> Tables:
        """Read every table across all deliveries. Deliveries with the same schema share a scan."""
        paths = defaultdict(lambda: defaultdict(list))
        for _, folder, table, schema in self._stored_tables():
            paths[table][schema].append(
                f"{self.path}/{folder}/{sanitize_folder_name(table)}"
            )
        tables = Tables()
        large_int_cols = self._large_integers()
        for table, paths_by_schema in paths.items():
            double_safe_cols = {
                name
                for table_schema in paths_by_schema
                for name in table_schema.names
                if (table, name) not in large_int_cols
            }
            tables[table] = union_widening(
                [self._scan(*group) for group in paths_by_schema.items()],
                double_safe_cols,
            )
        return tables

    def column_history(self) -> DataFrame:
        """Return the ``first_delivery`` and type history of each column in each table."""
        histories: dict[tuple[str, str], tuple[str, list[DataType]]] = {}
        large_int_cols = self._large_integers()
        for delivery, _, table, schema in self._stored_tables():
            for field in schema[1:]:
                _, types = histories.setdefault((table, field.name), (delivery, []))
                is_double_safe = (table, field.name) not in large_int_cols
                widened_type = common_type(
                    [*types[-1:], field.dataType], small_integers=is_double_safe
                )
                if widened_type not in types:
                    types.append(widened_type)
        rows = [
            (
                *column_key,
                first_delivery,
                " > ".join(t.simpleString() for t in types),
                types[-1].simpleString(),
            )
            for column_key, (first_delivery, types) in histories.items()
        ]
        schema = pa.schema([(name, pa.string()) for name in _HISTORY_COLUMNS])
        records = [dict(zip(_HISTORY_COLUMNS, row)) for row in rows]
        return self.spark.createDataFrame(pa.Table.from_pylist(records, schema))

    def describe(self) -> DataFrame:
        """Return the history, ``row_count`` and ``non_null_count`` of each populated column."""
        counts = {name: count_values(df) for name, df in self.read().items()}
        if not counts:
            raise ValueError(f"nothing is stored in {self.path}")
        counts_df = stack_tables(counts, "table_name").withColumnRenamed(
            "path", "column_name"
        )
        populated_df = counts_df.where(col("non_null_count") > 0)
        return self.column_history().join(populated_df, ["table_name", "column_name"])

    def _stored_tables(self) -> Iterator[tuple[str, str, str, StructType]]:
        """Yield ``(delivery, folder, table, schema)`` for each stored table, oldest first."""
        schemas = []
        for entry in self._log.entries():
            schemas += [
                StructType.fromJson(json.loads(text)) for text in entry["new_schemas"]
            ]
            for table, schema_id in entry["tables"].items():
                yield entry["name"], entry["folder"], table, schemas[schema_id]

    def _large_integers(self) -> set[tuple[str, str]]:
        return {
            tuple(column_key)
            for entry in self._log.entries()
            for column_key in entry["large_integers"]
        }

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        names = disambiguate_names(schema.names)
        file_schema = StructType(
            [StructField(name, f.dataType) for name, f in zip(names, schema)]
        )
        return self.spark.read.schema(file_schema).parquet(*paths).toDF(*schema.names)


def _find_large_integer_columns(tables: Tables) -> list[tuple[str, str]]:
    """Return the ``(table, column)`` pairs with integers that could lose precision as doubles."""
    matches_by_table = {}
    for table, df in tables.items():
        view = FieldView(df)
        long_fields = [field for field in view.top if field.type == LongType()]
        names = [
            when(~field.value.between(-(2**53), 2**53), field.name)
            for field in long_fields
        ]
        matches_by_table[table] = view.frame.select(
            explode(array(lit(None).cast("string"), *names))
        )
    return (
        stack_tables(matches_by_table, "table").dropna().distinct().collect()
        if matches_by_table
        else []
    )
