"""Resolve columns and struct fields whose names contain dots or spaces, or differ only in case.

Names that come from data, such as JSON keys and CSV headers, break Spark's column resolution: a
dot is parsed as struct field access, and ``a`` and ``A`` are ambiguous. Operators access fields
through this module so that they do not have to handle these cases themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64
from pyspark.sql.types import DataType, StructField, StructType

Path = tuple[str, ...]
Paths = str | Sequence[str]
FieldEdits = Mapping[Path, str | Column | None]

_PATH_SEGMENT_PATTERN = r"`(?:[^`]|``)*`|[^.`]+"


def quote_identifier(name: str) -> str:
    """Quote a name with backticks so that Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def top_level_column(name: str) -> Column:
    """Return the top-level column with this name, treating dots literally."""
    return col(quote_identifier(name))


def as_list(paths: Paths) -> list[str]:
    """Normalize a single path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def split_path(path: str) -> Path:
    """Split a field path on dots, except those inside backticks."""
    segments = re.findall(_PATH_SEGMENT_PATTERN, path)
    if not segments or ".".join(segments) != path:
        raise ValueError(f"malformed field path {path!r}")
    return tuple(
        seg[1:-1].replace("``", "`") if seg[0] == "`" else seg for seg in segments
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    return disambiguate_names([*df.columns, name])[-1]


def has_name_collision(names: Sequence[str]) -> bool:
    """Return whether any names collide under Spark's case-insensitive resolution."""
    return len({name.lower() for name in names}) < len(names)


def disambiguate_names(names: Iterable[str]) -> list[str]:
    """Append underscores to each name that collides with an earlier one, ignoring case."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def positional_names(count: int) -> list[str]:
    """Return placeholder names (``_0``, ``_1``, ...) that are valid in every format."""
    return [f"_{position}" for position in range(count)]


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, for Spark APIs that cannot handle the original names."""
    return df.toDF(*positional_names(len(df.columns)))


def row_hash(df: DataFrame) -> Column:
    """Hash all values in a row, regardless of their types.

    Spark's hash skips nulls and rejects maps and variants, so the row's string representation is
    hashed as well.
    """
    hashable_cols = [
        top_level_column(name)
        for name, dtype in df.dtypes
        if not re.search(r"\b(map<|variant)", dtype)
    ]
    return xxhash64(
        F.struct(*map(top_level_column, df.columns)).cast("string"), *hashable_cols
    )


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace dots and spaces in column names, for consumers that cannot quote them."""
    return df.toDF(*[re.sub(r"[. ]", "_", name) for name in df.columns])


@dataclass(frozen=True, eq=False)
class Field:
    """A top-level column or nested struct field.

    ``source`` is the backtick-quoted path if Spark can resolve it, and a column expression
    otherwise. Paths are preferred because every expression costs several JVM calls, which adds
    up to seconds on a wide table.
    """

    path: Path
    type: DataType
    source: str | Column

    @cached_property
    def value(self) -> Column:
        """The column expression that reads the field."""
        return col(self.source) if isinstance(self.source, str) else self.source

    @property
    def unchanged(self) -> str | Column:
        """The select expression that returns the field under its original name."""
        return (
            self.source
            if isinstance(self.source, str)
            else self.source.alias(self.name)
        )

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path[-1]

    @property
    def dotted(self) -> str:
        """The full path as a dot-separated name."""
        return ".".join(self.path)

    def members(self) -> list[Field]:
        """Return the child fields of a struct, or an empty list for other types."""
        if not isinstance(self.type, StructType):
            return []
        names = self.type.names
        if has_name_collision(names):
            aliases = positional_names(len(names))
            renamed = [
                StructField(alias, f.dataType) for alias, f in zip(aliases, self.type)
            ]
            struct = self.value.cast(StructType(renamed))
            sources = [struct[alias] for alias in aliases]
        elif isinstance(self.source, str):
            sources = [f"{self.source}.{quote_identifier(name)}" for name in names]
        else:
            sources = [self.source[name] for name in names]
        return [
            Field((*self.path, f.name), f.dataType, source)
            for source, f in zip(sources, self.type)
        ]

    def leaves(self) -> list[Field]:
        """Return the non-struct fields at or below this one, without recursing into arrays."""
        if not isinstance(self.type, StructType):
            return [self]
        return [leaf for child in self.members() for leaf in child.leaves()]


class FieldView:
    """A view of a DataFrame's fields. Expressions built from them resolve against ``frame``."""

    def __init__(self, df: DataFrame) -> None:
        if has_name_collision(df.columns):
            self.frame = with_positional_names(df)
            sources = map(top_level_column, self.frame.columns)
        else:
            # Use a unique alias so Spark cannot resolve a path's first segment as the table name.
            self.frame = df.alias(unique_column_name(df, "table"))
            sources = map(quote_identifier, df.columns)
        self.top = [
            Field((f.name,), f.dataType, source)
            for source, f in zip(sources, df.schema)
        ]

    def leaves(self) -> list[Field]:
        """Return all non-struct fields in schema order, recursing into structs only."""
        return [leaf for field in self.top for leaf in field.leaves()]

    def find(self, path: str) -> Field:
        """Resolve a path, first as a literal column name and then as a nested field path.

        Matching is case-insensitive unless case distinguishes two fields. An unknown path raises
        ``KeyError``, whereas Spark's ``drop`` and ``withColumnRenamed`` silently ignore typos.
        """
        field = _find_field(self.top, path)
        if field is not None:
            return field
        candidates = self.top
        for segment in split_path(path):
            if field is not None:
                candidates = field.members()
            field = _find_field(candidates, segment)
            if field is None:
                available = [candidate.name for candidate in candidates]
                raise KeyError(
                    f"no field {path!r}: {segment!r} is not one of {available}"
                )
        return field

    def where(self, condition: Column) -> DataFrame:
        """Filter rows by a condition built from this view's fields."""
        return self.frame.where(condition).toDF(*[field.name for field in self.top])

    def adding(self, columns: Iterable[Column]) -> DataFrame:
        """Return the DataFrame with the given aliased columns appended."""
        return self.frame.select(
            *_apply_field_edits(self.top, {}, keep_others=True), *columns
        )

    def rebuild(self, edits: FieldEdits, keep_others: bool = True) -> DataFrame:
        """Replace fields with aliased columns, and drop the fields mapped to ``None``.

        Parent structs of an edited field preserve their nulls, and are dropped if they have no
        fields left.
        """
        return self.frame.select(_apply_field_edits(self.top, edits, keep_others))


def _find_field(fields: Sequence[Field], name: str) -> Field | None:
    matches = [field for field in fields if field.name == name]
    matches = matches or [
        field for field in fields if field.name.lower() == name.lower()
    ]
    if len(matches) > 1:
        raise KeyError(
            f"{name!r} matches several fields: {[field.name for field in matches]}"
        )
    return matches[0] if matches else None


def _apply_field_edits(
    fields: Sequence[Field], edits: FieldEdits, keep_others: bool
) -> list[str | Column]:
    columns = []
    for field in fields:
        if field.path in edits:
            columns.append(edits[field.path])
        elif any(path[: len(field.path)] == field.path for path in edits):
            child_cols = _apply_field_edits(field.members(), edits, keep_others)
            if child_cols:
                struct = when(field.value.isNotNull(), F.struct(*child_cols))
                columns.append(struct.alias(field.name))
        elif keep_others:
            columns.append(field.unchanged)
    return [column for column in columns if column is not None]
