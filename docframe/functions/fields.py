"""Exact, case-sensitive field paths over a DataFrame schema.

Document fields are case-sensitive while Spark resolves column names without
case by default, so ``F.col("name")`` would silently pick ``Name``. Paths are
therefore resolved here against the schema by exact name. A path that names
no field reads as NULL, as a missing document field does. A path that leads
through an array of documents reads as the array of what its elements hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quoted(name: str) -> str:
    """Backtick-quote a top-level column name for ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def _is_nested_array(dtype: T.DataType | None) -> bool:
    return isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.ArrayType)


def _child_type(parent: T.DataType | None, name: str) -> T.DataType | None:
    while _is_nested_array(parent):
        parent = parent.elementType
    in_array = isinstance(parent, T.ArrayType)
    holder = parent.elementType if in_array else parent
    for f in holder.fields if isinstance(holder, T.StructType) else []:
        if f.name == name:
            return T.ArrayType(f.dataType) if in_array else f.dataType
    return None


def field_type(schema: T.StructType, path: str) -> T.DataType | None:
    """Type of the dotted ``path`` in ``schema``, or None when it is absent."""
    current: T.DataType | None = schema
    for part in path.split("."):
        current = _child_type(current, part)
    return current


def crosses_array(schema: T.StructType, path: str) -> bool:
    """Whether ``path`` leads through an array, so that it can hold many values or none."""
    parts = path.split(".")
    return any(isinstance(field_type(schema, ".".join(parts[:i])), T.ArrayType) for i in range(1, len(parts)))


def field_col(schema: T.StructType, path: str, document: Column | None = None) -> Column:
    """Column for the dotted ``path``; a NULL literal when the path is absent.

    ``document`` is a struct of type ``schema`` to read from, by default the row.
    """
    if field_type(schema, path) is None:
        return F.lit(None)
    first, *rest = path.split(".")
    col = F.col(quoted(first)) if document is None else document.getField(first)
    current = field_type(schema, first)
    for part in rest:
        while _is_nested_array(current):
            col, current = F.flatten(F.filter(col, lambda x: x.isNotNull())), current.elementType
        col, current = col.getField(part), _child_type(current, part)
    return col


def check_new_name(schema: T.StructType, name: str) -> None:
    """Refuse a new top-level name that differs from an existing one only by case."""
    for f in schema.fields:
        if f.name != name and f.name.lower() == name.lower():
            raise ValueError(f"field {name!r} clashes with existing field {f.name!r} by case only")
