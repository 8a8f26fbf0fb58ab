"""Document filters (``{"SaleNo": {"$gt": 20}}``) as Spark predicate Columns.

Semantics follow document stores rather than SQL:

* Filters are two-valued. A comparison on a null or missing field does not
  hold, and ``$ne``, ``$nin``, ``$not`` and ``$nor`` therefore match nulls.
  Positive predicates are left as plain comparisons so they still reach the
  Parquet scan as pushed filters; only negated parts are wrapped in
  ``coalesce(p, false)``.
* No coercion: a literal of another type than the field (a string against a
  number) never matches, instead of being cast.
* A comparison against an array field holds when it holds for any element, and
  so does one against a field of the documents inside an array.
* ``$expr`` compares expressions of the same document, ordering null below
  every value.
"""

from __future__ import annotations

import datetime
import decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.functions.fields import crosses_array, field_col, field_type

COMPARISONS = ("$eq", "$ne", "$gt", "$gte", "$lt", "$lte")


def _all(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)


def _any(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds) if preds else F.lit(False)


def holds(pred: Column) -> Column:
    """Two-valued form of a predicate: NULL becomes false."""
    return F.coalesce(pred, F.lit(False))


def literal_fits(dtype: T.DataType, value) -> bool:
    """Whether a Python literal is comparable with a column of ``dtype``."""
    if value is None:
        return True
    if isinstance(value, bool):
        return isinstance(dtype, T.BooleanType)
    if isinstance(value, (int, float, decimal.Decimal)):
        return isinstance(dtype, T.NumericType)
    if isinstance(value, str):
        return isinstance(dtype, T.StringType)
    if isinstance(value, datetime.datetime):
        return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
    if isinstance(value, datetime.date):
        return isinstance(dtype, T.DateType)
    return False


def _compare(col: Column, op: str, value) -> Column:
    if value is None:
        # Only equality makes sense against null: {f: null} matches null or missing.
        if op == "$eq":
            return col.isNull()
        if op == "$ne":
            return col.isNotNull()
        return F.lit(False)
    lit = F.lit(value)
    if op == "$eq":
        return col == lit
    if op == "$ne":
        return ~col.eqNullSafe(lit)
    if op == "$gt":
        return col > lit
    if op == "$gte":
        return col >= lit
    if op == "$lt":
        return col < lit
    if op == "$lte":
        return col <= lit
    raise ValueError(f"unknown comparison {op}")


def _field_condition(schema: T.StructType, path: str, cond, document: Column | None = None) -> Column:
    return _condition(field_type(schema, path), field_col(schema, path, document), cond, crosses_array(schema, path))


def _condition(dtype: T.DataType | None, col: Column, cond, many: bool = False) -> Column:
    """``cond`` on one value; ``many`` tells that the value was gathered from the elements of an array."""
    if isinstance(cond, dict) and cond and all(k.startswith("$") for k in cond):
        ops = dict(cond)
        if "$regex" in ops:
            ops["$regex"] = (ops["$regex"], ops.pop("$options", ""))
        return _all([_operator(dtype, col, op, arg, many) for op, arg in ops.items()])
    return _operator(dtype, col, "$eq", cond, many)


def _operator(dtype, col, op, arg, many=False) -> Column:
    if op == "$not":
        return ~holds(_condition(dtype, col, arg, many))
    if op == "$exists":
        # A stored table has one schema, so a missing field reads as null.
        present = holds(F.exists(col, lambda x: x.isNotNull())) if many and dtype is not None else col.isNotNull()
        return present if arg else ~present
    if op == "$all":
        return _all([_operator(dtype, col, "$eq", v, many) for v in arg]) if arg else F.lit(False)
    if op in ("$size", "$elemMatch"):
        if many and isinstance(dtype, T.ArrayType):  # asks about an array inside each element
            return holds(F.exists(col, lambda x: holds(_operator(dtype.elementType, x, op, arg))))
        if not isinstance(dtype, T.ArrayType):
            return F.lit(False)
        if op == "$size":
            return holds(col.isNotNull() & (F.size(col) == arg))
        return holds(F.exists(col, lambda x: holds(_element_matches(dtype.elementType, x, arg))))
    if dtype is None:
        # The field is absent from every document: it behaves as null.
        col = F.lit(None)
        dtype = T.NullType()
    if isinstance(dtype, T.ArrayType):
        if op == "$ne":
            return ~holds(_operator(dtype, col, "$eq", arg, many))
        if op == "$nin":
            return ~holds(_operator(dtype, col, "$in", arg, many))
        return holds(F.exists(col, lambda x: holds(_operator(dtype.elementType, x, op, arg))))
    return _scalar_operator(dtype, col, op, arg)


def _element_matches(dtype: T.DataType, element: Column, spec: dict) -> Column:
    """One array element against ``$elemMatch``: operators for plain values, else a filter on its fields."""
    if spec and all(k.startswith("$") and k not in ("$and", "$or", "$nor") for k in spec):
        return _condition(dtype, element, spec)
    if not isinstance(dtype, T.StructType):
        return F.lit(False)
    return element.isNotNull() & to_predicate(spec, dtype, element)


def _scalar_operator(dtype, col, op, arg) -> Column:
    if op in COMPARISONS:
        if not isinstance(dtype, T.NullType) and not literal_fits(dtype, arg):
            return F.lit(op == "$ne")
        if isinstance(dtype, T.NullType):
            return F.lit(op == "$ne") if arg is not None else F.lit(op == "$eq")
        return _compare(col, op, arg)
    if op in ("$in", "$nin"):
        if not isinstance(arg, (list, tuple)):
            raise ValueError(f"{op} needs a list")
        values = [v for v in arg if v is not None and (isinstance(dtype, T.NullType) or literal_fits(dtype, v))]
        matches_null = any(v is None for v in arg)
        pred = col.isin(values) if values else F.lit(False)
        if matches_null:
            pred = pred | col.isNull()
        return pred if op == "$in" else ~holds(pred)
    if op == "$regex":
        pattern, options = arg
        if set(options) - set("imsx"):
            raise ValueError(f"unsupported $options {options!r}")
        return col.rlike(f"(?{options}){pattern}" if options else pattern) if isinstance(dtype, T.StringType) else F.lit(False)
    raise ValueError(f"unsupported filter operator {op}")


def to_predicate(spec, schema: T.StructType, document: Column | None = None) -> Column:
    """Translate a filter document (or pass through a Column) into a predicate on the row, or on the struct ``document``."""
    if isinstance(spec, Column):
        return spec
    if spec is None:
        return F.lit(True)
    if not isinstance(spec, dict):
        raise ValueError(f"a filter must be a document, got {type(spec).__name__}")
    parts = []
    for key, cond in spec.items():
        if key == "$and":
            parts.append(_all([to_predicate(s, schema, document) for s in cond]))
        elif key == "$or":
            parts.append(_any([to_predicate(s, schema, document) for s in cond]))
        elif key == "$nor":
            parts.append(~_any([holds(to_predicate(s, schema, document)) for s in cond]))
        elif key == "$expr" and document is None:
            from docframe.functions.values import to_value
            parts.append(holds(to_value(cond, schema)))
        elif key.startswith("$"):
            raise ValueError(f"unsupported top-level filter operator {key}")
        else:
            parts.append(_field_condition(schema, key, cond, document))
    return _all(parts)
