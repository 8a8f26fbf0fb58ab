"""Document value expressions (``"$Date"``, ``{"$substr": [...]}``) as Columns.

A string starting with ``$`` names a field; any other string is a constant.
A document without operator keys builds a nested struct whose fields keep the
given order. Comparison operators order null below every value, as document
stores do, and integer arithmetic is carried out on 64-bit integers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.functions.fields import field_col, quoted


def is_field_ref(value) -> bool:
    return isinstance(value, str) and value.startswith("$") and not value.startswith("$$")


def is_operator_doc(value) -> bool:
    return isinstance(value, dict) and len(value) == 1 and next(iter(value)).startswith("$")


def _args(arg, n: int | None = None) -> list:
    items = list(arg) if isinstance(arg, (list, tuple)) else [arg]
    if n is not None and len(items) != n:
        raise ValueError(f"expected {n} arguments, got {len(items)}")
    return items


def _ordered_compare(op: str, a: Column, b: Column) -> Column:
    """Comparison where null orders below every value (never NULL itself)."""
    if op == "$eq":
        return a.eqNullSafe(b)
    if op == "$ne":
        return ~a.eqNullSafe(b)
    if op == "$gt":
        return F.coalesce(a > b, a.isNotNull() & b.isNull())
    if op == "$gte":
        return F.coalesce(a >= b, b.isNull())
    if op == "$lt":
        return F.coalesce(a < b, a.isNull() & b.isNotNull())
    if op == "$lte":
        return F.coalesce(a <= b, a.isNull())
    raise ValueError(op)


def type_rank(dtype: T.DataType | None) -> int | None:
    """Rank of a type in the cross-type order: numbers < text < objects < arrays < booleans < dates."""
    if isinstance(dtype, T.NumericType):
        return 1
    if isinstance(dtype, T.StringType):
        return 2
    if isinstance(dtype, (T.StructType, T.MapType)):
        return 3
    if isinstance(dtype, T.ArrayType):
        return 4
    if isinstance(dtype, T.BooleanType):
        return 5
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return 6
    return None


def _cross_type_compare(op: str, a: Column, b: Column, rank_a: int, rank_b: int) -> Column:
    """Values of different types compare by type rank; null still orders lowest."""
    ranks = {"$eq": rank_a == rank_b, "$ne": rank_a != rank_b, "$gt": rank_a > rank_b,
             "$gte": rank_a >= rank_b, "$lt": rank_a < rank_b, "$lte": rank_a <= rank_b}
    by_null = _ordered_compare(op, F.when(a.isNotNull(), F.lit(0)), F.when(b.isNotNull(), F.lit(0)))
    return F.when(a.isNull() | b.isNull(), by_null).otherwise(F.lit(ranks[op]))


def _as_long_if_integral(col: Column, value, schema) -> Column:
    dtype = value_type(value, schema)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("long")
    return col


def value_type(value, schema: T.StructType) -> T.DataType | None:
    """Best-effort static type of a value expression (used to pick sums and casts)."""
    from docframe.functions.fields import field_type
    if is_field_ref(value):
        return field_type(schema, value[1:])
    if isinstance(value, bool):
        return T.BooleanType()
    if isinstance(value, int):
        return T.LongType()
    if isinstance(value, float):
        return T.DoubleType()
    if isinstance(value, str):
        return T.StringType()
    if is_operator_doc(value):
        op = next(iter(value))
        if op in ("$toLong", "$add", "$subtract", "$multiply"):
            types = [value_type(a, schema) for a in _args(value[op])] if op != "$toLong" else [T.LongType()]
            if all(isinstance(t, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)) for t in types):
                return T.LongType()
            return T.DoubleType()
        if op in ("$divide", "$toDouble"):
            return T.DoubleType()
        if op in ("$substr", "$substrCP", "$toLower", "$toUpper", "$concat", "$toString", "$trim"):
            return T.StringType()
    return None


def to_value(expr, schema: T.StructType) -> Column:
    """Translate a value expression into a Column."""
    if isinstance(expr, Column):
        return expr
    if is_field_ref(expr):
        return field_col(schema, expr[1:])
    if expr == "$$ROOT":  # the whole document
        return F.struct(*[F.col(quoted(f.name)) for f in schema.fields])
    if is_operator_doc(expr):
        op, arg = next(iter(expr.items()))
        return _operator(op, arg, schema)
    if isinstance(expr, dict):
        return F.struct(*[to_value(v, schema).alias(k) for k, v in expr.items()])
    if isinstance(expr, (list, tuple)):
        return F.array(*[to_value(v, schema) for v in expr])
    return F.lit(expr)


def _operator(op: str, arg, schema) -> Column:
    def v(e):
        return to_value(e, schema)

    if op == "$literal":
        return F.lit(arg)
    if op in ("$substr", "$substrCP", "$substrBytes"):
        s, start, length = _args(arg, 3)
        # 0-based start; a null or short string gives what lies there, possibly "".
        return F.coalesce(F.substring(v(s).cast("string"), int(start) + 1, int(length)), F.lit(""))
    if op == "$ifNull":
        return F.coalesce(*[v(a) for a in _args(arg)])
    if op == "$cond":
        if isinstance(arg, dict):
            cond, then, other = arg["if"], arg["then"], arg["else"]
        else:
            cond, then, other = _args(arg, 3)
        return F.when(F.coalesce(v(cond), F.lit(False)), v(then)).otherwise(v(other))
    if op in ("$eq", "$ne", "$gt", "$gte", "$lt", "$lte"):
        a, b = _args(arg, 2)
        rank_a, rank_b = type_rank(value_type(a, schema)), type_rank(value_type(b, schema))
        if rank_a is not None and rank_b is not None and rank_a != rank_b:
            return _cross_type_compare(op, v(a), v(b), rank_a, rank_b)
        return _ordered_compare(op, v(a), v(b))
    if op == "$and":
        return reduce(lambda x, y: x & y, [F.coalesce(v(a), F.lit(False)) for a in _args(arg)])
    if op == "$or":
        return reduce(lambda x, y: x | y, [F.coalesce(v(a), F.lit(False)) for a in _args(arg)])
    if op == "$not":
        (a,) = _args(arg, 1)
        return ~F.coalesce(v(a), F.lit(False))
    if op in ("$add", "$multiply"):
        cols = [_as_long_if_integral(v(a), a, schema) for a in _args(arg)]
        return reduce((lambda x, y: x + y) if op == "$add" else (lambda x, y: x * y), cols)
    if op == "$subtract":
        a, b = _args(arg, 2)
        return _as_long_if_integral(v(a), a, schema) - _as_long_if_integral(v(b), b, schema)
    if op == "$divide":
        a, b = _args(arg, 2)
        return v(a).cast("double") / v(b).cast("double")
    if op == "$toLong":
        return v(arg).cast("long")
    if op == "$toDouble":
        return v(arg).cast("double")
    if op == "$toString":
        return v(arg).cast("string")
    if op == "$toLower":
        return F.lower(v(arg))
    if op == "$toUpper":
        return F.upper(v(arg))
    if op == "$concat":
        return F.concat(*[v(a) for a in _args(arg)])
    raise ValueError(f"unsupported expression operator {op}")
