"""The ``$densify`` and ``$fill`` stages: rows for missing steps of a series, and values for them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.functions.fields import field_type, quoted
from docframe.functions.values import to_value
from docframe.operators.running import dealt, running

UNITS = {"day": "day", "week": "week", "month": "month", "year": "year"}


def densify(df: DataFrame, spec: dict) -> DataFrame:
    """``df`` with a row for every missing step of ``spec["field"]``, other fields null.

    ``range`` has ``step``, for dates a ``unit`` (day, week, month, year), and
    ``bounds``: "partition" for each group's own first to last value, "full"
    for those of all rows, or ``[from, to)``. ``partitionByFields`` names the
    groups. Rows without a value in the field stay and start no series.

    Only each group's bounds and its distinct values are shuffled.
    """
    field, keys, steps = spec["field"], list(spec.get("partitionByFields") or []), spec["range"]
    kind, unit, bounds = field_type(df.schema, field), steps.get("unit"), steps["bounds"]
    if not isinstance(kind, T.DateType if unit in UNITS else T.IntegralType) or unit not in (None, *UNITS):
        raise ValueError("$densify needs a whole number, or a date with the unit day, week, month or year")
    step = F.expr(f"interval {int(steps['step'])} {UNITS[unit]}") if unit else F.lit(int(steps["step"])).cast(kind)
    value, group = F.col(quoted(field)), [F.col(quoted(k)) for k in keys]
    there = df.where(value.isNotNull()).select(*group, value).distinct()
    groups = there.groupBy(*group).agg(F.min(value).alias("__low"), F.max(value).alias("__high")).where("__low is not null")
    if bounds == "full":
        low, high = there.agg(F.min(value), F.max(value)).first()
        groups = groups.withColumns({"__low": F.lit(low).cast(kind), "__high": F.lit(high).cast(kind)})
    elif bounds != "partition":
        low, high = (F.lit(edge).cast(kind) for edge in bounds)
        groups = groups.withColumns({"__low": low, "__high": high})
    series = groups.select(*group, F.explode(F.sequence("__low", "__high", step)).alias(field), "__high")
    if isinstance(bounds, (list, tuple)):
        series = series.where(value < F.col("__high"))
    a, b = series.drop("__high").alias("a"), there.alias("b")
    same = reduce(lambda x, y: x & y, [F.col(f"a.{quoted(c)}").eqNullSafe(F.col(f"b.{quoted(c)}")) for c in [*keys, field]])
    return df.unionByName(a.join(b, same, "left_anti"), allowMissingColumns=True)


def _rising(column: Column, kind: T.DataType, direction: int) -> Column:
    """The column, or for a descending sort a number that rises as it falls."""
    if direction == 1:
        return column
    if isinstance(kind, T.DateType):
        return -F.unix_date(column)
    if isinstance(kind, T.NumericType):
        return -column
    raise ValueError("a descending $fill needs a number or a date to sort by")


def fill(df: DataFrame, spec: dict) -> DataFrame:
    """``df`` with nulls filled: ``{"value": expression}``, or ``{"method": "locf"}`` for the last value before.

    "Before" is in the order of ``sortBy`` within ``partitionByFields``; with a
    descending sort it is the next value after. Nulls without a value before
    them stay. Groups of any size are spread over tasks.
    """
    output, sort, keys = spec["output"], spec.get("sortBy") or {}, list(spec.get("partitionByFields") or [])
    carried = [f for f, how in output.items() if how.get("method") == "locf"]
    if any(set(how) != {"value"} and how != {"method": "locf"} for how in output.values()) or carried and not sort:
        raise ValueError("$fill takes a value, or the method locf with a sortBy")
    filled = df.withColumns({f: F.coalesce(F.col(quoted(f)), to_value(how["value"], df.schema)) for f, how in output.items() if "value" in how})
    if carried:
        order = {f"__sort{i}": _rising(F.col(quoted(f)), field_type(df.schema, f), d) for i, (f, d) in enumerate(sort.items())}
        split = dealt(filled.withColumns(order), keys, list(order))
        last = {f"__last{i}": ("max", F.when(F.col(quoted(f)).isNotNull(), F.struct(*order, F.col(quoted(f)).alias("value")))) for i, f in enumerate(carried)}
        filled = running(split, keys, list(order), last).withColumns({f: F.col(f"__last{i}.value") for i, f in enumerate(carried)})
    return filled.select(*[F.col(quoted(c)) for c in df.columns])
