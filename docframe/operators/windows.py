"""The ``$setWindowFields`` stage: totals over a window of each document's group.

Groups can be of any size for the windows that reports use most: everything up
to the current document, a range of the sort field, and the whole group. Those
are computed from totals of smaller parts. Other windows gather a group in one
task, as Spark's own do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.functions.fields import check_new_name, field_type, quoted
from docframe.functions.values import is_operator_doc, to_value, value_type
from docframe.operators.joins import bounded_broadcast
from docframe.operators.running import FOLDS, dealt, running
from docframe.session import materialize

UP_TO_HERE = {"documents": ["unbounded", "current"]}
WHOLE = {"documents": ["unbounded", "unbounded"]}
DAYS = {"day": 1, "week": 7}


def _term(op: str, arg, schema: T.StructType) -> tuple[str, Column]:
    """How to combine an accumulator's values, and its value for one document."""
    if op == "$count":
        return "sum", F.lit(1).cast("long")
    if op in ("$min", "$max"):
        return op[1:], to_value(arg, schema)
    if op != "$sum":
        raise ValueError(f"unsupported window accumulator {op}; supported: $count, $max, $min, $sum")
    if isinstance(arg, (int, float)) and not isinstance(arg, bool):
        return "sum", F.lit(arg).cast("long") if isinstance(arg, int) else F.lit(arg)
    kind, value = value_type(arg, schema), to_value(arg, schema)
    if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        value = value.cast("long")
    elif kind is not None and not isinstance(kind, T.NumericType):
        value = F.lit(None).cast("long")  # only numbers add up
    return "sum", value


def _bound(value, unbounded: int) -> int:
    return unbounded if value == "unbounded" else 0 if value == "current" else int(value)


def _joined(rows: DataFrame, totals: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """``rows`` with the columns ``names`` of the row of ``totals`` that has the same keys, nulls included."""
    side = bounded_broadcast(materialize(totals.select(*[F.col(k).alias(f"{k}_of") for k in keys], *names)))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys])
    return rows.join(side, same, "left").drop(*[f"{k}_of" for k in keys])


def set_window_fields(df: DataFrame, spec: dict) -> DataFrame:
    """``df`` with the fields of ``spec["output"]``, each ``{operator: value, "window": {...}}``.

    A window is ``{"documents": [from, to]}``, counted in documents from the
    current one, or ``{"range": [from, to]}`` in values of the single sort
    field (a date needs the ``unit`` day or week); without one it is the whole
    group. Documents that tie in ``sortBy`` follow by ``_id``. Sums without
    numbers are 0. Empty inputs stay empty.
    """
    if set(spec) - {"partitionBy", "sortBy", "output"} or not spec.get("output"):
        raise ValueError("$setWindowFields takes partitionBy, sortBy and an output with fields")
    schema, sort = df.schema, spec.get("sortBy") or {}
    group = F.lit(0) if spec.get("partitionBy") is None else to_value(spec["partitionBy"], schema)
    order = [f"__sort{i}" for i in range(len(sort))]
    hidden = {"__group": group, **{name: to_value("$" + field, schema) for name, field in zip(order, sort)}}
    if "_id" not in sort and field_type(schema, "_id") is not None:
        order.append("__sort_id")
        hidden["__sort_id"] = F.col("_id")
    terms, windows = {}, {}
    for i, (name, entry) in enumerate(spec["output"].items()):
        check_new_name(schema, name)
        call = {k: v for k, v in entry.items() if k != "window"}
        if not is_operator_doc(call):
            raise ValueError(f"{name!r} needs one accumulator")
        (op, arg), = call.items()
        terms[f"__out{i}"], windows[f"__out{i}"] = _term(op, arg, schema), entry.get("window", WHOLE)
    ascending = all(direction == 1 for direction in sort.values())
    hidden |= {f"{name}_value": value for name, (_, value) in terms.items()}
    rows = df.withColumns(hidden)
    value = lambda name: (terms[name][0], F.col(f"{name}_value"))
    total = lambda name: FOLDS[terms[name][0]][0]

    here = [n for n, w in windows.items() if w == UP_TO_HERE and sort and ascending]
    if here:
        rows = running(dealt(rows, ["__group"], order), ["__group"], order, {n: value(n) for n in here})
    whole = [n for n, w in windows.items() if w == WHOLE]
    if whole:
        rows = _joined(rows, rows.groupBy("__group").agg(*[total(n)(f"{n}_value").alias(n) for n in whole]), ["__group"], whole)
    for n, window in windows.items():
        if "range" in window:
            rows = _ranged(rows, n, total(n), window, sort, ascending)
        elif n not in here and n not in whole:
            if set(window) != {"documents"}:
                raise ValueError(f"a window has documents or a range, got {window!r}")
            first, last = window["documents"]
            by = [F.col(c).asc_nulls_first() if d == 1 else F.col(c).desc_nulls_last() for c, d in zip(order, [*sort.values(), 1])]
            frame = Window.partitionBy("__group").orderBy(*by).rowsBetween(
                _bound(first, Window.unboundedPreceding), _bound(last, Window.unboundedFollowing))
            rows = rows.withColumn(n, total(n)(f"{n}_value").over(frame))
    made = {name: F.coalesce(n, F.lit(0)) if terms[n][0] == "sum" else F.col(n) for name, n in zip(spec["output"], terms)}
    return rows.select(*[F.col(quoted(c)) for c in df.columns if c not in made], *[column.alias(name) for name, column in made.items()])


def _ranged(rows: DataFrame, name: str, total, window: dict, sort: dict, ascending: bool) -> DataFrame:
    """A range window, from one total for each value of the sort field; only those totals meet in one task."""
    unit, kind = window.get("unit"), rows.schema["__sort0"].dataType if sort else None
    if len(sort) != 1 or not ascending or not isinstance(kind, T.DateType if unit in DAYS else T.NumericType) or unit not in (None, *DAYS):
        raise ValueError("a range window needs one ascending sort field: a number, or a date with the unit day or week")
    first, last = (edge if isinstance(edge, str) else edge * DAYS.get(unit, 1) for edge in window["range"])
    place = F.unix_date("__sort0") if unit else F.col("__sort0")
    frame = Window.partitionBy("__group").orderBy(place).rangeBetween(
        _bound(first, Window.unboundedPreceding), _bound(last, Window.unboundedFollowing))
    totals = rows.groupBy("__group", "__sort0").agg(total(f"{name}_value").alias("__total"))
    return _joined(rows, totals.withColumn(name, total("__total").over(frame)), ["__group", "__sort0"], [name])
