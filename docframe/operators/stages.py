"""Document-style aggregation pipelines over DataFrames.

``aggregate(df, stages)`` applies a list of stage documents in order, each
stage becoming ordinary DataFrame operations that Catalyst optimises together:
``$match`` is a ``where`` that reaches the scan, ``$group`` a hash aggregate
with map-side partial aggregation, ``$sort``/``$skip``/``$limit`` a top-k,
``$unwind`` an explode and ``$lookup`` an equi-join. A pipeline always runs
over the whole input, never per input split.

Supported stages: $match, $group, $project, $addFields (alias $set), $unset,
$sort, $sortByCount, $skip, $limit, $count, $unwind, $lookup, $replaceRoot
(alias $replaceWith), $setWindowFields, $densify, $fill, $bucket, $bucketAuto,
$facet, $unionWith, $merge. Anything else is rejected.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.functions.fields import check_new_name, crosses_array, field_col, field_type, quoted
from docframe.functions.filters import to_predicate
from docframe.functions.values import is_field_ref, is_operator_doc, to_value, value_type
from docframe.operators.ends import ends_of_groups, lead_number
from docframe.operators.gaps import densify, fill
from docframe.operators.joins import bounded_broadcast
from docframe.operators.running import dealt, running
from docframe.operators.windows import set_window_fields
from docframe.session import materialize
from docframe.sources.parts import merge_into

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
# Pages that end within so many rows are taken as one top-k; deeper ones by position.
TOP_ROWS = 100_000
# Hidden column with a document's place in the last $sort, for a later $first or $last.
PLACE = "__place"


def aggregate(df: DataFrame, stages: list, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Apply ``stages`` in order to ``df``; an empty list returns ``df`` unchanged.

    ``tables`` maps collection names to DataFrames for ``$lookup``, and to
    folders of collections in parts (``docframe.sources.parts``) for ``$merge``.
    Some stages read ``df`` more than once, so store a random or unsorted pick
    of rows before passing it in.
    """
    if not isinstance(stages, (list, tuple)):
        raise ValueError("stages must be a list of stage documents")
    for stage in stages:
        if not isinstance(stage, dict) or len(stage) != 1:
            raise ValueError(f"each stage must be a document with one stage name, got {stage!r}")
        if next(iter(stage)) not in STAGES:
            raise ValueError(f"unsupported aggregation stage {next(iter(stage))!r}; "
                             f"supported: {', '.join(sorted(STAGES))}")
    stages = list(stages)
    i = 0
    while i < len(stages):
        name, spec = next(iter(stages[i].items()))
        following = next(iter(stages[i + 1])) if i + 1 < len(stages) else None
        if name == "$skip" and following == "$limit":
            skip, limit = int(spec), int(stages[i + 1]["$limit"])
            # A page near the top: Spark keeps a per-task top (skip + limit) and skips on one small result.
            df = df.offset(skip).limit(limit) if skip + limit <= TOP_ROWS else skip_rows(df, skip, limit)
            i += 2
            continue
        if name == "$sort" and _order_is_asked(stages[i + 1:]):
            df = _placed(df, spec, cut=any(next(iter(s)) in ("$skip", "$limit") for s in stages[i + 1:]))
            i += 1
            continue
        if name == "$lookup" and following == "$unwind" and (joined := _lookup_rows(df, spec, stages[i + 1]["$unwind"], tables or {})) is not None:
            df = joined
            i += 2
            continue
        df = STAGES[name](df, spec, tables or {})
        i += 1
    return df


def _order_is_asked(later: list) -> bool:
    """Whether the next stage that gathers or reorders documents is a ``$merge``, or a ``$group`` with ``$first``, ``$last`` or ``$push``."""
    for stage in later:
        name, spec = next(iter(stage.items()))
        if name == "$merge":
            return True
        if name == "$group":
            return any(isinstance(acc, dict) and {"$first", "$last", "$push"} & set(acc) for acc in spec.values())
        if name in ("$sort", "$sortByCount", "$count", "$skip", "$limit"):
            return name in ("$skip", "$limit") and _order_is_asked(later[later.index(stage) + 1:])
    return False


def _placed(df: DataFrame, spec: dict, cut: bool) -> DataFrame:
    """``df`` with each document's place in the order of ``spec`` in ``PLACE``.

    Ascending keys are the place themselves (null is lowest in both orders),
    so the rows need no sort unless a page is ``cut`` from them; otherwise the
    running number after the sort is.
    """
    ascending = all(direction == 1 for direction in spec.values())
    ordered = df if ascending and not cut else _sort(df, spec, {})
    if ascending:
        keys = [*spec, *(["_id"] if "_id" not in spec and field_type(df.schema, "_id") is not None else [])]
        return ordered.withColumn(PLACE, F.struct(*[to_value("$" + k, df.schema).alias(f"k{i}") for i, k in enumerate(keys)]))
    return ordered.withColumn(PLACE, F.monotonically_increasing_id())


def _visible(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != PLACE])


def _match(df, spec, tables):
    return df.where(to_predicate(spec, df.schema))


def _sum_accumulator(arg, schema) -> Column:
    """``$sum``: skips nulls and non-numbers; 0 when nothing is left."""
    if isinstance(arg, bool) or not (isinstance(arg, (int, float)) or is_field_ref(arg) or is_operator_doc(arg)):
        raise ValueError(f"$sum needs a number or an expression, got {arg!r}")
    if isinstance(arg, (int, float)):
        # {$sum: 1} counts documents; {$sum: k} is k per document.
        return F.count(F.lit(1)) if arg == 1 else F.count(F.lit(1)) * F.lit(arg)
    dtype = value_type(arg, schema)
    col = to_value(arg, schema)
    if isinstance(dtype, INTEGRAL):
        return F.coalesce(F.sum(col.cast("long")), F.lit(0).cast("long"))
    if isinstance(dtype, T.NumericType):
        return F.coalesce(F.sum(col), F.lit(0).cast(dtype))
    if dtype is None and is_operator_doc(arg):
        # Type known only after analysis (e.g. $cond): let Spark type the sum.
        return F.coalesce(F.sum(col), F.lit(0))
    # A missing field or a field that holds no numbers.
    return F.lit(0).cast("long")


def _accumulator(op: str, arg, full) -> Column:
    schema = _visible(full)
    if op == "$sum":
        return _sum_accumulator(arg, schema)
    if op == "$count":
        return F.count(F.lit(1))
    col = to_value(arg, schema)
    if op == "$avg":
        # Non-numbers are skipped: a field that holds no numbers averages to NULL.
        dtype = value_type(arg, schema)
        if dtype is not None and not isinstance(dtype, T.NumericType):
            return F.lit(None).cast("double")
        return F.avg(col)
    if op == "$min":
        return F.min(col)
    if op == "$max":
        return F.max(col)
    if op == "$push":
        if field_type(full, PLACE) is None:
            return F.collect_list(col)
        placed = F.collect_list(F.when(col.isNotNull(), F.struct(F.col(PLACE).alias("place"), col.alias("value"))))
        return F.transform(F.array_sort(placed, _by_place), lambda x: x["value"])
    if op == "$addToSet":
        return F.sort_array(F.collect_set(col))
    if op in ("$first", "$last"):
        # Without a sort before, the order is that of the ids.
        place = field_type(full, PLACE) or field_type(full, "_id")
        if place is None:
            return (F.first if op == "$first" else F.last)(col)
        by = F.struct(F.col(PLACE if field_type(full, PLACE) is not None else "_id"))
        return (F.min_by if op == "$first" else F.max_by)(col, by)
    raise ValueError(f"unsupported accumulator {op}")


def _by_place(a: Column, b: Column) -> Column:
    return F.when(a["place"] < b["place"], -1).when(a["place"] > b["place"], 1).otherwise(0)


def _lead(schema: T.StructType) -> Column | None:
    """The leading key of the order that ``$first`` and ``$last`` follow, as a number; None if it has none."""
    place = field_type(schema, PLACE)
    if isinstance(place, T.StructType):
        return lead_number(F.col(PLACE)["k0"], place["k0"].dataType)
    by_id = field_type(schema, "_id") if place is None else None
    return None if by_id is None else lead_number(F.col("_id"), by_id)


def _group(df, spec, tables):
    if not isinstance(spec, dict) or "_id" not in spec:
        raise ValueError("$group needs an _id")
    schema = df.schema
    id_spec = spec["_id"]
    keys: list[Column] = []
    if id_spec is None:
        id_out = F.lit(None).alias("_id")
    elif isinstance(id_spec, dict) and not is_operator_doc(id_spec):
        names = list(id_spec)
        keys = [to_value(v, schema).alias(f"__key{i}") for i, v in enumerate(id_spec.values())]
        id_out = F.struct(*[F.col(f"__key{i}").alias(n) for i, n in enumerate(names)]).alias("_id")
    else:
        keys = [to_value(id_spec, schema).alias("__key0")]
        id_out = F.col("__key0").alias("_id")
    aggs = []
    for name, acc in spec.items():
        if name == "_id":
            continue
        if not is_operator_doc(acc):
            raise ValueError(f"accumulator for {name!r} must be a single-operator document")
        op, arg = next(iter(acc.items()))
        aggs.append(_accumulator(op, arg, schema).alias(name))
    if aggs and all(next(iter(acc)) in ("$first", "$last") for name, acc in spec.items() if name != "_id"):
        df = ends_of_groups(df, keys, _lead(schema))
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("__n")]
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return grouped.select(id_out, *[F.col(quoted(n)) for n in spec if n != "_id"])


def _path_tree(paths: list[str]) -> dict:
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            child = node.setdefault(part, {})
            if child is True:
                break
            node = child
        else:
            node[parts[-1]] = True
    return tree


def _can_step_into(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StructType) or isinstance(dtype, T.ArrayType) and _can_step_into(dtype.elementType)


def _keep_struct(col: Column, dtype: T.DataType, tree: dict) -> Column:
    """The fields of ``tree`` out of a document, or out of every document of an array."""
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: F.when(x.isNotNull(), _keep_struct(x, dtype.elementType, tree)))
    kept = []
    for f in dtype.fields:
        sub = tree.get(f.name)
        if sub is True:
            kept.append(col.getField(f.name).alias(f.name))
        elif isinstance(sub, dict) and _can_step_into(f.dataType):
            kept.append(_keep_struct(col.getField(f.name), f.dataType, sub).alias(f.name))
    return F.struct(*kept)


def _place(df: DataFrame) -> list[Column]:
    return [F.col(PLACE)] if PLACE in df.columns else []


def _project(df, spec, tables):
    """Inclusion keeps input field order (nested too); exclusion drops fields."""
    if not isinstance(spec, dict) or not spec:
        raise ValueError("$project needs a non-empty document")
    schema = df.schema
    flags = {k: v for k, v in spec.items() if isinstance(v, (bool, int)) and not isinstance(v, float) and v in (0, 1)}
    computed = {k: v for k, v in spec.items() if k not in flags}
    excluded = [k for k, v in flags.items() if not v]
    included = [k for k, v in flags.items() if v]
    if any(k != "_id" for k in excluded) and (included or computed):
        raise ValueError("$project cannot mix exclusion with inclusion")
    if not included and not computed:
        return _unset(df, excluded, tables)
    if "_id" not in flags and field_type(schema, "_id") is not None:
        included = ["_id"] + included
    tree = _path_tree([k for k in included if k not in excluded])
    out = []
    for f in schema.fields:
        sub = tree.get(f.name)
        if sub is True:
            out.append(F.col(quoted(f.name)))
        elif isinstance(sub, dict) and _can_step_into(f.dataType):
            out.append(_keep_struct(F.col(quoted(f.name)), f.dataType, sub).alias(f.name))
    for name, expr in computed.items():
        out.append(to_value(expr, _visible(schema)).alias(name))
    projected = df.select(*out, *_place(df))
    names = projected.columns
    for name in computed:
        if any(n != name and n.lower() == name.lower() for n in names):
            raise ValueError(f"field {name!r} clashes with another output field by case only")
    return projected


def _add_fields(df, spec, tables):
    schema = df.schema
    top: dict[str, Column] = {}
    for name, expr in spec.items():
        value = to_value(expr, schema)
        if "." in name:
            head, rest = name.split(".", 1)
            base = top.get(head, F.col(quoted(head)))
            top[head] = base.withField(rest, value)
        else:
            check_new_name(schema, name)
            top[name] = value
    # One withColumns call: every expression sees the input values.
    return df.withColumns(top)


def _unset(df, spec, tables):
    names = [spec] if isinstance(spec, str) else list(spec)
    for name in names:
        if "." in name:
            head, rest = name.split(".", 1)
            if field_type(df.schema, name) is not None:
                df = df.withColumn(head, F.col(quoted(head)).dropFields(rest))
        elif field_type(df.schema, name) is not None:
            df = df.drop(F.col(quoted(name)))
    return df


def sort_columns(df: DataFrame, spec: dict) -> list[Column]:
    """Ascending puts nulls first, descending last (null is the lowest value).

    When ``_id`` is not among the keys it is added last, so ties come out in
    a fixed order.
    """
    cols = []
    for name, direction in spec.items():
        if direction not in (1, -1):
            raise ValueError(f"sort direction must be 1 or -1, got {direction!r}")
        col = to_value("$" + name, df.schema)
        cols.append(col.asc_nulls_first() if direction == 1 else col.desc_nulls_last())
    if "_id" not in spec and field_type(df.schema, "_id") is not None:
        cols.append(F.col("_id").asc_nulls_first())
    return cols


def _sort(df, spec, tables):
    return df.orderBy(*sort_columns(df, spec))


def skip_rows(df: DataFrame, n: int, limit: int | None = None) -> DataFrame:
    """Drop the first ``n`` rows in the DataFrame's order, and those after the next ``limit``, without gathering it in one task.

    The rows are stored once with their position inside their task
    (``monotonically_increasing_id``, which follows a sort's range order); a
    small table of per-task counts gives each task's starting position.
    """
    if n <= 0 and limit is None:
        return df
    rid = F.monotonically_increasing_id()
    tagged = materialize(df.withColumn("__rid", rid).withColumn("__part", F.shiftright(rid, 33)))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__rid").alias("__first"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("__start", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    positioned = tagged.join(bounded_broadcast(starts.select("__part", "__first", "__start")), "__part")
    position = F.col("__start") + F.col("__rid") - F.col("__first")
    keep = position >= n if limit is None else (position >= n) & (position < n + limit)
    return positioned.where(keep).select(*[F.col(quoted(c)) for c in df.columns])


def _skip(df, spec, tables):
    return skip_rows(df, int(spec))


def _limit(df, spec, tables):
    return df.limit(int(spec))


def _count(df, spec, tables):
    return df.agg(F.count(F.lit(1)).alias(spec))


def _unwind(df, spec, tables):
    if isinstance(spec, str):
        spec = {"path": spec}
    path = spec["path"]
    if not is_field_ref(path) or crosses_array(df.schema, path[1:]):
        raise ValueError("$unwind needs the path of one array, such as '$departments' or '$meta.tags'")
    head, _, rest = path[1:].partition(".")
    kind, outer = field_type(df.schema, path[1:]), bool(spec.get("preserveNullAndEmptyArrays"))
    if kind is None and not spec.get("includeArrayIndex"):  # no document has the field
        return df if outer else df.where(F.lit(False))
    values = F.array().cast("array<void>") if kind is None else field_col(df.schema, path[1:])
    if kind is not None and not isinstance(kind, T.ArrayType):  # a single value counts as its own only element
        values = F.when(values.isNotNull(), F.array(values))
    index_name = spec.get("includeArrayIndex")
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = df.select("*", explode(values).alias("__idx", "__elem"))
    element = F.col(quoted(head)).withField(rest, F.col("__elem")) if rest else F.col("__elem")
    out = [element.alias(head) if f.name == head else F.col(quoted(f.name)) for f in df.schema.fields]
    if index_name:
        check_new_name(df.schema, index_name)
        out.append(F.col("__idx").cast("long").alias(index_name))
    return exploded.select(*out)


def _sort_by_count(df, spec, tables):
    """Documents per value, most frequent first, equal counts by value."""
    return _sort(_group(df, {"_id": spec, "count": {"$sum": 1}}, tables), {"count": -1}, tables)


def _replace_root(df, spec, tables):
    """Each document becomes the embedded document that the expression gives."""
    root = spec["newRoot"] if isinstance(spec, dict) and "newRoot" in spec else spec
    return df.select(to_value(root, _visible(df.schema)).alias("__root"), *_place(df)).select("__root.*", *_place(df))


def _lookup(df, spec, tables):
    """Left outer equi-join that nests the matching rows in an array ([] if none)."""
    source, local, foreign, as_name = (spec[k] for k in ("from", "localField", "foreignField", "as"))
    if source not in tables:
        raise ValueError(f"$lookup source {source!r} was not given")
    right = tables[source]
    nested = (right.groupBy(to_value("$" + foreign, right.schema).alias("__key"))
              .agg(F.collect_list(F.struct(*[F.col(quoted(c)) for c in right.columns])).alias("__matches")))
    nested = bounded_broadcast(materialize(nested))  # stored, as its size is checked before it is joined
    key = to_value("$" + local, df.schema)
    joined = df.join(nested, key.eqNullSafe(nested["__key"]), "left")
    empty = F.array().cast(nested.schema["__matches"].dataType)
    out = [F.col(quoted(c)) for c in df.columns if c != as_name]
    check_new_name(df.schema, as_name)
    return joined.select(*out, F.coalesce(F.col("__matches"), empty).alias(as_name))


def _lookup_rows(df, spec, unwind, tables):
    """``$lookup`` with ``$unwind`` of its result: a plain join, without gathering a key's matches in an array.

    None if the ``$unwind`` is of another field or asks for the places in the array.
    """
    unwind = {"path": unwind} if isinstance(unwind, str) else unwind
    source, as_name = spec["from"], spec["as"]
    if unwind.get("path") != f"${as_name}" or unwind.get("includeArrayIndex") or source not in tables or "." in as_name:
        return None
    check_new_name(df.schema, as_name)
    right = tables[source]
    rows = bounded_broadcast(materialize(right.select(
        to_value("$" + spec["foreignField"], right.schema).alias("__key"), F.struct(*[F.col(quoted(c)) for c in right.columns]).alias("__match"))))
    joined = df.join(rows, to_value("$" + spec["localField"], df.schema).eqNullSafe(rows["__key"]),
                     "left" if unwind.get("preserveNullAndEmptyArrays") else "inner")
    return joined.select(*[F.col(quoted(c)) for c in df.columns if c != as_name], F.col("__match").alias(as_name))


def _bucket(df, spec, tables):
    """Documents grouped into ``[boundary, next boundary)``; all others, nulls included, under ``default``."""
    edges, by = spec["boundaries"], to_value(spec["groupBy"], df.schema)
    if len(edges) < 2 or any(a >= b for a, b in zip(edges, edges[1:])):
        raise ValueError("$bucket needs rising boundaries")
    if "default" not in spec and not df.where(by.isNull() | (by < edges[0]) | (by >= edges[-1])).isEmpty():
        raise ValueError("$bucket without a default holds documents outside its boundaries")
    lower = F.lit(spec.get("default"))
    for low, high in zip(edges, edges[1:]):
        lower = F.when((by >= low) & (by < high), F.lit(low)).otherwise(lower)
    grouped = _group(df.withColumn("__bucket", lower), {"_id": "$__bucket", **spec.get("output", {"count": {"$sum": 1}})}, tables)
    return _sort(grouped, {"_id": 1}, tables)


def _bucket_auto(df, spec, tables):
    """Up to ``buckets`` groups of about equal size; equal values never part.

    Documents are first counted by value and the counts added up over ranges
    of values, so no task sorts the documents. The driver then looks up one
    upper value a bucket.
    """
    if set(spec) != {"groupBy", "buckets"}:
        raise ValueError("$bucketAuto takes groupBy and buckets")
    values = df.groupBy(to_value(spec["groupBy"], df.schema).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    summed = materialize(running(dealt(values, [], ["value"]), [], ["value"], {"upto": ("sum", F.col("n"))}))
    total = summed.agg(F.max("upto")).first()[0] or 0
    size, taken, ends = max(1, (2 * total + spec["buckets"]) // (2 * spec["buckets"])), 0, []
    while taken < total:
        last = len(ends) == spec["buckets"] - 1
        taken = total if last else summed.where(F.col("upto") >= min(total, taken + size)).agg(F.min("upto")).first()[0]
        ends.append(taken)
    number = F.lit(0)
    for end in ends[:-1]:
        number = number + (F.col("upto") > end).cast("int")
    one = summed.groupBy(number.alias("bucket")).agg(  # null is the lowest value, and min and max skip it
        F.when(F.max(F.col("value").isNull()), F.lit(None)).otherwise(F.min("value")).alias("low"), F.max("value").alias("high"), F.sum("n").alias("count"))
    after = F.lead("low").over(Window.orderBy("bucket"))  # as many rows as buckets
    return one.select(F.struct(F.col("low").alias("min"), F.coalesce(after, "high").alias("max")).alias("_id"), "count").orderBy("_id.min")


def _union_with(df, spec, tables):
    """The documents, then those of another collection or of a pipeline over it; fields missing on one side are null."""
    spec = {"coll": spec} if isinstance(spec, str) else spec
    if spec.get("coll") not in tables:
        raise ValueError(f"$unionWith source {spec.get('coll')!r} was not given")
    return df.unionByName(aggregate(tables[spec["coll"]], spec.get("pipeline", []), tables), allowMissingColumns=True)


GATHERS = {"$group", "$sortByCount", "$count", "$bucket", "$bucketAuto"}


def _facet(df, spec, tables):
    """One document with an array for each named pipeline, in the order it gives.

    The input is read once: the fields that the pipelines name are stored and
    every pipeline starts from there. Only pipelines that group first can do
    with fewer fields than all.
    """
    text, fields = json.dumps(list(spec.values())), df.columns
    if all(any(next(iter(stage)) in GATHERS for stage in stages) for stages in spec.values()) and "$$" not in text:
        fields = [c for c in fields if c in text] or fields[:1]
    shared, one = materialize(df.select(*[F.col(quoted(c)) for c in fields])), None
    for name, stages in spec.items():
        found = aggregate(shared, stages, tables)
        rows = found.select(F.struct(F.monotonically_increasing_id().alias("place"), F.struct(*[F.col(quoted(c)) for c in found.columns]).alias("value")).alias("row"))
        part = rows.agg(F.transform(F.array_sort(F.collect_list("row"), _by_place), lambda x: x["value"]).alias(name)).withColumn("__one", F.lit(1))
        one = part if one is None else one.join(part, "__one")
    return one.select(*[F.col(quoted(name)) for name in spec])


def _merge(df, spec, tables):
    """Merge the documents, in the order of a ``$sort`` before, into a stored collection; gives that collection."""
    spec = {"into": spec} if isinstance(spec, str) else spec
    if set(spec) - {"into", "on", "whenMatched", "whenNotMatched"} or not isinstance(tables.get(spec.get("into")), str):
        raise ValueError("$merge needs the name of a collection in parts, given as a folder")
    if PLACE not in df.columns:  # any order will do
        df = df.withColumn(PLACE, F.lit(0))
    return merge_into(df, tables[spec["into"]], [PLACE], spec.get("on", "_id"), spec.get("whenMatched", "merge"), spec.get("whenNotMatched", "insert"))


STAGES = {
    "$match": _match,
    "$group": _group,
    "$project": _project,
    "$addFields": _add_fields,
    "$set": _add_fields,
    "$unset": _unset,
    "$sort": _sort,
    "$skip": _skip,
    "$limit": _limit,
    "$count": _count,
    "$unwind": _unwind,
    "$lookup": _lookup,
    "$sortByCount": _sort_by_count,
    "$replaceRoot": _replace_root,
    "$replaceWith": _replace_root,
    "$merge": _merge,
    "$bucket": _bucket,
    "$bucketAuto": _bucket_auto,
    "$facet": _facet,
    "$unionWith": _union_with,
    "$densify": lambda df, spec, tables: densify(df, spec),
    "$fill": lambda df, spec, tables: fill(df, spec),
    "$setWindowFields": lambda df, spec, tables: set_window_fields(df, spec),
}
