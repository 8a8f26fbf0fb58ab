"""Inserts, updates and deletes as bulk DataFrame transformations.

A document store changes documents in place; here each mutation maps a
collection DataFrame to the collection after the change, which a job then
writes to a new location (see ``docframe.sources.collection``). "First match"
means the matching document with the smallest key, so results are
deterministic. Every operator keeps the input's schema and column order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docframe.functions.fields import check_new_name, field_type, quoted
from docframe.functions.filters import holds, literal_fits, to_predicate
from docframe.operators.joins import bounded_broadcast
from docframe.session import materialize

SALE_FIELDS = ["ID", "Name", "Department", "SaleNo", "Date"]


def _set_columns(df: DataFrame, pred: Column, values: dict) -> DataFrame:
    """Apply all ``$set`` assignments in one projection, so each sees the old row."""
    if "_id" in values:
        raise ValueError("the _id of a document cannot be changed")
    schema = df.schema
    hit = holds(pred)
    top: dict[str, Column] = {}
    for path, value in values.items():
        dtype = field_type(schema, path)
        if dtype is not None and not literal_fits(dtype, value):
            raise ValueError(f"value {value!r} does not fit field {path!r} of type {dtype.simpleString()}")
        head, _, rest = path.partition(".")
        if rest:
            base = top.get(head, F.col(quoted(head)))
            top[head] = F.when(hit, base.withField(rest, F.lit(value))).otherwise(base)
        else:
            check_new_name(schema, head)
            old = F.col(quoted(head)) if dtype is not None else F.lit(None)
            new = F.lit(value).cast(dtype) if dtype is not None else F.lit(value)
            top[head] = F.when(hit, new).otherwise(old)
    return df.withColumns(top)


def update_many(df: DataFrame, filter_doc, values: dict) -> DataFrame:
    """``$set`` ``values`` on every matching document; never inserts."""
    return _set_columns(df, to_predicate(filter_doc, df.schema), values)


def first_match_key(df: DataFrame, filter_doc, key: str = "_id") -> Column:
    """Scalar subquery: the smallest ``key`` among matching documents (NULL if none)."""
    return df.where(to_predicate(filter_doc, df.schema)).agg(F.min(F.col(quoted(key)))).scalar()


def update_one(df: DataFrame, filter_doc, values: dict, key: str = "_id") -> DataFrame:
    """``$set`` ``values`` on the first matching document only."""
    return _set_columns(df, F.col(quoted(key)) == first_match_key(df, filter_doc, key), values)


def delete_one(df: DataFrame, filter_doc, key: str = "_id") -> tuple[DataFrame, DataFrame]:
    """Remove the first matching document; returns (collection after, removed row)."""
    first = first_match_key(df, filter_doc, key)
    col = F.col(quoted(key))
    return df.where(~col.eqNullSafe(first)), df.where(col == first)


def delete_all(df: DataFrame) -> DataFrame:
    """No documents, same schema."""
    return df.where(F.lit(False))


def insert_documents(df: DataFrame, batch: DataFrame, key: str = "_id") -> tuple[DataFrame, DataFrame]:
    """Add ``batch`` to ``df``, refusing rows whose key exists or repeats in the batch.

    Returns (collection after, refused rows with a ``reason`` column). The
    stored collection is only probed with the batch's keys: a bounded batch is
    broadcast and the collection streams past it without being shuffled.
    """
    k = quoted(key)
    batch = batch.select(*[F.col(quoted(c)) for c in df.columns])
    per_key = materialize(batch.groupBy(F.col(k)).agg(F.count(F.lit(1)).alias("__n")))  # checked for size, then joined twice
    existing = df.select(F.col(k)).join(bounded_broadcast(per_key.select(k)), key, "inner").withColumn("__exists", F.lit(True))
    checked = (batch.join(per_key, key, "left").join(existing, key, "left")
               .withColumn("reason", F.when(F.col("__exists"), F.lit("_id already exists"))
                                      .when(F.col("__n") > 1, F.lit("_id repeated within the batch"))))
    accepted = checked.where(F.col("reason").isNull()).select(*[F.col(quoted(c)) for c in df.columns])
    refused = checked.where(F.col("reason").isNotNull()).select(*[F.col(quoted(c)) for c in df.columns], "reason")
    return df.unionByName(accepted), refused


def dedupe_copies(df: DataFrame, fields: list[str] = SALE_FIELDS, key: str = "_id") -> DataFrame:
    """Keep one document of each set agreeing on ``fields`` (nulls equal): the smallest key.

    The minimum is combined map-side, so a set of many copies collapses
    before the shuffle.
    """
    others = [c for c in df.columns if c not in fields and c != key]
    groups = df.groupBy(*[F.col(quoted(f)) for f in fields])
    cols = {f: F.col(quoted(f)) for f in fields}
    if not others:
        # The key alone is the cheaper minimum when nothing else has to follow it.
        kept = groups.agg(F.min(F.col(quoted(key))).alias(key))
        cols[key] = F.col(quoted(key))
    else:
        kept = groups.agg(F.min(F.struct(F.col(quoted(key)), *[F.col(quoted(c)) for c in others])).alias("__kept"))
        cols[key] = F.col("__kept").getField(key)
        for c in others:
            cols[c] = F.col("__kept").getField(c)
    return kept.select(*[cols[c].alias(c) for c in df.columns])


def insert_one(df: DataFrame, document: dict, key: str = "_id") -> DataFrame:
    """Add one document; raises ValueError when its key already exists.

    Fields the collection does not have are refused; missing fields are NULL.
    The existence check is one small job that reads only the key column.
    """
    unknown = set(document) - set(df.columns)
    if unknown:
        raise ValueError(f"unknown fields {sorted(unknown)}")
    if key not in document or document[key] is None:
        raise ValueError(f"the document needs a {key}")
    if df.where(F.col(quoted(key)) == F.lit(document[key])).limit(1).count():
        raise ValueError(f"a document with {key} {document[key]!r} already exists")
    row = df.sparkSession.createDataFrame([tuple(document.get(c) for c in df.columns)], df.schema)
    return df.unionByName(row)
