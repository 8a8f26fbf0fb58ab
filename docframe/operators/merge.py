"""Merge a change feed of inserts, field updates and deletes into a collection.

Per document, changes take effect in (``changed_at``, ``change_id``) order:
an insert creates a missing document and is rejected if it exists; a set
replaces each non-null given field of an existing document and is rejected
otherwise (never upserting); a delete removes an existing document and is
rejected otherwise. Repeated deliveries of a change id count once.

The final state follows from a few per-document aggregates rather than from
replaying changes one by one:

* after any delete the document is absent, so only the last delete matters;
* the document's last incarnation starts at the first insert after that
  delete, or at the stored document when there is no delete;
* each field then holds the last non-null value set after that start.

All three are ``min``/``max`` aggregates combined map-side, so a document hit
by a huge number of changes never lands in one task as a whole. The stored
collection is only probed with the touched keys: when those are bounded they
are broadcast and the collection is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docframe.functions.fields import quoted
from docframe.operators.joins import bounded_broadcast
from docframe.operators.mutations import SALE_FIELDS
from docframe.session import materialize


def dedupe_changes(changes: DataFrame, change_id: str = "change_id") -> DataFrame:
    """One row per change id (a repeated delivery repeats the whole row)."""
    return changes.dropDuplicates([change_id])


def summarize_changes(changes: DataFrame, fields: list[str] = SALE_FIELDS, target: str = "target_id",
                      change_id: str = "change_id", time_col: str = "changed_at", op_col: str = "op",
                      dedupe: bool = True) -> DataFrame:
    """One row per touched key: last delete, first insert after it, last value set per field."""
    # The feed feeds two branches below; store it once after removing repeats.
    ch = materialize(dedupe_changes(changes, change_id)) if dedupe else changes
    ch = ch.withColumn("__pos", F.struct(F.col(time_col), F.col(change_id)))
    op = F.col(op_col)
    last_delete = ch.where(op == "delete").groupBy(target).agg(F.max("__pos").alias("__d"))
    with_delete = ch.join(bounded_broadcast(last_delete), target, "left")
    after_delete = F.col("__d").isNull() | (F.col("__pos") > F.col("__d"))
    return with_delete.groupBy(target).agg(
        F.max("__d").alias("__d"),
        F.min(F.when((op == "insert") & after_delete,
                     F.struct(F.col("__pos").alias("pos"), *[F.col(quoted(f)) for f in fields]))).alias("__ins"),
        *[F.max(F.when((op == "set") & F.col(quoted(f)).isNotNull(),
                       F.struct(F.col("__pos").alias("pos"), F.col(quoted(f)).alias("value")))).alias(f"__set_{f}")
          for f in fields],
    )


def _resolve(stored: bool, fields: list[str]):
    """Columns of the merged document for a touched key (doc fields may be absent)."""
    use_doc = F.col("__d").isNull() & F.col("__exists")
    present = use_doc | F.col("__ins").isNotNull()
    start = F.when(~use_doc, F.col("__ins").getField("pos"))
    out = {}
    for f in fields:
        base = F.when(use_doc, F.col(quoted(f))).otherwise(F.col("__ins").getField(f)) if stored \
            else F.col("__ins").getField(f)
        upd = F.col(f"__set_{f}")
        later = upd.isNotNull() & (start.isNull() | (upd.getField("pos") > start))
        out[f] = F.when(later, upd.getField("value")).otherwise(base)
    return present, out


def merge_changes(docs: DataFrame, changes: DataFrame, key: str = "_id", fields: list[str] = SALE_FIELDS,
                  target: str = "target_id", change_id: str = "change_id", time_col: str = "changed_at",
                  op_col: str = "op", dedupe: bool = True) -> DataFrame:
    """The collection after applying ``changes`` (see the module notes).

    Pass ``dedupe=False`` when the changes already hold one row per change id.
    The per-key summary is stored once in the checkpoint folder; the stored
    collection is then read in one pass, joined to the (size-checked,
    broadcast) summary, plus one pass over its keys to find new documents.
    """
    summary = materialize(summarize_changes(changes, fields, target, change_id, time_col, op_col, dedupe))
    small = bounded_broadcast(summary)
    touched = F.col(target).isNotNull()
    joined = docs.join(small, F.col(quoted(key)) == F.col(target), "left").withColumn("__exists", F.lit(True))
    present, values = _resolve(True, fields)
    kept = joined.where(~touched | present).select(
        *[(F.when(touched, values[c]).otherwise(F.col(quoted(c))) if c in values else F.col(quoted(c))).alias(c)
          for c in docs.columns])
    keys = small.select(F.col(target).alias(key))
    stored = docs.select(quoted(key)).join(keys, key, "inner").select(F.col(key).alias(target))
    new_keys = summary.join(stored, target, "left_anti").withColumn("__exists", F.lit(False))
    present_new, values_new = _resolve(False, fields)
    created = new_keys.where(present_new).select(
        *[(values_new[c] if c in values_new else
           (F.col(target) if c == key else F.lit(None).cast(docs.schema[c].dataType))).alias(c)
          for c in docs.columns])
    return kept.unionByName(created)


def rejected_changes(docs: DataFrame, changes: DataFrame, key: str = "_id", target: str = "target_id",
                     change_id: str = "change_id", time_col: str = "changed_at", op_col: str = "op",
                     dedupe: bool = True, bucket_seconds: int = 3600) -> DataFrame:
    """Changes that had no effect, with the reason.

    Whether a document exists just before a change depends only on the last
    insert or delete before it (or on the stored collection when there is
    none). That is found in two levels, so no document's whole history lands
    in one task: a window over each (document, time bucket) finds the last
    insert or delete earlier in the same bucket, and a carry-in from earlier
    buckets comes from a small table with one row per (document, bucket).
    """
    ch = materialize(dedupe_changes(changes, change_id)) if dedupe else changes
    op = F.col(op_col)
    is_existence = op.isin("insert", "delete")
    ch = (ch.withColumn("__pos", F.struct(F.col(time_col), F.col(change_id)))
            .withColumn("__bucket", F.floor(F.unix_micros(F.col(time_col).cast("timestamp"))
                                            / F.lit(bucket_seconds * 1_000_000))))
    last_in_bucket = ch.where(is_existence).groupBy(target, "__bucket").agg(
        F.max(F.struct(F.col("__pos").alias("pos"), op.alias("op"))).alias("__last"))
    buckets = ch.select(target, "__bucket").distinct().join(last_in_bucket, [target, "__bucket"], "left")
    earlier = Window.partitionBy(target).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(target, "__bucket", F.max("__last").over(earlier).alias("__carry"))

    keys = ch.select(F.col(target).alias(key)).distinct()
    stored = docs.select(quoted(key)).join(bounded_broadcast(keys), key, "inner")
    ch = (ch.join(carry, [target, "__bucket"], "left")
            .join(stored.select(F.col(key).alias(target), F.lit(True).alias("__stored")), target, "left"))
    before = (Window.partitionBy(target, "__bucket").orderBy("__pos")
              .rowsBetween(Window.unboundedPreceding, -1))
    within = F.max(F.when(is_existence, F.struct(F.col("__pos").alias("pos"), op.alias("op")))).over(before)
    previous = F.coalesce(within, F.col("__carry"))
    exists_before = F.when(previous.isNull(), F.coalesce(F.col("__stored"), F.lit(False))) \
        .otherwise(previous.getField("op") == "insert")
    reason = (F.when((op == "insert") & exists_before, F.lit("insert: document exists"))
              .when((op == "set") & ~exists_before, F.lit("set: no such document"))
              .when((op == "delete") & ~exists_before, F.lit("delete: no such document"))
              .when(~op.isin("insert", "set", "delete"), F.lit("unknown op")))
    return (ch.withColumn("reason", reason).where(F.col("reason").isNotNull())
              .drop("__stored", "__carry", "__pos", "__bucket"))
