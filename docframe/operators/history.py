"""Every version that documents have had, from the stored collection and a change feed.

Changes take effect as in ``docframe.operators.merge``. Whether a document
exists before a change follows from the last insert or delete before it; a
version's field holds the last value given to it since the document came into
being. Both are running values over a document's changes, which are spread over
tasks (``docframe.operators.running``), so a document may change any number of
times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docframe.functions.fields import quoted
from docframe.operators.joins import bounded_broadcast
from docframe.operators.merge import dedupe_changes
from docframe.operators.mutations import SALE_FIELDS
from docframe.operators.running import dealt, running
from docframe.session import materialize


def versions(docs: DataFrame, changes: DataFrame, key: str = "_id", fields: list[str] = SALE_FIELDS, target: str = "target_id",
             change_id: str = "change_id", time_col: str = "changed_at", op_col: str = "op") -> DataFrame:
    """``(key, version, valid_from, valid_to, *fields)``: one row per version of every document.

    Versions count from 1 per key and go on after a deletion. A stored document
    is version 1 with a null ``valid_from``; the version that stands has a null
    ``valid_to``. An insert, or a set even without new values, starts a version;
    changes without effect leave none. ``docs`` must have unique keys. Documents
    that no change names are never shuffled.
    """
    named, never = [F.col(quoted(f)) for f in fields], F.lit(None).cast(changes.schema[time_col].dataType)
    feed = dedupe_changes(changes, change_id).select(
        F.col(target).alias("key"), F.col(op_col).alias("op"), F.col(time_col).alias("at"), F.col(change_id).alias("id"),
        F.struct(*named).alias("given"))
    feed, order = dealt(feed, ["key"], ["at", "id"]), ["at", "id"]
    touched = bounded_broadcast(feed.select("key").distinct())
    stored = materialize(docs.join(touched, docs[quoted(key)] == touched["key"], "left_semi")
                         .select(F.col(quoted(key)).alias("key"), F.struct(*named).alias("stored")))
    place = F.struct("at", "id")
    known = running(feed, ["key"], order, {"last": ("max", F.when(F.col("op").isin("insert", "delete"), F.struct(place.alias("place"), "op")))}, current=False)
    known = known.join(bounded_broadcast(stored), "key", "left")
    existed = F.when(F.col("last").isNull(), F.col("stored").isNotNull()).otherwise(F.col("last.op") == "insert")
    op = F.col("op")
    effective = known.where(F.when(op == "insert", ~existed).otherwise(op.isin("set", "delete") & existed))

    starts = op != "delete"
    value = lambda f: F.when((op == "insert") | (op == "set") & F.col("given")[f].isNotNull(),
                             F.struct(place.alias("place"), F.col("given")[f].alias("value")))
    followed = running(effective, ["key"], order, {
        "started": ("sum", starts.cast("int")), **{f"last_{i}": ("max", value(f)) for i, f in enumerate(fields)}})
    version = (F.col("started") + F.col("stored").isNotNull().cast("int")).cast("int")
    state = F.struct(F.col("at").alias("valid_from"), *[
        F.when(F.col(f"last_{i}").isNull(), F.col("stored")[f]).otherwise(F.col(f"last_{i}.value")).alias(f) for i, f in enumerate(fields)])
    events = F.array(F.when(starts, F.struct(version.alias("version"), state.alias("state"), never.alias("valid_to"))),
                     F.when(op != "insert", F.struct((version - starts.cast("int")).alias("version"), F.lit(None).cast(_type(state, followed)).alias("state"),
                                                     F.col("at").alias("valid_to"))))
    found = materialize(followed.select("key", F.explode(events).alias("e")).where("e is not null")
                        .groupBy("key", "e.version").agg(F.max("e.state").alias("state"), F.max("e.valid_to").alias("valid_to")))

    # Version 1 of a stored document has only an end here.
    ended = found.where("version = 1 and state is null").select(F.col("key").alias("ended_key"), F.col("valid_to").alias("ended_at"))
    first = docs.join(bounded_broadcast(ended), docs[quoted(key)] == F.col("ended_key"), "left").select(
        F.col(quoted(key)).alias(key), F.lit(1).alias("version"), never.alias("valid_from"),
        F.col("ended_at").alias("valid_to"), *[F.col(quoted(f)) for f in fields])
    return first.unionByName(found.where("state is not null").select(
        F.col("key").alias(key), "version", "state.valid_from", "valid_to", *[F.col("state")[f].alias(f) for f in fields]))


def _type(column, df: DataFrame):
    return df.select(column.alias("c")).schema["c"].dataType
