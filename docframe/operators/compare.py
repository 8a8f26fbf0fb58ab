"""Differences between two states of a collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docframe.functions.fields import quoted


def differences(old: DataFrame, new: DataFrame, fields: list[str], key: str = "_id") -> DataFrame:
    """``(key, difference, fields)`` for every document that was ``added``, ``removed`` or ``changed``.

    ``fields`` lists, in the given order, those that differ in a changed document;
    values are compared exactly and null equals null. Keys are unique in both states.
    """
    state = lambda df: df.select(F.col(quoted(key)).alias("key"), F.struct(*[F.col(quoted(f)) for f in fields]).alias("doc"))
    both = state(old).alias("old").join(state(new).alias("new"), F.col("old.key") == F.col("new.key"), "full")
    before, after = F.col("old.doc"), F.col("new.doc")
    kind = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("changed")
    differing = F.filter(F.array(*[F.when(~before[f].eqNullSafe(after[f]), F.lit(f)) for f in fields]), lambda f: f.isNotNull())
    return both.where(~before.eqNullSafe(after)).select(
        F.coalesce("old.key", "new.key").alias(key), kind.alias("difference"),
        F.when(kind == "changed", differing).otherwise(F.array().cast("array<string>")).alias("fields"))
