"""Running totals over groups of any size.

A Spark window needs all rows of a group in one task. Here the rows are dealt
out by range of (group, order) instead, so a large group spans many tasks.
Each task's totals are carried over to the tasks behind it; the windows then
only run inside one task's share of a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docframe.functions.fields import quoted
from docframe.session import materialize

SHARE = "__share"  # number of the range that a row was dealt to
FOLDS = {
    "sum": (F.sum, lambda a, b: F.when(a.isNull(), b).otherwise(a + F.coalesce(b, F.lit(0)))),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def dealt(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows`` stored once, sorted ranges of (``keys``, ``order``) in tasks of about equal size.

    ``order`` must tell the rows of a group apart. The ranges stay valid for
    every column added later.
    """
    columns = [F.col(quoted(c)) for c in [*keys, *order]]
    return materialize(rows.repartitionByRange(*columns)).withColumn(SHARE, F.spark_partition_id())


def running(rows: DataFrame, keys: list[str], order: list[str], values: dict[str, tuple[str, Column]],
            current: bool = True) -> DataFrame:
    """``rows`` (from ``dealt``) with a running value for each name: ``("sum" | "max" | "min", column)``.

    It covers the rows of the same group before this one and, if ``current``,
    this one too; nulls are skipped, and nothing but nulls gives null. To find
    the last value so far, take the ``max`` of a struct of order and value.

    At most one group crosses the border between two ranges, so there are no
    more totals to carry than ranges, and they are broadcast.
    """
    named = rows.withColumns({f"__{name}": value for name, (_, value) in values.items()})
    folds = {name: FOLDS[how] for name, (how, _) in values.items()}
    group = [F.col(quoted(k)) for k in keys]
    earlier = Window.partitionBy(*group).orderBy(SHARE).rowsBetween(Window.unboundedPreceding, -1)
    shares = named.groupBy(*group, SHARE).agg(*[fold(f"__{name}").alias(name) for name, (fold, _) in folds.items()])
    carried = shares.select(*[c.alias(f"__group_of{i}") for i, c in enumerate(group)], F.col(SHARE).alias("__share_of"),
                            F.count(F.lit(1)).over(earlier).alias("__before"),
                            *[fold(name).over(earlier).alias(f"__carried_{name}") for name, (fold, _) in folds.items()])
    same = reduce(lambda a, b: a & b, [c.eqNullSafe(F.col(f"__group_of{i}")) for i, c in enumerate(group)], F.col(SHARE) == F.col("__share_of"))
    joined = named.join(F.broadcast(carried.where("__before > 0")), same, "left")
    here = (Window.partitionBy(*group, SHARE).orderBy(*[F.col(quoted(c)) for c in order])
            .rowsBetween(Window.unboundedPreceding, 0 if current else -1))
    return joined.select(*[F.col(quoted(c)) for c in rows.columns if c not in values],
                         *[both(F.col(f"__carried_{name}"), fold(f"__{name}").over(here)).alias(name) for name, (fold, both) in folds.items()])
