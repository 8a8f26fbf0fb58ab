"""The documents that can come first or last in their group, found without sorting the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.operators.joins import bounded_broadcast
from docframe.session import materialize

# Up to so many documents are sorted as they are, which a task can hold.
FEW_ROWS = 1_000_000
LEAD = "__lead"


def lead_number(col: Column, dtype: T.DataType) -> Column | None:
    """A number that never falls as ``col`` rises, null being lowest; None for types without one.

    Texts give their first eight bytes, so longer ones can share a number.
    """
    if dtype == T.StringType():
        digits = F.rpad(F.hex(F.substring(col, 1, 8)), 16, "0")
        # Read as a signed number, whose sign bit is turned to keep the order of the bytes.
        return F.coalesce(F.conv(digits, 16, -10).cast("long").bitwiseXOR(F.lit(-2**63)), F.lit(-2**63))
    if isinstance(dtype, T.DateType):
        col = F.unix_date(col)
    elif not isinstance(dtype, (T.NumericType, T.TimestampType)):
        return None
    return F.coalesce(col.cast("double"), F.lit(float("-inf")))


def ends_of_groups(df: DataFrame, keys: list[Column], lead: Column | None) -> DataFrame:
    """``df`` without documents that lie between the smallest and the largest ``lead`` of their group.

    Spark finds the first and last document of a group by sorting each task's
    whole share. Smallest and largest numbers need no sort, and leave few
    documents for it. ``df`` is read twice, so it must give the same rows
    each time. It is returned as it is if it is small or its groups are.
    """
    if lead is None:
        return df
    led = df.select("*", lead.alias(LEAD))
    named = [key.alias(f"__of{i}") for i, key in enumerate(keys)]
    ends = materialize(led.groupBy(*named).agg(F.min(LEAD).alias("__low"), F.max(LEAD).alias("__high"), F.count(F.lit(1)).alias("__n")))
    groups, rows = ends.agg(F.count(F.lit(1)), F.coalesce(F.sum("__n"), F.lit(0))).first()
    if rows <= FEW_ROWS or rows < 4 * groups:
        return df
    at_end = (F.col(LEAD) <= F.col("__low")) | (F.col(LEAD) >= F.col("__high"))
    for i, key in enumerate(keys):
        at_end = key.eqNullSafe(F.col(f"__of{i}")) & at_end
    return led.join(bounded_broadcast(ends.drop("__n")), at_end, "left_semi").drop(LEAD)
