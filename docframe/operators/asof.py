"""As-of joins: each row with the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docframe.functions.fields import quoted
from docframe.operators.running import dealt, running


def latest_before(rows: DataFrame, events: DataFrame, at: str, event_at: str, tie: str, keys: list[str] | None = None, name: str = "event") -> DataFrame:
    """``rows`` with a struct ``name``: the row of ``events`` with the latest ``event_at`` up to and including ``at``.

    Of events at the same time the one with the largest ``tie`` counts. With
    ``keys``, columns of both tables, events count for rows with equal keys,
    null being a value. Rows without such an event, or without a time, have a null.

    Both tables are sorted by time together and the last event is carried
    along, so neither a busy key nor a join without keys fills one task.
    """
    keys = keys or []
    group = [F.col(quoted(k)).alias(f"__key{i}") for i, k in enumerate(keys)]
    row, event = (F.struct(*[F.col(quoted(c)) for c in df.columns]) for df in (rows, events))
    both = events.where(F.col(quoted(event_at)).isNotNull()).select(
        *group, F.col(quoted(event_at)).alias("__at"), F.lit(0).alias("__side"), F.struct(F.col(quoted(tie)).alias("tie"), event.alias("event")).alias("__event")
    ).unionByName(rows.select(*group, F.col(quoted(at)).alias("__at"), F.lit(1).alias("__side"), row.alias("__row")), allowMissingColumns=True)
    order, names = ["__at", "__side"], [f"__key{i}" for i in range(len(keys))]
    last = F.when(F.col("__side") == 0, F.struct("__at", F.col("__event.tie").alias("tie"), F.col("__event.event").alias("event")))
    found = running(dealt(both, names, order), names, order, {"__last": ("max", last)})
    return found.where("__side = 1").select("__row.*", F.col("__last.event").alias(name))
