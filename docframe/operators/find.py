"""Find: filter documents, then project fields (the filter may use dropped fields)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docframe.operators.stages import aggregate


def find(df: DataFrame, filter_doc=None, fields: dict | None = None) -> DataFrame:
    """Documents matching ``filter_doc``, projected by ``fields`` when given."""
    stages: list[dict] = [{"$match": filter_doc or {}}]
    if fields:
        stages.append({"$project": fields})
    return aggregate(df, stages)


def preview(df: DataFrame, n: int = 30, order_by: str = "_id") -> DataFrame:
    """The first ``n`` documents in ``order_by`` order (a top-k, not a full sort)."""
    return aggregate(df, [{"$sort": {order_by: 1}}, {"$limit": n}])
