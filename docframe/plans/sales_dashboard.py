"""Dashboard jobs: several answers over all sales at once, and classes of equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docframe.operators.stages import aggregate
from docframe.sources.tables import read_table

SALES_FACETS = [{"$facet": {
    "departments": [{"$group": {"_id": "$Department", "TotalSaleNo": {"$sum": "$SaleNo"}, "Count": {"$sum": 1}}}, {"$sort": {"Count": -1, "_id": 1}}],
    "sizes": [{"$bucket": {"groupBy": "$SaleNo", "boundaries": [0, 10, 20, 30, 50, 100], "default": -1}}],
    "top_reps": [{"$match": {"ID": {"$ne": None}}}, {"$group": {"_id": "$ID", "TotalSaleNo": {"$sum": "$SaleNo"}}},
                 {"$sort": {"TotalSaleNo": -1, "_id": 1}}, {"$limit": 5}]}}]

SALES_FACETS_SQL = (
    "WITH d AS (SELECT Department AS _id, CAST(coalesce(sum(SaleNo), 0) AS BIGINT) AS TotalSaleNo, count(*) AS Count FROM sale_docs GROUP BY 1), "
    "s AS (SELECT CASE WHEN SaleNo >= 100 OR SaleNo < 0 OR SaleNo IS NULL THEN -1 WHEN SaleNo >= 50 THEN 50 WHEN SaleNo >= 30 THEN 30 "
    "WHEN SaleNo >= 20 THEN 20 WHEN SaleNo >= 10 THEN 10 ELSE 0 END AS _id, count(*) AS count FROM sale_docs GROUP BY 1), "
    "r AS (SELECT ID AS _id, CAST(coalesce(sum(SaleNo), 0) AS BIGINT) AS TotalSaleNo FROM sale_docs WHERE ID IS NOT NULL GROUP BY 1 "
    "ORDER BY TotalSaleNo DESC, _id LIMIT 5) "
    "SELECT coalesce((SELECT list(d ORDER BY Count DESC, _id NULLS FIRST) FROM d), []) AS departments, "
    "coalesce((SELECT list(s ORDER BY _id) FROM s), []) AS sizes, coalesce((SELECT list(r ORDER BY TotalSaleNo DESC, _id) FROM r), []) AS top_reps")


def sales_facets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Departments, size classes of sales and the best salespeople, in one document."""
    return aggregate(read_table(spark, sf_dir, "sale_docs"), SALES_FACETS)


def unit_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten classes of about equally many documents by units."""
    return aggregate(read_table(spark, sf_dir, "sale_docs"), [{"$bucketAuto": {"groupBy": "$SaleNo", "buckets": 10}}])
