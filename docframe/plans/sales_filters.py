"""Filters, finds and projections over the stored sales collection (``sale_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.functions.dates import month_of_date
from docframe.operators.find import find, preview
from docframe.operators.stages import aggregate
from docframe.sources.tables import read_table

DOCS = "sale_docs"
ALL = "SELECT * FROM sale_docs"


def _docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, DOCS)


def _matching(spark: SparkSession, sf_dir: str, filter_doc) -> DataFrame:
    return find(_docs(spark, sf_dir), filter_doc)


# The busiest salesperson's documents.
FILTER_EQ = {"ID": 7}
FILTER_EQ_SQL = ALL + " WHERE ID = 7"


def filter_eq(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of salesperson 7 (``{ID: 7}``); a null ID never matches."""
    return _matching(spark, sf_dir, FILTER_EQ)


FILTER_NE = {"ID": {"$ne": 1}}
FILTER_NE_SQL = ALL + " WHERE ID IS DISTINCT FROM 1"


def filter_ne(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents whose salesperson is not 1, documents without one included."""
    return _matching(spark, sf_dir, FILTER_NE)


FILTER_GT = {"SaleNo": {"$gt": 30}}
FILTER_GT_SQL = ALL + " WHERE SaleNo > 30"


def filter_gt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with more than 30 units."""
    return _matching(spark, sf_dir, FILTER_GT)


FILTER_GTE = {"SaleNo": {"$gte": 10}}
FILTER_GTE_SQL = ALL + " WHERE SaleNo >= 10"


def filter_gte(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with at least 10 units."""
    return _matching(spark, sf_dir, FILTER_GTE)


FILTER_LT = {"ID": {"$lt": 2}}
FILTER_LT_SQL = ALL + " WHERE ID < 2"


def filter_lt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of salespeople numbered below 2."""
    return _matching(spark, sf_dir, FILTER_LT)


FILTER_RANGE = {"SaleNo": {"$gt": 20, "$lt": 40}}
FILTER_RANGE_SQL = ALL + " WHERE SaleNo > 20 AND SaleNo < 40"


def filter_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with strictly between 20 and 40 units (both bounds open)."""
    return _matching(spark, sf_dir, FILTER_RANGE)


FILTER_AND = {"$and": [{"ID": 2}, {"SaleNo": {"$gt": 30}}]}
FILTER_AND_SQL = ALL + " WHERE ID = 2 AND SaleNo > 30"


def filter_and(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of salesperson 2 with more than 30 units."""
    return _matching(spark, sf_dir, FILTER_AND)


FILTER_OR = {"$or": [{"SaleNo": {"$gt": 20, "$lt": 40}}, {"Name": {"$eq": "Kalo Renvo"}}]}
FILTER_OR_SQL = ALL + " WHERE (SaleNo > 20 AND SaleNo < 40) OR Name = 'Kalo Renvo'"


def filter_or(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mid-range sales, or any sale by the salesperson named exactly "Kalo Renvo"."""
    return _matching(spark, sf_dir, FILTER_OR)


FILTER_EXPR = {"$expr": {"$gt": ["$SaleNo", "$ID"]}}
FILTER_EXPR_SQL = ALL + " WHERE SaleNo > ID OR (SaleNo IS NOT NULL AND ID IS NULL)"


def filter_expr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents whose units exceed their salesperson number (null orders lowest)."""
    return _matching(spark, sf_dir, FILTER_EXPR)


FILTER_MEMBERSHIP = {"Department": {"$in": ["toys", "books"]}, "SaleNo": {"$lte": 5}}
FILTER_MEMBERSHIP_SQL = ALL + " WHERE Department IN ('toys', 'books') AND SaleNo <= 5"


def filter_membership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales of at most 5 units in the toys or books departments (exact text)."""
    return _matching(spark, sf_dir, FILTER_MEMBERSHIP)


FILTER_NOT_IN = {"Department": {"$nin": ["grocery", "home goods"]}}
FILTER_NOT_IN_SQL = ALL + " WHERE Department IS NULL OR Department NOT IN ('grocery', 'home goods')"


def filter_not_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales outside grocery and home goods, sales without a department included."""
    return _matching(spark, sf_dir, FILTER_NOT_IN)


FILTER_NEGATION = {"$nor": [{"SaleNo": {"$gt": 20}}, {"ID": 7}]}
FILTER_NEGATION_SQL = ALL + " WHERE NOT coalesce(SaleNo > 20, false) AND NOT coalesce(ID = 7, false)"


def filter_negation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with neither more than 20 units nor salesperson 7."""
    return _matching(spark, sf_dir, FILTER_NEGATION)


MATCH_STAGE = [{"$match": {"Department": "home goods"}}]
MATCH_STAGE_SQL = ALL + " WHERE Department = 'home goods'"


def match_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The home goods department's documents, text compared exactly."""
    return aggregate(_docs(spark, sf_dir), MATCH_STAGE)


FIND_FILTER = {"SaleNo": {"$gte": 10, "$lt": 45}, "ID": {"$gt": 3}}
FIND_FIELDS = {"ID": 1, "Name": 1, "SaleNo": 1, "_id": 0}
FIND_SQL = "SELECT ID, Name, SaleNo FROM sale_docs WHERE SaleNo >= 10 AND SaleNo < 45 AND ID > 3"


def find_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """10 to under 45 units from salespeople above 3, returning ID, Name and SaleNo."""
    return find(_docs(spark, sf_dir), FIND_FILTER, FIND_FIELDS)


PROJECT_FIELDS_SQL = "SELECT ID, Name, SaleNo FROM sale_docs"


def project_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document reduced to salesperson, name and units, without its id."""
    return find(_docs(spark, sf_dir), {}, FIND_FIELDS)


PROJECT_DERIVE_SQL = ("SELECT _id, substr(Date, 5, 2) AS k, {'SaleNo': SaleNo, 'n': 1::INTEGER} AS v "
                      "FROM sale_docs")


def project_derive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document as a month key and the pair (units, 1), ready to be reduced by month."""
    docs = _docs(spark, sf_dir)
    return docs.select("_id", month_of_date("Date").alias("k"),
                       F.struct(F.col("SaleNo"), F.lit(1).alias("n")).alias("v"))


RENAME_COLUMNS_SQL = "SELECT _id, substr(Date, 5, 2) AS Month, SaleNo FROM sale_docs"


def rename_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Month and units of every document, named Month and SaleNo by position."""
    docs = _docs(spark, sf_dir)
    return docs.select("_id", month_of_date("Date"), "SaleNo").toDF("_id", "Month", "SaleNo")


SUBSTR_SQL = "SELECT _id, coalesce(substr(Date, 5, 2), '') AS part FROM sale_docs"


def substr_part(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two characters of Date from 0-based position 4 ("" for a null Date)."""
    return aggregate(_docs(spark, sf_dir), [{"$project": {"_id": 1, "part": {"$substr": ["$Date", 4, 2]}}}])


MONTH_OF_DATE_SQL = "SELECT _id, substr(Date, 5, 2) AS Month FROM sale_docs"


def month_of_date_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The two-character month of each document's yyyyMMdd Date, ignoring the year."""
    return _docs(spark, sf_dir).select("_id", month_of_date("Date").alias("Month"))


BUILD_DOCUMENT_SQL = "SELECT _id, {'Department': Department, 'ID': ID} AS doc FROM sale_docs"


def build_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A nested ``{Department, ID}`` value per document, as a composite group key uses."""
    return aggregate(_docs(spark, sf_dir),
                     [{"$project": {"_id": 1, "doc": {"Department": "$Department", "ID": "$ID"}}}])


PROJECT_COMPUTED_STAGES = [{"$addFields": {"Month": {"$substr": ["$Date", 4, 2]}}}, {"$project": {"Name": 0}}]
PROJECT_COMPUTED_SQL = ("SELECT _id, ID, Department, SaleNo, Date, coalesce(substr(Date, 5, 2), '') AS Month "
                        "FROM sale_docs")


def project_computed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with a computed Month field and without Name."""
    return aggregate(_docs(spark, sf_dir), PROJECT_COMPUTED_STAGES)


EXPR_ARITHMETIC_STAGES = [{"$project": {
    "_id": 1,
    "units": {"$toLong": {"$ifNull": ["$SaleNo", 0]}},
    "returned": {"$cond": [{"$lt": ["$SaleNo", 0]}, {"$subtract": [0, "$SaleNo"]}, 0]},
    "share": {"$divide": [{"$ifNull": ["$SaleNo", 0]}, 100]},
}}]
EXPR_ARITHMETIC_SQL = ("SELECT _id, coalesce(SaleNo, 0)::BIGINT AS units, "
                       "CASE WHEN SaleNo < 0 THEN -SaleNo::BIGINT WHEN SaleNo >= 0 THEN 0::BIGINT END AS returned, "
                       "coalesce(SaleNo, 0) / 100.0 AS share FROM sale_docs")


def expr_arithmetic_cond(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: units with null as 0, units returned (negative sales), and units/100."""
    return aggregate(_docs(spark, sf_dir), EXPR_ARITHMETIC_STAGES)


PREVIEW_SQL = ALL + " ORDER BY _id LIMIT 30"


def preview_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 30 documents with the smallest ids, in id order."""
    return preview(_docs(spark, sf_dir), 30)


SORT_SKIP_LIMIT_STAGES = [{"$sort": {"SaleNo": -1, "_id": 1}}, {"$skip": 10}, {"$limit": 20}]
SORT_SKIP_LIMIT_SQL = ALL + " ORDER BY SaleNo DESC NULLS LAST, _id LIMIT 20 OFFSET 10"


def sort_skip_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Second page of documents by units descending: skip 10, take 20."""
    return aggregate(_docs(spark, sf_dir), SORT_SKIP_LIMIT_STAGES)


FILTER_REGEX_SQL = "SELECT * FROM sale_docs WHERE regexp_matches(Name, '(?i)[^ ] ren')"


def filter_regex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents whose salesperson has a later name that starts with "ren", in any letter case."""
    return find(read_table(spark, sf_dir, DOCS), {"Name": {"$regex": "[^ ] ren", "$options": "i"}})


FILTER_ARRAY_SQL = ("SELECT ID, Name, departments FROM rep_roster WHERE len(departments) = 0 OR "
                    "(list_contains(departments, 'grocery') AND list_contains(departments, 'home goods'))")


def filter_array(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Salespeople who may sell both groceries and home goods, or nothing at all."""
    wanted = {"$or": [{"departments": {"$all": ["grocery", "home goods"]}}, {"departments": {"$size": 0}}]}
    return find(read_table(spark, sf_dir, "rep_roster"), wanted).select("ID", "Name", "departments")
