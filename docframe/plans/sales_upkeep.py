"""Jobs that keep the sales collection in order: archive, repair, outliers, roll-ups, pending corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.functions.dates import is_valid_day, valid_day
from docframe.operators.joins import bounded_broadcast
from docframe.operators.reports import normalize_text
from docframe.operators.stages import aggregate
from docframe.session import new_work_dir
from docframe.sources.collection import write_collection
from docframe.sources.documents import is_json_object
from docframe.sources.tables import read_table, spread

DOCS = "sale_docs"
VALID_DAY_SQL = "(regexp_full_match(Date, '[0-9]{8}') AND Date >= '0001' AND try_strptime(Date, '%Y%m%d') IS NOT NULL)"

ARCHIVE_OLD_SALES_SQL = (
    f"SELECT *, CASE WHEN {VALID_DAY_SQL} AND Date < '20170101' THEN 'archive' ELSE 'collection' END AS place FROM sale_docs"
)


def archive_old_sales(spark: SparkSession, tables_dir: str, cutoff: str = "2017-01-01",
                      archive: str | None = None, remaining: str | None = None) -> DataFrame:
    """Move sales of days before ``cutoff`` from the collection to an archive; returns both with their ``place``.

    ``archive`` and ``remaining`` name new locations for the two parts. Sales
    without a valid day stay in the collection.
    """
    docs = read_table(spark, tables_dir, DOCS)
    old = F.coalesce(valid_day("Date") < F.lit(cutoff).cast("date"), F.lit(False))
    parts = []
    for place, part, path in (("archive", docs.where(old), archive), ("collection", docs.where(~old), remaining)):
        path = path or new_work_dir(spark, place)
        write_collection(part, path)
        parts.append(spark.read.schema(docs.schema).parquet(path).withColumn("place", F.lit(place)))
    return parts[0].unionByName(parts[1])


RESTORE_REP_IDS_SQL = (
    "WITH r AS (SELECT lower(trim(Name, ' ')) AS n, count(*) AS matches, min(ID) AS ID FROM rep_roster WHERE Name IS NOT NULL GROUP BY 1) "
    "SELECT d._id, d.ID AS old_ID, CASE WHEN r.matches = 1 THEN r.ID END AS new_ID, coalesce(r.matches, 0)::BIGINT AS matches "
    "FROM sale_docs d LEFT JOIN r ON lower(trim(d.Name, ' ')) = r.n "
    "WHERE NOT EXISTS (SELECT 1 FROM rep_roster k WHERE k.ID = d.ID)"
)


def restore_rep_ids(spark: SparkSession, tables_dir: str, repaired: str | None = None) -> DataFrame:
    """Find the salesperson of documents with a missing or unknown ``ID`` by name, and write the repaired collection.

    A document is repaired if exactly one roster name equals its own, letter
    case and surrounding spaces aside. Returns one row per broken document;
    the collection goes to ``repaired``, a new location.
    """
    docs, roster = read_table(spark, tables_dir, DOCS), read_table(spark, tables_dir, "rep_roster")
    plain = lambda name: F.lower(F.trim(name))
    known = roster.where("ID IS NOT NULL").select(F.col("ID").alias("__known")).distinct()
    names = (roster.where("Name IS NOT NULL").groupBy(plain(F.col("Name")).alias("__name"))
             .agg(F.count(F.lit(1)).alias("matches"), F.min("ID").alias("__found")))
    checked = (docs.join(bounded_broadcast(known), F.col("ID") == F.col("__known"), "left")
               .join(bounded_broadcast(names), plain(F.col("Name")) == F.col("__name"), "left")
               .withColumn("new_ID", F.when(F.col("__known").isNull() & (F.col("matches") == 1), F.col("__found"))))
    fixed = {"ID": F.coalesce("new_ID", "ID").alias("ID")}
    write_collection(checked.select(*[fixed.get(c, F.col(c)) for c in docs.columns]), repaired or new_work_dir(spark, "repaired"))
    return checked.where(F.col("__known").isNull()).select(
        "_id", F.col("ID").alias("old_ID"), "new_ID", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))


FLAG_UNIT_OUTLIERS_SQL = (
    "WITH d AS (SELECT _id, nullif(lower(trim(Department)), '') AS department, SaleNo FROM sale_docs WHERE SaleNo IS NOT NULL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY department ORDER BY SaleNo) AS k, "
    "count(*) OVER (PARTITION BY department) AS n FROM d), "
    "q AS (SELECT department, min(SaleNo) FILTER (WHERE 4 * k >= n)::BIGINT AS q1, "
    "min(SaleNo) FILTER (WHERE 4 * k >= 3 * n)::BIGINT AS q3 FROM r GROUP BY 1) "
    "SELECT _id, d.department, SaleNo, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high "
    "FROM d JOIN q ON d.department IS NOT DISTINCT FROM q.department "
    "WHERE SaleNo < q1 - 3 * (q3 - q1) OR SaleNo > q3 + 3 * (q3 - q1)"
)


def flag_unit_outliers(spark: SparkSession, tables_dir: str, reach: int = 3) -> DataFrame:
    """Documents whose units lie more than ``reach`` quartile ranges outside their department's middle half.

    The quartiles are exact: Spark counts each distinct value before the
    shuffle, so a large department is a short list of counts.
    """
    docs = (read_table(spark, tables_dir, DOCS).where("SaleNo IS NOT NULL")
            .select("_id", normalize_text("Department").alias("department"), "SaleNo"))
    quartile = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY SaleNo)").cast("long")
    limits = docs.groupBy(F.col("department").alias("__of")).agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3")).select(
        "__of", (F.col("q1") - reach * (F.col("q3") - F.col("q1"))).alias("low"),
        (F.col("q3") + reach * (F.col("q3") - F.col("q1"))).alias("high"))
    joined = docs.join(bounded_broadcast(limits), F.col("department").eqNullSafe(F.col("__of")))
    return joined.where("SaleNo < low OR SaleNo > high").select("_id", "department", "SaleNo", "low", "high")


SALES_ROLLUP_SQL = (
    "SELECT (3 - bit_count(grouping_id(Department, year, month)))::INT AS level, Department, year, month, "
    "coalesce(sum(SaleNo), 0)::BIGINT AS total, count(*)::BIGINT AS docs, count(DISTINCT ID)::BIGINT AS reps "
    f"FROM (SELECT *, Date[1:4] AS year, Date[5:6] AS month FROM sale_docs WHERE {VALID_DAY_SQL}) "
    "GROUP BY ROLLUP (Department, year, month)"
)


def sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, documents and salespeople by department, year and month, with subtotals and a grand total.

    Sales are first added up per salesperson and month, so the roll-up reads a
    small table. Sales without a valid day are left out.
    """
    dated = read_table(spark, tables_dir, DOCS).where(is_valid_day("Date"))
    monthly = (dated.groupBy("Department", F.substring("Date", 1, 4).alias("year"), F.substring("Date", 5, 2).alias("month"), "ID")
               .agg(F.sum(F.col("SaleNo").cast("long")).alias("units"), F.count(F.lit(1)).alias("n")))
    rolled = monthly.rollup("Department", "year", "month").agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"), F.coalesce(F.sum("units"), F.lit(0)).alias("total"),
        F.sum("n").alias("docs"), F.count_distinct("ID").alias("reps"))
    return rolled.select("level", "Department", "year", "month", "total", "docs", "reps")


LATEST_SALE_STAGES = [
    {"$sort": {"Date": 1, "_id": 1}},
    {"$group": {"_id": "$ID", "last": {"$last": "$$ROOT"}, "first_Date": {"$first": "$Date"}}},
    {"$addFields": {"last.first_Date": "$first_Date"}},
    {"$replaceRoot": {"newRoot": "$last"}},
]
LATEST_SALE_PER_REP_SQL = (
    "SELECT * EXCLUDE (k) FROM (SELECT *, first_value(Date) OVER (PARTITION BY ID ORDER BY Date, _id) AS first_Date, "
    f"row_number() OVER (PARTITION BY ID ORDER BY Date DESC, _id DESC) AS k FROM sale_docs WHERE {VALID_DAY_SQL}) WHERE k = 1"
)


def latest_sale_per_rep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each salesperson's latest document whole, with the day of their first."""
    return aggregate(read_table(spark, tables_dir, DOCS).where(is_valid_day("Date")), LATEST_SALE_STAGES)


PENDING_LARGE_CORRECTIONS_SQL = (
    "SELECT _id, ID, SaleNo FROM sale_docs WHERE _id IN (SELECT target_id FROM doc_changes WHERE op = 'set' AND SaleNo >= 50) "
    "AND _id NOT IN (SELECT target_id FROM doc_changes WHERE op = 'delete' AND target_id IS NOT NULL)"
)


def pending_large_corrections(spark: SparkSession, tables_dir: str, units: int = 50) -> DataFrame:
    """Stored documents with a correction to ``units`` or more in the change feed and no deletion.

    The feed is reduced to two flags per document before the join, so a
    document with very many changes is never gathered.
    """
    changes = read_table(spark, tables_dir, "doc_changes")
    flags = changes.groupBy("target_id").agg(
        F.bool_or((F.col("op") == "set") & (F.col("SaleNo") >= units)).alias("large"),
        F.bool_or(F.col("op") == "delete").alias("deleted"))
    pending = flags.where("large AND NOT coalesce(deleted, false)").select("target_id")
    docs = read_table(spark, tables_dir, DOCS).select("_id", "ID", "SaleNo")
    return docs.join(bounded_broadcast(pending), F.col("_id") == F.col("target_id"), "left_semi")


TAG_COUNTS_SQL = (
    "SELECT json_extract_string(j, '$') AS _id, count(*)::BIGINT AS count FROM (SELECT unnest(CASE WHEN json_valid(body) THEN "
    "json_extract(body, '$.meta.tags[*]') END) AS j FROM sale_doc_json) WHERE json_type(j) = 'VARCHAR' GROUP BY 1 ORDER BY count DESC, _id"
)


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each tag occurs in the exported documents, most frequent first."""
    bodies = spread(read_table(spark, tables_dir, "sale_doc_json").select("body")).where(is_json_object("body"))
    parsed = bodies.select(F.from_json("body", "struct<meta:struct<tags:array<variant>>>")["meta"]["tags"].alias("tags"))
    texts = F.transform(F.filter("tags", lambda t: F.schema_of_variant(t) == "STRING"), lambda t: t.cast("string"))
    docs = parsed.select(F.struct(texts.alias("tags")).alias("meta"))
    return aggregate(docs, [{"$unwind": "$meta.tags"}, {"$sortByCount": "$meta.tags"}])
