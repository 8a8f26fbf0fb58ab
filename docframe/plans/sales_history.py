"""Jobs that follow sales over time: versions of documents and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.functions.dates import valid_day
from docframe.operators.asof import latest_before
from docframe.operators.components import connected_components
from docframe.operators.history import versions
from docframe.operators.matching import latest_large_enough
from docframe.operators.merge import dedupe_changes
from docframe.operators.reports import normalize_text
from docframe.operators.running import dealt, running
from docframe.operators.stages import aggregate
from docframe.session import new_work_dir
from docframe.sources.tables import read_table


def document_history(spark: SparkSession, sf_dir: str, history_to: str | None = None) -> DataFrame:
    """Every version of every document with the time it held, written to ``history_to`` and read back."""
    folder = history_to or new_work_dir(spark, "document-history")
    versions(read_table(spark, sf_dir, "sale_docs"), read_table(spark, sf_dir, "doc_changes")).write.parquet(folder)
    return spark.read.parquet(folder)


RUNNING_REP_TOTALS = [{"$setWindowFields": {
    "partitionBy": "$ID", "sortBy": {"day": 1},
    "output": {"running_total": {"$sum": "$SaleNo", "window": {"documents": ["unbounded", "current"]}},
               "last_30_days": {"$sum": "$SaleNo", "window": {"range": [-29, 0], "unit": "day"}}}}}]

_DATED = ("WITH sales AS (SELECT *, CASE WHEN regexp_full_match(Date, '[0-9]{8}') AND Date >= '00010101' "
          "THEN TRY_CAST(concat_ws('-', Date[1:4], Date[5:6], Date[7:8]) AS DATE) END AS day FROM sale_docs)")
RUNNING_REP_TOTALS_SQL = (
    f"{_DATED} SELECT _id, ID, Date, SaleNo, "
    "CAST(coalesce(sum(SaleNo) OVER (PARTITION BY ID ORDER BY day, _id ROWS UNBOUNDED PRECEDING), 0) AS BIGINT) AS running_total, "
    "CAST(coalesce(sum(SaleNo) OVER (PARTITION BY ID ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW), 0) "
    "AS BIGINT) AS last_30_days FROM sales WHERE ID IS NOT NULL AND day IS NOT NULL")


def running_rep_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every dated sale with its salesperson's total so far and over the last 30 days."""
    return aggregate(_dated(spark, sf_dir).select("_id", "ID", "Date", "SaleNo", "day"), RUNNING_REP_TOTALS).drop("day")


def _dated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales by a known salesperson on a real ``day``."""
    return read_table(spark, sf_dir, "sale_docs").withColumn("day", valid_day("Date")).where("ID is not null and day is not null")


_BY_MONTH = {"partitionByFields": ["ID"], "output": {"Department": {"method": "locf"}}}
FILL_MISSING_MONTHS = [
    {"$densify": {"field": "month", "partitionByFields": ["ID"], "range": {"step": 1, "unit": "month", "bounds": "partition"}}},
    {"$fill": {"output": {"total": {"value": 0}, "docs": {"value": 0}}}},
    {"$fill": {**_BY_MONTH, "sortBy": {"month": 1}}}, {"$fill": {**_BY_MONTH, "sortBy": {"month": -1}}}]

FILL_MISSING_MONTHS_SQL = (
    f"{_DATED}, months AS (SELECT ID, CAST(date_trunc('month', day) AS DATE) AS month, coalesce(sum(SaleNo), 0) AS total, count(*) AS docs, "
    "arg_max(Department, struct_pack(d := day, i := _id)) FILTER (WHERE Department IS NOT NULL) AS Department "
    "FROM sales WHERE ID IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2), "
    "series AS (SELECT ID, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM months GROUP BY ID) "
    "SELECT ID, strftime(month, '%Y%m') AS year_month, CAST(coalesce(total, 0) AS BIGINT) AS total, coalesce(docs, 0) AS docs, "
    "coalesce(last_value(Department IGNORE NULLS) OVER (PARTITION BY ID ORDER BY month), first_value(Department IGNORE NULLS) OVER "
    "(PARTITION BY ID ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS Department FROM series LEFT JOIN months USING (ID, month)")


def fill_missing_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units, documents and department of every salesperson for each month from their first to their last."""
    latest = F.max(F.when(F.col("Department").isNotNull(), F.struct("day", "_id", "Department")))
    months = _dated(spark, sf_dir).groupBy("ID", F.trunc("day", "month").alias("month")).agg(
        F.coalesce(F.sum(F.col("SaleNo").cast("long")), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("docs"), latest["Department"].alias("Department"))
    return aggregate(months, FILL_MISSING_MONTHS).select("ID", F.date_format("month", "yyyyMM").alias("year_month"), "total", "docs", "Department")


REP_IDENTITY_GROUPS_SQL = (
    "WITH RECURSIVE named AS (SELECT DISTINCT ID, lower(trim(Name, ' ')) AS name FROM sale_docs WHERE ID IS NOT NULL AND trim(Name, ' ') <> ''), "
    "links AS (SELECT DISTINCT a.ID AS a, b.ID AS b FROM named a JOIN named b USING (name)), "
    "reached AS (SELECT DISTINCT ID AS a, ID AS b FROM sale_docs WHERE ID IS NOT NULL "
    "UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a) "
    "SELECT a AS ID, min(b) AS group_ID, count(*) AS group_size FROM reached GROUP BY a")


def rep_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Salesperson ids that may be one person, as shared names link them directly or through others."""
    named = read_table(spark, sf_dir, "sale_docs").where("ID is not null").groupBy("ID", F.lower(F.trim("Name")).alias("name")).agg(F.lit(1).alias("one"))
    first = named.where("name <> ''").groupBy("name").agg(F.min("ID").alias("v"))  # every id of a name is linked to its smallest
    groups = connected_components(named.join(first, "name").select(F.col("ID").cast("long").alias("u"), F.col("v").cast("long").alias("v")))
    member = named.select("ID").distinct().join(groups, F.col("ID") == F.col("node"), "left").select(
        "ID", F.coalesce(F.col("component").cast("int"), "ID").alias("group_ID"))
    sizes = member.groupBy("group_ID").agg(F.count(F.lit(1)).alias("group_size"))
    return member.join(sizes, "group_ID").select("ID", "group_ID", "group_size")


CHANGE_LOAD_CONTEXT_SQL = (
    "WITH feed AS (SELECT DISTINCT ON (change_id) change_id, op, target_id, changed_at FROM doc_changes), "
    "loads AS (SELECT logged_at, arg_max(struct_pack(r := run_id, f := file_name), entry_id) AS l FROM load_log WHERE status = 'committed' GROUP BY logged_at) "
    "SELECT change_id, op, target_id, changed_at, l.r AS run_id, l.f AS file_name, logged_at AS committed_at "
    "FROM feed ASOF LEFT JOIN loads ON changed_at >= logged_at")


def change_load_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every change of the feed with the last file committed before it, to trace corrections to a load."""
    feed = dedupe_changes(read_table(spark, sf_dir, "doc_changes")).select("change_id", "op", "target_id", "changed_at")
    loads = read_table(spark, sf_dir, "load_log").where("status = 'committed'")
    return latest_before(feed, loads, "changed_at", "logged_at", tie="entry_id", name="load").select(
        *feed.columns, "load.run_id", "load.file_name", F.col("load.logged_at").alias("committed_at"))


LOAD_EVENTS = [
    {"$project": {"file_name": 1, "at": "$arrived_at", "event": {"$literal": "landed"}}},
    {"$unionWith": {"coll": "load_log", "pipeline": [
        {"$project": {"file_name": 1, "at": "$logged_at", "event": "$status", "run_id": 1, "entry_id": 1}}]}}]

LOAD_TIMELINE_SQL = (
    "WITH events AS (SELECT DISTINCT file_name, arrived_at AS happened, 'landed' AS event, NULL AS run_id, NULL AS entry_id FROM sale_file_lines "
    "UNION ALL SELECT file_name, logged_at, status, run_id, entry_id FROM load_log) "
    "SELECT file_name, CAST(row_number() OVER w AS INTEGER) AS step, event, happened AS \"at\", run_id, "
    "CAST(floor((epoch_us(happened) - epoch_us(lag(happened) OVER w)) / 1000000) AS BIGINT) AS seconds "
    "FROM events WINDOW w AS (PARTITION BY file_name ORDER BY happened, entry_id NULLS FIRST)")


def load_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landings, starts, failures and commits of every file in order, with the seconds since the event before."""
    landings = read_table(spark, sf_dir, "sale_file_lines").select("file_name", "arrived_at").distinct()
    events = aggregate(landings, LOAD_EVENTS, {"load_log": read_table(spark, sf_dir, "load_log")})
    keys, order = ["file_name"], ["at", "entry_id"]  # landings have no entry id, and null comes first
    steps = running(dealt(events, keys, order), keys, order, {"step": ("sum", F.lit(1))})
    steps = running(steps, keys, order, {"previous": ("max", F.col("at"))}, current=False)
    return steps.select("file_name", F.col("step").cast("int").alias("step"), "event", "at", "run_id",
                        F.timestamp_diff("SECOND", F.col("previous"), F.col("at")).alias("seconds"))


MATCH_RETURNS_SQL = (
    f"{_DATED}, named AS (SELECT *, lower(regexp_replace(Department, '^\\s+|\\s+$', '', 'g')) AS dept FROM sales), "
    "found AS (SELECT r._id, max(struct_pack(day := s.day, id := s._id)) AS sale FROM named r JOIN named s "
    "ON r.ID = s.ID AND r.dept = s.dept AND r.dept <> '' AND r.SaleNo < 0 AND s.SaleNo > 0 AND s.day <= r.day AND s.SaleNo >= -r.SaleNo GROUP BY r._id) "
    "SELECT d._id, d.SaleNo, f.sale.id AS sale_id, CAST(d.day - f.sale.day AS INTEGER) AS days FROM sales d LEFT JOIN found f USING (_id) WHERE d.SaleNo < 0")


def match_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every return with the latest earlier sale that it can take back, and the days between them."""
    docs = read_table(spark, sf_dir, "sale_docs")
    # The smallest 32-bit integer has no positive counterpart, so no sale is as large as that return.
    named = _dated(spark, sf_dir).where("SaleNo <> -2147483648").select(
        "_id", "ID", "day", "SaleNo", F.abs("SaleNo").alias("units"), normalize_text("Department").alias("dept")).where("dept IS NOT NULL")
    found = latest_large_enough(named.where("SaleNo < 0"), named.where("SaleNo > 0"), ["ID", "dept"], "day", "units")
    return docs.where("SaleNo < 0").join(found, "_id", "left").select(
        "_id", "SaleNo", F.col("event._id").alias("sale_id"), F.date_diff(valid_day("Date"), F.col("event.day")).alias("days"))
