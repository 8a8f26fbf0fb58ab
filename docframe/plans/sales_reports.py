"""Grouped reports and aggregation pipelines over the sales collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docframe.operators import approx, quality, reports
from docframe.operators.pipeline_text import parse_aggregate_command, parse_stages_json
from docframe.operators.stages import aggregate
from docframe.sources.tables import read_table

DOCS = "sale_docs"

# The flagship pipeline, written as a document-shell command: mid-range sales or
# one named salesperson, totalled and counted per department and salesperson.
SALES_SUMMARY_COMMAND = (
    'db.sale_docs.aggregate([{ $match: { $or: [ { SaleNo: { $gt: 20, $lt: 40 } }, '
    '{ Name: { $eq: "Kalo Renvo" } } ] } }, '
    '{ $group: { _id: { Department: "$Department", ID: "$ID" }, '
    'TotalSaleNo: { $sum: "$SaleNo" }, Count: { $sum: 1 } } }, '
    '{ $project: { "_id.ID": 1, "_id.Department": 1, Count: 1, TotalSaleNo: 1 } }])'
)
SALES_SUMMARY_SQL = (
    "SELECT {'Department': Department, 'ID': ID} AS _id, coalesce(sum(SaleNo), 0)::BIGINT AS TotalSaleNo, "
    "count(*)::BIGINT AS Count FROM sale_docs "
    "WHERE (SaleNo > 20 AND SaleNo < 40) OR Name = 'Kalo Renvo' GROUP BY Department, ID"
)


def run_command(spark: SparkSession, sf_dir: str, command: str,
                tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run ``db.<collection>.aggregate([...])`` against the tables in ``sf_dir``."""
    collection, stages = parse_aggregate_command(command)
    return aggregate(read_table(spark, sf_dir, collection), stages, tables)


def sales_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flagship: mid-range sales or "Kalo Renvo", totalled per (Department, ID)."""
    return run_command(spark, sf_dir, SALES_SUMMARY_COMMAND)


AGGREGATE_JSON_TEXT = (
    '[{"$match": {"SaleNo": {"$gt": 20, "$lt": 40}}}, '
    '{"$group": {"_id": {"Department": "$Department", "ID": "$ID"}, '
    '"TotalSaleNo": {"$sum": "$SaleNo"}, "Count": {"$sum": 1}}}, '
    '{"$project": {"_id.ID": 1, "_id.Department": 1, "Count": 1, "TotalSaleNo": 1}}]'
)
AGGREGATE_JSON_SQL = (
    "SELECT {'Department': Department, 'ID': ID} AS _id, coalesce(sum(SaleNo), 0)::BIGINT AS TotalSaleNo, "
    "count(*)::BIGINT AS Count FROM sale_docs WHERE SaleNo > 20 AND SaleNo < 40 GROUP BY Department, ID"
)


def aggregate_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A pipeline given as a strict JSON array: range filter, group, nested projection."""
    return aggregate(read_table(spark, sf_dir, DOCS), parse_stages_json(AGGREGATE_JSON_TEXT))


AGGREGATE_STAGES = [
    {"$match": {"SaleNo": {"$gt": 20, "$lt": 40}}},
    {"$group": {"_id": {"Department": "$Department", "ID": "$ID"},
                "TotalSaleNo": {"$sum": "$SaleNo"}, "Count": {"$sum": 1}}},
    {"$match": {"Count": {"$gt": 5}}},
]
AGGREGATE_STAGES_SQL = AGGREGATE_JSON_SQL + " HAVING count(*) > 5"


def aggregate_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, group, then filter the groups, over the whole collection."""
    return aggregate(read_table(spark, sf_dir, DOCS), AGGREGATE_STAGES)


# Stages a user might forward as they are: busiest departments with their mean sale.
USER_STAGES = [
    {"$match": {"Department": {"$exists": True}}},
    {"$group": {"_id": "$Department", "docs": {"$sum": 1}, "units": {"$sum": "$SaleNo"},
                "mean_units": {"$avg": "$SaleNo"}, "largest": {"$max": "$SaleNo"}}},
    {"$sort": {"docs": -1}},
]


AGGREGATE_USER_STAGES_SQL = (
    "SELECT Department AS _id, count(*)::BIGINT AS docs, coalesce(sum(SaleNo), 0)::BIGINT AS units, "
    "avg(SaleNo) AS mean_units, max(SaleNo) AS largest FROM sale_docs WHERE Department IS NOT NULL "
    "GROUP BY Department ORDER BY docs DESC, _id"
)


def aggregate_user_stages(spark: SparkSession, sf_dir: str, stages: list | None = None) -> DataFrame:
    """Any caller-given stages, applied in order to the whole collection."""
    return aggregate(read_table(spark, sf_dir, DOCS), USER_STAGES if stages is None else stages)


GROUP_COMPOSITE_STAGES = [
    {"$group": {"_id": {"Department": "$Department", "ID": "$ID"},
                "TotalSaleNo": {"$sum": "$SaleNo"}, "Count": {"$sum": 1}}},
]
GROUP_COMPOSITE_SQL = (
    "SELECT {'Department': Department, 'ID': ID} AS _id, coalesce(sum(SaleNo), 0)::BIGINT AS TotalSaleNo, "
    "count(*)::BIGINT AS Count FROM sale_docs GROUP BY Department, ID"
)


def group_composite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units and documents per (department, salesperson), keyed by a composite ``_id``."""
    return aggregate(read_table(spark, sf_dir, DOCS), GROUP_COMPOSITE_STAGES)


# Keeps the composite key's fields by dotted path; the result stays nested.
PROJECT_NESTED_STAGES = GROUP_COMPOSITE_STAGES + [
    {"$project": {"_id.ID": 1, "_id.Department": 1, "Count": 1, "TotalSaleNo": 1}},
]
PROJECT_NESTED_SQL = GROUP_COMPOSITE_SQL


def project_nested(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The grouped totals projected by dotted paths into the nested ``_id``."""
    return aggregate(read_table(spark, sf_dir, DOCS), PROJECT_NESTED_STAGES)


MONTHLY_REDUCE_SQL = (
    "SELECT substr(Date, 5, 2) AS Month, {'_1': coalesce(sum(SaleNo), 0)::BIGINT, '_2': count(*)::BIGINT} "
    "AS SaleNo FROM sale_docs GROUP BY 1"
)


def monthly_reduce(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month of the year, the pair (units, documents) reduced from (SaleNo, 1) pairs."""
    return reports.monthly_reduce(read_table(spark, sf_dir, DOCS))


SUM_BY_KEY_SQL = ("SELECT {'Department': Department} AS _id, coalesce(sum(SaleNo), 0)::BIGINT AS TotalSaleNo "
                  "FROM sale_docs GROUP BY Department")


def sum_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units per department as ``{_id: {Department}, TotalSaleNo}``."""
    return reports.sum_by_key(read_table(spark, sf_dir, DOCS), "SaleNo", "Department")


MONTHLY_SUM_COUNT_SQL = (
    "SELECT {'Month': coalesce(substr(Date, 5, 2), '')} AS _id, coalesce(sum(SaleNo), 0)::BIGINT AS TotalSaleNo, "
    "count(*)::BIGINT AS count FROM sale_docs GROUP BY coalesce(substr(Date, 5, 2), '') "
    "ORDER BY count, _id"
)


def monthly_sum_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units and documents per month of the year, by count ascending."""
    return reports.monthly_sum_count(read_table(spark, sf_dir, DOCS))


SUM_COUNT_DISTINCT_SQL = ("SELECT Department, sum(SaleNo)::BIGINT AS sum_SaleNo, "
                          "count(DISTINCT ID)::BIGINT AS total_Saleman FROM sale_docs GROUP BY Department")


def sum_count_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units and the exact number of distinct salespeople per department."""
    return reports.sum_count_distinct(read_table(spark, sf_dir, DOCS))


MAX_BY_KEY_SQL = "SELECT Department, max(SaleNo) AS max_SaleNo FROM sale_docs GROUP BY Department"


def max_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Largest unit count per department."""
    return reports.max_by_key(read_table(spark, sf_dir, DOCS))


SUM_BY_EXPRESSION_SQL = ("SELECT substr(Date, 5, 2) AS Month, sum(SaleNo)::BIGINT AS total_SaleNo "
                         "FROM sale_docs GROUP BY 1")


def sum_by_expression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units per month of the year, grouping by a key computed from Date."""
    return reports.sum_by_month(read_table(spark, sf_dir, DOCS))


def _wrap32(expr: str) -> str:
    return f"CAST(((({expr}) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER)"


CAST_INT_SQL = (f"SELECT substr(Date, 5, 2) AS Month, {_wrap32('sum(SaleNo)')} AS month_SaleNo "
                "FROM sale_docs GROUP BY 1")


def cast_int(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units per month narrowed to a 32-bit integer by wrap-around."""
    return reports.sum_by_month_int32(read_table(spark, sf_dir, DOCS))


SUM_COLUMNS_SQL = (f"SELECT Department, {_wrap32('sum(SaleNo)')} AS sum_SaleNo, {_wrap32('sum(ID)')} AS sum_ID "
                   "FROM sale_docs GROUP BY Department")


def sum_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per department, 32-bit sums of SaleNo and ID named sum_SaleNo and sum_ID."""
    return reports.sum_columns(read_table(spark, sf_dir, DOCS), ["SaleNo", "ID"])


GLOBAL_SUM_SQL = "SELECT sum(SaleNo)::BIGINT AS total_SaleNo FROM sale_docs"


def global_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units over the whole collection."""
    return reports.global_sum(read_table(spark, sf_dir, DOCS))


GROUP_STATS_SQL = ("SELECT Department, avg(SaleNo)::DOUBLE AS avg_SaleNo, min(SaleNo) AS min_SaleNo, "
                   "max(SaleNo) AS max_SaleNo FROM sale_docs GROUP BY Department")


def group_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean, smallest and largest unit count per department."""
    return reports.group_stats(read_table(spark, sf_dir, DOCS))


GROUP_COLLECT_SQL = (
    "SELECT ID, coalesce(list_sort(list(DISTINCT Department) FILTER (WHERE Department IS NOT NULL)), []) "
    "AS departments, count(*)::BIGINT AS n_docs FROM sale_docs GROUP BY ID"
)


def group_collect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per salesperson, the sorted set of departments they sold in."""
    return reports.group_collect(read_table(spark, sf_dir, DOCS))


GROUP_COUNT_SQL = "SELECT Department, count(*)::BIGINT AS Count FROM sale_docs GROUP BY Department"


def group_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents per department, nulls included."""
    return reports.group_count(read_table(spark, sf_dir, DOCS))


SORT_STAGE_SQL = ("SELECT ID, count(*)::BIGINT AS count FROM sale_docs GROUP BY ID "
                  "ORDER BY count, ID NULLS FIRST")


def sort_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents per salesperson, fewest first."""
    return reports.count_sorted(read_table(spark, sf_dir, DOCS))


TOP_REPS_SQL = (
    "SELECT Department, rank::INTEGER AS rank, ID, total FROM ("
    "SELECT Department, ID, total, row_number() OVER (PARTITION BY Department ORDER BY total DESC, ID) AS rank "
    "FROM (SELECT Department, ID, coalesce(sum(SaleNo), 0)::BIGINT AS total FROM sale_docs "
    "WHERE Department IS NOT NULL AND ID IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 3"
)


def top_reps_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three salespeople with the most units in each department."""
    return reports.top_per_group(read_table(spark, sf_dir, DOCS))


REP_NAME_VARIANTS_SQL = (
    "SELECT ID, list_sort(list(DISTINCT Name)) AS names, count(DISTINCT Name)::INTEGER AS n_names "
    "FROM sale_docs WHERE ID IS NOT NULL AND Name IS NOT NULL GROUP BY ID HAVING count(DISTINCT Name) >= 2"
)


def rep_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Salespeople whose documents spell their name in more than one way."""
    return reports.name_variants(read_table(spark, sf_dir, DOCS))


DEPARTMENT_TOTALS_NORMALIZED_SQL = (
    "SELECT nullif(lower(regexp_replace(Department, '^\\s+|\\s+$', '', 'g')), '') AS department, "
    "coalesce(sum(SaleNo), 0)::BIGINT AS TotalSaleNo, count(*)::BIGINT AS Count FROM sale_docs GROUP BY 1"
)


def department_totals_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units and documents per department after trimming and lower-casing its name."""
    return reports.normalized_totals(read_table(spark, sf_dir, DOCS))


BAD_DATE_REPORT_SQL = (
    "SELECT CASE WHEN Date IS NULL THEN 'null' WHEN Date = '' THEN 'empty' "
    "WHEN regexp_full_match(Date, '[0-9]{8}') AND try_strptime(Date, '%Y%m%d') IS NOT NULL "
    "AND substr(Date, 1, 4) <> '0000' THEN 'ok' "
    "WHEN regexp_full_match(Date, '[0-9]{8}') THEN 'bad_day' ELSE 'bad_format' END AS fault, "
    "count(*)::BIGINT AS docs FROM sale_docs GROUP BY 1"
)


def bad_date_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents per kind of fault in their Date text."""
    return reports.date_fault_report(read_table(spark, sf_dir, DOCS))


REP_MONTHLY_TOTALS_SQL = (
    "SELECT ID, substr(Date, 1, 6) AS year_month, coalesce(sum(SaleNo), 0)::BIGINT AS total, "
    "count(*)::BIGINT AS docs FROM sale_docs WHERE ID IS NOT NULL AND regexp_full_match(Date, '[0-9]{8}') "
    "AND try_strptime(Date, '%Y%m%d') IS NOT NULL AND substr(Date, 1, 4) <> '0000' GROUP BY 1, 2"
)


def rep_monthly_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units and documents per salesperson and calendar month (years told apart)."""
    return reports.calendar_month_totals(read_table(spark, sf_dir, DOCS))


DEPARTMENT_MONTHLY_TOTALS_SQL = (
    "SELECT Department, substr(Date, 5, 2) AS Month, coalesce(sum(SaleNo), 0)::BIGINT AS TotalSaleNo, "
    "count(*)::BIGINT AS Count FROM sale_docs GROUP BY 1, 2"
)


def department_monthly_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units and documents by department and month of the year."""
    return reports.key_month_totals(read_table(spark, sf_dir, DOCS))


LOOKUP_STAGES = [
    {"$lookup": {"from": "rep_roster", "localField": "ID", "foreignField": "ID", "as": "rep"}},
    {"$project": {"_id": 1, "ID": 1, "rep": 1}},
]


LOOKUP_SQL = (
    "SELECT d._id, d.ID, coalesce(list(struct_pack(ID := r.ID, Name := r.Name, Department := r.Department)) "
    "FILTER (WHERE r.ID IS NOT NULL), []) AS rep "
    "FROM sale_docs d LEFT JOIN rep_roster r ON d.ID = r.ID GROUP BY d._id, d.ID"
)


def lookup_reps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every sale with its salesperson's roster entry embedded as an array ([] if none)."""
    roster = read_table(spark, sf_dir, "rep_roster").select("ID", "Name", "Department")
    return aggregate(read_table(spark, sf_dir, DOCS), LOOKUP_STAGES, {"rep_roster": roster})


UNWIND_STAGES = [
    {"$unwind": {"path": "$departments", "includeArrayIndex": "idx", "preserveNullAndEmptyArrays": False}},
    {"$project": {"_id": 0, "ID": 1, "idx": 1, "department": "$departments"}},
]
UNWIND_SQL = ("SELECT ID, (i - 1)::BIGINT AS idx, departments[i] AS department FROM rep_roster, "
              "range(1, len(departments) + 1) t(i) WHERE departments IS NOT NULL")


def unwind_departments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per listed department of every salesperson, with its position."""
    return aggregate(read_table(spark, sf_dir, "rep_roster"), UNWIND_STAGES)


def approx_distinct_reps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct salespeople per department (HyperLogLog++, about 1% error)."""
    return approx.approx_distinct(read_table(spark, sf_dir, DOCS))


def approx_sale_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of units per department."""
    return approx.approx_quantiles(read_table(spark, sf_dir, DOCS))


APPROX_HEAVY_REPS_SQL = (
    "SELECT ID, count(*)::BIGINT AS est_docs FROM sale_docs WHERE ID IS NOT NULL GROUP BY ID "
    "HAVING count(*) >= 0.01 * (SELECT count(*) FROM sale_docs)"
)


def approx_heavy_reps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Salespeople holding at least 1% of all documents, with their document counts."""
    return approx.heavy_hitters(read_table(spark, sf_dir, DOCS))


SAMPLE_SEED = 20170209


def sample_documents(spark: SparkSession, sf_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible sample of about 1% of the documents."""
    return approx.hash_sample(read_table(spark, sf_dir, DOCS), 0.01, seed)


REP_ROSTER_MISMATCH_SQL = (
    "WITH d AS (SELECT ID, nullif(lower(regexp_replace(Department, '^\\s+|\\s+$', '', 'g')), '') AS dept "
    "FROM sale_docs WHERE ID IS NOT NULL), "
    "r AS (SELECT ID, list_append(coalesce(departments, []), Department) AS allowed FROM rep_roster) "
    "SELECT d.ID, r.ID IS NOT NULL AS in_roster, count(*)::BIGINT AS docs, "
    "CASE WHEN r.ID IS NOT NULL THEN count(*) FILTER (WHERE dept IS NOT NULL AND NOT list_contains(allowed, dept)) "
    "END::BIGINT AS off_roster_docs FROM d LEFT JOIN r ON d.ID = r.ID GROUP BY d.ID, r.ID"
)


def rep_roster_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per salesperson: documents, roster membership, and documents in departments the roster doesn't list."""
    return quality.roster_mismatches(read_table(spark, sf_dir, DOCS), read_table(spark, sf_dir, "rep_roster"))


REP_DEPARTMENT_SHARE_SQL = (
    "WITH t AS (SELECT Department, ID, coalesce(sum(SaleNo), 0)::BIGINT AS total FROM sale_docs "
    "WHERE Department IS NOT NULL AND ID IS NOT NULL GROUP BY 1, 2), "
    "g AS (SELECT Department, sum(total)::BIGINT AS group_total FROM t GROUP BY 1) "
    "SELECT t.Department, t.ID, t.total, g.group_total, "
    "CASE WHEN g.group_total <> 0 THEN t.total / g.group_total END AS share "
    "FROM t JOIN g ON t.Department = g.Department"
)


def rep_department_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each salesperson's units as a share of their department's units."""
    return reports.share_of_group(read_table(spark, sf_dir, DOCS))


DEPARTMENT_MONTH_OVER_MONTH_SQL = (
    "WITH m AS (SELECT Department, substr(Date, 1, 6) AS year_month, coalesce(sum(SaleNo), 0)::BIGINT AS units "
    "FROM sale_docs WHERE Department IS NOT NULL AND regexp_full_match(Date, '[0-9]{8}') "
    "AND try_strptime(Date, '%Y%m%d') IS NOT NULL AND substr(Date, 1, 4) <> '0000' GROUP BY 1, 2) "
    "SELECT Department, year_month, units, "
    "units - lag(units) OVER (PARTITION BY Department ORDER BY year_month) AS change FROM m"
)


def department_month_over_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units per department and calendar month, with the change from the previous month with sales."""
    return reports.month_over_month(read_table(spark, sf_dir, DOCS))
