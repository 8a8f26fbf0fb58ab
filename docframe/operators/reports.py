"""Sales totals: by key, by month of the year, per salesperson and department.

Every report is one grouped aggregation, planned by Spark as a partial
aggregate before the shuffle and a final one after it, so a hot key (one
salesperson holds about a tenth of all sales) is pre-combined on the map side
and never gathered row by row into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docframe.functions.dates import date_fault, is_valid_day, month_of_date, wrap_int32
from docframe.functions.fields import quoted
from docframe.operators.stages import aggregate


def _c(name: str) -> Column:
    return F.col(quoted(name))


def total_or_zero(col: str) -> Column:
    """Sum of the non-null values as a 64-bit integer, 0 when there are none."""
    return F.coalesce(F.sum(_c(col).cast("long")), F.lit(0).cast("long"))


def sum_by_key(df: DataFrame, sum_field: str, group_field: str) -> DataFrame:
    """``{_id: {<group>: value}, Total<sum>: total}`` per value of ``group_field``."""
    return aggregate(df, [{"$group": {"_id": {group_field: "$" + group_field},
                                      "Total" + sum_field: {"$sum": "$" + sum_field}}}])


def monthly_sum_count(df: DataFrame, sum_field: str = "SaleNo", date_field: str = "Date") -> DataFrame:
    """Total and count per month of the year, ordered by count then month."""
    return aggregate(df, [
        {"$group": {"_id": {"Month": {"$substr": ["$" + date_field, 4, 2]}},
                    "Total" + sum_field: {"$sum": "$" + sum_field},
                    "count": {"$sum": 1}}},
        {"$sort": {"count": 1}},
    ])


def monthly_reduce(df: DataFrame, sum_field: str = "SaleNo", date_field: str = "Date") -> DataFrame:
    """Per month of the year, the pair (sum of units, number of rows) as ``SaleNo``."""
    return (df.groupBy(month_of_date(date_field).alias("Month"))
              .agg(F.struct(total_or_zero(sum_field).alias("_1"),
                            F.count(F.lit(1)).alias("_2")).alias(sum_field)))


def sum_count_distinct(df: DataFrame, key: str = "Department", sum_field: str = "SaleNo",
                       distinct_field: str = "ID") -> DataFrame:
    """Sum (NULL when no value) and exact distinct count per key."""
    return df.groupBy(_c(key)).agg(F.sum(_c(sum_field).cast("long")).alias("sum_" + sum_field),
                                   F.countDistinct(_c(distinct_field)).alias("total_Saleman"))


def max_by_key(df: DataFrame, key: str = "Department", field: str = "SaleNo") -> DataFrame:
    return df.groupBy(_c(key)).agg(F.max(_c(field)).alias("max_" + field))


def sum_by_month(df: DataFrame, sum_field: str = "SaleNo", date_field: str = "Date",
                 name: str = "total_SaleNo") -> DataFrame:
    """Sum per month of the year; NULL when a month has no value."""
    return df.groupBy(month_of_date(date_field).alias("Month")).agg(F.sum(_c(sum_field).cast("long")).alias(name))


def sum_by_month_int32(df: DataFrame, sum_field: str = "SaleNo", date_field: str = "Date") -> DataFrame:
    """Monthly sum narrowed to a 32-bit integer by wrap-around."""
    return (df.groupBy(month_of_date(date_field).alias("Month"))
              .agg(wrap_int32(F.sum(_c(sum_field).cast("long"))).alias("month_" + sum_field)))


def sum_columns(df: DataFrame, cols: list[str], key: str = "Department") -> DataFrame:
    """Per key, ``sum_<col>`` for each column, narrowed to 32 bits by wrap-around."""
    return df.groupBy(_c(key)).agg(*[wrap_int32(F.sum(_c(c).cast("long"))).alias("sum_" + c) for c in cols])


def global_sum(df: DataFrame, field: str = "SaleNo") -> DataFrame:
    return df.agg(F.sum(_c(field).cast("long")).alias("total_" + field))


def group_stats(df: DataFrame, key: str = "Department", field: str = "SaleNo") -> DataFrame:
    """Mean, minimum and maximum of the non-null values per key."""
    return df.groupBy(_c(key)).agg(F.avg(_c(field)).alias("avg_" + field),
                                   F.min(_c(field)).alias("min_" + field),
                                   F.max(_c(field)).alias("max_" + field))


def group_collect(df: DataFrame, key: str = "ID", field: str = "Department",
                  name: str = "departments") -> DataFrame:
    """Per key the sorted set of distinct non-null values, and the row count.

    The set is built by ``collect_set``, which is combined map-side, so a hot
    key contributes one small set per task rather than all of its rows.
    """
    return df.groupBy(_c(key)).agg(F.sort_array(F.collect_set(_c(field))).alias(name),
                                   F.count(F.lit(1)).alias("n_docs"))


def group_count(df: DataFrame, key: str = "Department", name: str = "Count") -> DataFrame:
    return df.groupBy(_c(key)).agg(F.count(F.lit(1)).alias(name))


def count_sorted(df: DataFrame, key: str = "ID") -> DataFrame:
    """Documents per key, ordered by count ascending, ties by key (null first)."""
    return (df.groupBy(_c(key)).agg(F.count(F.lit(1)).alias("count"))
              .orderBy(F.col("count").asc(), _c(key).asc_nulls_first()))


def top_per_group(df: DataFrame, group: str = "Department", item: str = "ID",
                  field: str = "SaleNo", k: int = 3) -> DataFrame:
    """The ``k`` items with the largest total per group, ties to the smaller item.

    Totals are aggregated first, so the ranking window only sees one row per
    (group, item). ``row_number() <= k`` lets Spark keep a per-task top-k before
    the window shuffle.
    """
    totals = (df.where(_c(group).isNotNull() & _c(item).isNotNull())
                .groupBy(_c(group), _c(item)).agg(total_or_zero(field).alias("total")))
    w = Window.partitionBy(_c(group)).orderBy(F.col("total").desc(), _c(item).asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                  .select(_c(group), F.col("rank").cast("int"), _c(item), "total"))


def name_variants(df: DataFrame, key: str = "ID", field: str = "Name") -> DataFrame:
    """Keys whose rows spell ``field`` more than one way, with the sorted spellings."""
    distinct = df.where(_c(key).isNotNull() & _c(field).isNotNull()).select(_c(key), _c(field)).distinct()
    return (distinct.groupBy(_c(key)).agg(F.sort_array(F.collect_list(_c(field))).alias("names"))
                    .withColumn("n_names", F.size("names").cast("int"))
                    .where(F.col("n_names") >= 2))


def normalize_text(col) -> Column:
    """Trim surrounding white space (Unicode-aware) and lower-case; '' becomes NULL."""
    c = F.col(quoted(col)) if isinstance(col, str) else col
    trimmed = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def normalized_totals(df: DataFrame, key: str = "Department", field: str = "SaleNo") -> DataFrame:
    return (df.groupBy(normalize_text(key).alias(key.lower()))
              .agg(total_or_zero(field).alias("Total" + field), F.count(F.lit(1)).alias("Count")))


def date_fault_report(df: DataFrame, date_field: str = "Date") -> DataFrame:
    return df.groupBy(date_fault(date_field).alias("fault")).agg(F.count(F.lit(1)).alias("docs"))


def calendar_month_totals(df: DataFrame, key: str = "ID", field: str = "SaleNo",
                          date_field: str = "Date") -> DataFrame:
    """Totals per key and calendar month (yyyyMM), over rows with a valid day."""
    return (df.where(_c(key).isNotNull() & is_valid_day(date_field))
              .groupBy(_c(key), F.substring(_c(date_field), 1, 6).alias("year_month"))
              .agg(total_or_zero(field).alias("total"), F.count(F.lit(1)).alias("docs")))


def key_month_totals(df: DataFrame, key: str = "Department", field: str = "SaleNo",
                     date_field: str = "Date") -> DataFrame:
    """Cross-tabulation of totals and counts by key and month of the year."""
    return (df.groupBy(_c(key), month_of_date(date_field).alias("Month"))
              .agg(total_or_zero(field).alias("Total" + field), F.count(F.lit(1)).alias("Count")))


def share_of_group(df: DataFrame, group: str = "Department", item: str = "ID", field: str = "SaleNo") -> DataFrame:
    """Each item's total as a share of its group's total (rows with a null group or item left out).

    Totals per (group, item) are aggregated first; the group totals come from
    that small table, so no group's rows are ever gathered in one task.
    """
    totals = (df.where(_c(group).isNotNull() & _c(item).isNotNull())
                .groupBy(_c(group), _c(item)).agg(total_or_zero(field).alias("total")))
    group_totals = totals.groupBy(_c(group)).agg(F.sum("total").alias("group_total"))
    share = F.when(F.col("group_total") != 0, F.col("total") / F.col("group_total"))
    return (totals.join(group_totals, group)
                  .select(_c(group), _c(item), "total", "group_total", share.alias("share")))


def month_over_month(df: DataFrame, key: str = "Department", field: str = "SaleNo",
                     date_field: str = "Date") -> DataFrame:
    """Per key and calendar month with sales (valid days only): units and the change
    from the key's previous month with sales (NULL for its first month).

    Months are aggregated first; the window then orders at most one row per
    (key, month), so its groups stay small however many sales a key has.
    """
    months = (df.where(_c(key).isNotNull() & is_valid_day(date_field))
                .groupBy(_c(key), F.substring(_c(date_field), 1, 6).alias("year_month"))
                .agg(total_or_zero(field).alias("units")))
    w = Window.partitionBy(_c(key)).orderBy("year_month")
    return months.withColumn("change", F.col("units") - F.lag("units").over(w))
