"""Grouped reports on the small sales table and on odd rows."""

from docframe.operators import reports


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sum_count_distinct_max_and_global(sales_small):
    assert rows(reports.sum_count_distinct(sales_small)) == \
        [("abc", 224, 3), ("home goods", 55, 2), ("xyz", 100, 3)]
    assert rows(reports.max_by_key(sales_small)) == [("abc", 99), ("home goods", 45), ("xyz", 40)]
    assert rows(reports.global_sum(sales_small)) == [(379,)]


def test_monthly_reduce_pairs(sales_small):
    out = {r["Month"]: (r["SaleNo"]["_1"], r["SaleNo"]["_2"]) for r in reports.monthly_reduce(sales_small).collect()}
    assert out == {"12": (10, 1), "01": (31, 2), "03": (115, 4), "02": (223, 5)}


def test_sum_columns_wraps_to_32_bits(spark):
    big = spark.createDataFrame([("d", 2147483647, 1), ("d", 10, 1)], "Department string, SaleNo int, ID int")
    out = reports.sum_columns(big, ["SaleNo", "ID"]).collect()[0]
    assert out["sum_SaleNo"] == -2147483639 and out["sum_ID"] == 2


def test_normalized_department_totals(sales_odd):
    out = {r["department"]: (r["TotalSaleNo"], r["Count"]) for r in reports.normalized_totals(sales_odd).collect()}
    assert out["abc"][1] == 10 and out[None][1] == 3 and out["home goods"][1] == 4


def test_date_fault_classes(sales_odd):
    out = dict(rows(reports.date_fault_report(sales_odd)))
    assert out == {"ok": 13, "null": 1, "empty": 1, "bad_day": 2, "bad_format": 3}


def test_top_per_group_breaks_ties_by_smaller_id(spark):
    df = spark.createDataFrame([("d", 1, 5), ("d", 2, 5), ("d", 3, 7), ("d", 4, 1), ("e", 9, None)],
                               "Department string, ID int, SaleNo int")
    assert rows(reports.top_per_group(df)) == [("d", 1, 3, 7), ("d", 2, 1, 5), ("d", 3, 2, 5), ("e", 1, 9, 0)]


def test_name_variants_and_group_collect(sales_odd):
    variants = {r["ID"]: list(r["names"]) for r in reports.name_variants(sales_odd).collect()}
    assert variants == {2: [" rep2", "Rep2", "rep2"], 3: ["rep3", "rëp3"]}
    collected = {r["ID"]: (list(r["departments"]), r["n_docs"]) for r in reports.group_collect(sales_odd).collect()}
    assert collected[None] == (["abc"], 2) and collected[2][0] == ["ABC", "abc", "xyz"]


def test_count_sorted_puts_null_key_first_among_ties(sales_odd):
    out = [(r["ID"], r["count"]) for r in reports.count_sorted(sales_odd).collect()]
    assert out == [(5, 1), (None, 2), (3, 2), (4, 2), (1, 3), (7, 4), (2, 6)]
