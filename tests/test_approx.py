"""Approximate reports stay within their stated error; sampling is reproducible."""

import math
import os

from pyspark.sql import functions as F

from docframe.operators import approx
from docframe.sources.tables import read_table


def test_distinct_and_quantiles_within_bounds(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "sale_docs")
    exact = {r["Department"]: r["n"] for r in docs.groupBy("Department").agg(F.countDistinct("ID").alias("n")).collect()}
    for r in approx.approx_distinct(docs).collect():
        n = exact[r["Department"]]
        assert abs(r["approx_reps"] - n) <= (1 if n < 20 else 0.05 * n)
    values = {}
    for r in docs.select("Department", "SaleNo").collect():
        if r["SaleNo"] is not None:
            values.setdefault(r["Department"], []).append(r["SaleNo"])
    for r in approx.approx_quantiles(docs).collect():
        vals = sorted(values.get(r["Department"], []))
        if not vals:
            assert r["p50"] is None and r["p90"] is None
            continue
        n = len(vals)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            rank = math.ceil(q * n)
            lo = vals.index(got) + 1
            hi = n - vals[::-1].index(got)
            assert lo <= rank + 0.01 * n and hi >= rank - 0.01 * n


def test_heavy_hitters_are_exact_counts(sales_odd):
    got = {r["ID"]: r["est_docs"] for r in approx.heavy_hitters(sales_odd, share=0.2).collect()}
    assert got == {2: 6, 7: 4}


def test_hash_sample_is_reproducible_and_sized(spark):
    df = spark.range(200000).select(F.col("id").cast("string").alias("_id"))
    a = approx.hash_sample(df, 0.01, 7)
    b = approx.hash_sample(df.repartition(13), 0.01, 7)
    ka, kb = a.count(), b.count()
    assert ka == kb and sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    assert abs(ka - 2000) <= 4 * math.sqrt(0.0099 * 200000) + 1
