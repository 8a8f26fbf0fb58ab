"""Erasure of a person, on invented records."""

from datetime import datetime

from pyspark.sql import functions as F

from docframe.operators.erasure import line_field

SALE = "ID int, Name string, Department string, SaleNo int, Date string"


def test_line_fields_end_at_commas_outside_quotes(spark):
    lines = [("7,Kalo,x",), (' "7" , " Kalo, R" ,x',), ("7",), ("",), (None,), ('"7,Kalo',), ("8,Kalo\r",)]
    got = spark.createDataFrame(lines, "line string").select(line_field(F.col("line"), 0), line_field(F.col("line"), 1)).collect()
    assert [tuple(r) for r in got] == [("7", "Kalo"), ("7", "Kalo, R"), ("7", ""), ("", ""), (None, None), ("7,Kalo", ""), ("8", "Kalo")]
