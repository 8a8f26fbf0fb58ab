"""Exported CSV files give every row back unchanged."""

from pyspark.sql import functions as F

from docframe.sources.exports import export_csv, read_export

TEXTS = [None, "", " ", " a ", "a,b", '"', '""', 'a"b', "\\", '\\"', "a\\", "a\nb", "\r\n", "\r", "a\r\n\n,b", "é \u0085😀", "\t", "#x", "null", "x" * 5000]


def test_any_text_survives(spark, tmp_path):
    rows = [(i, a, TEXTS[(i * 7) % len(TEXTS)], f"{i % 3:02d}") for i, a in enumerate(TEXTS * 2)] + [(None, None, None, "none")] * 2
    df = spark.createDataFrame(rows, "n int, a string, b string, part string")
    export_csv(df.drop("part"), str(tmp_path / "out"), F.when(F.col("n").isNull(), "none").otherwise(F.lpad((F.col("n") % 3).cast("string"), 2, "0")))
    got = read_export(spark, str(tmp_path / "out"), df.drop("part").schema)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, rows))
