"""Streamed removal of copies ends as the batch job does, whatever the order and restarts."""

from docframe.operators.mutations import dedupe_copies
from docframe.streaming.copies import deduplicated, start_dedupe_copies


def test_stream_equals_batch(spark, sales_odd, tmp_path):
    docs = sales_odd.unionByName(sales_odd.selectExpr("concat('0', _id) AS _id", "ID", "Name", "Department", "SaleNo", "Date"))
    source, sink = str(tmp_path / "in"), str(tmp_path / "kept")
    for wave in ("_id NOT LIKE '0%'", "_id LIKE '0%'"):  # the smaller ids come later
        docs.where(wave).write.mode("append").parquet(source)
        start_dedupe_copies(spark.readStream.schema(docs.schema).parquet(source), sink, str(tmp_path / "checkpoint")).awaitTermination()
    rows = lambda df: sorted(map(str, map(tuple, df.select(docs.columns).collect())))
    assert rows(deduplicated(spark, sink)) == rows(dedupe_copies(docs))
