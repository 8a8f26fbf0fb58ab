"""A training corpus from raw documents: filter, deduplicate, decontaminate, mask, tokenise.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is stored as Parquet and read back as the next stage's ``docs``. All stages
but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm import byte_bpe, decontaminate, personal_data, quality_model, simhash
from docframe.session import new_work_dir
from docframe.sources.tables import read_table, spread


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, scores 0.5 or more."""
    model = quality_model.fit(docs, read_table(spark, tables_dir, "labels"))
    return spread(docs).where(quality_model.score(F.col("text"), model) >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.one_per_group(spread(docs), shingle_words=4, max_distance=4)


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    index = decontaminate.build_index(read_table(spark, tables_dir, "benchmark"))
    return spread(docs).where(F.size(decontaminate.leaked_items(F.col("text"), index)) == 0)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data masked; ``n_chars`` follows the new text."""
    found = spread(docs).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                                personal_data.find_spans(F.col("text")).alias("spans"))
    text = found.select("row", personal_data.masked(F.col("row.text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return text.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and whether they decode to its very bytes."""
    ranks, docs = byte_bpe.read_ranks(), spread(docs)
    ids = byte_bpe.encode(F.col("text"), ranks, byte_bpe.frequent_pieces(docs, ranks))
    tokens = docs.select("doc_id", "lang", "source", "text", ids.alias("token_ids"))
    exact = byte_bpe.decode(F.col("token_ids"), ranks) == F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", exact.alias("round_trip"))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_test_items),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the checkpoint folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
