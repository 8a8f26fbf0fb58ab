"""The corpus operators as named jobs over a folder of tables: ``job(spark, tables_dir)``.

``documents(doc_id, text, source, ...)`` holds the corpus, ``benchmark(item_id,
text)`` the test items that must not leak into it, ``labels(doc_id, quality)``
judgements of some documents and ``pages(page_id, url, html)`` raw web pages.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm import personal_data as private
from docframe.llm import quality_rules as rules
from docframe.llm import repeated_passages as passages
from docframe.llm import secret_scan as secrets
from docframe.llm import token_alignment as alignment
from docframe.llm import byte_bpe, decontaminate, quality_model, sharding, simhash, url_rules, warc
from docframe.session import new_work_dir
from docframe.sources.tables import read_table, spread


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by 4-word SimHash within 4 bits."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicate_groups(spread(docs), shingle_words=4, max_distance=4)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rules.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines", "n_text_words")


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by site rules, then by junk words in the host."""
    pages = spread(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    sites = [url_rules.site_rule(site, verdict) for verdict, site in (
        ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
        ("block", "net/es/"), ("block", "net/fr/"))]
    return url_rules.judge_urls(pages, [*sites, *url_rules.SPAM_WORDS])


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with a digest of the fixed-format findings."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.scan(docs).select(
        "doc_id", *[count(kind.name) for kind in secrets.BASE_KINDS],
        F.sha2(secrets.span_text(F.col("base")), 256).alias("base_sha256"),
        secrets.span_text(F.col("found")).alias("spans"), "n_live", "n_shared", "most_repositories")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is never learnt from, to measure accuracy."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality_model.score(F.col("text"), quality_model.fit(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (document, test item) pair where the document holds the item, if lightly edited."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    index = decontaminate.build_index(read_table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", F.inline(decontaminate.leaked_items(F.col("text"), index)))


def bpe_round_trip(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document as BPE tokens and back, as digests of both."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    ranks = byte_bpe.read_ranks(rank_file)
    ids = byte_bpe.encode(F.col("text"), ranks, byte_bpe.frequent_pieces(docs, ranks))
    return docs.select("doc_id", ids.alias("ids")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, with a digest of the exact findings."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = docs.select("doc_id", private.find_spans(F.col("text")).alias("found"))
    exact = found.withColumn("base", F.filter("found", lambda s: ~s["learnt"]))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return exact.select("doc_id", *map(count, private.KINDS), F.sha2(line("base"), 256).alias("base_sha256"), line("found").alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere, as a digest."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return passages.without_repeats(docs, window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record, equal payloads once, and list the records read back."""
    warc.register(spark)
    folder = new_work_dir(spark, "warc")
    pages = spread(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    warc.to_records(pages).write.format("warc").mode("append").save(folder)
    page = lambda c: F.try_element_at(F.regexp_extract_all(c, F.lit(r"^<urn:page:(-?\d+)>$"), 1), F.lit(1)).cast("long")
    return spark.read.format("warc").load(folder).select(
        page("record_id").alias("page_id"), F.coalesce(F.length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def shard_assignment(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document by its id, and its shard once another one is appended."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return sharding.place(docs, shards).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document under a byte-level and a SentencePiece vocabulary: groups of tokens, and how common their links are."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    aligned = alignment.align(docs, (folder / "byte_bpe_50k.json").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.with_link_counts(aligned.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links")).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
