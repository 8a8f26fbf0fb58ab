"""Secrets in texts, and who owns them across the corpus.

Patterns give candidate spans. The hash of each candidate's value is counted
by distinct repositories and owners over the whole corpus: a value that many
owners hold is a copied example, a value of one owner looks like a live
credential. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docframe.session import materialize


class SecretKind(NamedTuple):
    """Matches of ``pattern`` whose group ``value`` has ``least`` characters or more."""

    name: str
    pattern: str
    value: int
    least: int


ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_KINDS = (SecretKind("assign", ASSIGN, 1, 6), SecretKind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
              SecretKind("hex", r"[0-9a-f]{24,}", 0, 24))
# A long run with a digit, an upper-case and a lower-case letter: keys of no known format.
OPEN_KIND = SecretKind(
    "opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{32,}+", 0, 32)


def spans(text: Column, kind: SecretKind, rank: int) -> Column:
    """All matches as array of (start, rank, end, kind, value hash), in code points, leftmost and non-overlapping.

    Splitting the text at the pattern gives the gaps between the matches; with
    the lengths of gaps and matches every position follows by addition.
    """
    pattern = F.lit(kind.pattern)
    gaps, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, pattern, 0)
    values = F.regexp_extract_all(text, pattern, kind.value) if kind.value else found
    steps = F.transform(found, lambda m, i: F.struct(
        F.length(F.get(gaps, i)).alias("gap"), F.length(m).alias("size"), F.get(values, i).alias("value")))
    element = f"array<struct<start:int,rank:int,end:int,kind:string,value:long>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(element).alias("out"))
    placed = F.aggregate(
        steps, start,
        lambda s, m: F.struct((s["at"] + m["gap"] + m["size"]).alias("at"), F.when(
            F.length(m["value"]) >= kind.least,
            F.concat(s["out"], F.array(F.struct(
                (s["at"] + m["gap"]).alias("start"), F.lit(rank).alias("rank"), (s["at"] + m["gap"] + m["size"]).alias("end"),
                F.lit(kind.name).alias("kind"), F.xxhash64(m["value"]).alias("value"))))).otherwise(s["out"]).alias("out")),
        lambda s: s["out"])
    return F.when(text.rlike(kind.pattern), placed).otherwise(F.array().cast(element))


def span_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then kind."""
    return F.array_join(F.transform(F.sort_array(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
         repository_col: str | None = None, shared_owners: int = 3) -> DataFrame:
    """One row per document row: ``id_col``, ``found`` (all spans), ``base`` (spans of the fixed kinds), ``n_live``, ``n_shared``.

    Open-ended candidates are added to the fixed kinds only where their value
    looks live: fewer than ``shared_owners`` distinct owners hold it.
    ``n_live`` and ``n_shared`` tell all candidates of a row apart in the same
    way. A repository is a (owner, ``repository_col``) pair, by default the
    document. Null texts hold nothing; null owners count as one owner.
    """
    text = F.coalesce(F.col("t"), F.lit(""))
    kinds = [spans(text, kind, rank) for rank, kind in enumerate(BASE_KINDS)]
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t"), F.col(owner_col).cast("string").alias("owner"),
                       F.col(repository_col or id_col).cast("string").alias("repository"))
    rows = read.select("id", "owner", "repository", F.concat(*kinds).alias("base"),
                       spans(text, OPEN_KIND, len(BASE_KINDS)).alias("open"))
    # An opaque run inside a fixed-format finding is that finding, not another one.
    apart = F.filter("open", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    rows = materialize(rows.select("id", "owner", "repository", "base", apart.alias("open")))
    rows = rows.withColumn("row", F.monotonically_increasing_id())  # fixed: the rows are stored
    seen = rows.select("row", "owner", "repository", F.explode(F.concat("base", "open")).alias("span"))
    holders = (seen.groupBy(F.col("span.value").alias("value"), "owner").agg(F.count_distinct("repository").alias("n"))
               .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories")))
    judged = (seen.select("row", "span", F.col("span.value").alias("value")).join(holders, "value")
              .withColumn("live", F.col("owners") < shared_owners))
    added = judged.groupBy("row").agg(
        F.collect_list(F.when(F.col("live") & (F.col("span.kind") == OPEN_KIND.name), F.col("span"))).alias("added"),
        F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_shared"),
        F.max("repositories").alias("most_repositories"))
    return rows.join(added, "row", "left").select(
        F.col("id").alias(id_col), F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added")).alias("found"),
        "base", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_shared", "most_repositories")])
