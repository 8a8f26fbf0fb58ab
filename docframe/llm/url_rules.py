"""URL verdicts from pattern rules, found by their rarest literal token.

A rule pattern is matched against ``host + path``. It is literal text with
three special characters: ``|`` at its start anchors it to the host or to one of
the host's dots, ``*`` stands for any characters, and ``#`` at its start makes
the rest a word that the host must hold as a whole token.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = r"[^\W_]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``pattern`` decides ``verdict``; ``name`` is reported, and longer names win."""

    pattern: str
    verdict: str
    name: str | None = None


# Words in the names of junk hosts; they apply where no site rule does.
SPAM_WORDS = tuple(UrlRule(f"#{word}", "block") for word in ("spam", "casino", "pills", "bets", "adult", "ads"))


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule such as ``example.com/en/``: the host and its subdomains, paths starting with the rest."""
    return UrlRule(f"|{site}*", verdict, site)


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/ ? #`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text between the host and ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def whole_tokens(pattern: str) -> list[str]:
    """Letter-digit runs that every match holds as whole tokens: those not touching a ``*`` or an open end."""
    if pattern.startswith("#"):
        return [pattern[1:]]
    return [m.group() for m in re.finditer(TOKEN, pattern)
            if (m.start() and pattern[m.start() - 1] != "*") and (m.end() < len(pattern) and pattern[m.end()] != "*")]


def compiled(pattern: str) -> re.Pattern:
    """The regular expression of a rule pattern, for ``match`` on host + path."""
    if pattern.startswith("#"):
        return re.compile(rf"(?:[^/]*(?:[^\w/]|_))?{re.escape(pattern[1:])}(?![^\W_])")
    site = pattern.startswith("|")
    body = ".*".join(re.escape(part) for part in pattern[site:].split("*"))
    return re.compile(("(?:[^/]*\\.)?" if site else "") + body, re.S)


class RuleIndex:
    """Rules under their rarest literal token; rules without one are tried on every URL."""

    def __init__(self, rules: Iterable[UrlRule], token_counts: dict[str, int]):
        self.by_token: dict[str, list[tuple[int, re.Pattern, UrlRule]]] = defaultdict(list)
        for order, rule in enumerate(rules):
            tokens = whole_tokens(rule.pattern)
            rarest = min(tokens, key=lambda t: (token_counts.get(t, 0), t)) if tokens else ""
            self.by_token[rarest].append((order, compiled(rule.pattern), rule))

    def best(self, host: str, path: str) -> UrlRule | None:
        """The fitting rule with the longest name, the earlier of equals; None if no rule fits."""
        if not host:
            return None
        url, found = host + path, []
        for token in {"", *re.findall(TOKEN, url)}:
            found += [(-len(rule.name or ""), order, rule) for order, pattern, rule in self.by_token.get(token, ())
                      if pattern.match(url)]
        return min(found)[2] if found else None


def count_tokens(urls: DataFrame, tokens: Sequence[str]) -> dict[str, int]:
    """How many URLs ``(host, path)`` hold each of ``tokens``; at most one number per token comes back."""
    held = F.array_intersect(F.regexp_extract_all(F.concat("host", "path"), F.lit(r"[\p{L}\p{N}]+"), 0),
                             F.array(*[F.lit(t) for t in tokens]).cast("array<string>"))
    return {t: n for t, n in urls.select(F.explode(held).alias("t")).groupBy("t").count().collect()}


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", max_rules: int = 500_000) -> DataFrame:
    """One row per page row: ``(id_col, host, path, rule, verdict)``.

    ``rule`` is the name of the winning rule, null if it has none or no rule
    fits; the verdict is then that of the unnamed rule or ``default``. Rules
    travel to every task, so more than ``max_rules`` are refused. Null URLs
    and those without ``://`` have an empty host and get ``default``.
    """
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules; at most {max_rules} fit in every task")
    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    index = RuleIndex(rules, count_tokens(urls, sorted({t for r in rules for t in whole_tokens(r.pattern)})))
    kind = pa.struct([("rule", pa.string()), ("verdict", pa.string())])

    def decide(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        best = (index.best(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist()))
        return pa.array([{"rule": r.name, "verdict": r.verdict} if r else {"rule": None, "verdict": default}
                         for r in best], kind)

    judged = urls.withColumn("best", F.arrow_udf(decide, "rule string, verdict string")("host", "path"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "best.rule", "best.verdict")
