"""Personal data in texts: exact patterns, and a learnt tagger for what they miss."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from docframe.llm.span_tagger import SpanTagger

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,end:int,kind:string,learnt:boolean>>"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins; saying so keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_STRETCH = re.compile(r"[0-9@](?:[^0-9@]{0,24}[0-9@])*")
MARGIN = 24


def luhn(digits: str) -> bool:
    """Checksum of card numbers: every second digit from the right counts double, less 9 above 9."""
    doubled = (2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their ``@`` so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def exact_spans(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of everything the patterns and their checks accept, in order."""
    if not text or not _HINT.search(text):
        return []
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split("."))]
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m.group()) <= 15]
    return sorted(found)


def invented_examples(count: int = 1800, seed: int = 3) -> tuple[list[str], list[list[tuple[str, int, int]]]]:
    """Made-up training texts with their spans: letters, dates, counts and prices around invented contacts."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("aeinorstlé", k=rng.randint(1, 11)))
    plain = (lambda: digits(rng.randint(1, 5)), lambda: f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}",
             lambda: f"{digits(2)}.{digits(2)}", lambda: f"v{digits(1)}.{digits(1)}.{digits(1)}", lambda: f"${digits(3)},{digits(3)}",
             lambda: f"{digits(2)}:{digits(2)}", lambda: f"{word()} @ {word()} {word()}", lambda: f"@{word()}", lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(24, 40))))
    private = {
        "email": lambda: (f"{word()}{rng.choice(['', '.' + digits(2), '_' + word(), '.' + word()])}{rng.choice(['@', ' @ '])}"
                          f"{word()}{rng.choice([digits(1), ''])}{rng.choice(['', '.' + word()])}.{rng.choice(['com', 'org', 'net', 'de'])}"),
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": lambda: rng.choice([digits(16), digits(15), f"{digits(4)} {digits(4)} {digits(4)} {digits(4)}", "-".join(digits(4) for _ in range(4))]),
        "phone": lambda: rng.choice(["+1 ", "+49 ", ""]) + rng.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"{digits(3)} {digits(3)} {digits(4)}"]),
    }
    texts, labels = [], []
    for _ in range(count):
        text, spans = "", []
        while len(text) < 90:
            if rng.random() < 0.25:
                kind = rng.choice(KINDS)
                value = private[kind]()
                spans.append((kind, len(text), len(text) + len(value)))
            else:
                value = rng.choice(plain)() if rng.random() < 0.25 else " ".join(word() for _ in range(rng.randint(1, 4)))
            text += value + rng.choice([" ", " ", " ", ", ", ". ", "\n"])
        texts.append(text.capitalize() if rng.random() < 0.3 else text)
        labels.append(spans)
    return texts, labels


@lru_cache(1)
def default_tagger() -> SpanTagger:
    """The tagger trained on the invented examples; the same weights in every run."""
    return SpanTagger(KINDS).train(*invented_examples())


def all_spans(texts: list[str | None], tagger: SpanTagger) -> list[list[dict]]:
    """Exact spans of every text plus learnt ones that touch none of them, by start.

    The tagger reads every stretch with an @, or with digits over 6 characters
    or more, and its surroundings; no kind of personal data here comes without one.
    """
    out, stretches, origin = [], [], []
    for n, text in enumerate(texts):
        out.append([{"start": s, "end": e, "kind": KINDS[k], "learnt": False} for s, k, e in exact_spans(text)])
        for m in _STRETCH.finditer(text or ""):
            if m.end() - m.start() >= 6 or "@" in m.group():
                start = max(0, m.start() - MARGIN)
                stretches.append(text[start:m.end() + MARGIN])
                origin.append((n, start))
    for (n, start), found in zip(origin, tagger.find(stretches)):
        for kind, a, b in found:
            value = texts[n][start + a:start + b]
            a, b = start + a + len(value) - len(value.lstrip()), start + b - len(value) + len(value.rstrip())
            if sum(c.isdigit() for c in texts[n][a:b]) >= 7 or (kind == "email" and re.search(r"\w\W{0,3}@", texts[n][a:b])):
                if all(b <= s["start"] or s["end"] <= a for s in out[n]):
                    out[n].append({"start": a, "end": b, "kind": kind, "learnt": True})
    return [sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]))) for spans in out]


def find_spans(text: Column, tagger: SpanTagger | None = None) -> Column:
    """Spans of personal data in a text column, in code points; empty for null and empty texts."""
    tagger = tagger or default_tagger()
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("learnt", pa.bool_())]))

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([s for at in range(0, len(texts), 500) for s in all_spans(texts[at:at + 500].to_pylist(), tagger)], kind)

    return F.arrow_udf(batch, SPANS)(text)


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one mask."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start,
        lambda s, x: F.struct(
            F.when(x["start"] >= s["at"], F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("["), x["kind"], F.lit("]")))
            .otherwise(s["out"]).alias("out"), F.greatest(s["at"], x["end"]).alias("at")),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))))
