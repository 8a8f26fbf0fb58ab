"""Pipelines given as text: a strict JSON array, or a shell-style command.

The shell form ``db.<collection>.aggregate([...])`` writes stage documents in
the relaxed syntax of the document shell: bare keys, single-quoted strings and
trailing commas.
Those are turned into strict JSON before parsing; text inside quoted literals
is left exactly as written, blanks included.
"""

from __future__ import annotations

import json
import re

_COMMAND = re.compile(r"^\s*db\.(?P<collection>.+?)\.aggregate\s*\((?P<body>.*)\)\s*;?\s*$", re.DOTALL)
_TOKEN = re.compile(
    r'"(?:\\.|[^"\\])*"'              # double-quoted string: kept as is
    r"|'(?P<single>(?:\\.|[^'\\])*)'"  # single-quoted string: re-quoted
    r"|(?P<lead>[{,]\s*)(?P<key>[A-Za-z_$][\w$.]*)(?P<colon>\s*:)"  # bare key
    r"|(?P<trailing>,)(?=\s*[}\]])",  # trailing comma before a closing bracket
    re.DOTALL,
)


def parse_stages_json(text: str) -> list[dict]:
    """Parse a strict JSON array of stage documents, or raise ValueError."""
    try:
        stages = json.loads(text)
    except (TypeError, json.JSONDecodeError) as exc:
        raise ValueError(f"stage text is not valid JSON: {exc}") from None
    if not isinstance(stages, list) or not all(isinstance(s, dict) for s in stages):
        raise ValueError("stage text must be a JSON array of stage documents")
    return stages


def _to_strict_json(text: str) -> str:
    def repl(m: re.Match) -> str:
        if m.group("trailing") is not None:
            return ""
        if m.group("key") is not None:
            return f'{m.group("lead")}"{m.group("key")}"{m.group("colon")}'
        if m.group("single") is not None:
            inner = m.group("single").replace("\\'", "'")
            return json.dumps(json.loads('"' + inner.replace('"', '\\"') + '"'))
        return m.group(0)
    return _TOKEN.sub(repl, text)


def parse_aggregate_command(text: str) -> tuple[str, list[dict]]:
    """Split ``db.<collection>.aggregate([...])`` into the collection and its stages."""
    m = _COMMAND.match(text)
    if not m:
        raise ValueError("expected a command of the form db.<collection>.aggregate([...])")
    return m.group("collection"), parse_stages_json(_to_strict_json(m.group("body")))
