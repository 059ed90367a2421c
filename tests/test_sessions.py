"""Session assembly and answer parsing against plain Python versions of the same rules."""

import json
import re
from collections import Counter

import duckdb
import pytest

from freshet.plans import sessions
from tests.compare import _norm

CAP = 524_288


def assemble(rows):
    by = {}
    for sid, seq, line in rows:
        by.setdefault(sid, {}).setdefault(seq, line)
    out = []
    for sid, lines in by.items():
        tools, text, ended, final = 0, "", False, None
        for seq in sorted(lines):
            try:
                ev = json.loads(lines[seq])
            except Exception:
                continue
            if not isinstance(ev, dict):
                continue
            if ev.get("type") == "agent_end":
                ended = True
                msgs = [m for m in (ev.get("messages") or []) if m.get("role") == "assistant"]
                if msgs:
                    final = "".join(c.get("text") or "" for c in (msgs[-1].get("content") or [])
                                    if c.get("type") == "text")
                break
            if ev.get("type") == "tool_start":
                tools += 1
            ame = ev.get("assistantMessageEvent") or {}
            if ev.get("type") == "message_update" and ame.get("type") == "text_delta" and ame.get("delta") is not None:
                if len(text) < CAP:
                    text += ame["delta"]
        if final and final not in text:
            text = final if text == "" else text + "\n" + final
        out.append((sid, tools, text, ended))
    return out


def answer(sid, text):
    body = re.sub(r"(?m)^```[^\n]*(\n|$)", "", text)
    for cand in re.findall(r"\{[^{}]*\}", body):
        try:
            obj = json.loads(cand)
        except Exception:
            continue
        if isinstance(obj, dict) and obj.get("last_obs_date") is not None and re.search(r"\d{4}", str(obj["last_obs_date"])):
            v = obj["last_obs_date"]
            col = obj.get("column_used")
            return sid, v if isinstance(v, str) else json.dumps(v), col if col is None or isinstance(col, str) else json.dumps(col), "ok"
    years = [int(y) for y in re.findall(r"\b(19\d{2}|20[0-2]\d|2030)\b", body)]
    if years:
        return sid, str(max(years)), None, "fallback"
    return sid, None, None, "parse_error"


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def rows_of(tables):
    return duckdb.sql(f"SELECT session_id, seq, line FROM read_parquet('{tables}/session_events.parquet')").fetchall()


def compare(df, want):
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in want)
    assert got == want, (list((want - got).elements())[:2], list((got - want).elements())[:2])


def test_assemble_sessions(spark, tables):
    compare(sessions.assemble_sessions(spark, tables), assemble(rows_of(tables)))


def test_extract_json_answers(spark, tables):
    want = [answer(sid, text) for sid, _, text, _ in assemble(rows_of(tables))]
    compare(sessions.extract_json_answers(spark, tables), want)
