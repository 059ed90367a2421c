"""Agent sessions: rebuild each session's answer from its JSON event lines, then parse it.

Lines are deduplicated on (session, seq), invalid JSON is skipped, and a
session ends at its first ``agent_end`` event.  The answer is the session's
``text_delta`` pieces in order, added while the text is under a size cap;
the end event's last assistant message is appended when the text lacks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEXT_CAP = 524_288
MESSAGES = "array<struct<role:string,content:array<struct<type:string,text:string>>>>"


def parse_events(events: DataFrame, dedupe: bool = True, keep_invalid: bool = False) -> DataFrame:
    """``(session_id, seq, kind, delta, final_text)`` for every valid JSON object line.

    ``keep_invalid`` keeps other lines with a NULL kind, so a session is
    known even when none of its lines parse.
    """
    v = F.try_parse_json("line")
    if dedupe:
        events = events.dropDuplicates(["session_id", "seq"])
    extra = ["ts"] if "ts" in events.columns else []
    rows = events.select("session_id", "seq", v.alias("v"), *extra)
    valid = F.coalesce(F.col("v").isNotNull() & F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    if keep_invalid:
        rows = rows.withColumn("v", F.when(valid, F.col("v")))
    else:
        rows = rows.where(valid)
    kind = F.try_variant_get("v", "$.type", "string")
    event = F.try_variant_get("v", "$.assistantMessageEvent.type", "string")
    delta = F.when((kind == "message_update") & (event == "text_delta"),
                   F.try_variant_get("v", "$.assistantMessageEvent.delta", "string"))
    messages = F.try_variant_get("v", "$.messages", MESSAGES)
    assistant = F.filter(messages, lambda m: m.getField("role") == "assistant")
    last = F.try_element_at(assistant, F.lit(-1))
    final_text = F.array_join(F.transform(
        F.filter(last.getField("content"), lambda c: c.getField("type") == "text"),
        lambda c: c.getField("text")), "")
    return rows.select("session_id", "seq", kind.alias("kind"), delta.alias("delta"),
                       F.when(kind == "agent_end", final_text).alias("final_text"), *extra)


def assemble_sessions(events: DataFrame, cap: int = TEXT_CAP) -> DataFrame:
    """Per session: tool calls before the end, the assembled answer text, and whether it ended.

    The end is a grouped ``min`` per session; the cap needs a running length
    over the session's text pieces only (a narrow window of seq and length).
    """
    ev = parse_events(events)
    ends = ev.where(F.col("kind") == "agent_end").groupBy("session_id").agg(
        F.min_by("final_text", "seq").alias("final_text"), F.min("seq").alias("end_seq"))
    live = ev.join(ends.select("session_id", "end_seq"), "session_id", "left").where(
        F.col("end_seq").isNull() | (F.col("seq") < F.col("end_seq")))
    tools = live.groupBy("session_id").agg(F.count_if(F.col("kind") == "tool_start").cast("long").alias("tool_starts"))
    pieces = live.where(F.col("delta").isNotNull()).select("session_id", "seq", "delta")
    w = Window.partitionBy("session_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum(F.length("delta")).over(w), F.lit(0)))
    kept = pieces.where(F.col("_before") < cap).groupBy("session_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "delta"))),
                                 lambda p: p.getField("delta")), "").alias("text"))
    sessions = events.select("session_id").distinct()
    out = (sessions.join(tools, "session_id", "left").join(kept, "session_id", "left")
           .join(ends, "session_id", "left"))
    text = F.coalesce(F.col("text"), F.lit(""))
    final = F.col("final_text")
    appended = F.when(final.isNotNull() & (final != "") & ~text.contains(final),
                      F.when(text == "", final).otherwise(F.concat(text, F.lit("\n"), final))).otherwise(text)
    return out.select("session_id", F.coalesce("tool_starts", F.lit(0)).cast("long").alias("tool_starts"),
                      appended.alias("text"), F.col("end_seq").isNotNull().alias("ended"))


YEAR_WORD_RE = r"\b(19\d{2}|20[0-2]\d|2030)\b"


def extract_json_answers(texts: DataFrame, key: str = "last_obs_date") -> DataFrame:
    """Typed date records from free answer text, tolerating fences, prose and broken JSON.

    The first flat JSON object holding ``key`` with a four-digit year wins
    (status ``ok``); otherwise the largest whole-word year 1900-2030
    (``fallback``); otherwise ``parse_error``.
    """
    body = F.regexp_replace("text", r"(?m)^```[^\n]*(\n|$)", "")
    cands = F.regexp_extract_all(body, F.lit(r"\{[^{}]*\}"), 0)
    parsed = F.transform(cands, lambda c: F.try_parse_json(c))
    good = F.filter(parsed, lambda v: v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
                    & F.coalesce(F.try_variant_get(v, f"$.{key}", "string").rlike(r"\d{4}"), F.lit(False)))
    first = F.try_element_at(good, F.lit(1))
    years = F.regexp_extract_all(body, F.lit(YEAR_WORD_RE), 1)
    best_year = F.array_max(F.transform(years, lambda y: y.cast("int")))
    status = (F.when(first.isNotNull(), F.lit("ok")).when(best_year.isNotNull(), F.lit("fallback"))
              .otherwise(F.lit("parse_error")))
    date = (F.when(first.isNotNull(), F.try_variant_get(first, f"$.{key}", "string"))
            .when(best_year.isNotNull(), best_year.cast("string")))
    column = F.when(first.isNotNull(), F.try_variant_get(first, "$.column_used", "string"))
    return texts.select("session_id", date.alias(key), column.alias("column_used"), status.alias("status"))
