"""Agent sessions watched as their events arrive: each is closed at its end event or at its time limit.

A stateful operator keeps, per session, its first time and the few lines that
decide the outcome.  An event-time timer fires once the watermark has passed
the session's limit, so silent sessions are closed too, and drops the state.
Every change appends one row to a log that is partitioned by micro-batch: a
batch that is run again after a failure replaces its own rows only.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from freshet.functions.ordering import pick_top
from freshet.streaming.freshness import file_stream

LIMIT_SECONDS = 300
STATE = "started long, lines string"
LOG = "session_id string, started long, outcome string, seconds long, tool_starts long, last_tool string, closed boolean"


def session_lines(events: DataFrame) -> DataFrame:
    """``session_id``, ``seq``, time (``ts``, and ``at`` in microseconds), ``kind`` and ``tool`` of every event line.

    Only lines that are JSON objects have a kind and a tool.
    """
    line = F.try_parse_json("line")
    is_object = F.coalesce(line.isNotNull() & F.schema_of_variant(line).startswith("OBJECT"), F.lit(False))
    line = F.when(is_object, line)
    ts = F.col("ts").cast("timestamp")
    return events.select("session_id", "seq", ts.alias("ts"), F.unix_micros(ts).alias("at"),
                         F.try_variant_get(line, "$.type", "string").alias("kind"),
                         F.try_variant_get(line, "$.tool", "string").alias("tool"))


def summarize(started: int, lines: dict[int, tuple], limit: int) -> tuple:
    """``outcome``, ``seconds``, ``tool_starts`` and ``last_tool`` from a session's lines ``{seq: (at, kind, tool)}``."""
    in_time = {seq: line for seq, line in sorted(lines.items()) if line[0] <= started + limit * 1_000_000}
    end = next((seq for seq, line in in_time.items() if line[1] == "agent_end"), None)
    tools = [line[2] for seq, line in in_time.items() if line[1] == "tool_start" and (end is None or seq < end)]
    seconds = limit if end is None else (in_time[end][0] - started) // 1_000_000
    return "timed_out" if end is None else "ended", seconds, len(tools), tools[-1] if tools else None


def watch_session(limit: int) -> Callable:
    """The state update of one session."""
    def update(key, frames, state):
        started, lines = state.get if state.exists else (None, "{}")
        lines = {int(seq): tuple(line) for seq, line in json.loads(lines).items()}
        timed_out = state.hasTimedOut
        for frame in [] if timed_out else frames:
            first = int(frame["at"].min())
            started = first if started is None else min(started, first)
            told = frame[frame["kind"].isin(["agent_end", "tool_start"])]
            for seq, at, kind, tool in zip(told["seq"], told["at"], told["kind"], told["tool"], strict=True):
                lines.setdefault(int(seq), (int(at), kind, tool if isinstance(tool, str) else None))
        # Lines beyond the limit can never count: an earlier start only brings the limit forward.
        until = started + limit * 1_000_000
        lines = {seq: line for seq, line in lines.items() if line[0] <= until}
        timer = until // 1000 + 1
        closed = timed_out or timer <= state.getCurrentWatermarkMs()
        if closed:
            state.remove()
        else:
            state.update((started, json.dumps(lines)))
            state.setTimeoutTimestamp(timer)
        yield pd.DataFrame([(key[0], started, *summarize(started, lines, limit), closed)],
                           columns=[c.split()[0] for c in LOG.split(", ")])

    return update


def monitor_sessions(spark: SparkSession, source: str, log: str, checkpoint: str, limit: int = LIMIT_SECONDS,
                     late: str = "1 day", max_files_per_trigger: int = 100) -> DataFrame:
    """Watch all event files not yet seen below ``source``, then return the sessions known so far.

    Lines may come in any order and more than once; what comes more than ``late``
    after the newest line counts no more once its session is closed.  At the end
    of the input, sessions without an end event are reported as timed out, also
    if no later event has moved the time on.
    """
    lines = session_lines(file_stream(spark, source, max_files_per_trigger)).withWatermark("ts", late)
    updates = lines.groupBy("session_id").applyInPandasWithState(
        watch_session(limit), LOG, STATE, "update", GroupStateTimeout.EventTimeTimeout)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    (updates.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return read_sessions(spark, log)


def read_sessions(spark: SparkSession, log: str) -> DataFrame:
    """The newest record of each session.

    A session that goes on after it was closed starts a new record with a later
    start; the one with the earliest start stands.
    """
    rows = spark.read.schema(f"{LOG}, batch long").parquet(log)
    newest = pick_top(rows, ["session_id"], [-F.col("started"), F.col("batch")])
    return newest.select("session_id", F.timestamp_micros("started").cast("timestamp_ntz").alias("started"), "outcome",
                         "seconds", "tool_starts", "last_tool")
