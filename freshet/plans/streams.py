"""Streaming queries over the table folder, with their state kept in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshet.sources import history_store as store
from freshet.streaming import freshness, session_monitor


def _source(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest record per dataset from the run history read as a stream (resumable)."""
    root = f"{store.store_root(spark, tables_dir)}/stream_freshness"
    return freshness.stream_freshness(spark, _source(tables_dir, "run_history"), f"{root}/table",
                                      f"{root}/checkpoint")


def assemble_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent sessions assembled from their event lines as a stream (resumable)."""
    root = f"{store.store_root(spark, tables_dir)}/stream_sessions"
    return freshness.stream_sessions(spark, _source(tables_dir, "session_events"), f"{root}/table",
                                     f"{root}/checkpoint")


def monitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome, duration and tools of every agent session, from the event table read as a stream (resumable)."""
    root = f"{store.store_root(spark, tables_dir)}/monitor_sessions"
    return session_monitor.monitor_sessions(spark, _source(tables_dir, "session_events"), f"{root}/log",
                                            f"{root}/checkpoint")


# The batch result the stream must equal: per dataset the row with the
# greatest run date, then run id; the other fields only order differing rows
# of one run.
STREAM_FRESHNESS_SQL = """
SELECT dataset_id, run_id, run_date, source_url, last_obs_date, last_refresh_date, row_count, download_status
FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY run_date DESC, run_id DESC,
        row_count DESC NULLS LAST, source_url DESC NULLS LAST, last_obs_date DESC NULLS LAST,
        last_refresh_date DESC NULLS LAST, download_status DESC NULLS LAST) AS rn
      FROM run_history)
WHERE rn = 1
"""

MONITOR_SESSIONS_SQL = """
WITH e AS (SELECT session_id, seq, min(ts) AS ts, min(line) AS line FROM session_events GROUP BY ALL),
s AS (SELECT *, min(ts) OVER (PARTITION BY session_id) AS started,
        CASE WHEN json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' THEN line END AS j FROM e),
k AS (SELECT *, j ->> '$.type' AS kind FROM s WHERE ts <= started + INTERVAL 300 SECOND),
f AS (SELECT session_id, min(seq) AS end_seq, arg_min(ts, seq) AS end_ts FROM k WHERE kind = 'agent_end' GROUP BY 1)
SELECT k.session_id, started, CASE WHEN end_seq IS NULL THEN 'timed_out' ELSE 'ended' END AS outcome,
  coalesce(CAST(floor(epoch_us(end_ts - started) / 1000000) AS BIGINT), 300) AS seconds,
  count(*) FILTER (WHERE kind = 'tool_start' AND (end_seq IS NULL OR seq < end_seq)) AS tool_starts,
  (max({'seq': seq, 'tool': j ->> '$.tool'}) FILTER (WHERE kind = 'tool_start' AND (end_seq IS NULL OR seq < end_seq))).tool AS last_tool
FROM k LEFT JOIN f ON k.session_id = f.session_id GROUP BY k.session_id, started, end_seq, end_ts
"""

__all__ = ["stream_freshness", "assemble_sessions_stream", "monitor_sessions", "STREAM_FRESHNESS_SQL", "MONITOR_SESSIONS_SQL"]
