import datetime as dt

import pytest

from freshet.plans import streams
from freshet.streaming import session_monitor
from tests.compare import assert_same, duck_connection

START = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sessions_match_sql(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    assert_same(streams.monitor_sessions(spark, tables), duck_connection(tables), streams.MONITOR_SESSIONS_SQL)


def line(session, seq, second, kind, **more):
    """An event line made up for the test."""
    fields = "".join(f', "{k}": "{v}"' for k, v in more.items())
    return session, seq, START + dt.timedelta(seconds=second), f'{{"type": "{kind}"{fields}}}'


def test_restarts_late_lines_and_silent_sessions(spark, tmp_path):
    files = [
        [line("a", 1, 10, "tool_start", tool="read"), line("a", 4, 300, "agent_end"), line("b", 1, 5, "tool_start", tool="cut"),
         ("b", 2, START, "plain text"), line("d", 5, 7, "agent_end")],
        # Late, repeated and out of order: "a" began earlier, "b" ends after its limit, "d" had a tool before its end.
        [line("a", 0, 0, "agent_start"), line("a", 1, 10, "tool_start", tool="read"), line("a", 3, 20, "tool_start"),
         line("b", 9, 301, "agent_end"), line("d", 4, 9, "tool_start", tool="write"), line("d", 6, 8, "tool_start", tool="no")],
        # Days later "b" goes on although it was closed, and "c" never ends.
        [line("b", 10, 900_000, "agent_end"), line("c", 1, 900_000, "tool_start", tool="last")],
        [line("e", 1, 2_000_000, "agent_start")],
    ]
    source, log, checkpoint = (str(tmp_path / n) for n in ("events", "log", "checkpoint"))
    for rows in files:
        spark.createDataFrame(rows, "session_id string, seq long, ts timestamp_ntz, line string").coalesce(1).write.mode(
            "append").parquet(source)
        # Each call is a restart of the stream.
        got = session_monitor.monitor_sessions(spark, source, log, checkpoint)
    want = {("a", START, "ended", 300, 2, None), ("b", START, "timed_out", 300, 1, "cut"),
            ("c", START + dt.timedelta(seconds=900_000), "timed_out", 300, 1, "last"),
            ("d", START + dt.timedelta(seconds=7), "ended", 0, 1, "write"),
            ("e", START + dt.timedelta(seconds=2_000_000), "timed_out", 300, 0, None)}
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    # The timers of all sessions but the last have fired, and their records are marked as closed.
    closed = spark.read.parquet(log).where("closed").select("session_id").distinct().collect()
    assert {r.session_id for r in closed} >= {"a", "b", "c", "d"}
    again = session_monitor.monitor_sessions(spark, source, log, checkpoint)
    assert {tuple(r) for r in again.collect()} == want
