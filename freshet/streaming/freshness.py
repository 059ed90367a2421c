"""Streaming jobs: the latest record per dataset, and agent sessions assembled as they arrive.

Both read a folder of Parquet files as a file stream, so each trigger
processes only files not seen before, and both keep their progress in a
checkpoint so a stopped job resumes without losing or double-counting rows.
Results are merged into a :class:`~freshet.sources.results_table.ResultsTable`
from ``foreachBatch``; the merge keeps, per key, the greater record, so
replaying a batch after a failure changes nothing.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from freshet.functions.ordering import pick_top
from freshet.operators import sessions as ss
from freshet.sources.results_table import ResultsTable

FRESHNESS_COLUMNS = ["dataset_id", "run_id", "run_date", "source_url", "last_obs_date", "last_refresh_date",
                     "row_count", "download_status"]
# Order that makes one history row newer than another; the remaining fields
# only make the choice among differing rows of one run deterministic.
FRESHNESS_ORDER = ["run_date", "run_id", "row_count", "source_url", "last_obs_date", "last_refresh_date",
                   "download_status"]


def file_stream(spark: SparkSession, source: str, max_files_per_trigger: int) -> DataFrame:
    """A Parquet file stream over ``source``: a folder of files, or one file (its folder, filtered)."""
    schema = spark.read.parquet(source).schema
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(source)
    return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())


def latest_records(rows: DataFrame) -> DataFrame:
    """Batch form: per dataset the row with the greatest run date, then run id."""
    return pick_top(rows.select(*FRESHNESS_COLUMNS), ["dataset_id"], [F.col(c) for c in FRESHNESS_ORDER])


def stream_freshness(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Run the latest-record stream over every file not yet processed, then return the table.

    Each micro-batch is reduced per dataset and merged with the stored
    records by the same ordering, so a late row with an earlier run date
    never replaces a later record.
    """
    stream = file_stream(spark, source, max_files_per_trigger)
    table = ResultsTable(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = table.read()
        fresh = latest_records(batch)
        merged = fresh if current is None else latest_records(current.unionByName(fresh))
        table.replace(merged)

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    result = table.read()
    if result is None:
        return spark.createDataFrame([], latest_records(spark.read.parquet(source)).schema)
    return result


SESSION_STATE = "events string"
SESSION_OUT = "session_id string, tool_starts long, text string, ended boolean"


def _session_update(key, frames, state):
    """Merge a session's new events into its stored events and emit the session's current answer."""
    events = json.loads(state.get[0]) if state.exists else []
    for pdf in frames:
        events.extend(pdf[["seq", "kind", "delta", "final_text"]].astype(object).where(
            pdf[["seq", "kind", "delta", "final_text"]].notna(), None).values.tolist())
    seen = {}
    for seq, kind, delta, final in events:
        seen.setdefault(int(seq), (int(seq), kind, delta, final))
    ordered = [seen[s] for s in sorted(seen)]
    tools, text, ended, final_text = 0, "", False, None
    for seq, kind, delta, final in ordered:
        if kind is None:
            continue
        if kind == "agent_end":
            ended, final_text = True, final
            end_seq = seq
            break
        if kind == "tool_start":
            tools += 1
        if delta is not None and len(text) < ss.TEXT_CAP:
            text += delta
    if final_text and final_text not in text:
        text = final_text if text == "" else text + "\n" + final_text
    if ended:
        # Lines after the end event can never change the answer; keep only those before it.
        ordered = [e for e in ordered if e[0] <= end_seq]
    state.update((json.dumps(ordered),))
    yield pd.DataFrame({"session_id": [key[0]], "tool_starts": [tools], "text": [text], "ended": [ended]})


def stream_sessions(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                    max_files_per_trigger: int = 1) -> DataFrame:
    """Assemble agent sessions from a file stream of event lines, ordered by seq across batches.

    Per-session state holds the session's events, so lines that arrive late
    or are delivered again still land in seq order and count once.  Late
    lines are never dropped by a watermark.  Once a session has ended, its
    state keeps only the lines up to the end event.
    """
    raw = file_stream(spark, source, max_files_per_trigger)
    parsed = ss.parse_events(raw.select("session_id", "seq", "line"), dedupe=False, keep_invalid=True)
    updates = parsed.groupBy("session_id").applyInPandasWithState(
        _session_update, SESSION_OUT, SESSION_STATE, "update", GroupStateTimeout.NoTimeout)
    table = ResultsTable(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch comes out of a stateful operator, which must run once per
        # batch: stage it (idempotently, by batch id) and merge the staged copy.
        staged = f"{table.path}/_batches/{batch_id:08d}"
        batch.write.mode("overwrite").parquet(staged)
        fresh = spark.read.parquet(staged)
        current = table.read()
        merged = fresh if current is None else fresh.unionByName(
            current.join(fresh.select("session_id"), "session_id", "left_anti"))
        table.replace(merged)

    query = (updates.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()
