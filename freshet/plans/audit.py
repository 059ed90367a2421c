"""Freshness-audit queries over a folder of input tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs and
returns one DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables; the test suite compares the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators import history as hist
from freshet.sources import history_store as store
from freshet.sources.tables import read_table


def latest_per_dataset(spark: SparkSession, tables_dir: str, require: str = "none") -> DataFrame:
    """Baseline: each dataset's latest recorded observation and refresh dates and row count."""
    return hist.latest_per_dataset(read_table(spark, tables_dir, "run_history"), require)


def compute_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deltas of the newest run, appended to the ``delta`` history table and read back.

    The append replaces the run's partition, so rerunning the same run never
    duplicates it.
    """
    history = read_table(spark, tables_dir, "run_history")
    delta = hist.compute_delta(history, keep_run=True)
    path = f"{store.store_root(spark, tables_dir)}/delta"
    store.append_history(delta, path, text_columns=[])
    newest = history.agg(F.max("run_id")).first()[0]
    return (store.read_history(spark, path).where(F.col("run_id") == F.lit(newest))
            .select(*hist.DELTA_COLUMNS))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of every dataset of the newest run against its previous record."""
    return hist.run_report(read_table(spark, tables_dir, "run_history"))


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.report_summary(hist.run_report(read_table(spark, tables_dir, "run_history")))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.stage_counts(read_table(spark, tables_dir, "run_history"))


def dataset_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.dataset_universe(read_table(spark, tables_dir, "run_history"))


def check_refresh_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.check_refresh_consistency(read_table(spark, tables_dir, "run_history"))


def previous_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.previous_snapshot(read_table(spark, tables_dir, "run_history"))


def upsert_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newest run into the running results table, written as a new version."""
    from freshet.sources.results_table import ResultsTable
    history = read_table(spark, tables_dir, "run_history")
    merged = hist.upsert_newest_run(history)
    table = ResultsTable(spark, f"{store.store_root(spark, tables_dir)}/results")
    return table.replace(merged)


def observation_advances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.observation_advances(read_table(spark, tables_dir, "run_history"))


def failure_code_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.failure_code_trends(read_table(spark, tables_dir, "run_history"))


def staleness_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.staleness_by_host(hist.compute_delta(read_table(spark, tables_dir, "run_history")))


def catalog_history_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.catalog_history_drift(read_table(spark, tables_dir, "catalog"),
                                      read_table(spark, tables_dir, "run_history"))


def append_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every run of the history to a run-date-partitioned store and read it back.

    The whole input is appended twice to show that re-appending a run
    replaces it rather than adding copies.
    """
    history = read_table(spark, tables_dir, "run_history").select(*store.HISTORY_COLUMNS)
    path = f"{store.store_root(spark, tables_dir)}/history"
    store.append_history(history, path)
    store.append_history(history, path)
    return store.read_history(spark, path).select(*store.HISTORY_COLUMNS)


def evolve_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a history table with an early schema, then widen it for later runs.

    Runs up to the median run date are stored with the first eight columns;
    the table is then evolved to the full run-history schema and later runs
    are appended.  Reading back gives every row, with NULL in the new
    columns for the early runs.
    """
    history = read_table(spark, tables_dir, "run_history")
    path = f"{store.store_root(spark, tables_dir)}/evolving"
    # The middle one of the distinct run dates (one per run, not per row: a small set).
    dates = F.sort_array(F.collect_set("run_date"))
    cut = history.agg(F.element_at(dates, F.greatest(F.lit(1), F.ceil(F.size(dates) / 2).cast("int"))).alias("cut"))
    early = history.join(F.broadcast(cut), F.col("run_date") <= F.col("cut")).drop("cut")
    late = history.join(F.broadcast(cut), F.col("run_date") > F.col("cut")).drop("cut")
    store.append_history(early.select(*store.HISTORY_COLUMNS), path)
    store.evolve_history(spark, path, history.schema)
    store.append_history(late, path)
    return store.read_history(spark, path)


def snapshot_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep every run's stage results, and the newest run's file contents, per run.

    The downloaded contents on hand belong to the newest run.  Returns, per
    run and dataset, its download status, observation date and how many
    files and cells were kept, read back from the snapshots.
    """
    from freshet.sources import folders
    history = read_table(spark, tables_dir, "run_history")
    newest = history.agg(F.max("run_id")).first()[0]
    contents = read_table(spark, tables_dir, "cells").withColumn("run_id", F.lit(newest))
    root = f"{store.store_root(spark, tables_dir)}/snapshots"
    folders.snapshot_run(history, contents, root)
    results = folders.read_snapshot(spark, root, "stage_results")
    kept = folders.read_snapshot(spark, root, "contents").groupBy("run_id", "dataset_id").agg(
        F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("cells"))
    per_run = results.groupBy("run_id", "dataset_id").agg(
        F.max("download_status").alias("download_status"), F.max("last_obs_date").alias("last_obs_date"))
    return per_run.join(kept, ["run_id", "dataset_id"], "full").select(
        "run_id", "dataset_id", "download_status", "last_obs_date",
        F.coalesce("files", F.lit(0)).alias("files"), F.coalesce("cells", F.lit(0)).alias("cells"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

# Tie-break order between differing records of one dataset in one run.
_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in hist.TIE_BREAK_COLUMNS)

_TRIMMED_HISTORY = """
h AS (
  SELECT run_id, run_date, dataset_id,
         NULLIF(trim(source_url), '') IS NOT NULL AS _has_url,
         CASE WHEN trim(source_url) <> '' THEN source_url END AS source_url,
         CASE WHEN trim(last_obs_date) <> '' THEN last_obs_date END AS last_obs_date,
         CASE WHEN trim(last_refresh_date) <> '' THEN last_refresh_date END AS last_refresh_date,
         row_count, file_size_bytes,
         CASE WHEN trim(file_format) <> '' THEN file_format END AS file_format,
         CASE WHEN trim(download_status) <> '' THEN download_status END AS download_status,
         CASE WHEN trim(failure_code) <> '' THEN failure_code END AS failure_code,
         CASE WHEN trim(column_used) <> '' THEN column_used END AS column_used,
         files_checked, extraction_time_sec
  FROM run_history
)"""


def end_sql(x: str) -> str:
    t = f"trim({x})"
    return f"""(CASE WHEN regexp_matches({t}, '^\\d{{4}}$') THEN make_date(TRY_CAST({t} AS INT), 12, 31)
      WHEN regexp_matches({t}, '^\\d{{4}}-(0[1-9]|1[0-2])$')
        THEN last_day(make_date(TRY_CAST(substr({t},1,4) AS INT), TRY_CAST(substr({t},6,2) AS INT), 1))
      WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')
        THEN CAST(try_strptime(substr({t},1,10), '%Y-%m-%d') AS DATE) END)"""


def _report_start_sql(x: str) -> str:
    t = f"trim({x})"
    return f"""(CASE WHEN regexp_matches({t}, '^\\d{{4}}$') THEN make_date(TRY_CAST({t} AS INT), 1, 1)
      WHEN regexp_matches({t}, '^\\d{{4}}-(0[1-9]|1[0-2])$')
        THEN make_date(TRY_CAST(substr({t},1,4) AS INT), TRY_CAST(substr({t},6,2) AS INT), 1)
      WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')
           AND try_strptime(substr({t},1,10), '%Y-%m-%d') IS NOT NULL
        THEN CAST(try_strptime(substr({t},1,10), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches({t}, '^\\d{{4}}') THEN make_date(TRY_CAST(substr({t},1,4) AS INT), 1, 1) END)"""


def _label_sql(age: str) -> str:
    return f"""(CASE WHEN {age} IS NULL THEN 'No Date' WHEN {age} < 30 THEN 'Fresh'
      WHEN {age} < 180 THEN 'Recent' WHEN {age} < 365 THEN 'Stale' ELSE 'Very Stale' END)"""


LATEST_PER_DATASET_SQL = f"""
WITH {_TRIMMED_HISTORY},
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY run_date DESC, run_id DESC,
        {_TIE}) AS rn FROM h)
SELECT dataset_id, source_url AS url, last_obs_date, last_refresh_date, row_count, run_id
FROM r WHERE rn = 1
"""

_CURRENT = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id
           ORDER BY {_TIE}) AS rn
    FROM h WHERE run_id = (SELECT max(run_id) FROM h) {extra}) WHERE rn = 1
),
prior AS (SELECT * FROM h WHERE run_id < (SELECT max(run_id) FROM h)),
by_id AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY run_date DESC, run_id DESC,
           {_TIE}) AS rn FROM prior) WHERE rn = 1
)"""

COMPUTE_DELTA_SQL = f"""
WITH {_TRIMMED_HISTORY},
{_CURRENT.format(_TIE=_TIE, extra="AND (last_obs_date IS NOT NULL OR last_refresh_date IS NOT NULL)")},
by_url AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_url ORDER BY run_date DESC, run_id DESC,
           dataset_id ASC, {_TIE}) AS rn
    FROM prior WHERE source_url IS NOT NULL) WHERE rn = 1
),
j AS (
  SELECT c.*,
    CASE WHEN i.dataset_id IS NOT NULL THEN i.last_obs_date ELSE u.last_obs_date END AS p_obs,
    CASE WHEN i.dataset_id IS NOT NULL THEN i.last_refresh_date ELSE u.last_refresh_date END AS p_ref,
    CASE WHEN i.dataset_id IS NOT NULL THEN i.row_count ELSE u.row_count END AS p_rows
  FROM cur c LEFT JOIN by_id i ON c.dataset_id = i.dataset_id
             LEFT JOIN by_url u ON c.source_url = u.source_url
)
SELECT dataset_id, source_url, last_obs_date, p_obs AS prev_last_obs_date,
  CAST({end_sql('last_obs_date')} - {end_sql('p_obs')} AS BIGINT) AS date_delta_days,
  CAST(run_date - {end_sql('last_obs_date')} AS BIGINT) AS data_freshness_days,
  {_label_sql(f"(run_date - {end_sql('last_obs_date')})")} AS staleness_label,
  last_refresh_date, p_ref AS prev_last_refresh_date,
  CAST({end_sql('last_refresh_date')} - {end_sql('p_ref')} AS BIGINT) AS refresh_date_delta_days,
  row_count AS row_count_current, p_rows AS row_count_previous,
  CASE WHEN row_count IS NOT NULL AND p_rows IS NOT NULL THEN greatest(0, row_count - p_rows) END AS row_additions,
  CASE WHEN row_count IS NOT NULL AND p_rows IS NOT NULL THEN greatest(0, p_rows - row_count) END AS row_deletions
FROM j
"""

RUN_REPORT_SQL = f"""
WITH {_TRIMMED_HISTORY},
{_CURRENT.format(_TIE=_TIE, extra="")},
j AS (SELECT c.*, i.last_obs_date AS p_obs, i.row_count AS p_rows
      FROM cur c LEFT JOIN by_id i ON c.dataset_id = i.dataset_id)
SELECT dataset_id, source_url, coalesce(download_status, 'unknown') AS download_status,
  failure_code AS download_failure_code, last_obs_date, p_obs AS prev_last_obs_date,
  CAST({_report_start_sql('last_obs_date')} - {_report_start_sql('p_obs')} AS BIGINT) AS obs_date_delta_days,
  run_date AS refresh_date, row_count AS file_row_count, p_rows AS prev_file_row_count,
  CASE WHEN row_count IS NOT NULL AND p_rows IS NOT NULL THEN greatest(0, row_count - p_rows) END AS row_additions,
  CASE WHEN row_count IS NOT NULL AND p_rows IS NOT NULL THEN greatest(0, p_rows - row_count) END AS row_deletions,
  column_used, files_checked
FROM j ORDER BY dataset_id
"""

REPORT_SUMMARY_SQL = f"""
WITH rep AS ({RUN_REPORT_SQL})
SELECT CAST(count(*) AS BIGINT) AS total,
  CAST(count_if(last_obs_date IS NOT NULL) AS BIGINT) AS with_date,
  CAST(count_if(last_obs_date IS NOT NULL AND prev_last_obs_date IS NOT NULL) AS BIGINT) AS compared,
  CAST(count_if(obs_date_delta_days > 0) AS BIGINT) AS refreshed,
  CAST(count_if(prev_last_obs_date IS NOT NULL AND coalesce(obs_date_delta_days, 0) = 0) AS BIGINT) AS stale
FROM rep
"""

STAGE_COUNTS_SQL = f"""
WITH {_TRIMMED_HISTORY},
{_CURRENT.format(_TIE=_TIE, extra="")}
SELECT 'downloaded' AS stage, CAST(count_if(lower(trim(download_status)) = 'success') AS BIGINT) AS ok,
       CAST(count(*) AS BIGINT) AS total FROM cur
UNION ALL SELECT 'with_obs_date', CAST(count_if(last_obs_date IS NOT NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM cur
UNION ALL SELECT 'with_refresh_date', CAST(count_if(last_refresh_date IS NOT NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM cur
"""

DATASET_UNIVERSE_SQL = """
SELECT dataset_id FROM run_history
WHERE run_id = (SELECT max(run_id) FROM run_history) AND trim(last_obs_date) <> ''
UNION
SELECT dataset_id FROM run_history
WHERE run_id = (SELECT max(run_id) FROM run_history) AND trim(last_refresh_date) <> ''
"""

CHECK_REFRESH_CONSISTENCY_SQL = f"""
WITH {_TRIMMED_HISTORY},
{_CURRENT.format(_TIE=_TIE, extra="")},
y AS (SELECT dataset_id, last_obs_date, last_refresh_date,
        CAST(NULLIF(regexp_extract(last_obs_date, '(20\\d{{2}}|19\\d{{2}})', 1), '') AS INT) AS oy,
        CAST(NULLIF(regexp_extract(last_refresh_date, '(20\\d{{2}}|19\\d{{2}})', 1), '') AS INT) AS ry
      FROM cur)
SELECT dataset_id, last_obs_date, last_refresh_date, oy <= ry AS consistent FROM y
"""

PREVIOUS_SNAPSHOT_SQL = f"""
WITH {_TRIMMED_HISTORY},
keys AS (SELECT DISTINCT run_id, dataset_id FROM h),
cand AS (SELECT * FROM (
  SELECT run_id, dataset_id, row_count, last_obs_date,
         row_number() OVER (PARTITION BY dataset_id, run_id
           ORDER BY {_TIE}) AS rn
  FROM h WHERE row_count IS NOT NULL) WHERE rn = 1),
m AS (SELECT k.run_id, k.dataset_id, c.run_id AS prev_run_id, c.row_count AS prev_row_count,
        c.last_obs_date AS prev_last_obs_date,
        row_number() OVER (PARTITION BY k.run_id, k.dataset_id ORDER BY c.run_id DESC) AS rn
      FROM keys k LEFT JOIN cand c ON c.dataset_id = k.dataset_id AND c.run_id < k.run_id)
SELECT run_id, dataset_id, prev_run_id, prev_row_count, prev_last_obs_date FROM m WHERE rn = 1
"""

UPSERT_RESULTS_SQL = f"""
WITH ranked AS (
  SELECT *, run_id = (SELECT max(run_id) FROM run_history) AS is_new,
    row_number() OVER (PARTITION BY dataset_id, run_id = (SELECT max(run_id) FROM run_history)
      ORDER BY run_date DESC, run_id DESC, {_TIE}) AS rn
  FROM run_history),
upd AS (SELECT * FROM ranked WHERE is_new AND rn = 1),
old AS (SELECT * FROM ranked WHERE NOT is_new AND rn = 1
        AND dataset_id NOT IN (SELECT dataset_id FROM upd))
SELECT dataset_id, run_id, last_obs_date, last_refresh_date, row_count, download_status FROM upd
UNION ALL
SELECT dataset_id, run_id, last_obs_date, last_refresh_date, row_count, download_status FROM old
"""

OBSERVATION_ADVANCES_SQL = """
WITH d AS (SELECT DISTINCT *, trim(last_obs_date) AS obs FROM run_history WHERE trim(last_obs_date) <> ''),
s AS (SELECT dataset_id, run_id, run_date, obs,
        lag(obs) OVER (PARTITION BY dataset_id ORDER BY run_date, run_id, obs) AS before FROM d)
SELECT dataset_id, CAST(count(*) AS BIGINT) AS runs,
  CAST(count_if(before IS NOT NULL AND before <> obs) AS BIGINT) AS advances,
  arg_min(run_id, (run_date, run_id)) AS first_run, arg_max(run_id, (run_date, run_id)) AS last_run
FROM s GROUP BY dataset_id
"""

FAILURE_CODE_TRENDS_SQL = """
SELECT CAST(date_trunc('month', run_date) AS DATE) AS month,
  coalesce(NULLIF(trim(failure_code), ''), 'unknown') AS code,
  CAST(count(DISTINCT dataset_id) AS BIGINT) AS datasets
FROM run_history WHERE lower(trim(download_status)) = 'failed'
GROUP BY ALL
"""

STALENESS_BY_HOST_SQL = f"""
WITH d AS ({COMPUTE_DELTA_SQL}),
hh AS (SELECT staleness_label,
  NULLIF(regexp_replace(regexp_replace(regexp_replace(lower(regexp_extract(source_url,
    '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)), '^[^@]*@', ''), ':\\d*$', ''), '^www\\.', ''), '') AS host
  FROM d)
SELECT host, staleness_label, CAST(count(*) AS BIGINT) AS datasets FROM hh GROUP BY ALL
"""

CATALOG_HISTORY_DRIFT_SQL = f"""
WITH l AS ({LATEST_PER_DATASET_SQL.replace("FROM h)", "FROM h WHERE last_obs_date IS NOT NULL)")}),
c AS (SELECT trim(dataset_id) AS dataset_id,
        CASE WHEN trim(last_obs_date) IN ('', 'not_possible') THEN NULL ELSE trim(last_obs_date) END AS catalog_date
      FROM catalog)
SELECT c.dataset_id, c.catalog_date, trim(l.last_obs_date) AS history_date
FROM c JOIN l ON c.dataset_id = l.dataset_id
WHERE c.catalog_date IS NULL OR c.catalog_date <> trim(l.last_obs_date)
"""

APPEND_HISTORY_SQL = """
SELECT DISTINCT run_id, run_date, dataset_id, coalesce(source_url, '') AS source_url,
  coalesce(last_obs_date, '') AS last_obs_date, coalesce(last_refresh_date, '') AS last_refresh_date,
  row_count, coalesce(download_status, '') AS download_status
FROM run_history
"""
