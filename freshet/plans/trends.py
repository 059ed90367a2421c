"""Queries on how freshness, releases and downloads develop over the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import trends
from freshet.plans.audit import end_sql
from freshet.sources.tables import read_table


def freshness_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.freshness_trend(read_table(spark, tables_dir, "run_history"))


def forecast_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.forecast_releases(read_table(spark, tables_dir, "run_history"))


def publication_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.publication_delays(read_table(spark, tables_dir, "run_history"))


def download_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.download_outages(read_table(spark, tables_dir, "run_history"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

FRESHNESS_TREND_SQL = r"""
WITH h AS (SELECT run_date, run_id, dataset_id, regexp_replace(last_obs_date, '^\s+|\s+$', '', 'g') AS t FROM run_history),
known AS (SELECT d.run_date, h.dataset_id,
            arg_max(h.t, (h.run_date, h.run_id, h.t)) FILTER (WHERE h.t NOT IN ('', 'not_possible')) AS t
          FROM (SELECT DISTINCT run_date FROM run_history) d JOIN h ON h.run_date <= d.run_date GROUP BY ALL),
aged AS (SELECT run_date, run_date - CASE
           WHEN regexp_full_match(t, '[0-9]{4}') THEN try_cast(t || '-12-31' AS DATE)
           WHEN regexp_full_match(t, '[0-9]{4}-(0[1-9]|1[0-2])') THEN last_day(try_cast(t || '-01' AS DATE))
           WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t[1:10] AS DATE) END AS age FROM known)
SELECT run_date, CASE WHEN age IS NULL THEN 'No Date' WHEN age < 30 THEN 'Fresh' WHEN age < 180 THEN 'Recent'
    WHEN age < 365 THEN 'Stale' ELSE 'Very Stale' END AS staleness_label, count(*) AS datasets
FROM aged GROUP BY ALL
"""

FORECAST_RELEASES_SQL = r"""
WITH t AS (SELECT dataset_id, regexp_replace(last_refresh_date, '^\s+|\s+$', '', 'g') AS t FROM run_history),
r AS (SELECT DISTINCT dataset_id, try_cast(t AS DATE) AS day FROM t
      WHERE regexp_full_match(t, '(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_cast(t AS DATE) IS NOT NULL),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY dataset_id ORDER BY day) AS gap FROM r),
s AS (SELECT dataset_id, count(*) AS releases, max(day) AS last_release, CAST(median(gap) AS DOUBLE) AS gap_days
      FROM g GROUP BY dataset_id HAVING count(*) >= 3),
n AS (SELECT *, last_release + CAST(floor(gap_days + 0.5) AS INT) AS next_due FROM s)
SELECT dataset_id, releases, last_release, gap_days, next_due,
  greatest((SELECT max(run_date) FROM run_history) - next_due, 0) AS overdue_days
FROM n
"""

PUBLICATION_DELAYS_SQL = f"""
WITH e AS (SELECT dataset_id, run_date, max({end_sql('last_obs_date')}) AS e FROM run_history GROUP BY ALL),
n AS (SELECT a.dataset_id, a.run_date - a.e AS delay FROM e a JOIN e b ON a.dataset_id = b.dataset_id
        AND b.run_date < a.run_date AND b.e IS NOT NULL
      WHERE a.e IS NOT NULL GROUP BY a.dataset_id, a.run_date, a.e HAVING a.e > max(b.e)),
u AS (SELECT dataset_id, arg_max(source_url, (run_date, run_id, source_url)) FILTER (WHERE source_url <> '') AS url
      FROM run_history GROUP BY ALL),
h AS (SELECT dataset_id, NULLIF(regexp_replace(regexp_replace(regexp_replace(lower(regexp_extract(url,
        '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)), '^[^@]*@', ''), ':\\d*$', ''), '^www\\.', ''), '') AS host FROM u)
SELECT host, count(DISTINCT n.dataset_id) AS datasets, count(*) AS new_periods, CAST(median(delay) AS DOUBLE) AS median_delay,
  max(delay) AS longest_delay
FROM n JOIN h ON n.dataset_id = h.dataset_id GROUP BY host
"""

DOWNLOAD_OUTAGES_SQL = """
WITH r AS (SELECT dataset_id, run_date, run_id, bool_or(lower(download_status) = 'success') AS ok FROM run_history GROUP BY ALL),
n AS (SELECT *, row_number() OVER w AS k, row_number() OVER (PARTITION BY dataset_id, ok ORDER BY run_date, run_id) AS j,
        lead(run_date) OVER w AS next FROM r WINDOW w AS (PARTITION BY dataset_id ORDER BY run_date, run_id)),
c AS (SELECT n.dataset_id, k - j AS outage, string_agg(DISTINCT failure_code, ',' ORDER BY failure_code) AS codes
      FROM n JOIN run_history h ON n.dataset_id = h.dataset_id AND n.run_date = h.run_date AND n.run_id = h.run_id
      WHERE NOT ok AND failure_code <> '' GROUP BY ALL),
o AS (SELECT dataset_id, k - j AS outage, min(run_date) AS started, arg_min(run_id, k) AS first_run, max(run_date) AS last_failed,
        count(*) AS failed_runs, arg_max_null(next, k) AS recovered FROM n WHERE NOT ok GROUP BY ALL)
SELECT o.dataset_id, started, first_run, last_failed, failed_runs, recovered,
  coalesce(recovered, (SELECT max(run_date) FROM run_history)) - started AS days, coalesce(codes, '') AS failure_codes
FROM o LEFT JOIN c ON o.dataset_id = c.dataset_id AND o.outage = c.outage
"""
