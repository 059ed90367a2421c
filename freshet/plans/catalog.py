"""Catalog queries: clean rows, derived ids, periods, freshness and work lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import catalog as cat
from freshet.sources import history_store as store
from freshet.sources.tables import read_in_order, read_table


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean catalog rows; dropped ones are written with their reason to the ``catalog_quarantine`` table."""
    good, bad = cat.read_catalog(read_table(spark, tables_dir, "catalog"))
    bad.write.mode("overwrite").parquet(f"{store.store_root(spark, tables_dir)}/catalog_quarantine")
    return good


def read_catalog_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, bad = cat.read_catalog(read_table(spark, tables_dir, "catalog"))
    return bad


def catalog_from_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_from_urls(read_table(spark, tables_dir, "catalog"))


def normalize_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.normalize_ids(read_table(spark, tables_dir, "catalog"))


def normalize_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.normalize_periods(read_table(spark, tables_dir, "catalog"))


def label_freshness(spark: SparkSession, tables_dir: str, as_of: str = "2026-12-31") -> DataFrame:
    return cat.label_freshness(read_table(spark, tables_dir, "catalog"), as_of)


def pending_work(spark: SparkSession, tables_dir: str, retry_misses: bool = False) -> DataFrame:
    return cat.pending_work(read_in_order(spark, tables_dir, "catalog"),
                            read_table(spark, tables_dir, "run_history"), retry_misses)


def take_batch(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return cat.take_batch(pending_work(spark, tables_dir), n)


def scope_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.scope_inputs(read_table(spark, tables_dir, "run_history"),
                            read_table(spark, tables_dir, "catalog"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

READ_CATALOG_SQL = r"""
WITH s AS (
  SELECT trim(regexp_replace(trim(dataset_id), '^"+|"+$', '', 'g')) AS dataset_id,
         trim(regexp_replace(trim(url), '^"+|"+$', '', 'g')) AS url,
         CASE WHEN trim(last_obs_date) <> '' THEN last_obs_date END AS last_obs_date,
         CASE WHEN trim(column_used) <> '' THEN column_used END AS column_used
  FROM catalog)
SELECT * FROM s WHERE dataset_id <> '' AND url <> '' AND starts_with(url, 'http')
"""

CATALOG_FROM_URLS_SQL = r"""
WITH u AS (SELECT DISTINCT trim(url) AS url FROM catalog
           WHERE trim(url) <> '' AND NOT starts_with(trim(url), '#')),
s AS (SELECT url, substr(regexp_replace(regexp_replace(lower(regexp_extract(
          regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\-]*:(//)?', ''), '^[^?#]*', 0)),
          '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), 1, 80) AS slug FROM u)
SELECT url, CASE WHEN slug = '' THEN 'dataset' ELSE slug END AS dataset_id FROM s
"""

NORMALIZE_IDS_SQL = r"""
WITH i AS (SELECT trim(dataset_id) AS dataset_id FROM catalog),
s AS (SELECT dataset_id,
        CASE WHEN strpos(dataset_id, ':') > 0 THEN substr(dataset_id, strpos(dataset_id, ':') + 1)
             ELSE dataset_id END AS bare,
        regexp_replace(lower(dataset_id), '[^a-z0-9]+', '_', 'g') AS slug
      FROM i),
k AS (SELECT *, CASE WHEN starts_with(bare, 's2CellId/') THEN 's2' WHEN starts_with(bare, 'grid_') THEN 'grid'
                     WHEN starts_with(bare, 'ipcc_') THEN 'ipcc' ELSE 'other' END AS kind,
             substr(slug, 1, 50) AS slug50 FROM s)
SELECT dataset_id, bare, kind,
  CASE WHEN substr(slug, 1, 40) = '' THEN 'unknown' ELSE substr(slug, 1, 40) END AS slug40,
  slug50, substr(slug, 1, 60) AS slug60,
  (SELECT count(DISTINCT k2.dataset_id) FROM k k2 WHERE k2.slug50 = k.slug50) > 1 AS collides50
FROM k
"""


def _bounds_sql(x: str, extended: bool) -> tuple[str, str, str]:
    t = f"trim({x})"
    day = f"CAST(try_strptime(substr({t},1,10), '%Y-%m-%d') AS DATE)"
    y = f"TRY_CAST(substr({t},1,4) AS INT)"
    m = f"TRY_CAST(substr({t},6,2) AS INT)"
    cases = [
        (f"regexp_matches({t}, '^\\d{{4}}$')", f"make_date({y},1,1)", f"make_date({y},12,31)", "year"),
        (f"regexp_matches({t}, '^\\d{{4}}-(0[1-9]|1[0-2])$')", f"make_date({y},{m},1)",
         f"last_day(make_date({y},{m},1))", "month"),
        (f"regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') AND {day} IS NOT NULL", day, day, "day"),
    ]
    if extended:
        q = f"TRY_CAST(substr({t},7,1) AS INT)"
        y2 = f"({y} - {y} % 100 + {m})"
        fy = f"(CASE WHEN {y2} < {y} THEN {y2} + 100 ELSE {y2} END)"
        cases += [
            (f"regexp_matches({t}, '^\\d{{4}}[-:]Q[1-4]$')", f"make_date({y},{q}*3-2,1)",
             f"last_day(make_date({y},{q}*3,1))", "quarter"),
            (f"regexp_matches({t}, '^\\d{{4}}-\\d{{2}}$')", f"make_date({y},7,1)",
             f"make_date({fy},6,30)", "fiscal_year"),
            (f"regexp_matches({t}, '^\\d{{4}}-\\d{{4}}$')", f"make_date({y},1,1)",
             f"make_date(TRY_CAST(substr({t},6,4) AS INT),12,31)", "range"),
        ]
    start = "CASE " + " ".join(f"WHEN {c} THEN {s}" for c, s, _, _ in cases) + " END"
    end = "CASE " + " ".join(f"WHEN {c} THEN {e}" for c, _, e, _ in cases) + " END"
    grain = "CASE " + " ".join(f"WHEN {c} THEN '{g}'" for c, _, _, g in cases) + " END"
    return start, end, grain


_S, _E, _G = _bounds_sql("last_obs_date", False)
_XS, _XE, _ = _bounds_sql("last_obs_date", True)

NORMALIZE_PERIODS_SQL = f"""
SELECT dataset_id, NULLIF(trim(last_obs_date), '') AS period,
  {_S} AS start_date, {_E} AS end_date, {_G} AS grain, {_XS} AS x_start, {_XE} AS x_end
FROM catalog
"""

LABEL_FRESHNESS_SQL = f"""
WITH a AS (SELECT dataset_id, CAST(DATE '2026-12-31' - {_E} AS BIGINT) AS age_days FROM catalog)
SELECT dataset_id, age_days,
  CASE WHEN age_days IS NULL THEN 'No Date' WHEN age_days < 30 THEN 'Fresh'
       WHEN age_days < 180 THEN 'Recent' WHEN age_days < 365 THEN 'Stale' ELSE 'Very Stale' END
  AS staleness_label
FROM a
"""

PENDING_WORK_SQL = """
WITH c AS (SELECT trim(dataset_id) AS dataset_id, trim(url) AS url, row_number() OVER () AS pos
           FROM catalog WHERE trim(dataset_id) <> '' AND trim(url) <> ''),
f AS (SELECT dataset_id, arg_min(url, pos) AS url FROM c GROUP BY dataset_id)
SELECT dataset_id, url FROM f
WHERE dataset_id NOT IN (SELECT trim(dataset_id) FROM run_history)
"""

TAKE_BATCH_SQL = f"""
SELECT * FROM ({PENDING_WORK_SQL}) ORDER BY dataset_id LIMIT 100
"""

SCOPE_INPUTS_SQL = """
WITH own AS (SELECT DISTINCT dataset_id, source_url AS url FROM run_history
             WHERE lower(trim(download_status)) = 'success' AND trim(source_url) <> ''),
cat AS (SELECT trim(dataset_id) AS dataset_id, trim(url) AS url FROM catalog
        WHERE trim(dataset_id) <> '' AND trim(url) <> ''),
pick AS (SELECT *, 'history' AS source FROM own
         UNION ALL
         SELECT *, 'catalog' AS source FROM cat WHERE NOT EXISTS (SELECT 1 FROM own))
SELECT dataset_id, min(url) AS url, source FROM pick GROUP BY dataset_id, source
"""
