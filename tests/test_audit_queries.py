import pytest

from freshet.plans import audit
from tests.compare import assert_same, duck_connection

CASES = [
    (audit.latest_per_dataset, audit.LATEST_PER_DATASET_SQL),
    (audit.compute_delta, audit.COMPUTE_DELTA_SQL),
    (audit.run_report, audit.RUN_REPORT_SQL),
    (audit.report_summary, audit.REPORT_SUMMARY_SQL),
    (audit.stage_counts, audit.STAGE_COUNTS_SQL),
    (audit.dataset_universe, audit.DATASET_UNIVERSE_SQL),
    (audit.check_refresh_consistency, audit.CHECK_REFRESH_CONSISTENCY_SQL),
    (audit.previous_snapshot, audit.PREVIOUS_SNAPSHOT_SQL),
    (audit.upsert_results, audit.UPSERT_RESULTS_SQL),
    (audit.observation_advances, audit.OBSERVATION_ADVANCES_SQL),
    (audit.failure_code_trends, audit.FAILURE_CODE_TRENDS_SQL),
    (audit.staleness_by_host, audit.STALENESS_BY_HOST_SQL),
    (audit.catalog_history_drift, audit.CATALOG_HISTORY_DRIFT_SQL),
    (audit.append_history, audit.APPEND_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), duck_connection(tables), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_evolve_history_widens_without_losing_rows(spark, data_root, scale):
    from pyspark.sql import functions as F
    tables = f"{data_root}/{scale}"
    out = audit.evolve_history(spark, tables)
    history = spark.read.parquet(f"{tables}/run_history.parquet")
    assert sorted(out.columns) == sorted(history.columns)
    runs = sorted(r[0] for r in history.select("run_date").distinct().collect())
    cut = runs[max(0, (len(runs) + 1) // 2 - 1)]
    early = out.where(F.col("run_date") <= F.lit(cut))
    assert early.count() > 0 and early.where(F.col("file_format").isNotNull()).count() == 0
    assert out.where(F.col("run_date") > F.lit(cut)).where(F.col("file_format").isNull()).count() == 0
    keys = history.select("run_id", "dataset_id").distinct().count()
    assert out.select("run_id", "dataset_id").distinct().count() == keys
