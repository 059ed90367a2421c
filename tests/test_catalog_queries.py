import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from freshet.plans import catalog
from tests.compare import assert_same, duck_connection

CASES = [
    (catalog.read_catalog, catalog.READ_CATALOG_SQL),
    (catalog.catalog_from_urls, catalog.CATALOG_FROM_URLS_SQL),
    (catalog.normalize_ids, catalog.NORMALIZE_IDS_SQL),
    (catalog.normalize_periods, catalog.NORMALIZE_PERIODS_SQL),
    (catalog.label_freshness, catalog.LABEL_FRESHNESS_SQL),
    (catalog.pending_work, catalog.PENDING_WORK_SQL),
    (catalog.take_batch, catalog.TAKE_BATCH_SQL),
    (catalog.scope_inputs, catalog.SCOPE_INPUTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), duck_connection(tables), sql)


def test_rejects_have_reasons(spark, data_root):
    bad = catalog.read_catalog_rejects(spark, f"{data_root}/odd").collect()
    assert bad and all(r.reason for r in bad)


def test_first_url_over_several_files(spark, tmp_path):
    """The first file counts as first, though Spark reads the larger second one before it."""
    (tmp_path / "catalog.parquet").mkdir()
    for name, url, copies in (("part-0", "https://h.example/first", 1), ("part-1", "https://h.example/second", 50_000)):
        ids = ["d", *[f"other{i}" for i in range(copies)]]
        pq.write_table(pa.table({"dataset_id": ids, "url": [url] * len(ids)}), tmp_path / "catalog.parquet" / f"{name}.parquet")
    history = pa.table({"dataset_id": pa.array(["done"]), "last_obs_date": pa.array(["2020"])})
    pq.write_table(history, tmp_path / "run_history.parquet")
    rows = catalog.pending_work(spark, str(tmp_path)).where("dataset_id = 'd'").collect()
    assert [r.url for r in rows] == ["https://h.example/first"]
