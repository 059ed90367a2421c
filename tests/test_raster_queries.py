import math

import pytest

from freshet.plans import raster
from tests.compare import assert_same, duck_connection

CASES = [
    (raster.select_bands, raster.SELECT_BANDS_SQL),
    (raster.filter_raster_dates, raster.FILTER_RASTER_DATES_SQL),
    (raster.filter_raster_bounds, raster.FILTER_RASTER_BOUNDS_SQL),
    (raster.threshold_bands, raster.THRESHOLD_BANDS_SQL),
    (raster.composite_raster, raster.COMPOSITE_RASTER_SQL),
    (raster.composite_by_period, raster.COMPOSITE_BY_PERIOD_SQL),
    (raster.resample_raster, raster.RESAMPLE_RASTER_SQL),
    (raster.mask_raster, raster.MASK_RASTER_SQL),
    (raster.fill_cloud_gaps, raster.FILL_CLOUD_GAPS_SQL),
    (raster.vegetation_peak_dates, raster.VEGETATION_PEAK_DATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), duck_connection(tables), sql)


def test_export_products_are_named_and_dated(spark, data_root):
    tables = f"{data_root}/sf0.01"
    products = raster.date_raster_files(spark, tables).collect()
    assert products and all(p.product.startswith("vegetation_ndvi_mean") for p in products)
    assert all(len(p.date) == 7 for p in products)


def test_spec_run_is_idempotent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    first = raster.raster_composite_run(spark, tables).count()
    again = raster.raster_composite_run(spark, tables).count()
    assert first == again > 0


def test_half_written_products_are_written_anew(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"

    def run(folder):
        rows = raster.run_raster_spec(spark, tables, raster.raster_spec("vegetation_peak"), str(tmp_path / folder))
        return sorted((r.product, r.x, r.y, r.value is None, r.value or 0.0) for r in rows.collect())

    whole = run("whole")
    assert len({r[0] for r in whole}) > 1
    # What a run that was stopped while writing leaves behind.
    spark.read.parquet(str(tmp_path / "whole")).limit(1).write.partitionBy("product").parquet(str(tmp_path / "stopped"))
    assert run("stopped") == whole
    assert run("stopped") == whole


def test_presets_scale_and_weeks(spark, data_root, tmp_path):
    spec = raster.raster_spec("weekly_rain", count=3, scale=50_000, bounds=[(38.0, -10.0), (40.0, -9.0)])
    assert spec["reducer"] == "sum" and spec["start"] == "2024-01-01" and "mask" not in raster.raster_spec("vegetation_peak", mask=None)
    tables = f"{data_root}/sf0.01"
    got = {(r.product, r.x, r.y): r.value for r in raster.run_raster_spec(spark, tables, spec, str(tmp_path / "out")).collect()}
    east, north = 111_320 * math.cos(math.radians(38.0)) / 50_000, 111_320 / 50_000
    want = duck_connection(tables).execute(f"""
        WITH p AS (SELECT CAST(floor((CAST(ts AS DATE) - DATE '2024-01-01') / 7) AS INT) AS k, lat, lng, sum(value) AS v FROM pixels
                   WHERE collection = 'SAT/RAIN_DAILY' AND band = 'precip' AND ts >= DATE '2024-01-01' AND ts < DATE '2024-01-22'
                     AND lat BETWEEN 38 AND 40 AND lng BETWEEN -10 AND -9 GROUP BY ALL)
        SELECT 'rain_precip_sum_50000m_from_' || CAST(CAST(DATE '2024-01-01' + to_days(7 * k) AS DATE) AS VARCHAR) || '_to_'
            || CAST(CAST(DATE '2024-01-08' + to_days(7 * k) AS DATE) AS VARCHAR) || '_38.0_-10.0_40.0_-9.0',
          CAST(floor(lng * {east}) AS INT), CAST(floor(lat * {north}) AS INT), avg(v) FROM p GROUP BY ALL""").fetchall()
    assert got == {(p, x, y): pytest.approx(v) for p, x, y, v in want} and len({p for p, _, _ in got}) == 3
