"""Raster queries over the pixel table: band selection, windows, composites, masks, exports."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators import rain
from freshet.operators import raster as rs
from freshet.sources import history_store as store
from freshet.sources.tables import read_table

# Area of interest used by the bounds and export queries, as (lat, lng) corner points.
AREA_POINTS = [(39.0, -9.95), (39.7, -9.0), (38.5, -9.5)]


def _pixels(spark, tables_dir):
    return read_table(spark, tables_dir, "pixels")


def select_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.select_bands(_pixels(spark, tables_dir), rs.VEGETATION, "ndvi",
                           {"quality": ["good", "fair"], "sensor": "A"}, "float")


def filter_raster_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.filter_raster_dates(_pixels(spark, tables_dir), "2024-03-01", None, "P1M").select(
        "image_id", "band", "x", "y", "ts", "value")


def filter_raster_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.filter_raster_bounds(_pixels(spark, tables_dir), AREA_POINTS).select(
        "image_id", "band", "x", "y", "value")


def threshold_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _pixels(spark, tables_dir).where((F.col("collection") == rs.RAINFALL) & (F.col("band") == "precip"))
    return rs.threshold_bands(rows, band_min=0.5, band_max=50)


def composite_raster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.composite_raster(_pixels(spark, tables_dir))


def composite_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.composite_by_period(_pixels(spark, tables_dir))


def resample_raster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.resample_raster(_pixels(spark, tables_dir), 4)


def fill_cloud_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.fill_cloud_gaps(_pixels(spark, tables_dir))


def mask_raster(spark: SparkSession, tables_dir: str) -> DataFrame:
    pixels = _pixels(spark, tables_dir)
    veg = pixels.where(F.col("collection") == rs.VEGETATION)
    return rs.mask_raster(veg, rs.land_cover_mask(pixels)).select("image_id", "band", "x", "y", "value")


def vegetation_peak_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.vegetation_peak_dates(_pixels(spark, tables_dir))


def rain_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rain.rain_events(_pixels(spark, tables_dir))


def rolling_rainfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rain.rolling_rainfall(_pixels(spark, tables_dir))


def run_raster_spec(spark: SparkSession, tables_dir: str, spec: dict, out_dir: str) -> DataFrame:
    """Apply a raster spec: band, dates, bounds, reduce per period, threshold, mask, resample to ``scale`` metres, export.

    Each period's composite is clipped to the box and written under a product
    name made of dataset, band, reducer, mask, scale, dates and box.  Finished
    products are listed in ``_finished`` and skipped by a rerun, which writes
    half-written ones anew.  Returns every exported pixel with its product.
    """
    pixels = _pixels(spark, tables_dir)
    rows = rs.select_bands(pixels, spec["collection"], spec["band"], spec.get("filter"), spec.get("type", "float"),
                           keep=("lat", "lng"))
    lat0, lat1, lng0, lng1 = rs.bounding_box(spec["bounds"])
    rows = rows.where(F.col("lat").between(lat0, lat1) & F.col("lng").between(lng0, lng1))
    k, first_day = rs.period_windows(F.col("ts"), dt.date.fromisoformat(spec["start"]), spec.get("period", "P1M"))
    rows = rows.withColumn("k", k).where((F.col("k") >= 0) & (F.col("k") < spec.get("count", 1)))
    reducer = spec.get("reducer", "mean")
    reduced = rs.composite(rows, ["k", "x", "y", "lat", "lng"]).select("k", "x", "y", "lat", "lng", F.col(f"band_{reducer}").alias("value"))
    if spec.get("threshold"):
        t = spec["threshold"]
        v = F.col("value")
        ok = (v == t["eq"]) if t.get("eq") is not None else (
            v.between(t.get("min", float("-inf")), t.get("max", float("inf"))))
        reduced = reduced.withColumn("value", F.when(v.isNotNull(), F.when(ok, v).otherwise(F.lit(0.0))))
    if spec.get("mask"):
        reduced = rs.mask_raster(reduced, rs.land_cover_mask(pixels, spec["mask"]["day"],
                                                              spec["mask"]["min"], spec["mask"]["max"]))
    scale = spec.get("scale", 30_000)
    reduced = rs.resample_to_scale(reduced, ["k"], scale, lat0)
    box = f"{lat0}_{lng0}_{lat1}_{lng1}"
    window_from, window_to = first_day(F.col("k")), first_day(F.col("k") + 1)
    name = F.regexp_replace(F.concat_ws(
        "_", F.lit(spec.get("dataset", spec["collection"])), F.lit(spec["band"]), F.lit(reducer),
        F.lit("masked" if spec.get("mask") else None), F.lit(f"{scale}m"),
        F.concat(F.lit("from_"), F.date_format(window_from, "yyyy-MM-dd")),
        F.concat(F.lit("to_"), F.date_format(window_to, "yyyy-MM-dd")), F.lit(box)), r"[^A-Za-z0-9_.\-]", "_")
    products = reduced.withColumn("product", name).drop("k")
    finished = f"{out_dir.rstrip('/')}/_finished"
    try:
        products = products.join(spark.read.text(finished).toDF("product"), "product", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # a fault of the storage is no missing list
    products = products.select("x", "y", "value", "product")
    (products.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("product").parquet(out_dir))
    exported = spark.read.schema(products.schema).parquet(out_dir)
    windows = spark.range(spec.get("count", 1)).select(F.col("id").cast("int").alias("k")).select(name.alias("product"))
    exported.select("product").distinct().join(windows, "product", "left_semi").write.mode("append").text(finished)
    return exported


DEFAULT_SPEC = {"collection": rs.VEGETATION, "dataset": "vegetation", "band": "ndvi", "reducer": "mean",
                "start": "2024-01-01", "period": "P1M", "count": 12, "bounds": AREA_POINTS, "scale": 30_000}
# What each preset sets apart from the defaults.
PRESETS = {
    "vegetation_peak": {"reducer": "max", "threshold": {"min": 0.2, "max": 1.0}, "mask": {"day": "2024-01-01", "min": 3, "max": 8}},
    "weekly_rain": {"collection": rs.RAINFALL, "dataset": "rain", "band": "precip", "reducer": "sum", "period": "P1W", "count": 52},
}


def raster_spec(preset: str | None = None, **changes) -> dict:
    """The default spec with a preset's settings, then ``changes``; a setting of None is taken out."""
    merged = DEFAULT_SPEC | (PRESETS[preset] if preset else {}) | changes
    return {k: v for k, v in merged.items() if v is not None}


def raster_composite_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{store.store_root(spark, tables_dir)}/raster_products"
    return run_raster_spec(spark, tables_dir, raster_spec("vegetation_peak"), out)


def export_raster(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{store.store_root(spark, tables_dir)}/raster_export"
    return run_raster_spec(spark, tables_dir, raster_spec(), out)


def date_raster_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.date_raster_files(export_raster(spark, tables_dir).select("product").distinct(), "P1M")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

SELECT_BANDS_SQL = """
SELECT image_id, ts, x, y, CAST(value AS DOUBLE) AS value FROM pixels
WHERE collection = 'SAT/VEG_16D' AND band = 'ndvi'
  AND list_has_any(coalesce(props['quality'], []), ['good', 'fair'])
  AND list_has_any(coalesce(props['sensor'], []), ['A'])
"""

FILTER_RASTER_DATES_SQL = """
SELECT image_id, band, x, y, ts, value FROM pixels
WHERE ts >= TIMESTAMP '2024-03-01' AND ts < TIMESTAMP '2024-04-01'
"""

FILTER_RASTER_BOUNDS_SQL = """
WITH f AS (SELECT image_id, min(lat) a0, max(lat) a1, min(lng) g0, max(lng) g1 FROM pixels GROUP BY 1)
SELECT image_id, band, x, y, value FROM pixels
WHERE image_id IN (SELECT image_id FROM f WHERE a0 <= 39.7 AND a1 >= 38.5 AND g0 <= -9.0 AND g1 >= -9.95)
"""

THRESHOLD_BANDS_SQL = """
SELECT image_id, x, y,
  CASE WHEN value IS NULL THEN NULL WHEN value BETWEEN 0.5 AND 50 THEN 1.0 ELSE 0.0 END AS flag,
  CASE WHEN value IS NULL THEN NULL WHEN value BETWEEN 0.5 AND 50 THEN value ELSE 0.0 END AS kept
FROM pixels WHERE collection = 'SAT/RAIN_DAILY' AND band = 'precip'
"""

COMPOSITE_RASTER_SQL = """
SELECT band, x, y, min(value) AS band_min, max(value) AS band_max, avg(value) AS band_mean,
  sum(value) AS band_sum, arg_min(value, (ts, image_id)) FILTER (WHERE value IS NOT NULL) AS band_first,
  arg_max(value, (ts, image_id)) FILTER (WHERE value IS NOT NULL) AS band_last, count(value) AS band_count
FROM pixels WHERE collection = 'SAT/VEG_16D' GROUP BY ALL
"""

COMPOSITE_BY_PERIOD_SQL = """
WITH w AS (SELECT k, CAST(DATE '2023-01-01' + to_months(k) AS DATE) AS s,
             CAST(DATE '2023-01-01' + to_months(k + 1) AS DATE) AS e FROM range(0, 24) t(k))
SELECT w.s AS window_start, p.x, p.y, sum(p.value) AS total, count(p.value) AS days
FROM pixels p JOIN w ON p.ts >= w.s AND p.ts < w.e
WHERE p.collection = 'SAT/RAIN_DAILY' AND p.band = 'precip' AND p.value IS NOT NULL
GROUP BY ALL
"""

RESAMPLE_RASTER_SQL = """
SELECT image_id, band, CAST(floor(x / 4) AS INT) AS bx, CAST(floor(y / 4) AS INT) AS by,
  avg(value) AS value, count(value) AS pixels
FROM pixels GROUP BY ALL
"""

MASK_RASTER_SQL = """
WITH m AS (SELECT x, y, max(CASE WHEN value BETWEEN 3 AND 8 THEN 1 ELSE 0 END) AS mask FROM pixels
           WHERE collection = 'SAT/COVER_YEARLY' AND band = 'cover' AND CAST(ts AS DATE) = DATE '2024-01-01'
             AND value IS NOT NULL GROUP BY ALL)
SELECT image_id, band, x, y, value FROM pixels
WHERE collection = 'SAT/VEG_16D' AND (x, y) IN (SELECT (x, y) FROM m WHERE mask <> 0)
"""

VEGETATION_PEAK_DATES_SQL = """
SELECT x, y, CAST(year(ts) AS INT) AS year, max(value) AS peak_value,
  arg_max(CAST(ts AS DATE), (value, -epoch(CAST(ts AS DATE)))) AS peak_date
FROM pixels WHERE collection = 'SAT/VEG_16D' AND band = 'ndvi' AND value IS NOT NULL
GROUP BY ALL
"""

ROLLING_RAINFALL_SQL = """
WITH r AS (SELECT ts, x, y, value FROM pixels WHERE collection = 'SAT/RAIN_DAILY' AND band = 'precip'
             AND value IS NOT NULL AND NOT isnan(value)),
w AS (SELECT CAST(DATE '2023-01-01' + to_days(7 * k) AS DATE) AS s, CAST(DATE '2023-01-31' + to_days(7 * k) AS DATE) AS e
      FROM range(0, 5000) t(k))
SELECT w.s AS window_start, w.e AS window_end, x, y, sum(value) AS total, count(*) AS images
FROM r JOIN w ON r.ts >= w.s AND r.ts < w.e GROUP BY ALL
"""

FILL_CLOUD_GAPS_SQL = """
WITH p AS (SELECT image_id, band, x, y, epoch_us(ts) AS t, CASE WHEN NOT isnan(value) THEN CAST(value AS DOUBLE) END AS v
           FROM pixels WHERE collection = 'SAT/VEG_16D'),
c AS (SELECT band, x, y, t, avg(v) AS v FROM p WHERE v IS NOT NULL GROUP BY ALL),
g AS (SELECT p.*, a.t AS ta, a.v AS va, b.t AS tb, b.v AS vb
      FROM p ASOF LEFT JOIN c a ON p.band = a.band AND p.x = a.x AND p.y = a.y AND p.t >= a.t
      ASOF LEFT JOIN c b ON p.band = b.band AND p.x = b.x AND p.y = b.y AND p.t <= b.t)
SELECT image_id, band, x, y,
  CASE WHEN v IS NOT NULL THEN v WHEN ta = tb THEN va ELSE va + (vb - va) * (t - ta) / (tb - ta) END AS value,
  CASE WHEN v IS NOT NULL THEN 'clear' WHEN va IS NULL OR vb IS NULL THEN 'open' ELSE 'filled' END AS state
FROM g
"""
