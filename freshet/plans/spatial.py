"""Spatial queries: points binned to grid and S2 cells, neighbours and cell geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators import raster as rs
from freshet.operators import spatial as sp
from freshet.sources.tables import read_table

S2_LEVEL = 10


def rain_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmasked daily-rain pixel centres as points."""
    p = read_table(spark, tables_dir, "pixels")
    return p.where((F.col("collection") == rs.RAINFALL) & (F.col("band") == "precip")
                   & F.col("value").isNotNull()).select("lat", "lng", "value")


def bin_points_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.bin_points_grid(rain_points(spark, tables_dir), 1.0, "grid_")


def bin_points_s2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.bin_points_s2(rain_points(spark, tables_dir), S2_LEVEL)


def join_grid_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.join_grid_neighbors(bin_points_grid(spark, tables_dir), 1.0)


def join_s2_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.join_s2_neighbors(bin_points_s2(spark, tables_dir), S2_LEVEL)


def cell_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = bin_points_grid(spark, tables_dir).select("cell_id").unionByName(
        bin_points_s2(spark, tables_dir).select("cell_id"))
    return sp.cell_geometry(cells, 1.0)


_FMT = ("(CASE WHEN regexp_replace(regexp_replace(printf('%.2f', CASE WHEN {v} = 0 THEN 0.0 ELSE {v} END), "
        "'0+$', ''), '\\.$', '') = '-0' THEN '0' ELSE regexp_replace(regexp_replace(printf('%.2f', "
        "CASE WHEN {v} = 0 THEN 0.0 ELSE {v} END), '0+$', ''), '\\.$', '') END)")
_LAT = _FMT.format(v="CAST(trunc(lat) AS DOUBLE)")
_LNG = _FMT.format(v="CAST(trunc(lng) AS DOUBLE)")

BIN_POINTS_GRID_SQL = f"""
SELECT 'dcid:grid_1/' || {_LAT} || '_' || {_LNG} AS cell_id, CAST(count(*) AS BIGINT) AS n,
  sum(value) AS total, avg(value) AS mean
FROM pixels WHERE collection = 'SAT/RAIN_DAILY' AND band = 'precip' AND value IS NOT NULL
GROUP BY 1
"""

JOIN_GRID_NEIGHBORS_SQL = f"""
WITH c AS (SELECT DISTINCT trunc(lat) AS la, trunc(lng) AS lo, 'dcid:grid_1/' || {_LAT} || '_' || {_LNG} AS id
           FROM pixels WHERE collection = 'SAT/RAIN_DAILY' AND band = 'precip' AND value IS NOT NULL)
SELECT a.id AS cell_id, b.id AS neighbor_id FROM c a JOIN c b
  ON abs(a.la - b.la) <= 1 AND abs(a.lo - b.lo) <= 1 AND a.id <> b.id
"""
