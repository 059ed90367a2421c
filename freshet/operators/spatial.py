"""Spatial cells: grid and S2 binning, neighbours, place coordinates, distances, geometry.

Grid cells are pure column arithmetic.  S2 cells use the NumPy cell
arithmetic of :mod:`freshet.functions.s2` inside Arrow-batched Pandas UDFs;
the aggregation, neighbour joins and lookups are ordinary Spark operators.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from freshet.functions import s2
from freshet.functions.joins import join_lookup

EARTH_RADIUS_KM = 6371.0
# WGS-84 ellipsoid: equatorial radius (km) and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563


def format_coord(v):
    """A number with at most two decimals, trailing zeros and dot removed; -0 prints as 0."""
    v = F.when(v == 0, F.lit(0.0)).otherwise(v)
    text = F.format_string("%.2f", v)
    text = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.when(text == "-0", F.lit("0")).otherwise(text)


def grid_prefix(prefix: str, degrees: float) -> str:
    scale = degrees * 100 if prefix.startswith("ipcc") else degrees
    text = f"{scale:.2f}".rstrip("0").rstrip(".")
    return f"dcid:{prefix}{text}/"


def grid_cell_id(lat, lng, degrees: float = 1.0, prefix: str = "grid_", lat_offset: float = 0.0,
                 lng_offset: float = 0.0, suffix: str = ""):
    """Grid cell of a point: ``trunc(v / deg) * deg + offset`` on each axis."""
    clat = F.when(lat.isNotNull(), (lat / degrees).cast("long") * degrees + lat_offset)
    clng = F.when(lng.isNotNull(), (lng / degrees).cast("long") * degrees + lng_offset)
    return F.concat(F.lit(grid_prefix(prefix, degrees)), format_coord(clat), F.lit("_"), format_coord(clng),
                    F.lit(suffix))


def bin_points_grid(points: DataFrame, degrees: float = 1.0, prefix: str = "grid_") -> DataFrame:
    """Per grid cell: number, total and mean of the point values."""
    cells = points.select(grid_cell_id(F.col("lat"), F.col("lng"), degrees, prefix).alias("cell_id"), "value")
    return cells.groupBy("cell_id").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"),
                                        F.avg("value").alias("mean"))


def s2_cell_udf(level: int):
    @pandas_udf("long")
    def cell(lat: pd.Series, lng: pd.Series) -> pd.Series:
        ids = s2.cell_from_latlng(lat.to_numpy(dtype=np.float64), lng.to_numpy(dtype=np.float64), level)
        return pd.Series(s2.to_signed(ids))
    return cell


def s2_dcid(cell_long):
    """``dcid:s2CellId/0x`` and the id as 16 lower-case hex digits."""
    return F.concat(F.lit("dcid:s2CellId/0x"), F.lpad(F.lower(F.hex(cell_long)), 16, "0"))


def bin_points_s2(points: DataFrame, level: int = 10) -> DataFrame:
    """Per S2 cell of ``level``: number, total and mean of the point values."""
    cells = points.select(s2_dcid(s2_cell_udf(level)(F.col("lat"), F.col("lng"))).alias("cell_id"), "value")
    return cells.groupBy("cell_id").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"),
                                        F.avg("value").alias("mean"))


GRID_ID_RE = r"^(.*(?:grid|ipcc)_[^/]*/)(-?[0-9.]+)_(-?[0-9.]+)(.*)$"


def join_grid_neighbors(cells: DataFrame, degrees: float = 1.0) -> DataFrame:
    """Each occupied grid cell paired with its occupied neighbours among the eight around it.

    Neighbour ids are generated from the cell's numbers (no wrap-around past
    the poles or the antimeridian) and matched to the cell set by an equi-join.
    """
    c = cells.select("cell_id").distinct()
    head = F.regexp_extract("cell_id", GRID_ID_RE, 1)
    lat = F.regexp_extract("cell_id", GRID_ID_RE, 2).try_cast("double")
    lng = F.regexp_extract("cell_id", GRID_ID_RE, 3).try_cast("double")
    tail = F.regexp_extract("cell_id", GRID_ID_RE, 4)
    offsets = F.array(*[F.struct(F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) if (a, b) != (0, 0)])
    cand = c.select("cell_id", head.alias("h"), lat.alias("lat"), lng.alias("lng"), tail.alias("t"),
                    F.explode(offsets).alias("o"))
    nlat = F.col("lat") + F.col("o.a") * degrees
    nlng = F.col("lng") + F.col("o.b") * degrees
    cand = cand.where((F.abs(nlat) < 90) & (F.abs(nlng) < 180)).select(
        "cell_id", F.concat("h", format_coord(nlat), F.lit("_"), format_coord(nlng), "t").alias("neighbor_id"))
    return cand.join(c.withColumnRenamed("cell_id", "neighbor_id"), "neighbor_id", "left_semi").select(
        "cell_id", "neighbor_id")


def _s2_long(cell_id):
    """The signed 64-bit pattern of the hex id in ``s2CellId/0x...``."""
    dec = F.conv(F.regexp_extract(cell_id, r"s2CellId/0x([0-9a-fA-F]+)", 1), 16, 10).cast("decimal(21,0)")
    top = F.lit(str(2 ** 63)).cast("decimal(21,0)")
    wrap = F.lit(str(2 ** 64)).cast("decimal(21,0)")
    return F.when(dec >= top, dec - wrap).otherwise(dec).cast("long")


def s2_neighbors_udf(level: int):
    @pandas_udf("array<long>")
    def nbrs(cell: pd.Series) -> pd.Series:
        ids = s2.from_signed(cell.to_numpy(dtype=np.int64))
        out = s2.to_signed(s2.neighbors(ids, level))
        return pd.Series(list(out))
    return nbrs


def join_s2_neighbors(cells: DataFrame, level: int = 10) -> DataFrame:
    """Each occupied S2 cell paired with its occupied same-level edge and corner neighbours."""
    c = cells.select("cell_id").distinct().withColumn("_id", _s2_long(F.col("cell_id")))
    cand = c.select("cell_id", F.explode(F.array_distinct(s2_neighbors_udf(level)(F.col("_id")))).alias("n"))
    cand = cand.select("cell_id", s2_dcid(F.col("n")).alias("neighbor_id")).where(F.col("cell_id") != F.col("neighbor_id"))
    return cand.join(c.select(F.col("cell_id").alias("neighbor_id")), "neighbor_id", "left_semi").select(
        "cell_id", "neighbor_id")


def _s2_center(cell: pd.Series) -> pd.DataFrame:
    mask = cell.notna().to_numpy()
    lat = np.full(len(cell), np.nan)
    lng = np.full(len(cell), np.nan)
    if mask.any():
        ids = s2.from_signed(cell[mask].to_numpy(dtype=np.int64))
        lat[mask], lng[mask] = s2.cell_center(ids)
    return pd.DataFrame({"lat": lat, "lng": lng})


def locate_places(ids: DataFrame, places: DataFrame) -> DataFrame:
    """Coordinates of mixed place ids: grid numbers, S2 cell centres, or the place lookup.

    A leading namespace up to the first colon is ignored.  Unknown places get
    NULL coordinates, never (0, 0).
    """
    bare = F.when(F.instr("place", ":") > 0, F.expr("substr(place, instr(place, ':') + 1)")).otherwise(F.col("place"))
    rows = ids.select("place").distinct().withColumn("_bare", bare)
    is_grid = F.col("_bare").rlike(r"^(grid|ipcc)_[^/]*/-?[0-9.]+_-?[0-9.]+")
    is_s2 = F.col("_bare").startswith("s2CellId/")
    glat = F.regexp_extract("_bare", r"/(-?[0-9.]+)_(-?[0-9.]+)", 1).try_cast("double")
    glng = F.regexp_extract("_bare", r"/(-?[0-9.]+)_(-?[0-9.]+)", 2).try_cast("double")
    center = pandas_udf(_s2_center, "struct<lat:double,lng:double>")(F.when(is_s2, _s2_long(F.col("_bare"))))
    lookup = places.select(F.col("place_id").alias("_bare"), F.col("latitude").alias("_plat"),
                           F.col("longitude").alias("_plng"))
    j = join_lookup(rows, lookup, ["_bare"], "left")
    return j.select("place",
                    F.when(is_grid, glat).when(is_s2, center.getField("lat")).otherwise(F.col("_plat")).alias("latitude"),
                    F.when(is_grid, glng).when(is_s2, center.getField("lng")).otherwise(F.col("_plng")).alias("longitude"))


def lambert_distance_km(lat1, lng1, lat2, lng2):
    """Geodesic distance on the WGS-84 ellipsoid by Lambert's formula (about 10 m accurate)."""
    f = WGS84_F
    b1 = F.atan((1 - f) * F.tan(F.radians(lat1)))
    b2 = F.atan((1 - f) * F.tan(F.radians(lat2)))
    dl = F.radians(lng2) - F.radians(lng1)
    hav = F.pow(F.sin((b2 - b1) / 2), 2) + F.cos(b1) * F.cos(b2) * F.pow(F.sin(dl / 2), 2)
    sigma = 2 * F.asin(F.sqrt(F.least(F.lit(1.0), hav)))
    p = (b1 + b2) / 2
    q = (b2 - b1) / 2
    x = (sigma - F.sin(sigma)) * F.pow(F.sin(p), 2) * F.pow(F.cos(q), 2) / F.pow(F.cos(sigma / 2), 2)
    y = (sigma + F.sin(sigma)) * F.pow(F.cos(p), 2) * F.pow(F.sin(q), 2) / F.pow(F.sin(sigma / 2), 2)
    d = WGS84_A_KM * (sigma - f / 2 * (x + y))
    return F.when(sigma == 0, F.lit(0.0)).otherwise(d)


def place_distances(pairs: DataFrame) -> DataFrame:
    """Kilometres between the two places of every pair; NULL when a coordinate is missing."""
    return pairs.select("county_id", "state_id",
                        lambert_distance_km(F.col("lat1"), F.col("lng1"), F.col("lat2"), F.col("lng2"))
                        .alias("distance_km"))


def _s2_geometry(cell: pd.Series) -> pd.DataFrame:
    ids = s2.from_signed(cell.to_numpy(dtype=np.int64))
    corners = s2.cell_corners(ids)
    area = s2.spherical_quad_area(corners)
    outlines = []
    for k in range(len(ids)):
        ring = [{"lng": float(corners[c][1][k]), "lat": float(corners[c][0][k])} for c in (0, 1, 2, 3, 0)]
        outlines.append(ring)
    return pd.DataFrame({"area_km2": area, "outline": outlines})


def cell_geometry(cells: DataFrame, degrees: float = 1.0) -> DataFrame:
    """Cell dimension table: kind, area in km² and closed outline ring, for S2 and grid cells.

    S2 cells: spherical area of the cell at radius 6,371 km.  Grid cells: the
    id's numbers are the cell's corner; area is the exact spherical area of
    the latitude-longitude rectangle, clamped at the poles and antimeridian.
    """
    c = cells.select("cell_id").distinct()
    is_s2 = F.col("cell_id").contains("s2CellId/")
    geometry = pandas_udf(_s2_geometry, "struct<area_km2:double,outline:array<struct<lng:double,lat:double>>>")
    s2_rows = c.where(is_s2).withColumn("g", geometry(_s2_long(F.col("cell_id")))).select(
        "cell_id", F.lit("s2").alias("kind"), "g.area_km2", "g.outline")
    lat = F.regexp_extract("cell_id", GRID_ID_RE, 2).try_cast("double")
    lng = F.regexp_extract("cell_id", GRID_ID_RE, 3).try_cast("double")
    lat2 = F.least(lat + degrees, F.lit(90.0))
    lng2 = F.least(lng + degrees, F.lit(180.0))
    area = (EARTH_RADIUS_KM ** 2) * F.radians(lng2 - lng) * F.abs(F.sin(F.radians(lat2)) - F.sin(F.radians(lat)))
    ring = F.array(*[F.struct(a.alias("lng"), b.alias("lat")) for a, b in
                     ((lng, lat), (lng2, lat), (lng2, lat2), (lng, lat2), (lng, lat))])
    grid_rows = c.where(~is_s2 & F.col("cell_id").rlike(GRID_ID_RE)).select(
        "cell_id", F.lit("grid").alias("kind"), area.alias("area_km2"), ring.alias("outline"))
    return s2_rows.unionByName(grid_rows)


