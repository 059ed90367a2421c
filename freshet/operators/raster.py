"""Raster time series as pixel tables: select, filter, reduce, threshold, mask, export.

An image collection is the table ``pixels(collection, image_id, ts, props,
band, x, y, lat, lng, value)`` on one shared pixel grid; a NULL value is a
masked pixel.  Every reducer is a grouped aggregate (per pixel and band, or
per block, or per time window), so work spreads by pixel and no image or
time series is ever collected whole.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.periods import PERIOD_SHIFT_RE

VEGETATION = "SAT/VEG_16D"
RAINFALL = "SAT/RAIN_DAILY"
LAND_COVER = "SAT/COVER_YEARLY"
REDUCERS = ["min", "max", "mean", "sum", "first", "last", "count"]


def select_bands(pixels: DataFrame, collection: str, band: str, prop_filter: dict | None = None,
                 output_type: str = "float", keep: tuple[str, ...] = ()) -> DataFrame:
    """Pixels of one collection and band from images passing a property filter.

    ``prop_filter`` maps a property to an allowed value or list of values; an
    image passes when each filtered property lists an allowed value.  Values
    become doubles; ``int`` output truncates toward zero.  Masked stays NULL.
    Further columns to return are named in ``keep``.
    """
    rows = pixels.where((F.col("collection") == collection) & (F.col("band") == band))
    for key, allowed in (prop_filter or {}).items():
        allowed = [allowed] if isinstance(allowed, str) else list(allowed)
        values = F.coalesce(F.col("props").getItem(key), F.array().cast("array<string>"))
        rows = rows.where(F.arrays_overlap(values, F.array(*[F.lit(a) for a in allowed])))
    value = F.col("value").cast("double")
    if output_type == "int":
        value = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)).cast("double")
    return rows.select("image_id", "ts", "x", "y", value.alias("value"), *keep)


def parse_period(period: str) -> tuple[int, str]:
    m = re.match(PERIOD_SHIFT_RE, period.strip())
    if not m:
        raise ValueError(f"unreadable period {period!r}")
    n = int(m.group(2)) * (-1 if m.group(1) == "-" else 1)
    return n, m.group(3).upper()


def add_period(day: dt.date, period: str, times: int = 1) -> dt.date:
    n, unit = parse_period(period)
    n *= times
    if unit in ("D", "W"):
        return day + dt.timedelta(days=n * (7 if unit == "W" else 1))
    months = n * (12 if unit == "Y" else 1)
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def date_window(start: str | None, end: str | None, period: str | None = "P1M",
                today: dt.date | None = None) -> tuple[dt.date, dt.date] | None:
    """The half-open date window: start defaults to yesterday, end to start plus period."""
    if start is None and end is None:
        return None
    today = today or dt.date.today()
    s = dt.date.fromisoformat(start) if start else today - dt.timedelta(days=1)
    if end:
        e = dt.date.fromisoformat(end)
    elif period:
        e = add_period(s, period)
    else:
        e = today
    return s, e


def filter_raster_dates(pixels: DataFrame, start: str | None = None, end: str | None = None,
                        period: str | None = "P1M") -> DataFrame:
    """Rows whose time lies in ``[start, end)``; time of day counts.  No window: no filter."""
    window = date_window(start, end, period)
    if window is None:
        return pixels
    s, e = window
    return pixels.where((F.col("ts") >= F.lit(s.isoformat()).cast("timestamp_ntz"))
                        & (F.col("ts") < F.lit(e.isoformat()).cast("timestamp_ntz")))


def bounding_box(points: list[tuple[float, float]]) -> tuple[float, float, float, float]:
    lats = [p[0] for p in points]
    lngs = [p[1] for p in points]
    return min(lats), max(lats), min(lngs), max(lngs)


def filter_raster_bounds(pixels: DataFrame, points: list[tuple[float, float]]) -> DataFrame:
    """Every row of the images whose footprint meets the box of ``points`` (edges count).

    Footprints are a per-image aggregate; the image list is joined back by
    image id.
    """
    lat0, lat1, lng0, lng1 = bounding_box(points)
    foot = pixels.groupBy("image_id").agg(F.min("lat").alias("a0"), F.max("lat").alias("a1"),
                                          F.min("lng").alias("g0"), F.max("lng").alias("g1"))
    hits = foot.where((F.col("a0") <= lat1) & (F.col("a1") >= lat0) & (F.col("g0") <= lng1)
                      & (F.col("g1") >= lng0)).select("image_id")
    return pixels.join(hits, "image_id", "left_semi")


def threshold_bands(rows: DataFrame, band_min: float | None = None, band_max: float | None = None,
                    band_eq: float | None = None) -> DataFrame:
    """Test values against an inclusive range (or equality, which replaces it).

    ``flag`` is 1.0 or 0.0; ``kept`` is the value where it passes and 0.0
    where it fails.  Zero is a real threshold.  Masked rows stay NULL.
    """
    v = F.col("value")
    if band_eq is not None:
        ok = v == F.lit(band_eq)
    else:
        ok = F.lit(True)
        if band_min is not None:
            ok = ok & (v >= F.lit(band_min))
        if band_max is not None:
            ok = ok & (v <= F.lit(band_max))
    return rows.select("image_id", "x", "y",
                       F.when(v.isNotNull(), F.when(ok, F.lit(1.0)).otherwise(F.lit(0.0))).alias("flag"),
                       F.when(v.isNotNull(), F.when(ok, v).otherwise(F.lit(0.0))).alias("kept"))


def composite(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: every reducer over the unmasked values, each from the original values.

    First and last are the values at the smallest and greatest
    ``(ts, image_id)``.  Groups with only masked values keep count 0.
    """
    v = F.col("value")
    order = F.when(v.isNotNull(), F.struct("ts", "image_id"))
    return rows.groupBy(*keys).agg(
        F.min(v).alias("band_min"), F.max(v).alias("band_max"), F.avg(v).alias("band_mean"),
        F.sum(v).alias("band_sum"), F.min_by(v, order).alias("band_first"), F.max_by(v, order).alias("band_last"),
        F.count(v).alias("band_count"))


def composite_raster(pixels: DataFrame, collection: str = VEGETATION) -> DataFrame:
    rows = pixels.where(F.col("collection") == collection)
    return composite(rows, ["band", "x", "y"]).select(
        "band", "x", "y", "band_min", "band_max", "band_mean", "band_sum", "band_first", "band_last",
        F.col("band_count").cast("long"))


def window_index(ts, start: dt.date, months: int):
    """Index k of the window ``[start + k*months, start + (k+1)*months)`` holding ``ts``."""
    s = F.lit(start.isoformat()).cast("date")
    raw = F.floor(((F.year(ts) - start.year) * 12 + F.month(ts) - start.month) / months).cast("int")
    lower = F.add_months(s, raw * months).cast("timestamp_ntz")
    return F.when(ts < lower, raw - 1).otherwise(raw)


def period_windows(ts, start: dt.date, period: str):
    """The number k of the window ``[start + k periods, start + (k+1) periods)`` that holds ``ts``, and a function
    from k to the day on which window k starts."""
    n, unit = parse_period(period)
    first = F.lit(start.isoformat()).cast("date")
    if unit in ("D", "W"):
        days = n * (7 if unit == "W" else 1)
        return F.floor(F.datediff(ts, first) / days).cast("int"), lambda k: F.date_add(first, k * days)
    months = n * (12 if unit == "Y" else 1)
    return window_index(ts, start, months), lambda k: F.add_months(first, k * months)


def composite_by_period(pixels: DataFrame, start: str = "2023-01-01", period: str = "P1M", count: int = 24,
                        collection: str = RAINFALL, band: str = "precip") -> DataFrame:
    """Per time window and pixel: total and number of daily values.

    Windows are ``[start + k periods, start + (k+1) periods)`` for k < count;
    the window is computed from each row's time, so no join is needed.
    """
    rows = pixels.where((F.col("collection") == collection) & (F.col("band") == band) & F.col("value").isNotNull())
    k, first_day = period_windows(F.col("ts"), dt.date.fromisoformat(start), period)
    keyed = rows.withColumn("k", k).where((F.col("k") >= 0) & (F.col("k") < count))
    return keyed.groupBy("k", "x", "y").agg(F.sum("value").alias("total"), F.count("value").alias("days")).select(
        first_day(F.col("k")).alias("window_start"), "x", "y",
        "total", F.col("days").cast("long"))


def resample_raster(pixels: DataFrame, k: int = 4) -> DataFrame:
    """Coarsen each image to blocks of k x k pixels by averaging unmasked values."""
    return pixels.groupBy("image_id", "band", F.floor(F.col("x") / k).cast("int").alias("bx"),
                          F.floor(F.col("y") / k).cast("int").alias("by")).agg(
        F.avg("value").alias("value"), F.count("value").alias("pixels"))


# Metres of one degree of latitude.
DEGREE_METRES = 111_320


def resample_to_scale(rows: DataFrame, keys: list[str], scale: float, lat0: float) -> DataFrame:
    """Average ``value`` over square cells of ``scale`` metres, numbered ``x`` (eastwards) and ``y`` (northwards).

    Cells are as wide as at latitude ``lat0``.  A pixel larger than a cell keeps its
    own value in the cell of its centre.
    """
    east = DEGREE_METRES * math.cos(math.radians(lat0)) / scale
    return rows.groupBy(*keys, F.floor(F.col("lng") * east).cast("int").alias("x"),
                        F.floor(F.col("lat") * (DEGREE_METRES / scale)).cast("int").alias("y")).agg(F.avg("value").alias("value"))


def land_cover_mask(pixels: DataFrame, day: str = "2024-01-01", low: float = 3, high: float = 8) -> DataFrame:
    """``(x, y, mask)``: 1 where the land-cover class on ``day`` lies in ``[low, high]``."""
    cover = pixels.where((F.col("collection") == LAND_COVER) & (F.col("band") == "cover")
                         & (F.to_date("ts") == F.lit(day).cast("date")) & F.col("value").isNotNull())
    return cover.groupBy("x", "y").agg(
        F.max(F.when(F.col("value").between(low, high), 1).otherwise(0)).alias("mask"))


def mask_raster(rows: DataFrame, mask: DataFrame) -> DataFrame:
    """Keep rows whose pixel has a present, non-zero mask (a semi join on the grid)."""
    return rows.join(mask.where(F.col("mask") != 0).select("x", "y"), ["x", "y"], "left_semi")


def vegetation_peak_dates(pixels: DataFrame, band: str = "ndvi") -> DataFrame:
    """Per pixel and year, the highest vegetation index and the (earliest) date it was reached."""
    rows = pixels.where((F.col("collection") == VEGETATION) & (F.col("band") == band) & F.col("value").isNotNull())
    key = F.struct(F.col("value"), F.datediff(F.lit("9999-12-31").cast("date"), F.to_date("ts")).alias("early"))
    peak = rows.groupBy("x", "y", F.year("ts").alias("year")).agg(F.max_by(F.to_date("ts"), key).alias("peak_date"),
                                                                  F.max("value").alias("peak_value"))
    return peak.select("x", "y", F.col("year").cast("int"), "peak_value", "peak_date")


def product_name(parts: list) -> str:
    """Product name from its parts: empty parts omitted, other characters as ``_``."""
    kept = [str(p) for p in parts if p not in (None, "")]
    return re.sub(r"[^A-Za-z0-9_.\-]", "_", "_".join(kept))


def date_raster_files(products: DataFrame, period: str = "P1M") -> DataFrame:
    """Index product names by the ``from_<date>`` they carry, at the period's grain."""
    _, unit = parse_period(period)
    fmt = {"D": "yyyy-MM-dd", "W": "yyyy-MM-dd", "M": "yyyy-MM", "Y": "yyyy"}[unit]
    day = F.try_to_date(F.regexp_extract("product", r"from_(\d{4}-\d{2}-\d{2})", 1))
    return products.select("product", F.date_format(day, fmt).alias("date")).where(F.col("date").isNotNull())


def fill_cloud_gaps(pixels: DataFrame, collection: str = VEGETATION) -> DataFrame:
    """Every row of a collection, with masked values estimated from the nearest clear ones before and after.

    ``state`` is ``clear`` for a measured value, ``filled`` for a point on the
    straight line between the two neighbours, and ``open`` where one side has
    none.  Clear values of the same time count as their mean.
    """
    rows = pixels.where(F.col("collection") == collection).withColumn("value", F.when(~F.isnan("value"), F.col("value").cast("double")))
    series = Window.partitionBy("x", "y", "band")
    rows = rows.withColumn("mean", F.avg("value").over(series.orderBy("ts").rangeBetween(Window.currentRow, Window.currentRow)))
    clear = F.last(F.when(F.col("mean").isNotNull(), F.struct(F.unix_micros(F.col("ts").cast("timestamp")).alias("at"), "mean")),
                   ignorenulls=True)
    up_to_now = (Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("a", clear.over(series.orderBy("ts").rangeBetween(*up_to_now)))
    rows = rows.withColumn("b", clear.over(series.orderBy(F.desc("ts")).rangeBetween(*up_to_now)))
    span = F.col("b.at") - F.col("a.at")
    part = (F.unix_micros(F.col("ts").cast("timestamp")) - F.col("a.at")) / F.when(span != 0, span)
    line = F.col("a.mean") + F.coalesce(part, F.lit(0.0)) * (F.col("b.mean") - F.col("a.mean"))
    between = F.col("a").isNotNull() & F.col("b").isNotNull()
    state = F.when(F.col("value").isNotNull(), "clear").when(between, "filled").otherwise("open")
    return rows.select("image_id", "band", "x", "y", F.coalesce("value", F.when(between, line)).alias("value"), state.alias("state"))
