"""Rain over a pixel grid: connected events of heavy rain, and totals of overlapping windows."""

from __future__ import annotations

import datetime as dt
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.operators.components import connected_components
from freshet.operators.raster import RAINFALL, add_period
from freshet.sources.staging import stage

# Steps (days, rows, columns) to half of the 26 pixel-days around one; the other half finds it in turn.
NEXT_TO = [step for step in product((-1, 0, 1), repeat=3) if step > (0, 0, 0)]


def rain_values(pixels: DataFrame) -> DataFrame:
    """The unmasked daily rain values."""
    return pixels.where((F.col("collection") == RAINFALL) & (F.col("band") == "precip")
                        & F.col("value").isNotNull() & ~F.isnan("value"))


def rain_events(pixels: DataFrame, least: float = 10.0) -> DataFrame:
    """Events of heavy rain: maximal sets of pixel-days that touch each other in space and time.

    A pixel-day is wet if its greatest value reaches ``least``.  Two wet ones are
    linked if column, row and day each differ by one at most.  Links come from an
    equijoin with half of the neighbouring places, so their number grows with
    the wet pixel-days, and an event of any length or size is only ever grouped
    by partial sums.
    """
    node = F.struct("day", "y", "x")
    wet = (rain_values(pixels).groupBy("x", "y", F.to_date("ts").alias("day")).agg(F.max("value").alias("value"))
           .where(F.col("value") >= least)
           .select(F.struct("day", F.col("y").cast("long").alias("y"), F.col("x").cast("long").alias("x")).alias("node"), "value"))
    wet = stage(wet, "wet-pixel-days")
    places = wet.select("node.*", F.col("node").alias("a"))
    near = F.array(*[F.struct(F.date_add("day", d).alias("day"), (F.col("y") + r).alias("y"), (F.col("x") + c).alias("x"))
                     for d, r, c in NEXT_TO])
    links = (places.select("a", F.explode(near).alias("b")).select("a", "b.*")
             .join(places.select("day", "y", "x").hint("merge"), ["day", "y", "x"]).select("a", node.alias("b")))
    members = wet.join(connected_components(links).hint("merge"), "node", "left").withColumn("event", F.coalesce("root", "node"))
    by_pixel = members.groupBy("event", "node.x", "node.y").agg(
        F.min("node.day").alias("first"), F.max("node.day").alias("last"), F.count("*").alias("days"),
        F.sum("value").alias("total"), F.max("value").alias("peak"))
    events = by_pixel.groupBy("event").agg(
        F.min("first").alias("start_date"), F.max("last").alias("end_date"), F.count("*").alias("pixels"),
        F.sum("days").alias("pixel_days"), F.sum("total").alias("total"), F.max("peak").alias("peak"))
    name = F.concat_ws("_", F.col("event.day").cast("string"), F.col("event.x"), F.col("event.y"))
    return events.select(name.alias("event_id"), "start_date", "end_date", "pixels", "pixel_days", "total", "peak")


def rolling_windows(start: dt.date, end: dt.date, period: str, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """The windows from ``start`` to ``end`` (excluded), moved on by 0, 1, 2 ... periods, that begin by ``last``."""
    if add_period(start, period) <= start:
        raise ValueError(f"windows do not move on by {period!r}")
    out = []
    while (begin := add_period(start, period, len(out))) <= last:
        out.append((begin, add_period(end, period, len(out))))
    return out


def rolling_rainfall(pixels: DataFrame, start: str = "2023-01-01", end: str = "2023-01-31",
                     period: str = "P7D") -> DataFrame:
    """Rain per pixel in overlapping windows: ``window_start``, ``window_end`` (excluded), ``total`` and ``images``.

    Window edges cut the calendar into pieces that neighbouring windows share.
    Values are summed once per pixel and piece, and a window adds up its pieces.
    The calendar grows with the days covered, not with the pixels.
    """
    spark, rows = pixels.sparkSession, rain_values(pixels)
    last = rows.agg(F.max(F.to_date("ts"))).first()[0]
    windows = rolling_windows(dt.date.fromisoformat(start), dt.date.fromisoformat(end), period, last) if last else []
    edges = sorted({edge for window in windows for edge in window})
    days, parts = [], []
    for piece, (a, b) in enumerate(pairwise(edges)):
        days += [(a + dt.timedelta(days=i), piece) for i in range((b - a).days)]
    first_piece = {edge: piece for piece, edge in enumerate(edges)}
    for a, b in windows:
        parts += [(piece, a, b) for piece in range(first_piece[a], first_piece[b])]
    calendar = spark.createDataFrame(days, "day date, piece int")
    sums = (rows.withColumn("day", F.to_date("ts")).join(F.broadcast(calendar), "day").groupBy("x", "y", "piece")
            .agg(F.sum("value").alias("total"), F.count("value").alias("images")))
    covers = spark.createDataFrame(parts, "piece int, window_start date, window_end date")
    return (sums.join(F.broadcast(covers), "piece").groupBy("window_start", "window_end", "x", "y")
            .agg(F.sum("total").alias("total"), F.sum("images").alias("images")))
