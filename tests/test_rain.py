import datetime as dt
from itertools import product

import duckdb
import pytest

from freshet.operators import rain
from freshet.plans import raster
from tests.compare import assert_same, duck_connection

PIXEL = "collection string, band string, ts timestamp_ntz, x int, y int, value double"


def events_by_hand(wet: dict) -> set:
    """Events of ``wet`` pixel-days {(day, y, x): value}, by a search from each first member."""
    out, left = set(), set(wet)
    for first in sorted(wet):
        if first not in left:
            continue
        left.discard(first)
        event, turn = [], [first]
        while turn:
            day, y, x = turn.pop()
            event.append((day, y, x))
            for d, r, c in product((-1, 0, 1), repeat=3):
                near = (day + dt.timedelta(days=d), y + r, x + c)
                if near in left:
                    left.discard(near)
                    turn.append(near)
        values = [wet[m] for m in event]
        out.add((f"{first[0]}_{first[2]}_{first[1]}", min(event)[0], max(event)[0], len({m[1:] for m in event}), len(event),
                 round(sum(values), 6), max(values)))
    return out


def found(df) -> set:
    rows = [tuple(r) for r in df.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {(*r[:5], round(r[5], 6), r[6]) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_events_of_all_pixels(spark, data_root, scale):
    rows = duckdb.sql(f"""SELECT CAST(ts AS DATE), y, x, max(value) FROM '{data_root}/{scale}/pixels.parquet'
        WHERE collection = 'SAT/RAIN_DAILY' AND band = 'precip' AND value IS NOT NULL AND NOT isnan(value)
        GROUP BY ALL HAVING max(value) >= 10""").fetchall()
    want = events_by_hand({(d, y, x): v for d, y, x, v in rows})
    assert found(raster.rain_events(spark, f"{data_root}/{scale}")) == want and len(want) > 1


def test_long_chain_is_one_event(spark):
    day = dt.datetime(2024, 1, 1, 12)
    wet = {(day + dt.timedelta(days=i), -3, i - 500): 10.0 + i % 3 for i in range(1000)}
    dry = [(day, 40, 40, 9.99), (day, 41, 40, None), (day, 42, 40, float("nan"))]
    rows = [(rain.RAINFALL, "precip", ts, x, y, v) for (ts, y, x), v in [*wet.items(), ((day, 9, 9), 50.0)]]
    rows += [(rain.RAINFALL, "precip", ts, x, y, v) for ts, x, y, v in dry] + [(rain.RAINFALL, "precip", day, 9, 9, 70.0)]
    pixels = spark.createDataFrame(rows, PIXEL)
    assert found(rain.rain_events(pixels)) == {
        ("2024-01-01_-500_-3", day.date(), dt.date(2026, 9, 26), 1000, 1000, 10999.0, 12.0),
        ("2024-01-01_9_9", day.date(), day.date(), 1, 1, 70.0, 70.0)}
    assert rain.rain_events(pixels.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_rainfall_matches_sql(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    assert_same(raster.rolling_rainfall(spark, tables).select("window_start", "window_end", "x", "y", "total", "images"),
                duck_connection(tables), raster.ROLLING_RAINFALL_SQL)


def test_windows_of_months_overlap_and_gaps_are_left_out(spark):
    rows = [(rain.RAINFALL, "precip", dt.datetime(2024, m, d, 23), 1, 1, float(m)) for m, d in ((1, 31), (2, 29), (3, 1), (3, 20))]
    pixels = spark.createDataFrame([*rows, (rain.RAINFALL, "precip", dt.datetime(2023, 12, 31), 1, 1, 9.0)], PIXEL)
    got = {(str(r.window_start), str(r.window_end), r.total, r.images)
           for r in rain.rolling_rainfall(pixels, "2024-01-01", "2024-03-01", "P1M").collect()}
    assert got == {("2024-01-01", "2024-03-01", 3.0, 2), ("2024-02-01", "2024-04-01", 8.0, 3), ("2024-03-01", "2024-05-01", 6.0, 2)}
    short = rain.rolling_rainfall(pixels, "2024-01-31", "2024-02-01", "P1M").collect()
    assert {(str(r.window_start), r.total) for r in short} == {("2024-01-31", 1.0), ("2024-02-29", 2.0)}
    assert rain.rolling_rainfall(pixels.limit(0)).count() == 0
