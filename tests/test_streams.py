"""Streams equal their batch form, also when files arrive in several runs and after a restart."""

import os

import pytest
from pyspark.sql import functions as F

from freshet.operators import sessions as ss
from freshet.sources.tables import read_table
from freshet.streaming import freshness as fr


def split_into_files(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files in arrival order (made-up arrival order for the test)."""
    ranked = df.withColumn("_part", (F.abs(F.hash(*order)) % parts))
    for p in range(parts):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_freshness_stream_resumes_and_equals_batch(spark, data_root, tmp_path, scale):
    history = read_table(spark, f"{data_root}/{scale}", "run_history")
    src = str(tmp_path / "src")
    first, second = history.randomSplit([0.5, 0.5], seed=3)
    first.coalesce(1).write.parquet(src)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    fr.stream_freshness(spark, src, table, ckpt)
    second.coalesce(2).write.mode("append").parquet(src)
    got = fr.stream_freshness(spark, src, table, ckpt)
    again = fr.stream_freshness(spark, src, table, ckpt)
    want = fr.latest_records(history)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert again.count() == want.count()


def test_late_rows_never_replace_later_records(spark, tmp_path):
    cols = "dataset_id string, run_id string, run_date date, source_url string, last_obs_date string, " \
           "last_refresh_date string, row_count long, download_status string"
    import datetime as dt
    src = str(tmp_path / "src")
    spark.createDataFrame([("d1", "20250105_000000", dt.date(2025, 1, 5), "", "2024", "", 5, "success")], cols) \
        .write.parquet(src)
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    fr.stream_freshness(spark, src, table, ckpt)
    spark.createDataFrame([("d1", "20240105_000000", dt.date(2024, 1, 5), "", "2020", "", 9, "success")], cols) \
        .write.mode("append").parquet(src)
    row = fr.stream_freshness(spark, src, table, ckpt).collect()
    assert len(row) == 1 and row[0].last_obs_date == "2024"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_session_stream_equals_batch(spark, data_root, tmp_path, scale):
    events = read_table(spark, f"{data_root}/{scale}", "session_events")
    src = str(tmp_path / "events")
    split_into_files(spark, events, src, 3, ["session_id", "seq"])
    got = fr.stream_sessions(spark, src, str(tmp_path / "t"), str(tmp_path / "c"))
    want = ss.assemble_sessions(events)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert os.path.isdir(str(tmp_path / "c"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_freshness_query_matches_sql(spark, data_root, scale):
    from freshet.plans import streams
    from tests.compare import assert_same, duck_connection
    tables = f"{data_root}/{scale}"
    assert_same(streams.stream_freshness(spark, tables), duck_connection(tables), streams.STREAM_FRESHNESS_SQL)
