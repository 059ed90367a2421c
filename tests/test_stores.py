"""Stores stay whole when a run stops half-way, and large runs are written in parallel."""

import pytest
from pyspark.sql import functions as F

from freshet.operators import raster, statistics
from freshet.sources import history_store as store
from freshet.sources.results_table import ResultsTable


def test_a_stop_between_write_and_finish_loses_nothing(spark, tmp_path, monkeypatch):
    table = ResultsTable(spark, str(tmp_path / "results"))
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "dataset_id string")
    assert table.read() is None
    table.replace(rows("a"))
    with monkeypatch.context() as m:
        m.setattr(table, "_finished", lambda: (_ for _ in ()).throw(KeyError("stopped")))
        with pytest.raises(KeyError):
            table.replace(rows("b"))
    assert [r[0] for r in table.read().collect()] == ["a"]
    assert sorted(r[0] for r in table.replace(rows("a", "c")).collect()) == ["a", "c"]


def test_a_large_run_is_written_in_parallel(spark, tmp_path):
    run = spark.range(60_000).select(F.lit("r1").alias("run_id"), F.to_date(F.lit("2026-01-04")).alias("run_date"),
                                     F.sha2(F.col("id").cast("string"), 256).alias("dataset_id"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    try:
        for _ in range(2):
            store.append_history(run, str(tmp_path / "h"))
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "h").glob("run_date=*/run_id=*/*.parquet"))) > 1
    assert store.read_history(spark, str(tmp_path / "h")).count() == 60_000


def test_products_without_a_date_are_passed_over(spark):
    df = spark.createDataFrame([("ndvi_from_2024-03-05_x",), ("ndvi",), ("from_2024-99-99",)], "product string")
    assert [tuple(r) for r in raster.date_raster_files(df).collect()] == [("ndvi_from_2024-03-05_x", "2024-03")]


def test_import_drops_aggregate_areas_and_keeps_places(spark):
    # A made-up table: its code list also has labels for places, which must not be applied.
    lines = ["unit,age,geo\\TIME_PERIOD\t2019 \t2020 ", "PC,TOTAL,EU27_2020\t1\t2", "PC,TOTAL,DE\t3\t4 u", "PC,Y15,DE\t5\t6"]
    raw = spark.createDataFrame([("t", i, x) for i, x in enumerate(lines)], "table_name string, line_no int, line string")
    codes = spark.createDataFrame([("geo", "EU27_2020", "geo:eu"), ("geo", "DE", "geo:de"), ("unit", "PC", "Percent")],
                                  "dim_name string, code string, label string")
    places = spark.createDataFrame([("country/DEU", "country", "DE")], "place_id string, kind string, country_code string")
    templates = spark.createDataFrame([("t", "Share_{unit}")], "table_name string, template string")
    out, _ = statistics.statistical_import(raw, places, codes, templates)
    assert sorted((r.geo, r.variable, r.time.strip(), r.observation) for r in out.collect()) == [
        ("country/DEU", "Share_Percent", "2019", 3.0), ("country/DEU", "Share_Percent", "2020", 4.0)]
