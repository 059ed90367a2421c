"""Folder listings, keyed JSON documents and per-run snapshots."""

import json

import pytest
from pyspark.sql import functions as F

from freshet.plans import audit


def test_snapshot_tables_keep_runs(spark, data_root):
    tables = f"{data_root}/odd"
    first = audit.snapshot_tables(spark, tables).count()
    snap = audit.snapshot_tables(spark, tables)
    history = spark.read.parquet(f"{tables}/run_history.parquet")
    cells = spark.read.parquet(f"{tables}/cells.parquet")
    keys = history.select("run_id", "dataset_id").unionByName(
        cells.select(F.lit(history.agg(F.max("run_id")).first()[0]).alias("run_id"), "dataset_id")).distinct()
    assert snap.count() == keys.count() == first
    assert snap.agg(F.sum("cells")).first()[0] == cells.count()
    newest = history.agg(F.max("run_id")).first()[0]
    assert snap.where(F.col("cells") > 0).select("run_id").distinct().collect()[0][0] == newest
