"""Reading the input tables of a run from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_in_order(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table with each row's place in ``_pos``: by file name, then by row.

    Spark reads large files first, so only this tells which row of a table of
    several files is the first.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return read_table(spark, tables_dir, name).withColumn("_pos", place)
