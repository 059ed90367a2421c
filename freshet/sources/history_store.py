"""The run-history store: append-only Parquet tables partitioned by run date.

Each audit run appends its rows under ``run_date=<day>/run_id=<id>``.
Writes use dynamic partition overwrite, so re-appending a run replaces that
run's partition and nothing else: a task or job retried after a lost
executor rewrites the same partition instead of duplicating it.

Schemas only grow.  A table keeps its declared schema beside the data (in a
``_schema`` folder, which readers skip), :func:`evolve_history` adds new
columns to it, and readers apply it so files written before a column existed
read NULL there.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freshet.session import work_dir

HISTORY_COLUMNS = ["run_id", "run_date", "dataset_id", "source_url", "last_obs_date",
                   "last_refresh_date", "row_count", "download_status"]


def store_root(spark: SparkSession, scope: str) -> str:
    """A store folder in the shared working folder, one per input scope (e.g. a tables folder)."""
    tag = hashlib.sha1(scope.encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/stores/{tag}"


def _schema_path(path: str) -> str:
    return f"{path.rstrip('/')}/_schema"


def read_schema(spark: SparkSession, path: str) -> StructType | None:
    """The declared schema of a store table, or None if the table does not exist yet."""
    try:
        rows = spark.read.text(_schema_path(path)).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # a fault of the storage is no missing table
        return None
    if not rows:
        return None
    return StructType.fromJson(json.loads(rows[0][0]))


def _write_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    doc = json.dumps(schema.jsonValue())
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(
        _schema_path(path))


def evolve_history(spark: SparkSession, path: str, schema: StructType) -> StructType:
    """Create the table's schema if absent; otherwise add missing columns.

    Existing columns keep their type and position; nothing is dropped.
    Returns the table's schema after the change.
    """
    current = read_schema(spark, path)
    if current is None:
        _write_schema(spark, path, schema)
        return schema
    names = set(current.fieldNames())
    added = [f for f in schema.fields if f.name not in names]
    if added:
        current = StructType(current.fields + added)
        _write_schema(spark, path, current)
    return current


def append_history(df: DataFrame, path: str, text_columns=None) -> None:
    """Append rows to a run-date-partitioned table, idempotently per run.

    Absent descriptive strings are stored as ``""``; dates and numbers stay
    NULL.  Exact duplicate rows collapse.  Small runs become one file; Spark
    splits a large one over several tasks and files, each sorted by dataset id.
    An empty input writes nothing.
    """
    spark = df.sparkSession
    schema = evolve_history(spark, path, df.schema)
    text = text_columns if text_columns is not None else [
        f.name for f in df.schema.fields
        if f.dataType.simpleString() == "string" and f.name not in ("run_id", "dataset_id")]
    out = df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in text}).distinct()
    # Keep the table's column order so every partition's files agree.
    out = out.select(*[F.col(f.name) if f.name in out.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema.fields])
    (out.hint("rebalance", "run_date", "run_id").sortWithinPartitions("dataset_id")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "run_id").parquet(path))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a store table back with its declared (evolved) schema."""
    schema = read_schema(spark, path)
    if schema is None:
        raise FileNotFoundError(path)
    ordered = [f for f in schema.fields if f.name not in ("run_date", "run_id")]
    parts = [f for f in schema.fields if f.name in ("run_date", "run_id")]
    return spark.read.schema(StructType(ordered + parts)).parquet(path).select(*schema.fieldNames())
