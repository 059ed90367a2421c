"""Node text files: ``key: value`` blocks, one per node, separated by blank lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.statistics import node_text

# Column mapping of the observation CSV for the import (one template node).
OBSERVATION_TEMPLATE = "\n".join([
    "Node: E:observations->E0",
    "typeOf: dcs:StatVarObservation",
    "variableMeasured: C:observations->variable",
    "observationAbout: C:observations->geo",
    "observationDate: C:observations->time",
    "value: C:observations->observation",
    "measurementMethod: C:observations->method",
    "unit: dcs:Percent",
    "scalingFactor: 100",
])


def write_nodes(nodes: DataFrame, path: str) -> None:
    """Write nodes sorted by id (range-partitioned, so part files are in order)."""
    (node_text(nodes).orderBy("node_id").select("text")
     .write.mode("overwrite").option("lineSep", "\n\n").text(path))


def write_template(spark: SparkSession, path: str, template: str = OBSERVATION_TEMPLATE) -> None:
    spark.createDataFrame([(template,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read node blocks back as ``(id, key, value)`` rows, in block order."""
    blocks = spark.read.option("lineSep", "\n\n").text(path).where(F.trim("value") != "")
    lines = blocks.select(F.split(F.trim("value"), "\n").alias("lines"))
    node_id = F.regexp_extract(F.element_at("lines", 1), r"^Node:\s*(?:dcid:)?(.*)$", 1)
    rows = lines.select(node_id.alias("id"), F.posexplode(F.slice("lines", 2, 1 << 20)).alias("pos", "line"))
    return rows.select("id", F.regexp_extract("line", r"^([^:]+):", 1).alias("key"),
                       F.regexp_extract("line", r"^[^:]+:\s*(.*)$", 1).alias("value"))
