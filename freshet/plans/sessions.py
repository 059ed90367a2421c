"""Agent-session queries: assembled answers and the dates parsed from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import sessions as ss
from freshet.sources.tables import read_table


def assemble_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.assemble_sessions(read_table(spark, tables_dir, "session_events"))


def extract_json_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.extract_json_answers(assemble_sessions(spark, tables_dir))
