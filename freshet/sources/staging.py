"""Intermediate tables written to the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from freshet.session import work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage: later steps read files that every executor can
    reach, so a lost executor costs its running tasks only, and values drawn
    once (positions, partition numbers) stay fixed.
    """
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
