"""A results table that is replaced as a whole, safely across restarts.

Spark cannot overwrite a table it is reading, and a job that dies half-way
through an overwrite would leave a broken table.  Each replacement is
therefore written as a new numbered version; only after the write succeeds
is its number added to the list of finished versions (``_finished``).  The list
is only ever added to, so a stop at any point leaves the last finished version
current, and the next attempt overwrites the unfinished folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class ResultsTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _finished(self) -> str:
        return f"{self.path}/_finished"

    def current_version(self) -> int | None:
        """The latest finished version; None if there is none yet."""
        try:
            rows = self.spark.read.text(self._finished()).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return max((int(r[0]) for r in rows), default=None)

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v{version:06d}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version, then make it current; returns it read back."""
        version = (self.current_version() or 0) + 1
        target = f"{self.path}/v{version:06d}"
        df.write.mode("overwrite").parquet(target)
        self.spark.createDataFrame([(str(version),)], "value string").coalesce(1).write.mode(
            "append").text(self._finished())
        return self.spark.read.parquet(target)

    def upsert(self, updates: DataFrame, key: str = "dataset_id") -> DataFrame:
        """Merge ``updates`` into the current version: new records replace old ones whole."""
        from freshet.operators.history import upsert_results
        existing = self.read()
        merged = updates if existing is None else upsert_results(existing, updates, key)
        return self.replace(merged)
