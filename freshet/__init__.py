"""freshet: dataset-freshness auditing and public-statistics preparation on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst can prune, push down and fuse it.
Job functions in :mod:`freshet.plans` take ``(spark, tables_dir)`` and run one
query over a folder of Parquet tables.
"""

__all__ = ["session"]
