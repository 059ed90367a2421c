"""The training-corpus pipeline: raw documents in, a clean, mixed and shuffled corpus out.

Each stage takes ``(spark, docs, sf_dir)``, works on all that its predecessor
kept and returns a DataFrame.  All but the last return the columns of
``documents``; the last adds ``row_number``, ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm import decontamination, near_dedup, sharding, source_mix, toxicity
from freshet.sources.staging import stage
from freshet.sources.tables import read_table

N_SHARDS = 24
# Documents that score this much or more are dropped.
TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a lexicon learned from the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score_texts(docs, toxicity.fit_toxicity(docs, labels))
    return scored.where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its share of the mix; documents taken twice are there twice."""
    return source_mix.mix_documents(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its place in equal, shuffled shards."""
    return sharding.assign_shards(docs, N_SHARDS, [F.col("doc_id"), F.crc32(F.coalesce("text", F.lit("")))])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("source_mix", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
