"""Corpus jobs over a folder of tables: each applies one operator to a whole table and returns its figures."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm import (decontamination, line_dedup, manifest, near_dedup, personal_data, phrases, secret_scan,
                         sharding, source_mix, suffix_dedup, token_counts, toxicity, vector_search)
from freshet.sources.staging import stage
from freshet.sources.tables import read_table


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                                     keep_text=False)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shuffled shards whose row counts differ by one at most."""
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.assign_shards(rows, 24, [F.col("doc_id"), F.col("text_crc32"), F.col("size")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret spans of every document, by fixed patterns and by the character model fitted on this corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    samples = stage(secret_scan.labelled_strings(docs), "secret-samples")
    held_out = secret_scan.held_out(F.col("value"))
    model = secret_scan.fit_character_model(samples.where(~held_out))
    least = secret_scan.fit_threshold(samples.where(held_out), model)
    found = secret_scan.find_secrets(docs, model, least=least).drop("text")
    fixed = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.span_list(fixed), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    sized = stage(read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", source_mix.count_words(F.col("text")).alias("size"),
        source_mix.random_key(F.col("doc_id"), F.col("text")).alias("key")), "mix-sizes")
    return source_mix.taken_words(sized, source_mix.plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", "taken")


def find_leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark's items, in windows of ten words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontamination.find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"),
                                               keep_text=False).drop("spans", "items")


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score_texts(docs, toxicity.fit_toxicity(docs, labels), keep_text=False)
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest document id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_dedup.near_duplicate_classes(docs).select("doc_id", "class_id", "class_size")


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document holds: line counts and a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex.empty(spark).insert(docs)
    return index.drop_repeated(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    index, dims = vector_search.build_index(read_table(spark, tables_dir, "embeddings"))
    found = vector_search.search(index, dims, index.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the bytes that repeat 100 bytes or more of earlier text: counts and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                                    F.sha2("kept", 256).alias("kept_sha256"))


def verify_document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, and whether each still leads to its root after some texts were altered.

    In every fifth document, by a hash of its id, the capital letters A-Z are made small.
    """
    docs = read_table(spark, tables_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, small).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.row_digest(*columns, F.col("text")).alias("digest"),
                         manifest.row_digest(*columns, altered).alias("altered"))
    built = manifest.Manifest.build(leaves, "source", ["doc_id"])
    root = F.lit(built.root)
    folded = built.rows.withColumn("folded_root", manifest.fold(F.col("altered"), F.col("proof")))
    return folded.select("doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"),
                         F.sha2(manifest.proof_text(F.col("proof")), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == root).alias("verified"))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in each language of the documents."""
    return phrases.top_collocations(read_table(spark, tables_dir, "documents").select("text", "lang"))


def find_document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of complete addresses and numbers, and all spans found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs), keep_text=False)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("personal", lambda s: s["kind"].isin(personal_data.KINDS))
    counts = [count(k) for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(fixed), 256).alias("base_sha256"),
                        written(F.col("personal")).alias("spans"))
