"""Reports of the text operators over a folder of tables: (spark, tables_dir) -> DataFrame.

Each applies one operator to its whole table and states the result in plain columns, with
digests in place of long values. Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names, unless another is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countstar.llm import (
    bpe, exact_dedup, graded_quality, license_scan, ngram_join, page_articles, periodic_runs, personal_data, quality_rules,
    ranked_search, secret_scan, source_mix, token_counts,
)

TOKEN_LIMIT = 2048


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades from the labels: 0 for poor text, 1 for good but toxic text, 2 for good clean text."""
    return read_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose word triples agree to 90 percent or more."""
    found = ngram_join.similar_documents(read_table(spark, tables_dir, "documents"), words=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def token_lengths(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_spec("word_bpe_49k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 percent of all words takes."""
    plan = source_mix.plan_mix(read_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select("doc_id", "source", "size", "source_size", "target", taken, source_mix.repeated(F.col("rows")).alias("copy")).drop("copy")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text rules and the log-likelihood ratio against documents labelled good and clean."""
    docs = read_table(spark, tables_dir, "documents")
    trusted = document_grades(spark, tables_dir).where("grade = 2")
    return quality_rules.judge_documents(docs, quality_rules.log_ratios(quality_rules.bucket_counts(docs, trusted)))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents with their coverage and place."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: plain findings by kind, and all spans with disguised ones."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *map(personal_data.plain_count, personal_data.KINDS), F.sha2(personal_data.joined_spans("plain"), 256).alias("base_sha256"), personal_data.joined_spans("spans").alias("spans"))


def encoded_texts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    spec = tokenizer_spec("byte_bpe_50k.json", tokenizer_dir)
    both = bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), spec)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade and chance of the best grade of every document, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    model = graded_quality.fit_grades(docs, document_grades(spark, tables_dir), top=2)
    return graded_quality.grade_documents(docs, model)


def page_articles_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return page_articles.extract_articles(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the row of equal text that stays."""
    return exact_dedup.match_copies(read_table(spark, tables_dir, "documents"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words per document, the one that repeats most, and a digest of the text without them."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.collapse_runs(docs).withColumn("most", periodic_runs.most_repeated("runs"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials per document by kind, and how many of them are live or copied examples."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    counts = [F.size(secret_scan.of_kinds("secrets", kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.PLAIN_KINDS]
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long")
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed("secrets", secret_scan.PLAIN_KINDS), 256).alias("base_sha256"),
                        secret_scan.listed("secrets").alias("spans"), live.alias("n_live"), (F.size("secrets") - live).alias("n_examples"))
