"""From raw documents to a mixed, tokenised training corpus.

``STAGES`` run in order: drop documents that the quality classifier rejects, keep one of each
group of equal texts, keep one of each group of similar texts, mix the sources to their target
weights, and encode. Each stage takes (spark, docs, tables_dir) and works on all that the one
before it kept; between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countstar.llm import bpe, exact_dedup, graded_quality, ngram_join, queries, source_mix
from countstar.session import limit_batches, new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents likely to deserve the best grade, by a classifier fitted on the labelled ones."""
    limit_batches(spark)
    rated = queries.document_grades(spark, tables_dir)
    return graded_quality.keep_graded(docs, graded_quality.fit_grades(docs, rated, top=2))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by five-word n-grams that agree to 80 percent or more."""
    limit_batches(spark)
    return ngram_join.keep_one_of_each(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    limit_batches(spark)
    return source_mix.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes of the text that decoding them gives."""
    limit_batches(spark)
    spec = queries.tokenizer_spec("byte_bpe_50k.json")
    both = bpe.encode_and_decode(docs, spec)
    return both.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.octet_length("text").cast("long").alias("n_bytes"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``tables_dir``."""
    docs = queries.read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
