"""Prepare the documents for training: filter, deduplicate, decontaminate, encode.

Each stage is a function of (spark, docs, root) and works on all that the one before it
kept. Its result is written to the shared folder and read again, so a stage is never
computed twice and a lost executor costs no earlier stage. All but the last return the
columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from vulnframe.llm import bpe, decontaminate, line_dedup, simhash, toxicity
from vulnframe.llm.common import read_table
from vulnframe.session import run_dir, use_utc


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the chain predicts toxic."""
    return toxicity.drop_toxic(docs, toxicity.corpus_chain(spark, root))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that match an earlier one."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that repeat a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document that is left."""
    return bpe.encode_documents(docs, bpe.vocabulary()).select("doc_id", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    use_utc(spark)
    out = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
