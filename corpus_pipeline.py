"""Prepares a document corpus for model training, stage by stage.

Each stage takes the documents that the one before it kept, written out as
Parquet, and its decisions take effect: toxic documents go, one document of
each near-duplicate group stays, documents with benchmark passages go,
personal data is replaced, and the rest is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fulgur.llm import jobs
from fulgur.llm.decontamination import without_benchmark
from fulgur.llm.near_duplicates import one_of_each_group
from fulgur.llm.packing import pack_documents
from fulgur.llm.surrogates import replace_personal_data
from fulgur.llm.tables import stored
from fulgur.llm.toxicity import toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score under 0.5; the model learns from the labels in ``tables``."""
    score = toxicity_score(spark, jobs.toxicity_model(spark, tables))
    return docs.where(score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest doc_id of each group."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a passage of the benchmark in ``tables``."""
    return without_benchmark(docs, jobs.table(spark, tables, "benchmark"))


def replace_private(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with surrogates for personal data and ``n_chars`` brought up to date."""
    columns = docs.columns
    replaced = replace_personal_data(docs, jobs.surrogate_key())
    if "n_chars" in columns:
        replaced = replaced.selectExpr("* except (n_chars)", "cast(length(text) as long) n_chars")
    return replaced.select(*columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of each document's pieces in sequences of 2048 tokens."""
    return pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``; the result of the last one."""
    docs = jobs.table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name}")
    return docs
