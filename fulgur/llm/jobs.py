"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
import secrets
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.llm.decontamination import benchmark_hits
from fulgur.llm.edited_counts import edited_token_counts
from fulgur.llm.grammar_files import read_token_files, write_token_files
from fulgur.llm.labels import held_out, labelled_sample
from fulgur.llm.near_duplicates import near_duplicate_groups
from fulgur.llm.packing import pack_documents
from fulgur.llm.quality import fit_quality, quality_score
from fulgur.llm.ranked_search import rank_documents
from fulgur.llm.repeated_bytes import remove_repeated_bytes
from fulgur.llm.repeated_passages import remove_repeated_passages
from fulgur.llm.surrogates import replace_personal_data
from fulgur.llm.tables import stored
from fulgur.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from fulgur.llm.vector_codes import codebook_digest, fit_codebooks, vector_codes
from fulgur.llm.vector_search import scaled_vectors, top_k_products
from fulgur.session import fresh_dir

#: Labelled documents of each class that the toxicity model learns from, at most.
TOXICITY_EXAMPLES = 2000
#: The same for the quality model.
QUALITY_EXAMPLES = 1500
#: Where a deployment keeps the secret that surrogates are derived from.
SURROGATE_KEY_VARIABLE = "SURROGATE_KEY"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents' token ids to compressed files and lists what they hold."""
    path = fresh_dir(spark, "token-files")
    write_token_files(table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    return remove_repeated_passages(table(spark, tables, "documents")).drop("text")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = scaled_vectors(table(spark, tables, "embeddings"), 64)
    return top_k_products(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality score; one fifth of the labels is never learned from."""
    docs = table(spark, tables, "documents")
    net = fit_quality(labelled_sample(docs, table(spark, tables, "labels"), "quality", QUALITY_EXAMPLES))
    score = quality_score(spark, net)
    return (docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def token_counts_after_cleaning(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's token count as it is and after masking private data and repeated words."""
    return edited_token_counts(table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    return near_duplicate_groups(table(spark, tables, "documents"))


def toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    return fit_toxicity(labelled_sample(table(spark, tables, "documents"), table(spark, tables, "labels"),
                                        "toxic", TOXICITY_EXAMPLES))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's toxicity score; one fifth of the labels is never learned from."""
    score = toxicity_score(spark, toxicity_model(spark, tables))
    return (table(spark, tables, "documents")
            .select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return benchmark_hits(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


@lru_cache
def _drawn_key() -> str:
    return secrets.token_hex(32)


def surrogate_key() -> str:
    """The deployment's secret, or else a random one that this process keeps."""
    return os.environ.get(SURROGATE_KEY_VARIABLE) or _drawn_key()


def documents_with_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's text with personal data replaced, and how many mentions were."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key())


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Each vector's code of four entries, its error and the error of its label's vectors together."""
    whole = (table(spark, tables, "embeddings").select("vec_id", "embedding", "label")
             .where("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null"
                    " and not isnan(x) and abs(x) < double('infinity'))")
             .selectExpr("vec_id", "label", "transform(embedding, x -> floor(1024 * double(x))) vector"))
    books = fit_codebooks(whole)
    codes = stored(vector_codes(whole, books), "vector-codes")
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return (codes.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))


def documents_without_byte_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    return remove_repeated_bytes(table(spark, tables, "documents")).drop("kept")


def benchmark_rankings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(table(spark, tables, "documents"), table(spark, tables, "benchmark"), 10)
