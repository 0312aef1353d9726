"""Turn a table of raw documents into packed training sequences.

Documents that repeat themselves go, one document of each group of
near-duplicates stays, passages that an earlier document has are cut, secrets
are masked, and what remains is packed along a curve of similar documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm import near_duplicates, packing, repeated_passages, repetition, secret_scan
from geotally.llm.queries import VOCABULARY, tokenizer_path
from geotally.llm.tables import stored
from geotally.session import work_dir


def _count_characters(documents: DataFrame) -> DataFrame:
    """Bring n_chars in line with changed texts."""
    if "n_chars" not in documents.columns:
        return documents
    kind = documents.schema["n_chars"].dataType
    return documents.withColumn("n_chars", F.length("text").cast(kind))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return repetition.keep_good_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest doc_id of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs, work_dir(spark, "near-duplicates"))


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    passages = repeated_passages.find_passages(docs, work_dir(spark, "passages"))
    return _count_characters(repeated_passages.remove_passages(docs, passages))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in all texts."""
    return _count_characters(secret_scan.mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all documents and lay them into sequences."""
    return packing.pack_documents(docs, work_dir(spark, "packing"), tokenizer_path("byte_bpe_50k.json"),
                                  VOCABULARY)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("passage_dedup", passage_dedup),
    ("mask_secrets", mask_secrets),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder, each to the table that the
    one before it wrote."""
    folder = work_dir(spark, "corpus")
    table = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        table = stored(stage(spark, table, sf_dir), f"{folder}/{name}")
    return table
