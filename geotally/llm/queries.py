"""Queries that apply each operator to its whole table and report the result
in digest columns, so that two runs can be compared row by row."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm import (licenses, near_duplicates, packing, piece_bpe, repeated_lines,
                          repeated_passages, repetition, secret_scan, token_alignment,
                          token_files, url_rules, vector_graph)
from geotally.llm.tables import literal_table
from geotally.session import work_dir

#: Ids of the vocabulary in byte_bpe_50k.json.
VOCABULARY = 50_257
#: Sites and folders of the crawl, and what happens to their pages.
CRAWL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"),
               ("org/fr/", "allow")]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids_crc32(ids: np.ndarray) -> int:
    """CRC of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read every document back.

    Returns doc_id, start, n_tokens and ids_crc32.
    """
    out = work_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), out,
                                  tokenizer_path("byte_bpe_50k.json"), VOCABULARY)
    return token_files.map_token_files(spark, out, ids_crc32, "ids_crc32")


def piece_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the multilingual vocabulary and decode them.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256.
    """
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = piece_bpe.decode_ids(piece_bpe.encode_texts(_documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents aligned between a byte-level and a sentencepiece
    vocabulary: sizes, links and how common the linked pairs are."""
    return token_alignment.align_documents(
        _documents(spark, folder), work_dir(spark, "alignment"), tokenizer_path("byte_bpe_50k.json"),
        tokenizer_path("piece_bpe_32k.model"))


def repetition_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for all documents."""
    return repetition.rate_documents(_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents, on two-word shingles."""
    return near_duplicates.group_documents(_documents(spark, folder), work_dir(spark, "near-duplicates"),
                                           near_duplicates.Similarity(shingle_words=2))


def passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has as well."""
    return repeated_passages.find_passages(_documents(spark, folder), work_dir(spark, "passages"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of 10 characters or more that several documents have, counted in
    all documents, and a digest of each text without them."""
    left = repeated_lines.drop_shared_lines(_documents(spark, folder), work_dir(spark, "lines"))
    return left.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License names and labels in all documents."""
    return licenses.scan_licenses(_documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the crawl's rules on the url of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = literal_table(spark, CRAWL_RULES, ["entry", "verdict"])
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences; one row for each piece, without its
    ids but with their CRC."""
    pieces = packing.pack_documents(_documents(spark, folder), work_dir(spark, "packing"),
                                    tokenizer_path("byte_bpe_50k.json"), VOCABULARY)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_graph.nearest_vectors(embeddings, work_dir(spark, "vector-graph"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in all documents."""
    found = secret_scan.scan_documents(_documents(spark, folder))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    fixed = F.filter("spans", lambda x: x.kind != "tagged")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(fixed).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
