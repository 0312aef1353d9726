"""Lines that several documents share, kept in one document only.

Every line gets a key: the line without white space at its ends, A-Z read as
a-z. Keys are hashed to 128 bits, the documents of each hash are counted, and a
line of a key that reaches the threshold goes from all documents but the one of
smallest doc_id. Only hashes and line numbers are shuffled to find such lines.
Each text is then put together again from the positions that stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class SharedLine:
    """A line is shared if its key has at least ``least_characters`` and stands
    in at least ``least_documents``."""

    least_characters: int = 10
    least_documents: int = 2


def line_key(line: Column) -> Column:
    """The text by which lines count as equal."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() is quick, but would also change letters other than A-Z.
    ascii_only = F.octet_length(line) == F.length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, UPPER.lower()))


def _text_id(text: Column) -> Column:
    """Tells apart rows that have the same doc_id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _long_lines(documents: DataFrame, limits: SharedLine) -> DataFrame:
    """doc_id, text_id, position and hash of all lines that are long enough."""
    lines = documents.select("doc_id", _text_id(F.col("text")).alias("text_id"),
                             F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    keys = lines.select("doc_id", "text_id", "position", line_key(F.col("line")).alias("key"))
    return keys.where(F.length("key") >= limits.least_characters).select(
        "doc_id", "text_id", "position", F.unhex(F.md5("key")).alias("hash"))


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the dropped positions of every text."""
    for batch in batches:
        texts, counts, n_dropped = [], [], []
        for text, dropped in zip(batch.column("text"), batch.column("dropped")):
            text, dropped = text.as_py() or "", dropped.as_py() or ()
            counts.append(text.count("\n") + 1)
            n_dropped.append(len(dropped))
            if dropped:
                gone = set(dropped)
                text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
             pa.array(n_dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])


def drop_shared_lines(documents: DataFrame, folder: str,
                      limits: SharedLine = SharedLine()) -> DataFrame:
    """Keep each shared line in the document of smallest doc_id only.

    ``folder`` takes an intermediate table and must be shared by all executors.
    Returns doc_id, text (the lines that stay, joined by line breaks), n_lines
    (before) and n_dropped for every row. A null or empty text is one empty
    line. A document may hold a shared line more than once: it keeps or loses
    all of them. Rows with equal doc_id are one document when documents are
    counted, and each keeps its own text. A null doc_id counts as larger than
    all others. Columns other than doc_id and text are not read.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    lines = stored(_long_lines(documents, limits), f"{folder}/lines")
    # One row for each document of a hash first, so that no line, however common,
    # passes through a single task.
    shared = (lines.groupBy("hash", "doc_id").agg(F.lit(1).alias("one"))
              .groupBy("hash").agg(F.count("one").alias("n"), F.min("doc_id").alias("keeper"))
              .where(F.col("n") >= limits.least_documents).select("hash", "keeper"))
    dropped = (lines.join(shared, "hash").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_id").alias("of_text"))
               .agg(F.collect_set("position").alias("dropped")))
    same = (F.col("doc_id").eqNullSafe(F.col("of_doc"))
            & (_text_id(F.col("text")) == F.col("of_text")))
    return documents.join(dropped, same, "left").select("doc_id", "text", "dropped").mapInArrow(
        _rebuild, "doc_id long, text string, n_lines long, n_dropped long")
