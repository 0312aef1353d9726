"""Pack documents into training sequences along a space-filling curve.

Documents with similar tokens get nearby places in a space of few dimensions,
and a Hilbert curve through that space puts them in one order. Cutting the
ordered tokens into sequences then puts similar documents next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.pretokens import file_encoder
from geotally.llm.tables import stored
from geotally.llm.text_arrays import blocks, mix

SEQUENCE = 1024
BUCKETS = 4096   # size of a document's hashed vector of token counts
AXES = 4
AXIS_BITS = 12


@lru_cache(maxsize=1)
def _directions(vocabulary: int) -> np.ndarray:
    """Where each token draws a document: the projection of its bucket."""
    projection = np.random.default_rng(1).standard_normal((BUCKETS, AXES)).astype(np.float32)
    return projection[(mix(np.arange(1, vocabulary + 1)) % np.uint64(BUCKETS)).astype(np.int64)]


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with whole coordinates below
    ``1 << bits``, one row for each point."""
    axes = [places[:, i].astype(np.int64) for i in range(places.shape[1])]
    # From the largest cells down, undo the turns and mirrorings of each cell.
    for level in reversed(range(1, bits)):
        half, below = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis & half) > 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            first = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
            axes[0] = first
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(len(places), np.int64)
    for level in range(1, bits):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros(len(places), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | ((axis ^ flip) >> level & 1)
    return keys


def _encode(documents: DataFrame, tokenizer_path: str, vocabulary: int, end_id: int) -> DataFrame:
    """doc_id, ids (the fewest whole bytes each) and the document's place."""
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, directions = file_encoder(tokenizer_path), _directions(vocabulary)
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                found = encoder.encode(data, offsets)
                ids = np.insert(found.ids, found.bounds[1:], end_id)
                bounds = found.bounds + np.arange(len(found.bounds))
                place = np.add.reduceat(directions[ids], bounds[:-1]) / np.diff(bounds)[:, None]
                packed = pa.BinaryArray.from_buffers(pa.binary(), rows.num_rows, [
                    None, pa.py_buffer((bounds * int(kind[2])).astype(np.int32)),
                    pa.py_buffer(ids.astype(kind))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), packed, *map(pa.array, place.T.astype(np.float32))],
                    ["doc_id", "ids", *(f"axis{i}" for i in range(AXES))])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary, " + ", ".join(f"axis{i} float" for i in range(AXES)))


def pack_documents(documents: DataFrame, folder: str, tokenizer_path: str, vocabulary: int,
                   end_id: int = 0) -> DataFrame:
    """Encode all texts and lay them into sequences of SEQUENCE tokens.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Returns one row for each piece of a document: doc_id, start (its ids before
    the piece), length, ids (little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset (place in the sequence). Each task fills its own
    sequences, so only its last one needs padding. Repeated rows are packed
    each, and other columns are not read. ``folder`` takes an intermediate
    table and must be shared by all executors.
    """
    encoded = stored(_encode(documents, tokenizer_path, vocabulary, end_id), f"{folder}/encoded")
    axes = [f"axis{i}" for i in range(AXES)]
    measures = encoded.agg(*(f(x) for x in axes for f in (F.avg, F.stddev_pop))).first()
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"

    @F.pandas_udf("long")
    def key(*columns: pd.Series) -> pd.Series:
        places = []
        for i, column in enumerate(columns):
            spread = (column.to_numpy(np.float64) - measures[2 * i]) / (measures[2 * i + 1] or 1)
            # About as many documents fall in each cell of an axis.
            places.append((1 / (1 + np.exp(-1.7 * np.clip(spread, -9, 9))) * (1 << AXIS_BITS)).astype(np.int64))
        return pd.Series(hilbert_keys(np.stack(places, 1), AXIS_BITS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, own = 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            column = batch.column("ids")
            ends = np.cumsum(pc.binary_length(column).to_numpy()) // int(kind[2])
            starts = np.append(0, ends[:-1]).astype(np.int64)
            ids = np.frombuffer(b"".join(column.to_pylist()), kind).astype("<u4")
            # Pieces end where documents and sequences do.
            inner = np.arange(-filled % SEQUENCE, len(ids), SEQUENCE)
            begins = np.union1d(starts, inner)
            stops = np.append(begins[1:], len(ids)).astype(np.int64)
            document = np.searchsorted(starts, begins, side="right") - 1
            pieces = pa.BinaryArray.from_buffers(pa.binary(), len(begins), [
                None, pa.py_buffer((np.append(begins, len(ids)) * 4).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(document)), pa.array(begins - starts[document]),
                 pa.array(stops - begins), pieces, pa.array((ends - starts)[document]),
                 pa.array(own + (filled + begins) // SEQUENCE), pa.array((filled + begins) % SEQUENCE)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            filled += len(ids)

    # The doc_id splits large groups of equal documents.
    return (encoded.select("doc_id", "ids", key(*axes).alias("key"))
            .repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
            .select("doc_id", "ids")
            .mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                              "sequence_id long, offset long"))
