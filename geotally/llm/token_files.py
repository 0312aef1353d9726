"""Token files: every id in the fewest bits that the vocabulary needs.

A token file holds blocks of packed ids, then the offset of every block, then
a fixed trailer. All blocks but the last hold the same number of ids, so id
``i`` of a file lies in block ``i // block_ids``, and any range can be read and
unpacked with a few numpy operations. An index in Parquet tells where each
document lies.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.pretokens import file_encoder
from geotally.llm.text_arrays import blocks

MAGIC = b"PACKTOK1"
TRAILER = struct.Struct("<QQII8s")  # ids, blocks, ids in a block, bits of an id, magic
BLOCK_IDS = 1 << 16
LANES = 64


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids side by side; 64 ids fill ``bits`` words of 64 bits."""
    rows = np.zeros((-(-len(ids) // LANES), LANES), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    lanes = np.ascontiguousarray(rows.T)
    words = np.zeros((bits, rows.shape[0]), np.uint64)
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 64)
        words[word] |= lanes[lane] << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return words.T.astype("<u8").tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """All ids of a packed block, with the zeros that fill its last row."""
    words = np.ascontiguousarray(np.frombuffer(data, "<u8").reshape(-1, bits).T)
    lanes = np.zeros((LANES, words.shape[1]), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 64)
        value = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | words[word + 1] << np.uint64(64 - shift)
        lanes[lane] = value & mask
    return lanes.T.reshape(-1)


class TokenFileWriter:
    """Appends ids to one file. The file appears under its name only when it
    is complete, so a repeated task replaces it and a lost one leaves none."""

    def __init__(self, uri: str, bits: int, attempt: str):
        self._files, self._path = fs.FileSystem.from_uri(uri)
        self._partial = f"{self._path}.{attempt}.partial"
        self._out = self._files.open_output_stream(self._partial)
        self._bits, self._offsets = bits, []
        self._waiting: list[np.ndarray] = []
        self._held, self.n_ids = 0, 0

    def append(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._held += len(ids)
        self.n_ids += len(ids)
        if self._held >= BLOCK_IDS:
            ids = np.concatenate(self._waiting)
            full = len(ids) - len(ids) % BLOCK_IDS
            for first in range(0, full, BLOCK_IDS):
                self._block(ids[first:first + BLOCK_IDS])
            self._waiting, self._held = [ids[full:]], len(ids) - full

    def _block(self, ids: np.ndarray) -> None:
        self._offsets.append(self._out.tell())
        self._out.write(pack(ids, self._bits))

    def close(self) -> None:
        if self._held:
            self._block(np.concatenate(self._waiting))
        offsets = [*self._offsets, self._out.tell()]
        self._out.write(np.array(offsets, "<u8").tobytes())
        self._out.write(TRAILER.pack(self.n_ids, len(self._offsets), BLOCK_IDS, self._bits, MAGIC))
        self._out.close()
        self._files.move(self._partial, self._path)


class TokenFile:
    """Random access to the ids of one token file."""

    def __init__(self, uri: str):
        files, path = fs.FileSystem.from_uri(uri)
        self._file = files.open_input_file(path)
        size = self._file.size()
        self.n_ids, n_blocks, self._block_ids, self._bits, magic = TRAILER.unpack(
            self._file.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {uri}")
        table = 8 * (n_blocks + 1)
        self._offsets = np.frombuffer(
            self._file.read_at(table, size - TRAILER.size - table), "<u8").astype(np.int64)

    def read(self, start: int, length: int) -> np.ndarray:
        """The ids [start, start + length) of the file."""
        if not length:
            return np.zeros(0, np.uint32)
        first, last = start // self._block_ids, (start + length - 1) // self._block_ids
        at = self._offsets[first]
        data = self._file.read_at(int(self._offsets[last + 1] - at), int(at))
        # Blocks hold whole rows of ids, so several unpack as one.
        skip = start - first * self._block_ids
        return unpack(data, self._bits)[skip:skip + length]

    def close(self) -> None:
        self._file.close()


def _file_uri(folder: str, number: int) -> str:
    return f"{folder}/tokens-{number:05d}.tok"


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str,
                      vocabulary: int, end_id: int = 0) -> None:
    """Encode all texts and write them as token files in ascending doc_id order.

    ``folder`` must be shared by all executors. Every document ends with
    ``end_id``; a null or empty text is that id alone. Rows with equal doc_id
    stay separate documents, a null doc_id comes first, and no other columns
    than doc_id and text are read. An empty table gives an empty index.
    """
    bits = bits_for(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, writer = TaskContext.get(), None
        encoder, end = file_encoder(tokenizer_path), np.array([end_id], np.uint32)
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                if writer is None:
                    writer = TokenFileWriter(_file_uri(folder, task.partitionId()), bits,
                                             str(task.taskAttemptId()))
                encoded = encoder.encode(data, offsets)
                first = writer.n_ids + encoded.bounds[:-1] + np.arange(rows.num_rows)
                writer.append(np.insert(encoded.ids, encoded.bounds[1:], end))
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array([task.partitionId()] * rows.num_rows, pa.int32()),
                    pa.array(first), pa.array(np.diff(encoded.bounds) + 1)],
                    names=["doc_id", "file", "first", "n_tokens"])
        if writer is not None:
            writer.close()

    (documents.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, file int, first long, n_tokens long")
     .write.parquet(f"{folder}/index"))


def map_token_files(spark: SparkSession, folder: str, function: Callable[[np.ndarray], int],
                    result: str) -> DataFrame:
    """Read all documents back from their token files and apply ``function`` to
    the ids of each.

    Returns doc_id, start (ids of all documents before it), n_tokens and the
    function's value, a long, under the name ``result``.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("ids")).orderBy("file").collect()
    before, starts = 0, {}
    for row in files:
        starts[row.file] = before
        before += row.ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, tokens = None, None
        for batch in batches:
            file, first, length = (batch.column(x).to_numpy() for x in ("file", "first", "n_tokens"))
            values = np.zeros(len(file), np.int64)
            row = 0
            while row < len(file):
                if file[row] != number:
                    if tokens is not None:
                        tokens.close()
                    number, tokens = file[row], TokenFile(_file_uri(folder, file[row]))
                # Neighbouring documents of a file are read together.
                last = row + 1
                while (last < len(file) and file[last] == number
                       and first[last] + length[last] - first[row] <= 16 * BLOCK_IDS):
                    last += 1
                ids = tokens.read(int(first[row]), int(first[last - 1] + length[last - 1] - first[row]))
                for i in range(row, last):
                    at = first[i] - first[row]
                    values[i] = function(ids[at:at + length[i]])
                row = last
            before = np.array([starts[x] for x in file], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(first + before), pa.array(length), pa.array(values)],
                names=["doc_id", "start", "n_tokens", result])
        if tokens is not None:
            tokens.close()

    return (index.repartitionByRange(max(1, len(files)), "file").sortWithinPartitions("file", "first")
            .mapInArrow(read, f"doc_id long, start long, n_tokens long, {result} long"))
