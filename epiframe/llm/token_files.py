"""Token ids of a corpus as fixed-width packed blocks.

Every id takes the fewest bits that hold the vocabulary, low bit first, so a
block of n ids takes ceil(n * width / 8) bytes and the k-th id starts at bit
k * width.  A data set is a folder of Parquet files with one row per block:

    shard, block   position of the block in the data set's order
    first          ids in the shard's blocks before this one
    width          bits per id
    doc_ids        ids of the block's documents, in order
    ends           for each of them, where it ends in the block, in ids
    payload        the packed ids

A block holds whole documents and closes once it has BLOCK_IDS ids.  Numpy
unpacks a whole block, or any range of it, without a loop over ids.

NULL texts count as empty and still get their end id; repeated document ids
are written as often as they occur, NULL document ids come first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import read_table, shuffle_partitions, text_or_empty
from epiframe.llm.tokenizing import encoder
from epiframe.session import run_folder

BLOCK_IDS = 1 << 18
BLOCK_SCHEMA = ("shard int, block int, first long, width int, doc_ids array<bigint>, ends array<bigint>, "
                "payload binary")


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids below 2**width as a stream of width-bit numbers, low bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(payload: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from start up to stop of a packed block, as ``<u4``."""
    if width in (8, 16, 32):
        size = width // 8
        return np.frombuffer(payload, f"<u{size}", stop - start, start * size).astype("<u4")
    first, last = start * width, stop * width
    raw = np.frombuffer(payload, np.uint8)[first // 8:-(-last // 8)]
    bits = np.unpackbits(raw, bitorder="little")[first % 8:first % 8 + last - first]
    full = np.zeros((stop - start, 32), np.uint8)
    full[:, :width] = bits.reshape(-1, width)
    return np.packbits(full, axis=1, bitorder="little").view("<u4").ravel()


def write_token_blocks(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encodes every text, appends end_id and writes the blocks in ascending
    document order to a new folder."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        width = max(1, (max(words.vocab_size - 1, end_id)).bit_length())
        end = np.array([end_id], "<u4").tobytes()
        shard, block = TaskContext.get().partitionId(), 0
        doc_ids, found, size, first = [], [], 0, 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in found])
            payload = pack(np.frombuffer(b"".join(found), "<u4"), width)
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([block], pa.int32()),
                 pa.array([first], pa.int64()), pa.array([width], pa.int32()),
                 pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([ends], pa.list_(pa.int64())), pa.array([payload], pa.binary())],
                names=["shard", "block", "first", "width", "doc_ids", "ends", "payload"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = words.encode([text])[0] + end
                doc_ids.append(doc_id)
                found.append(ids)
                size += len(ids) // 4
                if size >= BLOCK_IDS:
                    yield row()
                    block, first = block + 1, first + size
                    doc_ids, found, size = [], [], 0
        if found:
            yield row()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             text_or_empty().alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.octet_length("text")]
    (texts.repartitionByRange(shuffle_partitions(documents.sparkSession), *order)
     .sortWithinPartitions(*order)
     .mapInArrow(encode, BLOCK_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the number of ids in all blocks before."""
    blocks = spark.read.parquet(path)
    # One row per written file comes to the driver.
    shards = (blocks.groupBy("shard").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("n"))
              .orderBy("shard").collect())
    starts, total = [], 0
    for shard in shards:
        starts.append((shard["shard"], total))
        total += shard["n"]
    offsets = spark.createDataFrame(starts, "shard int, shard_start long")
    return (blocks.join(F.broadcast(offsets), "shard")
            .withColumn("start", F.col("shard_start") + F.col("first")).drop("shard_start"))


def document_digests(blocks: DataFrame) -> DataFrame:
    """Per document of the blocks: where it starts in the data set, its
    length in ids and the crc32 of its ids as ``<u4`` numbers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(row["payload"], row["width"], 0, int(ends[-1])).tobytes()
                crcs = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                     pa.array(ends - starts, pa.int64()), pa.array(crcs, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (blocks.select("start", "width", "doc_ids", "ends", "payload")
            .mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as packed token ids with end id 1 under the
    shared folder and returns each document's place and digest, read back."""
    path = run_folder(spark, "token_blocks")
    write_token_blocks(read_table(spark, tables_dir, "documents"), path,
                       os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return document_digests(read_token_blocks(spark, path))
