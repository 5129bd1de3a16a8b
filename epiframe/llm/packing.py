"""Packing tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest; other
documents stay whole.  Full pieces are sequences of their own.  The others are
packed by best fit in bulk-synchronous steps over a table of pieces and a
table of gaps, the room left in open sequences:

1. Pieces and gaps are range-sorted together, largest first.
2. Every partition sweeps its range and gives each piece its successor, the
   smallest gap that holds it; a gap's new, smaller rest takes part again as
   soon as the sweep reaches it.
3. Pieces left over compete for the gaps that the partitions before theirs
   have left, which all are large enough.  Rank settles who gets which: only
   the number of pieces and gaps left per partition reaches the driver.
4. Gaps are updated, and the next step begins.  When no gap holds any of the
   pieces left, as many sequences are opened as they need at least.

NULL texts count as empty; they still have their end token.  Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import checkpointed, read_table, text_or_empty
from epiframe.llm.tokenizing import encoder

#: Rows that one task sweeps.
SWEEP_ROWS = 1 << 17
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED, WAITING, OPEN = 0, 1, 2


def cut_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's pieces with their place, length and digest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = words.encode([text])[0] + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
            .mapInArrow(cut, PIECE))


def best_fit_sweep(pieces: list[int], gaps: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Best fit for lengths and gaps that both descend: each piece's gap (-1
    if none holds it) and that gap's room before, and the room left in gaps."""
    chosen, before, left = [-1] * len(pieces), [0] * len(pieces), list(gaps)
    ahead = [(-gap, k) for k, gap in enumerate(gaps)]       # a heap, as gaps descend
    large: list[int] = []                                   # the smallest is last
    for i, length in enumerate(pieces):
        while ahead and -ahead[0][0] >= length:
            large.append(heapq.heappop(ahead)[1])
        if large:
            k = large.pop()
            chosen[i], before[i] = k, left[k]
            left[k] -= length
            if left[k]:
                heapq.heappush(ahead, (-left[k], k))
    return chosen, before, left


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition of pieces (no gap yet) and gaps (no length), sorted."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    is_gap = table["is_gap"].to_numpy(zero_copy_only=False)
    size = table["size"].to_numpy()
    sequence = table["sequence_id"].fill_null(-1).to_numpy().copy()
    gap_rows, piece_rows = np.flatnonzero(is_gap), np.flatnonzero(~is_gap)
    chosen, before, left = (np.array(x, np.int64) for x in best_fit_sweep(
        size[piece_rows].tolist(), size[gap_rows].tolist()))
    state, room = np.full(len(size), OPEN, np.int32), np.zeros(len(size), np.int64)
    state[piece_rows] = np.where(chosen < 0, WAITING, PLACED)
    fits = chosen >= 0
    sequence[piece_rows[fits]] = sequence[gap_rows[chosen[fits]]]
    room[piece_rows], room[gap_rows] = before, left
    # Ranks of pieces left over, and of gaps that hold any piece of later partitions.
    rank = np.full(len(size), -1, np.int64)
    waiting = piece_rows[~fits]
    rank[waiting] = np.arange(len(waiting))
    eligible = gap_rows[left >= size.min()]
    rank[eligible[np.argsort(-room[eligible], kind="stable")]] = np.arange(len(eligible))
    table = table.drop_columns(["is_gap", "size", "sequence_id"])
    for name, column in (("sequence_id", sequence), ("room", room), ("state", state), ("rank", rank)):
        table = table.append_column(name, pa.array(column))
    table = table.append_column("part", pa.array(
        np.full(len(size), TaskContext.get().partitionId(), np.int32)))
    closed = is_gap & (room == 0)
    yield from table.filter(pa.array(~closed)).to_batches()


def _settle_by_rank(swept: DataFrame, counts: list) -> DataFrame | None:
    """Pieces left over with a gap of an earlier partition each."""
    free: list[list[int]] = []
    ranges = []
    for row in counts:
        first, waiting = 0, row["waiting"]
        while waiting and free:
            part, top = free[-1]
            taken = min(waiting, top)
            ranges.append((row["part"], first, first + taken, part, top - 1))
            first, waiting = first + taken, waiting - taken
            free[-1][1] -= taken
            if not free[-1][1]:
                free.pop()
        if row["eligible"]:
            free.append([row["part"], row["eligible"]])
    if not ranges:
        return None
    spark = swept.sparkSession
    # At most two ranges per partition.
    ranges = F.broadcast(spark.createDataFrame(
        ranges, "part int, first long, stop long, gap_part int, top long"))
    asking = (swept.filter(F.col("state") == WAITING).drop("sequence_id", "room")
              .join(ranges, "part").filter("rank >= first AND rank < stop")
              .withColumn("gap_rank", F.col("top") - (F.col("rank") - F.col("first")))
              .drop("first", "stop", "top"))
    gaps = (swept.filter((F.col("state") == OPEN) & (F.col("rank") >= 0))
            .select(F.col("part").alias("gap_part"), F.col("rank").alias("gap_rank"),
                    "sequence_id", "room"))
    return checkpointed(asking.join(gaps, ["gap_part", "gap_rank"]).drop("gap_part", "gap_rank"))


def pack(pieces: DataFrame, capacity: int, sweep_rows: int = SWEEP_ROWS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the place in it, to pieces with a
    ``length`` from 1 to capacity."""
    spark = pieces.sparkSession
    columns = pieces.columns
    pieces = checkpointed(pieces)
    alone = (pieces.filter(F.col("length") == capacity)
             .withColumn("sequence_id", 2 * F.monotonically_increasing_id())
             .withColumn("offset", F.lit(0).cast("long")))
    waiting = pieces.filter(F.col("length") < capacity)
    done, gaps, opened = [alone], None, 0
    count, tokens = waiting.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    stuck, open_gaps = True, 0
    while count:
        if stuck:
            more = -(-tokens // capacity)
            fresh = spark.range(opened, opened + more).select(
                (2 * F.col("id") + 1).alias("sequence_id"), F.lit(capacity).cast("long").alias("room"))
            gaps = fresh if gaps is None else gaps.union(fresh)
            opened, open_gaps = opened + more, open_gaps + more
        rows = waiting.select(*columns, F.lit(None).cast("long").alias("sequence_id"),
                              F.col("length").alias("size"), F.lit(False).alias("is_gap")).unionByName(
            gaps.select("sequence_id", F.col("room").alias("size"), F.lit(True).alias("is_gap")),
            allowMissingColumns=True)
        order = [F.col("size").desc(), F.col("is_gap").desc(), F.xxhash64(*columns, "sequence_id")]
        parts = -(-(count + open_gaps) // sweep_rows)
        rows = rows.coalesce(1) if parts == 1 else rows.repartitionByRange(parts, *order)
        kinds = [f"{name} {kind}" for name, kind in pieces.dtypes]
        swept = checkpointed(rows.sortWithinPartitions(*order).mapInArrow(_sweep, ", ".join(
            [*kinds, "sequence_id long", "room long", "state int", "rank long", "part int"])))
        is_waiting, is_open = F.col("state") == WAITING, F.col("state") == OPEN
        counts = swept.groupBy("part").agg(
            F.count_if(is_waiting).alias("waiting"), F.count_if(F.col("state") == PLACED).alias("placed"),
            F.count_if(is_open & (F.col("rank") >= 0)).alias("eligible"),
            F.count_if(is_open).alias("open"),
            F.coalesce(F.sum(F.when(is_waiting, F.col("length"))), F.lit(0)).alias("tokens")
        ).orderBy("part").collect()
        place = lambda df: df.select(*columns, "sequence_id", (F.lit(capacity) - F.col("room")).alias("offset"))
        done.append(place(swept.filter(F.col("state") == PLACED)))
        waiting = swept.filter(is_waiting)
        gaps = swept.filter(is_open).select("sequence_id", "room")
        placed, left = sum(r["placed"] for r in counts), sum(r["waiting"] for r in counts)
        tokens, open_gaps = sum(r["tokens"] for r in counts), sum(r["open"] for r in counts)
        settled = _settle_by_rank(swept, counts)
        if settled is not None:
            done.append(place(settled))
            moved, length = settled.agg(F.count("*"), F.sum("length")).first()
            placed, left, tokens = placed + moved, left - moved, tokens - length
            used = settled.select("sequence_id", "length")
            gaps = (gaps.join(used, "sequence_id", "left")
                    .select("sequence_id", (F.col("room") - F.coalesce("length", F.lit(0))).alias("room"))
                    .filter("room > 0"))
            waiting = waiting.join(settled.select("part", "rank"), ["part", "rank"], "left_anti")
        count, stuck = left, not placed
        waiting = waiting.select(*columns)
    return reduce(DataFrame.unionByName, done)


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 0,
                   capacity: int = 2048) -> DataFrame:
    """Tokenises, cuts and packs documents; one row per piece."""
    return pack(cut_pieces(documents, tokenizer_path, end_id, capacity), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
