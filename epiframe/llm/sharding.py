"""Shuffled shards of equal size whose layout can be computed.

Rows are numbered in a stable order, and a keyed permutation of these numbers
decides their places: the row whose number is mapped to p goes to shard
p mod n, slot p div n.  Shards therefore differ by at most one row, slots have
no gaps, and anyone who knows the number of rows and the seed can compute
where a row lies without a lookup.

The permutation is a Feistel network over the smallest even number of bits
that holds all numbers; a result beyond the last number is mapped again until
it lies within (cycle walking), which keeps the mapping one to one.

Only DataFrame functions are used.  NULLs in the order columns come first;
rows that are equal in all of them are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import numbered, read_table, text_or_empty

ROUNDS = 6
#: Steps of a walk in one expression.  A walk takes four on average at most;
#: while any row's is longer, all walks go on by as many steps again.
STEPS = 32


def _feistel(number: Column, half: int, seed: int) -> Column:
    """A one-to-one map of the numbers below 4 ** half."""
    mask = (1 << half) - 1

    def one_round(held: Column, key: Column) -> Column:
        right = held.bitwiseAND(mask)
        mixed = F.shiftright(held, half).bitwiseXOR(F.xxhash64(right, key).bitwiseAND(mask))
        return F.shiftleft(right, half).bitwiseOR(mixed)

    keys = F.array(*[F.lit(seed * ROUNDS + k).cast("long") for k in range(ROUNDS)])
    return F.aggregate(keys, number, one_round)


def shuffled_number(number: Column, rows: int, seed: int, first: bool = True) -> Column:
    """Where the permutation of 0 to rows - 1 sends a number, or a number
    from ``rows`` on if the walk needs more than STEPS steps; mapping that
    again with ``first=False`` goes on."""
    half = max(1, ((rows - 1).bit_length() + 1) // 2)
    start = _feistel(number, half, seed) if first else number
    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, lambda held, _: F.when(
        held >= rows, _feistel(held, half, seed)).otherwise(held))


def assign_shards(rows: DataFrame, order: list[str], shards: int = 16, seed: int = 42) -> DataFrame:
    """Per row: ``row`` (the whole row), its ``number`` in the given order,
    and its ``shard`` and ``slot``.

    All columns of ``rows`` are shuffled once, so leave out long ones that
    the result doesn't need."""
    keys = [f"order_{k}" for k in range(len(order))]
    held = numbered(rows.select(F.struct("*").alias("row"), *[F.col(c).alias(k) for c, k in zip(order, keys)]),
                    [F.col(k).asc_nulls_first() for k in keys], "number")
    total = held.count()
    placed = held.select("row", "number", shuffled_number(F.col("number"), total, seed).alias("place"))
    while not placed.filter(F.col("place") >= total).isEmpty():
        placed = placed.withColumn("place", shuffled_number(F.col("place"), total, seed, first=False))
    return placed.select("row", "number", (F.col("place") % shards).cast("int").alias("shard"),
                         F.expr(f"place div {shards}").alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int = 16, seed: int = 42) -> None:
    """Writes whole documents to a new folder: one folder ``shard=<k>`` each,
    rows of ``slot`` and ``document``, every file sorted by slot and covering
    a range of slots of its own."""
    (assign_shards(documents, ["doc_id", "text"], shards, seed)
     .select(F.col("row").alias("document"), "shard", "slot")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of all documents, in 16 shards of as many rows."""
    sizes = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text_or_empty()) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"))
    return assign_shards(sizes, ["doc_id", "text_crc32"]).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
