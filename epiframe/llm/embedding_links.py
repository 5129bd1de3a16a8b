"""Embeddings whose cosine reaches a threshold, by counting collisions.

Vectors are scaled to length 1 and projected on many random lines.  On each
line the projections are sorted and every vector opens a window around its own
value; another vector inside the window collides with it.  Close vectors
collide on most lines, so only pairs with at least a calibrated number of
collisions are verified, with the exact cosine in double precision.

Windows are opened inside blocks.  A block holds the vectors on the same side
of ``cuts`` lines; ``tables`` independent choices of lines give every vector
as many blocks.  A pair is judged in the first block it shares.  Both numbers
follow from the size of the table and from ``missed``, the chance that a pair
right at the threshold shares no block (closer pairs are missed less); the
collision count misses as few again.

Equal vectors are one vector with a weight.  Blocks over ``block`` vectors
are split into parts that meet pair by pair.  Vectors that are NULL or zero,
or that hold NULL or non-finite components, link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import checkpointed, read_table
from epiframe.llm.components import connected_components

BLOCK_TARGET = 400
LINES = 16
#: Half a window in standard deviations of a threshold pair's difference.
WINDOW = 1.5


@dataclass(frozen=True)
class Calibration:
    threshold: float
    cuts: int
    tables: int
    collisions: int
    half_window: float


def calibrate(vectors: int, threshold: float, missed: float = 1e-4) -> Calibration:
    """Blocks and collision count for a table of so many vectors."""
    same_side = 1 - math.acos(threshold) / math.pi
    cuts = max(1, min(40, round(math.log2(max(2, vectors / BLOCK_TARGET)))))
    tables = max(1, math.ceil(math.log(missed) / math.log(1 - same_side ** cuts)))
    hit = math.erf(WINDOW / math.sqrt(2))
    below, collisions = 0.0, 0
    while True:
        below += math.comb(LINES, collisions) * hit ** collisions * (1 - hit) ** (LINES - collisions)
        if below > missed:
            return Calibration(threshold, cuts, tables, collisions,
                               WINDOW * math.sqrt(2 - 2 * threshold))
        collisions += 1


@cache
def _lines(dims: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dims]).normal(size=(dims, count))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small numbers."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def block_codes(units: np.ndarray, plan: Calibration) -> np.ndarray:
    """For each vector and table, the sides of the table's lines as a number."""
    sides = units @ _lines(units.shape[1], plan.cuts * plan.tables, 1) > 0
    weights = 1 << np.arange(plan.cuts, dtype=np.int64)
    return sides.reshape(len(units), plan.tables, plan.cuts) @ weights


def collision_counts(asking: np.ndarray, points: np.ndarray, half_window: float) -> np.ndarray:
    """On how many lines each point lies in the window of each asking vector."""
    counts = np.zeros((len(asking), len(points)), np.int8)
    rows = np.arange(len(asking))
    for line in range(asking.shape[1]):
        order = np.argsort(points[:, line])
        ranked = points[order, line]
        opened = np.zeros((len(asking), len(points) + 1), np.int8)
        np.add.at(opened, (rows, np.searchsorted(ranked, asking[:, line] - half_window)), 1)
        np.add.at(opened, (rows, np.searchsorted(ranked, asking[:, line] + half_window, "right")), -1)
        inside = np.cumsum(opened[:, :-1], axis=1, dtype=np.int8)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        counts += inside[:, place]
    return counts


def _block_links(units: np.ndarray, weights: np.ndarray, codes: np.ndarray, table: int,
                 sides: np.ndarray | None, plan: Calibration) -> tuple[np.ndarray, list]:
    """Links of each vector that this block is the first to see, and enough of
    them to connect what they connect.  With ``sides``, only across them."""
    lines = units @ _lines(units.shape[1], LINES, 2)
    degrees, component, edges = np.zeros(len(units), np.int64), np.arange(len(units)), []
    for start in range(0, len(units), 256):
        rows = slice(start, start + 256)
        passing = collision_counts(lines[rows], lines, plan.half_window) >= plan.collisions
        asks, finds = np.nonzero(passing)
        asks += start
        keep = asks != finds if sides is None else sides[asks] != sides[finds]
        asks, finds = asks[keep], finds[keep]
        if table:
            keep = (codes[asks, :table] != codes[finds, :table]).all(axis=1)
            asks, finds = asks[keep], finds[keep]
        for at in range(0, len(asks), 1 << 16):
            a, b = asks[at:at + (1 << 16)], finds[at:at + (1 << 16)]
            linked = np.einsum("ij,ij->i", units[a], units[b]) >= plan.threshold
            a, b = a[linked], b[linked]
            degrees += np.bincount(a, weights[b], len(units)).astype(np.int64)
            while len(open_pairs := np.flatnonzero(component[a] != component[b])):
                x, y = a[open_pairs[0]], b[open_pairs[0]]
                component[component == component[y]] = component[x]
                edges.append((x, y))
    return degrees, edges


def link_embeddings(vectors: DataFrame, threshold: float = 0.95, block: int = 2048) -> DataFrame:
    """For ``vec_id`` and ``embedding``: one row per vector with ``n_links``,
    ``component_id`` (smallest vec_id that links lead to) and ``kept``."""
    numbers = F.col("embedding").cast("array<double>")
    sound = (F.col("embedding").isNotNull()
             & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(numbers, lambda x: x != 0))
    sound = F.coalesce(sound, F.lit(False))
    rows = vectors.select("vec_id", F.when(sound, F.xxhash64(numbers)).alias("key"),
                          F.when(sound, numbers).alias("numbers"))
    distinct = checkpointed(rows.filter("key IS NOT NULL").groupBy("key").agg(
        F.first("numbers").alias("numbers"), F.count("*").alias("weight"),
        F.min("vec_id").alias("least")))
    plan = calibrate(distinct.count(), threshold)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, lengths = batch["numbers"], np.array([len(x) for x in batch["numbers"]])
            keys, weights = batch["key"].to_numpy(), batch["weight"].to_numpy()
            for dims in np.unique(lengths):
                own = np.flatnonzero(lengths == dims)
                found = np.array(numbers.take(pa.array(own)).to_pylist(), np.float64)
                units = _unit(found)
                codes = block_codes(units, plan)
                raw = [x.tobytes() for x in units]
                told = [x.tobytes() for x in codes]
                for table in range(plan.tables):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), dims), pa.int64()),
                         pa.array(np.full(len(own), table), pa.int32()),
                         pa.array(codes[:, table], pa.int64()), pa.array(keys[own], pa.int64()),
                         pa.array(weights[own], pa.int64()), pa.array(raw, pa.binary()),
                         pa.array(told, pa.binary())],
                        names=["dims", "table", "code", "key", "weight", "unit", "codes"])

    def judge(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        keys = group["key"].to_numpy()
        units = np.frombuffer(b"".join(group["unit"].to_pylist()), np.float64).reshape(len(keys), -1)
        codes = np.frombuffer(b"".join(group["codes"].to_pylist()), np.int64).reshape(len(keys), -1)
        split = group["low"][0].as_py() != group["high"][0].as_py()
        degrees, edges = _block_links(units, group["weight"].to_numpy(), codes,
                                      group["table"][0].as_py(),
                                      group["own"].to_numpy() if split else None, plan)
        some = np.flatnonzero(degrees)
        return pa.table({
            "a": pa.array(np.concatenate([keys[some], keys[[x for x, _ in edges]]])
                          if edges else keys[some], pa.int64()),
            "b": pa.array([None] * len(some) + [int(keys[y]) for _, y in edges], pa.int64()),
            "n": pa.array(np.concatenate([degrees[some], np.zeros(len(edges), np.int64)]), pa.int64())})

    place = ["dims", "table", "code"]
    dealt = distinct.select("key", "numbers", "weight").mapInArrow(
        deal, "dims long, table int, code long, key long, weight long, unit binary, codes binary")
    large = (dealt.groupBy(*place).count().filter(F.col("count") > block)
             .select(*place, F.ceil(F.col("count") / block).cast("int").alias("parts")))
    met = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    groups = (dealt.join(large, place, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("own", F.pmod("key", "parts").cast("int")).withColumn("met", met)
              .withColumn("low", F.least("own", "met")).withColumn("high", F.greatest("own", "met")))
    found = checkpointed(groups.select(*place, "low", "high", "own", "key", "weight", "unit", "codes")
                         .groupBy(*place, "low", "high").applyInArrow(judge, "a long, b long, n long"))
    degrees = found.filter("b IS NULL").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("links"))
    components = connected_components(found.filter("b IS NOT NULL")).withColumnRenamed("node", "key")
    named = checkpointed(distinct.select("key", "weight", "least").join(degrees, "key", "left")
                         .join(components, "key", "left")
                         .withColumn("component", F.coalesce("component", "key")))
    first = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(first, "component").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(True)).alias("kept"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-copy component of every embedding."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"))
