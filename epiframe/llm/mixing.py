"""Mixing document sources to target weights by repeating documents.

Sources, in code-point order with the NULL source last, take the weights in
turn.  Their targets share a multiple of the corpus' words by weight; no
target exceeds ``max_rate`` times its source's words, and what a source
cannot take is shared again among the rest.

A source's repetition rate is its target over its words.  Every document is
emitted floor(rate) times, and once more if its hash falls below the
source's threshold.  The threshold is the share of hash bins whose documents
bring the source closest to its target; it tends to the rate's fraction, so
each document's chance of the extra copy is that fraction, while the mix does
not depend on the luck of a few long documents.

NULL and empty texts have size 0.  Rows that repeat both document id and text
share one draw.  Reruns take the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import checkpointed, numbered, read_table, text_or_empty, word_count

HASH_BINS = 4096


def _weight_level(sources: DataFrame, words: float, max_rate: float) -> float:
    """The words that one unit of weight brings once no target is too high."""
    level = 0.0
    while True:
        cap = max_rate * F.col("source_size")
        is_capped = F.lit(level) * F.col("weight") > cap
        row = sources.agg(
            F.coalesce(F.sum(F.when(is_capped, cap)), F.lit(0.0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~is_capped, F.col("weight"))), F.lit(0.0)).alias("free")).first()
        raised = (words - row["fixed"]) / row["free"] if row["free"] else level
        if raised <= level * (1 + 1e-12):
            return level
        level = raised


def plan_mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5,
             max_rate: float = 2.0) -> DataFrame:
    """One row per document: ``document`` (the whole row), ``size`` in words,
    its source's ``source_size`` and ``target``, and ``copies`` to take."""
    rows = documents.select(
        F.struct("*").alias("document"), F.col("source").alias("mix_source"),
        word_count().alias("size"),
        F.pmod(F.xxhash64(F.col("doc_id"), text_or_empty()), F.lit(HASH_BINS)).alias("bin"))
    bins = checkpointed(rows.groupBy("mix_source", "bin").agg(F.sum("size").alias("words")))
    totals = bins.groupBy("mix_source").agg(F.sum("words").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = checkpointed(
        numbered(totals, [F.col("mix_source").asc_nulls_last()], "position")
        .withColumn("weight", F.element_at(cycle, (F.col("position") % len(weights) + 1).cast("int"))))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = _weight_level(sources, budget * total, max_rate)

    target = F.least(F.lit(level) * F.col("weight"), F.lit(max_rate) * F.col("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (sources.withColumn("target", target.cast("double"))
               .withColumn("whole", F.floor(rate))
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
               .select("mix_source", "source_size", "target", "whole", "rest"))
    # For each source, the bin boundary that leaves the smallest gap.
    reached = bins.select(F.col("mix_source").alias("at"), (F.col("bin") + 1).alias("bins"), F.expr(
        "sum(words) OVER (PARTITION BY mix_source ORDER BY bin)").alias("reached"))
    gap = F.abs(F.col("reached") - F.col("rest"))
    chosen = (sources.join(reached, F.col("mix_source").eqNullSafe(F.col("at")))
              .groupBy("mix_source", "source_size", "target", "whole", "rest")
              .agg(F.min(F.struct(gap.alias("gap"), "bins")).alias("best")))
    chosen = checkpointed(chosen.select(
        F.col("mix_source").alias("at"), "source_size", "target", "whole",
        F.when(F.col("best.gap") < F.col("rest"), F.col("best.bins")).otherwise(0).alias("threshold")))
    return rows.join(chosen, F.col("mix_source").eqNullSafe(F.col("at"))).select(
        "document", "size", "source_size", "target",
        (F.col("whole") + (F.col("bin") < F.col("threshold")).cast("long")).alias("copies"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5,
                max_rate: float = 2.0) -> DataFrame:
    """The mixed corpus: the documents' own columns, each row as often as taken."""
    return (plan_mix(documents, weights, budget, max_rate)
            .withColumn("copy", F.explode(F.expr("array_repeat(0, CAST(copies AS INT))")))
            .select("document.*"))


def mixed_document_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    return plan_mix(read_table(spark, tables_dir, "documents")).select(
        F.col("document.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).cast("long").alias("taken"))
