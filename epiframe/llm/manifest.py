"""A Merkle manifest of a data set: one digest for all rows, and for every row
the short path that proves it belongs to them.

The rows of a part (a source, say) are the leaves of its own tree, in order;
every ``fanout`` consecutive nodes are hashed into one, the last ones of a
level also if they are fewer.  The parts' roots are the leaves of a last tree,
whose root stands for the data set.

Leaves are grouped into aligned blocks that form a subtree each.  The blocks
then find what lies above them by a butterfly exchange: in round r, blocks
whose numbers differ in digit r alone, in base ``fanout``, swap the digests of
their subtrees, and each of them hashes the common parent for itself.  After
the last round every block holds the root and all siblings on its way up, so
nothing is passed down again, and no task ever sees more than ``fanout``
digests of a level.

A NULL part comes first; in a part, rows with a NULL key come first and equal
keys are ordered by their digests.  Repeated rows are leaves of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import checkpointed, numbered, read_table

#: Levels of the tree that lie inside one block.
BLOCK_LEVELS = 6
PATH = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """The hex SHA-256 of the columns' values, each written as its length in
    bytes, a colon and the value, or as ``-`` if it is NULL."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]), 256)


def climb(leaves: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """The levels of a tree from its leaves up to the given number of levels,
    or up to a single node."""
    found = [leaves]
    while len(found) <= levels if levels is not None else len(found[-1]) > 1:
        nodes = found[-1]
        found.append([sha256("".join(nodes[k:k + fanout]).encode()).hexdigest()
                      for k in range(0, len(nodes), fanout)])
    return found


def exchange(nodes: DataFrame, fanout: int) -> DataFrame:
    """Lets the nodes of many trees find their roots.

    ``nodes`` has ``tree``, ``index`` (from 0), ``size`` (nodes of the tree)
    and ``digest``.  Returns tree, index, the tree's root as ``digest``, and
    ``path``: for each level on the way up, the digests before and after."""
    state = checkpointed(nodes.select("tree", "index", "size", "digest", F.array().cast(PATH).alias("path")))
    largest = state.agg(F.max("size")).first()[0] or 0
    span = 1
    while span < largest:
        here = (state.withColumn("group", F.expr(f"index div {span * fanout}"))
                .withColumn("digit", F.expr(f"index div {span} % {fanout}"))
                .withColumn("slot", F.col("index") % span))
        # A last subtree with fewer nodes also serves the slots it lacks.
        held = F.expr(f"size - (size - 1) div {span} * {span}")
        is_short = (F.expr(f"index div {span} = (size - 1) div {span}") & (F.col("digit") > 0) & (held < span))
        slots = F.when(is_short, F.sequence("slot", F.lit(span - 1).cast("long"), held)).otherwise(F.array("slot"))
        swapped = (here.filter(F.col("size") > span)
                   .select("tree", "group", "digit", "digest", F.explode(slots).alias("slot"))
                   .groupBy("tree", "group", "slot")
                   .agg(F.sort_array(F.collect_list(F.struct("digit", "digest"))).alias("run")))

        def joined(condition) -> Column:
            return F.concat_ws("", F.transform(F.filter("run", condition), lambda node: node["digest"]))

        step = F.struct(joined(lambda node: node["digit"] < F.col("digit")).alias("before"),
                        joined(lambda node: node["digit"] > F.col("digit")).alias("after"))
        state = checkpointed(here.join(swapped, ["tree", "group", "slot"], "left").select(
            "tree", "index", "size",
            F.when(F.col("run").isNull(), F.col("digest"))
            .otherwise(F.sha2(joined(lambda node: F.lit(True)), 256)).alias("digest"),
            F.when(F.col("run").isNull(), F.col("path"))
            .otherwise(F.concat("path", F.array(step))).alias("path")))
        span *= fanout
    return state.drop("size")


def _block_digests(fanout: int, levels: int):
    @F.arrow_udf("string")
    def digest(leaves: pa.Array, is_whole: pa.Array) -> pa.Array:
        return pa.array([climb(block, fanout, None if whole else levels)[-1][0]
                         for block, whole in zip(leaves.to_pylist(), is_whole.to_pylist())], pa.string())

    return digest


def _leaf_paths(leaves: list[str], is_whole: bool, above: list[dict], fanout: int,
                levels: int) -> pa.Array:
    """For each leaf of a block, the steps inside the block and those above."""
    inside = climb(leaves, fanout, None if is_whole else levels)[:-1]
    before, after = [], []
    upper_before, upper_after = [step["before"] for step in above], [step["after"] for step in above]
    for k in range(len(leaves)):
        for nodes in inside:
            first = k - k % fanout
            before.append("".join(nodes[first:k]))
            after.append("".join(nodes[k + 1:first + fanout]))
            k //= fanout
        before += upper_before
        after += upper_after
    steps = len(inside) + len(above)
    return pa.ListArray.from_arrays(
        pa.array(range(0, steps * len(leaves) + 1, steps) if steps else [0] * (len(leaves) + 1), pa.int32()),
        pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                   names=["before", "after"]))


def add_proofs(rows: DataFrame, part: str, key: str, leaf: str, fanout: int = 3,
               levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per row: ``row`` (the whole row), the roots of its part's tree
    and of all parts, ``subroot`` and ``root``, and its ``path``.

    ``leaf`` is the column of the rows' digests.  The rows travel with their
    leaves, so leave out long columns.  Blocks hold ``levels`` levels."""
    own = checkpointed(rows.select(F.struct("*").alias("row"), F.col(part).alias("part"),
                                   F.col(key).alias("key"), F.col(leaf).alias("leaf")))
    placed = numbered(own, [F.col(c).asc_nulls_first() for c in ("part", "key", "leaf")], "number")
    # A part is named by the number of its first row.
    trees = placed.groupBy("part").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("leaves"))
    trees = trees.withColumnRenamed("part", "of")
    width = fanout ** levels
    blocks = checkpointed(
        placed.join(trees, F.col("part").eqNullSafe(F.col("of")))
        .groupBy("tree", "leaves", F.expr(f"(number - tree) div {width}").alias("index"))
        .agg(F.sort_array(F.collect_list(F.struct("number", "leaf", "row"))).alias("held"))
        .select("tree", "index", F.expr(f"(leaves - 1) div {width} + 1").alias("size"), "held.leaf", "held.row"))
    roots = exchange(blocks.select("tree", "index", "size", _block_digests(fanout, levels)(
        "leaf", F.col("size") == 1).alias("digest")), fanout)

    subroots = numbered(roots.filter("index = 0").select("tree", "digest"), [F.col("tree")], "index")
    total = subroots.count()
    top = exchange(subroots.select(F.lit(0).alias("tree"), "index", F.lit(total).cast("long").alias("size"),
                                   "digest"), fanout)
    top = top.join(subroots.select("index", F.col("tree").alias("of")), "index").select(
        F.col("of").alias("tree"), F.col("digest").alias("root"), F.col("path").alias("last"))
    above = roots.join(top, "tree").select("tree", "index", F.col("digest").alias("subroot"), "root",
                                           F.concat("path", "last").alias("above"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                size, leaves, held, subroot, root, steps = (column[k] for column in batch.columns)
                paths = _leaf_paths(leaves.as_py(), size.as_py() == 1, steps.as_py(), fanout, levels)
                n = len(paths)
                yield pa.RecordBatch.from_arrays(
                    [held.values, pa.repeat(subroot, n), pa.repeat(root, n), paths],
                    names=["row", "subroot", "root", "path"])

    row_type = own.schema["row"].dataType.simpleString()
    return blocks.join(above, ["tree", "index"]).select(
        "size", "leaf", "row", "subroot", "root", "above").mapInArrow(
        expand, f"row {row_type}, subroot string, root string, path {PATH}")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and path lead to."""
    return F.aggregate(path, leaf, lambda held, step: F.sha2(F.concat(step["before"], held, step["after"]), 256))


def proven_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents by source, and whether each document,
    every second one with its line breaks removed, still proves to belong."""
    documents = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    is_changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaves = documents.select(
        "doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"),
        F.when(is_changed & F.col("text").contains("\n"),
               row_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))).alias("changed"))
    siblings = F.concat_ws("", F.transform("path", lambda step: F.concat(step["before"], step["after"])))
    return (add_proofs(leaves, "source", "doc_id", "leaf")
            .withColumn("folded_root", fold(F.coalesce("row.changed", "row.leaf"), F.col("path")))
            .select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
