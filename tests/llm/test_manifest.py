"""Merkle manifests against trees built level by level."""

from collections import defaultdict
from hashlib import sha256

import pytest

from epiframe.llm import manifest
from pyspark.sql import functions as F
from tests.llm.corpora import SCHEMA, odd_documents


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """The root, and each leaf's siblings on the way up, left to right."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            first = k - k % fanout
            paths[leaf] += nodes[first:k] + nodes[k + 1:first + fanout]
            at[leaf] = k // fanout
        nodes = [h(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], paths


def expected(rows, fanout):
    """From (part, key, leaf): the sorted (key, leaf, subroot, root, siblings)."""
    parts = defaultdict(list)
    for part, key, leaf in rows:
        parts[part].append((key is not None, key or 0, leaf))
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    below = {name: tree([leaf for *_, leaf in sorted(parts[name])], fanout) for name in names}
    root, above = tree([below[name][0] for name in names], fanout)
    return sorted((str(key if known else None), leaf, below[name][0], root, "".join(path + above[k]))
                  for k, name in enumerate(names)
                  for (known, key, leaf), path in zip(sorted(parts[name]), below[name][1]))


@pytest.mark.parametrize("levels, fanout, sizes", [
    (1, 3, [1]), (0, 2, [1, 2, 3, 9, 10]), (1, 3, [1, 2, 3, 9, 10, 28, 31, 5]), (2, 3, [83, 1]),
    (6, 3, [1, 2, 3, 9, 10, 28, 31, 5])])
def test_proofs_match_whole_trees(spark, levels, fanout, sizes):
    rows = [(f"p{part}é" if part else None, k, h(str(part), str(k))) for part, n in enumerate(sizes) for k in range(n)]
    table = spark.createDataFrame(rows, "part string, key long, leaf string").repartition(4)
    found = manifest.add_proofs(table, "part", "key", "leaf", fanout, levels).withColumn(
        "folded", manifest.fold(F.col("row.leaf"), F.col("path"))).collect()
    assert sorted((str(row["row"]["key"]), row["row"]["leaf"], row["subroot"], row["root"],
                   "".join(step["before"] + step["after"] for step in row["path"])) for row in found) == expected(
        rows, fanout)
    assert all(row["folded"] == row["root"] for row in found)


def test_documents_with_odd_rows(spark):
    rows = odd_documents()
    table = spark.createDataFrame(rows, SCHEMA)
    leaves = table.withColumn("digest", manifest.row_digest(*[F.col(c) for c in ("doc_id", "text", "size")]))
    found = manifest.add_proofs(leaves, "source", "doc_id", "digest").collect()

    def leaf(row):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[4])])

    assert sorted((str(row["row"]["doc_id"]), row["row"]["digest"], row["subroot"], row["root"],
                   "".join(step["before"] + step["after"] for step in row["path"])) for row in found) == expected(
        [(row[2], row[0], leaf(row)) for row in rows], 3)
    assert sorted((tuple(row["row"])[:-1] for row in found), key=str) == sorted(rows, key=str)
    assert manifest.add_proofs(leaves.limit(0), "source", "doc_id", "digest").collect() == []


def test_any_change_is_noticed(spark):
    rows = [("s", k, h(str(k))) for k in range(20)]
    table = spark.createDataFrame(rows, "part string, key long, leaf string")
    found = manifest.add_proofs(table, "part", "key", "leaf").select(
        (manifest.fold(F.sha2("row.leaf", 256), F.col("path")) == F.col("root")).alias("same")).collect()
    assert not any(row["same"] for row in found)
