"""Shards against the permutation written out in plain Python."""

import struct
from collections import defaultdict

import pytest
import xxhash

from epiframe.llm import sharding
from tests.llm.corpora import SCHEMA, odd_documents


def place(number, rows, seed):
    half = max(1, ((rows - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        for k in range(6):
            left, right = number >> half, number & mask
            hashed = 42
            for value in (right, seed * 6 + k):
                hashed = xxhash.xxh64_intdigest(struct.pack("<q", value), hashed)
            number = right << half | left ^ hashed & mask
        if number < rows:
            return number


@pytest.mark.parametrize("steps", [32, 1])
@pytest.mark.parametrize("rows, seed", [(1, 42), (2, 42), (65, 1), (1000, 42)])
def test_places_follow_from_row_numbers(spark, monkeypatch, steps, rows, seed):
    monkeypatch.setattr(sharding, "STEPS", steps)
    table = spark.range(rows - 1, -1, -1).withColumnRenamed("id", "number").repartition(5)
    found = sharding.assign_shards(table, ["number"], 7, seed).collect()
    assert all(row["number"] == row["row"]["number"] for row in found)
    assert {row["number"]: row["slot"] * 7 + row["shard"] for row in found} == {
        k: place(k, rows, seed) for k in range(rows)}
    assert sorted(row["slot"] * 7 + row["shard"] for row in found) == list(range(rows))


def test_written_shards_hold_every_row_once(spark, scratch):
    rows = odd_documents()
    documents = spark.createDataFrame(rows, SCHEMA)
    found = []
    for run, table in enumerate((documents, documents.repartition(3))):
        sharding.write_shards(table, f"{scratch}/{run}", 4)
        read = spark.read.parquet(f"{scratch}/{run}").select("document.*", "shard", "slot").toDF(
            *documents.columns, "at", "slot").collect()
        found.append(sorted(map(tuple, read), key=str))
    assert found[0] == found[1]
    assert sorted((row[:-2] for row in found[0]), key=str) == sorted(rows, key=str)
    slots = defaultdict(list)
    for row in found[0]:
        slots[row[-2]].append(row[-1])
    assert sorted(slots) == [0, 1, 2, 3]
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_no_rows_give_no_rows(spark):
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA), ["doc_id"]).collect() == []
