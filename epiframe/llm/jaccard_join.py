"""Documents that share most of their word shingles, found exactly.

A document's set holds the hashes of its distinct runs of five words
(lower-cased A-Z); a document with fewer words has one shingle, its whole
word sequence.  Two documents link when the Jaccard similarity of their sets
reaches the threshold.

1. Shingles are dealt out by hash in packed arrays, which tells the shingles
   that only one text has.  They can match nothing, so a text of which too
   few shingles are shared drops out.
2. Of the rest, texts with a common shingle among those that any similar pair
   must share one of (the rarest |shared| - required + 1) form a neighbourhood.
   Passages that many texts quote come last, so they join no neighbourhoods.
3. Each neighbourhood is searched with DivideSkip: for a document needing an
   overlap of T, its short inverted lists are merged, documents that occur
   there at least T - L times are looked up in its L long lists by binary
   search, and those that reach the overlap are links.  Pairs that other
   links connect already are not looked at again, which changes no component.

Neighbourhoods beyond ``block`` texts are split.  Every block is first joined
with one hub block.  What the largest component so far holds is connected,
so only texts outside it are then searched against all blocks.

Exact copies of a text are one text throughout.  NULL, empty and blank texts
have an empty set and link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import checkpointed, read_table, shuffle_partitions, text_or_empty
from epiframe.llm.components import connected_components
from epiframe.llm.words import mix, windows, word_hashes

SHINGLE = 5
PART = 1 << 21
#: Kinds of packed rows: shingles to be compared with other tasks' ones,
#: shingles that their task has seen in two texts, and notices of the latter.
CANDIDATES, SHARED, NOTICES = 0, 1, 2
PACKED = "target int, kind int, keys binary, sizes binary, runs binary, hashes binary"


def _required(size: int, percent: int) -> int:
    """Smallest overlap that a set of this size can link with."""
    return -(-percent * size // 100)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and each text's number."""
    hashes, counts = word_hashes([text.lower() for text in texts])
    found, firsts = windows(hashes, counts, SHINGLE)
    ends = np.cumsum(counts)
    bounds = np.searchsorted(firsts, np.concatenate([[0], ends]))
    owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found[start:stop].sort()
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    found, owners = found[fresh], owners[fresh]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        whole = []
        for i in short:
            value = np.uint64(counts[i])
            for word in hashes[ends[i] - counts[i]:ends[i]]:
                value = mix(np.array([value ^ word]))[0]
            whole.append(value)
        places = np.searchsorted(owners, short)
        found = np.insert(found, places, np.array(whole, np.uint64))
        owners = np.insert(owners, places, short)
    return found, np.bincount(owners, minlength=len(texts)).astype(np.int64)


def _packed(targets: np.ndarray, kind: int, keys: np.ndarray, sizes: np.ndarray,
            hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Postings as one row per target; a text's postings there form a run."""
    if not len(hashes):
        return
    order = np.argsort(targets.astype(np.uint16) if targets.max() < 1 << 16 else targets, kind="stable")
    targets, keys, sizes, hashes = targets[order], keys[order], sizes[order], hashes[order]
    first = np.flatnonzero(np.diff(targets, prepend=targets[0] - 1))
    rows = []
    for start, stop in zip(first, np.append(first[1:], len(targets))):
        part = keys[start:stop]
        runs = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        lengths = np.diff(np.append(runs, len(part))).astype("<u4")
        rows.append((int(targets[start]), kind, part[runs].tobytes(),
                     sizes[start:stop][runs].astype("<u4").tobytes(), lengths.tobytes(),
                     hashes[start:stop].tobytes()))
    columns = list(zip(*rows))
    yield pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()),
         *[pa.array(c, pa.binary()) for c in columns[2:]]],
        names=["target", "kind", "keys", "sizes", "runs", "hashes"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """All postings of a task: kind, text key, set size and hash of each."""
    kinds, keys, sizes, hashes = [], [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            runs = np.frombuffer(row["runs"], "<u4")
            keys.append(np.repeat(np.frombuffer(row["keys"], np.int64), runs))
            sizes.append(np.repeat(np.frombuffer(row["sizes"], "<u4"), runs))
            hashes.append(np.frombuffer(row["hashes"], np.uint64))
            kinds.append(np.full(len(hashes[-1]), row["kind"], np.int8))
    if not kinds:
        return (np.zeros(0, np.int8), np.zeros(0, np.int64), np.zeros(0, "<u4"),
                np.zeros(0, np.uint64))
    return tuple(np.concatenate(x) for x in (kinds, keys, sizes, hashes))


def _deal(texts: DataFrame, parts: int) -> DataFrame:
    """Packed shingles of texts (``text_hash``, ``text``), dealt by hash."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(held: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
            hashes, counts = shingle_sets(list(held.values()))
            keys = np.repeat(np.array(list(held), np.int64), counts)
            sizes = np.repeat(counts, counts)
            # A shingle that several texts here have needs no comparison.  Its
            # postings go by text, and one notice goes to where it is compared.
            order = np.argsort(hashes)
            ranked = hashes[order]
            same = ranked[1:] == ranked[:-1]
            several = np.zeros(len(hashes), bool)
            several[order[1:][same]] = True
            several[order[:-1][same]] = True
            home = (hashes >> np.uint64(32)) % np.uint64(parts)
            by_text = (keys.view(np.uint64) % np.uint64(parts)).astype(np.int64)
            home = home.astype(np.int64)
            yield from _packed(home[~several], CANDIDATES, keys[~several], sizes[~several],
                               hashes[~several])
            yield from _packed(by_text[several], SHARED, keys[several], sizes[several],
                               hashes[several])
            notices = np.unique(hashes[several])
            yield from _packed(((notices >> np.uint64(32)) % np.uint64(parts)).astype(np.int64),
                               NOTICES, np.zeros(len(notices), np.int64),
                               np.zeros(len(notices), np.int64), notices)

        held, size = {}, 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key not in held:
                    held[key] = text.encode()
                    size += len(held[key])
                if size >= PART:
                    yield from close(held)
                    held, size = {}, 0
        if held:
            yield from close(held)

    return texts.select("text_hash", "text").mapInArrow(shingle, PACKED).repartitionById(parts, F.col("target"))


def _keep_shared(packed: DataFrame, parts: int) -> DataFrame:
    """Passes on shingles that two texts have, dealt by text.  Each text also
    sends one posting with the hash 0, so that its set's size is not lost."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, keys, sizes, hashes = _unpacked(batches)
        done = kinds == SHARED
        order = np.lexsort((keys, hashes)) if len(keys) else np.zeros(0, np.int64)
        order = order[~done[order]]
        k, h, n = keys[order], hashes[order], kinds[order]
        if len(h):
            starts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
            # Copies of a text in several tasks are still one text.
            fresh = np.concatenate([[True], (h[1:] != h[:-1]) | (k[1:] != k[:-1])])
            texts = np.add.reduceat(np.where(n == NOTICES, 2, fresh), starts)
            shared = np.repeat(texts > 1, np.diff(np.append(starts, len(h))))
            passed = order[shared & (n == CANDIDATES) & fresh]
        else:
            passed = order
        passed = np.concatenate([passed, np.flatnonzero(done)])
        own = np.flatnonzero(kinds != NOTICES)
        _, first = np.unique(keys[own], return_index=True)
        told = own[first]
        all_keys = np.concatenate([keys[passed], keys[told]])
        all_hashes = np.concatenate([hashes[passed], np.zeros(len(told), np.uint64)])
        all_sizes = np.concatenate([sizes[passed], sizes[told]])
        order = np.argsort(all_keys, kind="stable")
        all_keys = all_keys[order]
        yield from _packed((all_keys.view(np.uint64) % np.uint64(parts)).astype(np.int64), SHARED,
                           all_keys, all_sizes[order], all_hashes[order])

    return packed.mapInArrow(compare, PACKED).repartitionById(parts, F.col("target"))


def _gather(packed: DataFrame, percent: int) -> DataFrame:
    """One row per text: key, set size and, where enough of them are shared
    for a link, the sorted shared hashes."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, keys, sizes, hashes = _unpacked(batches)
        order = np.lexsort((hashes, keys))
        keys, sizes, hashes = keys[order], sizes[order], hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
        rows = []
        for start, stop in zip(starts, np.append(starts[1:], len(keys))):
            shared = np.unique(hashes[start:stop])[1:]  # without the 0
            size = int(sizes[start])
            enough = len(shared) >= _required(size, percent)
            rows.append((int(keys[start]), size, shared.view(np.int64) if enough else None))
        for at in range(0, len(rows), 1000):
            columns = list(zip(*rows[at:at + 1000]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.list_(pa.int64()))], names=["text_hash", "size", "shared"])

    return packed.mapInArrow(gather, "text_hash long, size long, shared array<bigint>")


def divide_skip_links(keys: list[int], sizes: np.ndarray, sets: list[np.ndarray],
                      searching: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts whose sets reach the similarity.  Only
    ``searching`` texts look for partners; all texts are found."""
    lengths = np.array([len(s) for s in sets])
    hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(hashes, kind="stable")                # owners ascend within a list
    _, starts, place, spread = np.unique(hashes[order], return_index=True, return_inverse=True,
                                         return_counts=True)
    postings = owners[order]
    lists = np.empty(len(hashes), np.int64)
    lists[order] = place
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    component = np.arange(len(sets))
    links = []
    for x in np.flatnonzero(searching):
        if (component == component[x]).all():
            break
        own = lists[bounds[x]:bounds[x + 1]]
        own = own[np.argsort(spread[own])]
        required = _required(int(sizes[x]), percent)
        # Longer lists are probed; how many follows from their length.
        longest = max(2, int(spread[own[-1]]))
        long = min(required - 1, int(required / (0.01 * math.log2(longest) + 1)), len(own) - 1)
        short = own[:len(own) - long]
        merged = np.concatenate([postings[starts[i]:starts[i] + spread[i]] for i in short])
        seen = np.bincount(merged, minlength=len(sets))
        found = np.flatnonzero(seen >= required - long)
        fits = ((component[found] != component[x]) & (100 * sizes[found] >= percent * sizes[x])
                & (100 * sizes[x] >= percent * sizes[found]))
        found = found[fits]
        overlap = seen[found]
        for left, i in zip(range(long, 0, -1), own[len(own) - long:]):
            if not len(found):
                break
            posting = postings[starts[i]:starts[i] + spread[i]]
            at = np.minimum(np.searchsorted(posting, found), len(posting) - 1)
            overlap = overlap + (posting[at] == found)
            hopeful = overlap + left - 1 >= required
            found, overlap = found[hopeful], overlap[hopeful]
        union = sizes[found] + sizes[x] - overlap
        for y in found[100 * overlap >= percent * union]:
            if component[y] != component[x]:
                component[component == component[y]] = component[x]
                links.append((keys[x], keys[y]))
    return links


def _search(groups: DataFrame, percent: int) -> DataFrame:
    """Links within each group (``hood``, ``part``) of texts."""

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [np.array(s, np.int64).view(np.uint64) for s in table["shared"].to_pylist()]
        links = divide_skip_links(table["text_hash"].to_pylist(), table["size"].to_numpy(), sets,
                                  table["searching"].to_numpy(zero_copy_only=False), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return (groups.select("hood", "part", "text_hash", "size", "shared", "searching")
            .groupBy("hood", "part").applyInArrow(search, "a long, b long"))


def _rarest_shingles(able: DataFrame, percent: int) -> DataFrame:
    """``text_hash`` and ``shingle``: of each text so many of its rarest
    shared shingles that every similar text has one of them among its own."""
    postings = able.select("text_hash", F.explode("shared").alias("shingle"))
    # Texts without enough shared shingles are gone, and their shingles with them.
    spread = (postings.groupBy("shingle").agg(F.count(F.lit(1)).cast("int").alias("spread"))
              .filter("spread > 1"))
    ranked = (postings.join(spread, "shingle").groupBy("text_hash")
              .agg(F.sort_array(F.collect_list(F.struct("spread", "shingle"))).alias("ranked")))
    required = F.ceil(F.col("size") * percent / 100)
    needed = F.greatest(F.size("ranked") - required + 1, F.lit(0)).cast("int")
    return (ranked.join(able.select("text_hash", "size"), "text_hash")
            .select("text_hash", F.explode(F.slice("ranked", F.lit(1), needed)).alias("rare"))
            .select("text_hash", "rare.shingle"))


def similar_texts(texts: DataFrame, percent: int = 75, block: int = 4096) -> tuple[DataFrame, DataFrame]:
    """For texts with ``text_hash`` and ``text``: their set sizes by hash, and
    the component (smallest text hash) of every text that links with another."""
    parts = shuffle_partitions(texts.sparkSession)
    sets = checkpointed(_gather(_keep_shared(_deal(texts, parts), parts), percent))
    able = sets.filter(F.col("shared").isNotNull())
    postings = checkpointed(_rarest_shingles(able, percent))
    lists = (postings.groupBy("shingle").agg(F.min("text_hash").alias("a"),
                                             F.max("text_hash").alias("last"))
             .filter("a <> last").select("shingle", "a"))
    near = postings.join(lists, "shingle").select("a", F.col("text_hash").alias("b")).filter("a <> b")
    hoods = connected_components(near).withColumnsRenamed({"node": "text_hash", "component": "hood"})
    members = hoods.groupBy("hood").agg(F.count("*").alias("members"))
    grouped = checkpointed(able.join(hoods.join(members, "hood"), "text_hash")
                           .withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
                           .withColumn("own", F.pmod("text_hash", "blocks").cast("int"))
                           .drop("members"))
    # The hub is block 0; it meets each other block, or is alone.
    meets = F.when(F.col("own") > 0, F.array("own")).when(F.col("blocks") == 1, F.array(F.lit(0))) \
        .otherwise(F.sequence(F.lit(1), F.col("blocks") - 1))
    links = checkpointed(_search(grouped.withColumn("part", F.explode(meets))
                                 .withColumn("searching", F.lit(True)), percent))
    large = grouped.filter("blocks > 1")
    if not large.isEmpty():
        links = links.union(_search(_outside_largest(large, links, block), percent))
    found = connected_components(links)
    return sets.select("text_hash", "size"), found.withColumnRenamed("node", "text_hash")


def _outside_largest(large: DataFrame, links: DataFrame, block: int) -> DataFrame:
    """Texts of split neighbourhoods that the hub did not connect with the
    largest component, in groups that hold some of them and one block each."""
    known = connected_components(links).withColumnRenamed("node", "text_hash")
    rows = large.join(known, "text_hash", "left").withColumn(
        "component", F.coalesce("component", "text_hash"))
    largest = (rows.groupBy("hood", "component").count()
               .groupBy("hood").agg(F.max(F.struct("count", "component")).alias("top")))
    rows = checkpointed(rows.join(largest, "hood")
                        .withColumn("open", F.col("component") != F.col("top.component"))
                        .drop("top", "component"))
    chunks = (rows.filter("open").groupBy("hood")
              .agg(F.ceil(F.count("*") / block).cast("int").alias("chunks")))
    rows = rows.join(chunks, "hood")
    chunk = F.pmod(F.xxhash64("text_hash"), F.col("chunks")).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    asking = (rows.filter("open").withColumn("chunk", chunk)
              .withColumn("met", F.explode(every("blocks"))).withColumn("searching", F.lit(True)))
    asked = (rows.withColumn("chunk", F.explode(every("chunks"))).withColumn("met", F.col("own"))
             .filter(~F.col("open") | (F.col("chunk") != chunk))
             .withColumn("searching", F.lit(False)))
    return asking.unionByName(asked).withColumn("part", F.col("chunk") * F.col("blocks") + F.col("met"))


def link_documents(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Per document row: ``document`` (its id only), ``n_shingles`` and
    ``component_id``, the smallest document id that links lead to."""
    rows = documents.select("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))
    texts = documents.select(F.xxhash64(text_or_empty()).alias("text_hash"),
                             text_or_empty().alias("text"))
    sizes, components = similar_texts(texts, percent)
    known = (rows.join(sizes, "text_hash", "left").join(components, "text_hash", "left")
             .withColumn("component", F.coalesce("component", "text_hash")))
    known = checkpointed(known)
    least = (known.filter("size > 0").groupBy("component").agg(F.min("doc_id").alias("least")))
    return known.join(least, "component", "left").select(
        "doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("least", "doc_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-copy component of every document."""
    return link_documents(read_table(spark, tables_dir, "documents"))
