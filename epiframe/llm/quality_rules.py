"""Quality rules for documents, with lines that many documents share.

Base rules look at a document alone: too few words, or too many words inside
passages that the text repeats.  The line rule looks across documents: lines
are normalised (lower case, digits as 0, single spaces) and hashed, and the
distinct texts of each host that contain a line are counted.  A line found in
more than a given share and number of a host's texts is boilerplate.
Documents of which too little is left without boilerplate are rejected.

The documents' ``source`` serves as host; NULL is a host of its own.  Exact
copies of a text count once, so that being copied does not turn an article
into boilerplate.  NULL and empty texts have no words and fail the base rules.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import checkpointed, read_table, text_or_empty
from epiframe.llm.words import windows, word_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
#: Bytes of text looked at together.
PART = 1 << 21
_DIGITS = bytes.maketrans(b"123456789", b"000000000")


@dataclass(frozen=True)
class Limits:
    min_words: int = 10
    max_repeat_pct: int = 20        # of words inside repeated passages
    line_documents: int = 20        # boilerplate: in more distinct texts of a host than this,
    line_share: float = 0.05        # and in more than this share of them
    min_left_share: float = 0.2     # depleted: fewer than min_words or this share of words left


def line_hash(line: bytes) -> int:
    """Signed 64-bit hash of a normalised line; 0 for a line without words."""
    words = line.lower().translate(_DIGITS).split()
    if not words:
        return 0
    return int.from_bytes(hashlib.blake2b(b" ".join(words), digest_size=8).digest(), "little",
                          signed=True)


def _repeated_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its words, and how many lie in windows that occur again."""
    hashes, counts = word_hashes(texts)
    found, firsts = windows(hashes, counts, WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    # The text's number enters the hash, so only repeats within a text are equal.
    keys = found ^ (owner[firsts].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, group, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = firsts[times[group] > 1]
    covered = np.zeros(len(hashes), bool)
    for k in range(WINDOW):
        covered[again + k] = True
    return counts, np.bincount(owner[covered], minlength=len(texts))


def _describe(text: bytes) -> tuple[int, int, int, list[int], list[int]]:
    """Characters in words, symbols, repeated lines, and the distinct
    normalised lines with their words."""
    solid = text.translate(None, b" \t\n\x0b\x0c\r")
    symbols = len(solid) - len(solid.translate(None, SYMBOLS))
    lines = Counter(text.split(b"\n"))
    repeats, words = 0, Counter()
    for line, times in lines.items():
        if key := line_hash(line):
            repeats += times - 1
            words[key] += times * len(line.split())
    return len(solid.decode()), symbols, repeats, list(words), list(words.values())


def document_measures(documents: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """``document`` (the carried columns, by default all), its host, text
    hash, counts and lines."""
    schema = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, lines array<struct<line: bigint, words: bigint>>")

    @F.pandas_udf(schema)
    def measure(texts):
        import pandas as pd

        rows, part, size = [], [], 0

        def close() -> None:
            for text, n, repeated in zip(part, *_repeated_words(part)):
                chars, symbols, repeats, keys, words = _describe(text)
                rows.append((int(n), chars, symbols, repeats, int(repeated),
                             [{"line": k, "words": w} for k, w in zip(keys, words)]))

        for text in texts:
            part.append(text.encode())
            size += len(part[-1])
            if size >= PART:
                close()
                part, size = [], 0
        if part:
            close()
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words", "lines"])

    return (documents.select(F.struct(*(carried or ["*"])).alias("document"), F.col("source").alias("host"),
                             text_or_empty().alias("text"))
            .withColumn("measures", measure("text"))
            .select("document", "host", F.xxhash64("text").alias("text_hash"), "measures.*"))


def judge_documents(documents: DataFrame, limits: Limits = Limits(),
                    carried: list[str] | None = None) -> DataFrame:
    """Per document row: ``document``, its counts, ``base_failed``, the hashes
    of its boilerplate lines (``boilerplate``) and ``kept``."""
    measured = checkpointed(document_measures(documents, carried)
                            .withColumn("row", F.monotonically_increasing_id()))
    lines = measured.select("row", "host", "text_hash", F.inline("lines"))
    hosts = (measured.groupBy(F.col("host").alias("at_host"))
             .agg(F.countDistinct("text_hash").alias("texts")))
    found = (lines.groupBy("host", F.col("line").alias("common"))
             .agg(F.countDistinct("text_hash").alias("found_in"))
             .filter(F.col("found_in") > limits.line_documents))
    boilerplate = (found.join(hosts, F.col("host").eqNullSafe(F.col("at_host")))
                   .filter(F.col("found_in") > limits.line_share * F.col("texts"))
                   .select("at_host", "common"))
    removed = (lines.join(boilerplate, (F.col("line") == F.col("common"))
                          & F.col("host").eqNullSafe(F.col("at_host")))
               .groupBy("row").agg(F.sum("words").alias("removed"),
                                   F.collect_list("line").alias("boilerplate")))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    depleted = (left < limits.min_words) | (left < limits.min_left_share * F.col("n_words"))
    base_failed = ((F.col("n_words") < limits.min_words)
                   | (100 * F.col("n_repeat_words") > limits.max_repeat_pct * F.col("n_words")))
    return (measured.drop("lines", "host", "text_hash").join(removed, "row", "left")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & ~depleted)
            .drop("row", "removed"))


def remove_boilerplate(judged: DataFrame) -> DataFrame:
    """The kept documents' own columns, their texts without boilerplate lines."""

    @F.pandas_udf("string")
    def strip(texts, marked):
        import pandas as pd

        return pd.Series([
            text if drop is None or text is None else
            "\n".join(line for line in text.split("\n") if line_hash(line.encode()) not in drop)
            for text, drop in ((t, None if d is None else set(d)) for t, d in zip(texts, marked))])

    return (judged.filter("kept")
            .withColumn("document", F.col("document").withField(
                "text", strip("document.text", "boilerplate")))
            .select("document.*"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    documents = read_table(spark, tables_dir, "documents")
    return judge_documents(documents, carried=["doc_id"]).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols",
        "n_dup_lines", "n_repeat_words", "base_failed", "kept")
