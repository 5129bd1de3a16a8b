"""Fill-in-the-middle training texts.

A text is cut at two of its tokens into prefix, middle and suffix, and these
are written in another order, so that a model learns to fill a gap from both
sides.  A token is a word with the white space before it; white space at the
very end is a token of its own.

Token ends are found eight bytes at a time: the UTF-8 bytes of all texts of a
batch are read as 64-bit words, arithmetic on whole words marks the bytes that
end a token, counting marks per word gives the number of tokens before any
byte, and the k-th token's end is found by a search over these counts followed
by a multiplication inside one word.

NULL and empty texts stay as they are, and so do texts that contain a
sentinel, since they could not be taken apart again.  A row's cuts and form
depend on the seed and its id alone: reruns agree, and rows that repeat an id
share the draw.  A NULL id draws as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import read_table, text_or_empty

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes of text that are marked at once.
SLICE = 1 << 23

ONES = np.uint64(0x0101010101010101)
TOP = np.uint64(0x8080808080808080)
LOW = ~TOP


def _every(byte: int) -> np.uint64:
    """A word that holds ``byte`` eight times."""
    return np.uint64(byte * int(ONES))


def _space_marks(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that is 0x20 or 0x09 to 0x0D."""
    low = words & LOW
    control = (low + _every(0x80 - 0x09)) & ~(low + _every(0x80 - 0x0E))
    blank = ~((low ^ _every(0x20)) + _every(0x7F))
    return (control | blank) & TOP & ~words


class Marks:
    """Marked bytes of a buffer, counted and found by position."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(np.bitwise_count(marks), out=self.before[1:])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marks lie before each byte position."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        mask = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & mask)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The byte position just behind the number-th mark, from 1."""
        word = np.searchsorted(self.before, number, "left") - 1
        rest = (number - self.before[word]).astype(np.uint64)
        # Byte k of ``upto`` counts the marks in bytes 0 to k.
        upto = (self.marks[word] >> np.uint64(7)) * ONES
        reached = ((upto | TOP) - rest * ONES) & TOP
        return (word << 3) + 9 - np.bitwise_count(reached).astype(np.int64)


def mark_texts(data: np.ndarray, ends: np.ndarray) -> tuple[Marks, Marks]:
    """Token ends and characters of texts that lie behind one another in
    ``data`` and stop before ``ends``."""
    # One more word, so that positions at the very end can be looked up.
    words = np.zeros(len(data) // 8 + 2, np.uint64)
    held = words.view(np.uint8)
    held[:len(data)] = data
    space = _space_marks(words)
    following = space >> np.uint64(8)
    following[:-1] |= space[1:] << np.uint64(56)
    token_ends = ~space & following
    token_ends.view(np.uint8)[ends[ends > np.append(0, ends[:-1])] - 1] |= 0x80
    token_ends.view(np.uint8)[len(data):] = 0
    # Every byte starts a character unless it reads 10xxxxxx.
    starts = (~words | words << np.uint64(1)) & TOP
    return Marks(token_ends), Marks(starts)


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Parts of a text column of about SLICE bytes: first row, bytes, limits."""
    texts = texts.cast(pa.large_string())
    limits = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(limits, limits[row] + SLICE, "right")) - 1)
        yield row, data[limits[row]:limits[stop]], limits[row:stop + 1] - limits[row]
        row = stop


def rearrange(texts: pa.Array, draws: np.ndarray, rate: int, suffix_first_rate: int) -> pa.Array:
    """For each text, the struct that add_infilling documents."""
    tokens, forms, prefixes, middles, outputs = [], [], [], [], []
    for first, data, limits in _slices(texts):
        starts, ends = limits[:-1], limits[1:]
        found, characters = mark_texts(data, ends)
        base = found.rank(starts)
        n = found.rank(ends) - base
        own = draws[first:first + len(n)]
        cuts = np.sort(own[:, :2] % (n + 1)[:, None], axis=1)
        at = np.where(cuts > 0, found.select(np.maximum(base[:, None] + cuts, 1)), starts[:, None])
        chars = np.diff(characters.rank(np.column_stack([starts, at])), axis=1)
        raw = data.tobytes()
        tokens.append(n)
        for (start, end), (a, b), (prefix, middle), (kind, order) in zip(
                zip(starts.tolist(), ends.tolist()), at.tolist(), chars.tolist(), own[:, 2:].tolist()):
            text = raw[start:end]
            if not text or kind % 100 >= rate or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
                forms.append("plain")
                prefixes.append(None)
                middles.append(None)
                outputs.append(None)
                continue
            head, tail = PREFIX + raw[start:a], SUFFIX + raw[b:end]
            suffix_first = order % 100 < suffix_first_rate
            forms.append("spm" if suffix_first else "psm")
            prefixes.append(prefix)
            middles.append(middle)
            outputs.append((tail + head if suffix_first else head + tail) + MIDDLE + raw[a:b])
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(tokens) if tokens else [], pa.int64()), pa.array(forms, pa.string()),
         pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()),
         pa.array(outputs, pa.binary()).cast(pa.string())],
        names=["n", "form", "prefix_chars", "middle_chars", "output"])


def add_infilling(documents: DataFrame, seed: int = 42, rate: int = 50,
                  suffix_first_rate: int = 80) -> DataFrame:
    """One row per document: ``document`` (the whole row), ``n`` tokens,
    ``form``, ``prefix_chars`` and ``middle_chars`` (NULL if plain) and the
    ``output`` to train on.

    ``rate`` percent of the texts are rearranged: ``psm`` is prefix, suffix,
    middle, each behind its sentinel, and ``spm``, ``suffix_first_rate``
    percent of these, has the suffix first.  The others are ``plain``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)])

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def made_from(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        flat = numbers.flatten().to_numpy(zero_copy_only=False)
        return rearrange(texts, flat.reshape(-1, 4), rate, suffix_first_rate)

    made = documents.select(F.struct("*").alias("document"), text_or_empty().alias("text"),
                            made_from(text_or_empty(), draws).alias("made"))
    return made.select("document", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
                       F.coalesce("made.output", "text").alias("output"))


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that was cut, from its rearranged form."""
    # Texts hold no sentinel, so the four parts are: nothing, two, the middle.
    parts = F.split(F.col(output), "<[PSM]>")
    part = lambda k: F.element_at(parts, k)
    return (F.when(F.col(form) == "psm", F.concat(part(2), part(4), part(3)))
            .when(F.col(form) == "spm", F.concat(part(3), part(4), part(2)))
            .otherwise(F.col(output)))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents rearranged for infilling, and of the texts
    restored from them."""
    made = add_infilling(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select(F.col("document.doc_id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(), 256).alias("restored_sha256"))
