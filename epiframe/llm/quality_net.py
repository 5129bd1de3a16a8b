"""Document quality from a byte-level convolutional network in numpy.

A text is cut into overlapping chunks of CHUNK bytes, one every STEP bytes,
over its whole length.  Every chunk is described by the learned embeddings of
its bytes and by how many of them repeat the byte a few places earlier, which
shows stuttering text.  Learned filters score each chunk, the highest score of
each filter over all chunks is kept, and a logistic unit combines these into
the probability that the text is good.

NULL and empty texts get the score of a text without bytes, a fixed number
between 0 and 1.  A text's score depends on no other text.  Without any
labelled document to learn from, every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import read_table, text_or_empty

STEP = 8
CHUNK = 2 * STEP
LAGS = tuple(range(2, 17))
DIMS = 6
FILTERS = 24
#: Bytes described at once; longer texts are scored in parts that overlap.
PART = 1 << 18
OVERLAP = 4 * STEP


@dataclass
class QualityNet:
    embedding: np.ndarray   # (256, DIMS)
    filters: np.ndarray     # (CHUNK * DIMS + len(LAGS), FILTERS)
    bias: np.ndarray        # (FILTERS,)
    combine: np.ndarray     # (FILTERS,)
    offset: float

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.combine + self.offset, -30, 30)))


def _parts(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Padded bytes of the texts with, for each part, its text and first step."""
    held, owners, firsts, size = [], [], [], 0
    for i, text in enumerate(texts):
        raw = text.encode()
        for start in range(0, max(1, len(raw)), PART):
            piece = raw[max(0, start - OVERLAP):start + PART]
            # More zeros than the longest lag keep the next text apart.
            length = (len(piece) // STEP + 3) * STEP
            owners.append(i)
            firsts.append(size // STEP)
            held.append(piece.ljust(length, b"\0"))
            size += length
            if size >= PART:
                yield np.frombuffer(b"".join(held), np.uint8), np.array(owners), np.array(firsts)
                held, owners, firsts, size = [], [], [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.array(owners), np.array(firsts)


def _stutter(data: np.ndarray) -> np.ndarray:
    """Per step and lag, the share of the chunk's bytes equal to an earlier byte."""
    out = np.zeros((len(LAGS), len(data) // STEP), np.float32)
    for k, lag in enumerate(LAGS):
        equal = np.zeros(len(data), bool)
        np.equal(data[lag:], data[:-lag], out=equal[lag:])
        equal &= data != 0
        # Eight flags lie in one 64-bit word; multiplying adds them up.
        counts = (equal.view(np.uint64) * np.uint64(0x0101010101010101)) >> np.uint64(56)
        out[k] = counts
    out[:, :-1] += out[:, 1:]
    return out.T / CHUNK


def _chunk_scores(net: QualityNet, data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filter scores of all chunks, and what describes their repetition.  The
    last chunk of a part reaches into the next one and scores lowest."""
    steps = np.take(net.embedding, data, axis=0).reshape(-1, STEP * DIMS)
    half = STEP * DIMS
    scores = steps @ net.filters[:half]
    scores[:-1] += steps[1:] @ net.filters[half:2 * half]
    stutter = _stutter(data)
    scores += stutter @ net.filters[2 * half:] + net.bias
    scores[np.append(firsts[1:], len(scores)) - 1] = -np.inf
    return scores, stutter


def pool(net: QualityNet, texts: list[str]) -> np.ndarray:
    """The highest score of each filter over each whole text, at least 0."""
    pooled = np.zeros((len(texts), FILTERS), np.float32)
    for data, owners, firsts in _parts(texts):
        scores, _ = _chunk_scores(net, data, firsts)
        np.maximum.at(pooled, owners, np.maximum.reduceat(scores, firsts, axis=0))
    return pooled


def _winning_chunks(net: QualityNet, texts: list[str]):
    """Pooled scores with the bytes and repetition of the chunk behind each."""
    pooled = np.zeros((len(texts), FILTERS), np.float32)
    best_bytes = np.zeros((len(texts), FILTERS, CHUNK), np.uint8)
    best_stutter = np.zeros((len(texts), FILTERS, len(LAGS)), np.float32)
    columns = np.arange(FILTERS)
    for data, owners, firsts in _parts(texts):
        scores, stutter = _chunk_scores(net, data, firsts)
        padded = np.concatenate([data, np.zeros(CHUNK, np.uint8)])
        for owner, start, stop in zip(owners, firsts, np.append(firsts[1:], len(scores))):
            rows = start + scores[start:stop].argmax(axis=0)
            top = scores[rows, columns]
            better = top > pooled[owner]
            pooled[owner][better] = top[better]
            best_bytes[owner][better] = padded[rows[better, None] * STEP + np.arange(CHUNK)]
            best_stutter[owner][better] = stutter[rows[better]]
    return pooled, best_bytes, best_stutter


def fit(texts: list[str], labels: np.ndarray, weights: np.ndarray, epochs: int = 14,
        batch: int = 64, rate: float = 0.01, seed: int = 7) -> QualityNet:
    """Trains by Adam on the logistic loss; weights restore the class shares."""
    rng = np.random.default_rng(seed)
    inputs = CHUNK * DIMS + len(LAGS)
    params = [rng.normal(0, 0.5, (256, DIMS)).astype(np.float32),
              rng.normal(0, 1 / np.sqrt(inputs), (inputs, FILTERS)).astype(np.float32),
              np.zeros(FILTERS, np.float32),
              rng.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            net = QualityNet(params[0], params[1], params[2], params[3], params[4][0])
            pooled, chunk, stutter = _winning_chunks(net, [texts[i] for i in rows])
            error = ((net.probability(pooled) - labels[rows]) * weights[rows]).astype(np.float32)
            error /= max(1e-9, weights[rows].sum())
            back = error[:, None] * net.combine * (pooled > 0)          # (texts, FILTERS)
            seen = net.embedding[chunk].reshape(len(rows), FILTERS, -1)
            filters = np.concatenate([np.einsum("tf,tfi->if", back, seen),
                                      np.einsum("tf,tfi->if", back, stutter)])
            to_bytes = back[:, :, None] * net.filters[:CHUNK * DIMS].T[None]
            embedding = np.zeros_like(net.embedding)
            np.add.at(embedding, chunk.ravel(), to_bytes.reshape(-1, DIMS))
            grads = [embedding, filters, back.sum(0), pooled.T @ error, error.sum(keepdims=True)]
            step += 1
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for k, grad in enumerate(grads):
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.999 * second[k] + 0.001 * grad * grad
                params[k] = params[k] - (pace * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
    return QualityNet(*params[:4], float(params[4][0]))


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int) -> list:
    """At most per_class documents of each label, by hash of their ids, as
    rows of text, label and the number of labelled rows the class has."""
    found = []
    for value in (0, 1):
        ids = labels.filter(F.col("quality") == value).select("doc_id")
        # Bounded by per_class, so it may be broadcast.
        chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        rows = (documents.select("doc_id", text_or_empty().alias("text"))
                .join(F.broadcast(chosen), "doc_id").limit(per_class).collect())
        count = ids.count()
        found += [(row["text"], value, count / max(1, len(rows))) for row in rows]
    return found


def train_quality_net(documents: DataFrame, labels: DataFrame, per_class: int = 1500) -> QualityNet:
    """Fits the network on a bounded sample of labelled documents."""
    sample = labelled_sample(documents, labels, per_class)
    if not sample:
        inputs = CHUNK * DIMS + len(LAGS)
        return QualityNet(*(np.zeros(shape, np.float32) for shape in (
            (256, DIMS), (inputs, FILTERS), FILTERS, FILTERS)), 0.0)
    texts, values, weights = zip(*sample)
    weights = np.array(weights, np.float32)
    return fit(list(texts), np.array(values, np.float32), weights / weights.mean())


def score_quality(documents: DataFrame, net: QualityNet) -> DataFrame:
    """Per row: ``document`` (the whole row) and ``score`` from 0 to 1."""
    rows = documents.select(F.struct("*").alias("document"), text_or_empty().alias("text"))

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(net.probability(pool(net, texts.tolist())).astype("float64"))

    return rows.select("document", score("text").alias("score"))


def is_held_out(doc_id: Column, modulus: int, remainder: int) -> Column:
    """Whether crc32 of the id's decimal text leaves the remainder."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % modulus == remainder, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents with a network that never saw the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    net = train_quality_net(documents, labels.filter(~is_held_out(F.col("doc_id"), 5, 0)))
    return score_quality(documents.select("doc_id", "text"), net).select(
        F.col("document.doc_id").alias("doc_id"),
        is_held_out(F.col("document.doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
