"""A log-bilinear language model over words, learned from the whole corpus.

Symbols are the frequent words, the end of a text, and classes of all other
words by their last two bytes.  The score of a symbol after two others is a
product of vectors: the sum of the context's two vectors times the symbol's
vector, plus its bias.  The frequent words and the shares of the noise come
from counts over all training texts.  Training uses noise-contrastive
estimation in numpy: a first fit on a bounded sample of texts, from which every
task goes on over all its training texts, and the average of the tasks' models,
weighted by tokens.  Batched matrix products then give the normaliser of every possible context, so
scores are true log-probabilities.

A word outside the vocabulary costs its class and then its place in the class:
(c + 1) / (N + V + 1) with its count, the class' tokens and its distinct words
in training texts, where the 1 is left for words never seen.  These counts
cover the whole corpus.  They are gathered by word hash in packed arrays; the
words frequent enough to be hot keys are symbols and never travel.

NULL and empty texts consist of the end alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import checkpointed, read_table, shuffle_partitions, text_or_empty
from epiframe.llm.words import hashes_and_tails, mix

WORDS = 767             # symbols 0 .. WORDS - 1
CLASSES = 256           # symbols WORDS .. WORDS + CLASSES - 1
END = WORDS + CLASSES
SYMBOLS = END + 1
DIMS = 16
BATCH = 16384
NOISE = 64
PART = 1 << 21
#: Texts of the first fit.
SAMPLE_TEXTS = 2000
#: Pieces in which tasks hand over their models.
SLICES = 32
#: Kinds of packed rows in the word count.
HELD_OUT, TRAINING = 0, 1


@dataclass
class Vocabulary:
    hashes: np.ndarray      # ascending
    _classes = mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(CLASSES)

    def symbols(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all texts, each closed by END; tokens per text; and the
        hashes of words outside the vocabulary, their class in the low bits."""
        hashes, counts, tails = hashes_and_tails([text.lower() for text in texts])
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[place] == hashes
        classes = self._classes[tails]
        symbols = np.full(len(hashes) + len(texts), END, np.int64)
        where = np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), counts)
        symbols[where] = np.where(known, place, WORDS + classes.astype(np.int64))
        rare = (hashes[~known] & ~np.uint64(CLASSES - 1)) | classes[~known]
        return symbols, counts + 1, rare


def _contexts(symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last and the last but one symbol before each; END before a text."""
    last = np.concatenate([[END], symbols[:-1]])
    before = np.concatenate([[END, END], symbols[:-2]])[:len(symbols)]
    before[np.cumsum(counts) - counts] = END
    return last, before


def _add_rows(shape: tuple[int, int], rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the values' rows by index."""
    columns = np.ascontiguousarray(values.T)
    return np.stack([np.bincount(rows, column, shape[0]) for column in columns], axis=1).astype(np.float32)


class LogBilinear:
    """Vectors of the last and the last but one symbol and of the predicted
    symbol, whose last column is its bias."""

    def __init__(self, params: np.ndarray, noise: np.ndarray):
        self.params, self.noise = params, noise         # (3, SYMBOLS, DIMS + 1), (SYMBOLS,)
        self.moments = np.zeros((2, *params.shape), np.float32)
        self.steps = 0

    @classmethod
    def fresh(cls, noise: np.ndarray) -> "LogBilinear":
        params = np.random.default_rng(3).normal(0, 0.1, (3, SYMBOLS, DIMS + 1)).astype(np.float32)
        params[:2, :, DIMS] = 0.5           # the bias is weighed by 0.5 + 0.5
        params[2, :, DIMS] = np.log(noise)
        return cls(params, noise)

    def learn(self, symbols: np.ndarray, counts: np.ndarray, rate: float,
              rng: np.random.Generator) -> None:
        """One pass of noise-contrastive estimation over the symbols."""
        lasts, befores = _contexts(symbols, counts)
        log_noise = np.log(self.noise * NOISE).astype(np.float32)
        for start in range(0, len(symbols), BATCH):
            rows = slice(start, start + BATCH)
            word, last, before = symbols[rows], lasts[rows], befores[rows]
            first, second, target = self.params
            context = first[last] + second[before]
            drawn = rng.choice(SYMBOLS, NOISE, p=self.noise)
            right = np.einsum("ij,ij->i", context, target[word]) - log_noise[word]
            wrong = context @ target[drawn].T - log_noise[drawn]
            sigmoid = lambda x: 1 / (1 + np.exp(np.minimum(-x, 60)))
            push = (sigmoid(right) - 1)[:, None] / np.float32(len(word))
            pull = sigmoid(wrong) / np.float32(len(word))
            back = push * target[word] + pull @ target[drawn]
            back[:, DIMS] = 0                # the weights of the bias stay
            to_target = _add_rows(target.shape, word, push * context)
            np.add.at(to_target, drawn, pull.T @ context)
            grads = np.stack([_add_rows(first.shape, last, back),
                              _add_rows(second.shape, before, back), to_target])
            self.steps += 1
            self.moments[0] += 0.1 * (grads - self.moments[0])
            self.moments[1] += 0.01 * (grads * grads - self.moments[1])
            scale = rate * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
            self.params -= scale * self.moments[0] / (np.sqrt(self.moments[1]) + 1e-7)

    def log_normalisers(self) -> np.ndarray:
        """For each last and last but one symbol, the log of the scores' sum."""
        first, second, target = self.params
        out = np.empty((SYMBOLS, SYMBOLS), np.float32)
        for last in range(SYMBOLS):
            scores = (first[last] + second) @ target.T
            top = scores.max(axis=1)
            out[last] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        return out

    def log_probabilities(self, symbols: np.ndarray, counts: np.ndarray,
                          normalisers: np.ndarray) -> np.ndarray:
        last, before = _contexts(symbols, counts)
        first, second, target = self.params
        return (np.einsum("ij,ij->i", first[last] + second[before], target[symbols])
                - normalisers[last, before])


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], list[bytes]]]:
    """Rows with the text last, in groups of bounded size."""
    rows, texts, size = [], [], 0
    for batch in batches:
        for *row, text in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(row)
            texts.append(text.encode())
            size += len(texts[-1])
            if size >= PART:
                yield rows, texts
                rows, texts, size = [], [], 0
    if rows:
        yield rows, texts


def learn_vocabulary(texts: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The most frequent words of all texts, and how often each symbol occurs.
    Words are counted per task first; only the chosen ones and a total per
    class reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _grouped(batches):
            hashes, _, tails = hashes_and_tails([text.lower() for text in group])
            found, places, counts = np.unique(hashes, return_index=True, return_counts=True)
            classes = Vocabulary._classes[tails[places]].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(classes), pa.array(counts.astype(np.int64))],
                names=["word", "class", "tokens"])

    words = checkpointed(texts.select("text").mapInArrow(count, "word long, class int, tokens long")
                         .groupBy("word").agg(F.min("class").alias("class"), F.sum("tokens").alias("tokens")))
    top = words.orderBy(F.desc("tokens"), "word").limit(WORDS).collect()
    seen = np.zeros(SYMBOLS)
    for row in words.groupBy("class").agg(F.sum("tokens").alias("tokens")).collect():
        seen[WORDS + row["class"]] = row["tokens"]
    seen[END] = texts.count()
    if not top:
        return Vocabulary(np.zeros(1, np.uint64)), seen
    hashes = np.array([row["word"] for row in top], np.int64).view(np.uint64)
    for place, k in enumerate(np.argsort(hashes)):
        seen[place] = top[k]["tokens"]
        seen[WORDS + top[k]["class"]] -= top[k]["tokens"]
    return Vocabulary(np.sort(hashes)), seen


def sample_texts(texts: DataFrame) -> list[bytes]:
    """At most SAMPLE_TEXTS texts, by hash of their ids.  The ids are chosen
    first, so that no other text leaves its task."""
    chosen = texts.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
    rows = texts.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").limit(SAMPLE_TEXTS)
    return [row["text"].encode() for row in rows.orderBy(F.xxhash64("text")).collect()]


def fit_sample(sample: list[bytes], vocabulary: Vocabulary, seen: np.ndarray, passes: int = 3) -> LogBilinear:
    """The model that every task starts from."""
    symbols, counts, _ = vocabulary.symbols(sample)
    noise = (seen + 1) / (seen + 1).sum()
    model, rng = LogBilinear.fresh(noise), np.random.default_rng(5)
    for k in range(passes):
        model.learn(symbols, counts, 0.02 / (1 + 2 * k), rng)
    return model


def learn_corpus(texts: DataFrame, vocabulary: Vocabulary, start: LogBilinear
                 ) -> tuple[LogBilinear, np.ndarray]:
    """Goes on over all training texts; also returns the symbols' counts."""
    schema = "slice int, weighed binary"

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LogBilinear(start.params.copy(), start.noise)
        rng, seen = np.random.default_rng(11), np.zeros(SYMBOLS)
        for _, group in _grouped(batches):
            symbols, counts, _ = vocabulary.symbols(group)
            model.learn(symbols, counts, 0.002, rng)
            seen += np.bincount(symbols, minlength=SYMBOLS)
        if seen.any():
            told = np.concatenate([model.params.ravel() * seen.sum(), seen])
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SLICES), pa.int32()),
                 pa.array([part.tobytes() for part in np.array_split(told, SLICES)], pa.binary())],
                names=["slice", "weighed"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, np.float64) for part in group["weighed"].to_pylist())
        return pa.table({"slice": group["slice"][:1], "weighed": pa.array([total.tobytes()], pa.binary())})

    # One model reaches the driver, however many tasks there were.
    parts = sorted(texts.select("text").mapInArrow(learn, schema)
                   .groupBy("slice").applyInArrow(add, schema).collect())
    if not parts:
        return start, np.zeros(SYMBOLS)
    told = np.frombuffer(b"".join(part["weighed"] for part in parts), np.float64)
    seen = told[-SYMBOLS:]
    params = (told[:-SYMBOLS] / seen.sum()).reshape(start.params.shape).astype(np.float32)
    return LogBilinear(params, start.noise), seen


def count_rare_words(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For texts (``training``, ``text_hash``, ``text``): per text hash the
    rare tokens, those known from training texts and the sum of log10(count +
    1).  Rows without a text hash give a class and its distinct words."""
    parts = shuffle_partitions(texts.sparkSession)
    packed = "target int, training int, keys binary, runs binary, hashes binary"
    sums = "target int, keys binary, tokens binary, known binary, logs binary"

    def split(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(targets, kind="stable")
        bounds = np.searchsorted(targets[order], np.arange(parts + 1))
        for target in np.flatnonzero(np.diff(bounds)):
            yield int(target), order[bounds[target]:bounds[target + 1]]

    def batch_of(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, pa.binary() if isinstance(column[0], bytes) else pa.int32())
             for column in zip(*rows)], names=names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in _grouped(batches):
            symbols, counts, rare = vocabulary.symbols(group)
            owner = np.repeat(np.arange(len(group)), counts)
            owner = owner[(symbols >= WORDS) & (symbols != END)]
            training = np.array([row[0] for row in rows])[owner]
            keys = np.array([row[1] for row in rows], np.int64)
            found = []
            for kind in (HELD_OUT, TRAINING):
                own = np.flatnonzero(training == kind)
                for target, at in split(((rare[own] >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)):
                    at = own[at]
                    starts = np.flatnonzero(np.diff(owner[at], prepend=-1))
                    found.append((target, kind, keys[owner[at][starts]].tobytes(),
                                  np.diff(np.append(starts, len(at))).astype("<u4").tobytes(),
                                  rare[at].tobytes()))
            if found:
                yield batch_of(found, ["target", "training", "keys", "runs", "hashes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        runs = [np.frombuffer(row["runs"], "<u4") for row in rows]
        keys = np.concatenate([np.repeat(np.frombuffer(row["keys"], np.int64), n)
                               for row, n in zip(rows, runs)])
        hashes = np.concatenate([np.frombuffer(row["hashes"], np.uint64) for row in rows])
        training = np.repeat([row["training"] for row in rows], [int(n.sum()) for n in runs])
        del rows, runs
        order = np.argsort(hashes)
        ranked = hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        times = np.add.reduceat(training[order], starts)
        each = np.empty(len(order), np.int64)
        each[order] = np.repeat(times, np.diff(np.append(starts, len(order))))
        texts, place = np.unique(keys, return_inverse=True)
        tokens, known = np.bincount(place), np.bincount(place, each > 0).astype(np.int64)
        logs = np.bincount(place, np.log10(each + 1))
        distinct = np.bincount((ranked[starts][times > 0] % np.uint64(CLASSES)).astype(np.int64),
                               minlength=CLASSES)
        found = [(target, texts[at].tobytes(), tokens[at].tobytes(), known[at].tobytes(), logs[at].tobytes())
                 for target, at in split((texts.view(np.uint64) % np.uint64(parts)).astype(np.int64))]
        found.append((0, b"", distinct.astype(np.int64).tobytes(), b"", b""))
        yield batch_of(found, ["target", "keys", "tokens", "known", "logs"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, distinct = [], np.zeros(CLASSES, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                if row["keys"]:
                    held.append((np.frombuffer(row["keys"], np.int64), np.frombuffer(row["tokens"], np.int64),
                                 np.frombuffer(row["known"], np.int64), np.frombuffer(row["logs"], np.float64)))
                else:
                    distinct += np.frombuffer(row["tokens"], np.int64)
        names = ["text_hash", "class", "tokens", "known", "logs"]
        if held:
            keys, tokens, known, logs = (np.concatenate(x) for x in zip(*held))
            keys, place = np.unique(keys, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.nulls(len(keys), pa.int32()),
                 pa.array(np.bincount(place, tokens).astype(np.int64)),
                 pa.array(np.bincount(place, known).astype(np.int64)),
                 pa.array(np.bincount(place, logs))], names=names)
        if distinct.any():
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(CLASSES, pa.int64()), pa.array(range(CLASSES), pa.int32()), pa.array(distinct),
                 pa.nulls(CLASSES, pa.int64()), pa.nulls(CLASSES, pa.float64())], names=names)

    return (texts.select("training", "text_hash", "text")
            .mapInArrow(deal, packed).repartitionById(parts, F.col("target"))
            .mapInArrow(count, sums).repartitionById(parts, F.col("target"))
            .mapInArrow(add, "text_hash long, class int, tokens long, known long, logs double"))


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Learns from documents that are not held out and scores all of them."""
    texts = documents.select("doc_id", held_out.alias("held_out"), (~held_out).cast("int").alias("training"),
                             F.xxhash64(text_or_empty()).alias("text_hash"), text_or_empty().alias("text"))
    training = texts.filter(~F.col("held_out"))
    vocabulary, shares = learn_vocabulary(training)
    model, seen = learn_corpus(training, vocabulary, fit_sample(sample_texts(training), vocabulary, shares))
    rare = checkpointed(count_rare_words(texts, vocabulary))
    distinct = np.zeros(CLASSES)
    for row in rare.filter("class IS NOT NULL").groupBy("class").agg(F.sum("tokens")).collect():
        distinct[row[0]] = row[1]

    tokens = seen.sum()
    types = distinct.sum() + np.count_nonzero(seen[:WORDS]) + (seen[END] > 0)
    is_class = np.zeros(SYMBOLS, bool)
    is_class[WORDS:END] = True
    # What a symbol adds to a text's base score, to its known words and to its
    # score beside the model; rare words add their own counts later.
    base = np.where(is_class, 0, np.log10(seen + 1))
    known = (~is_class & (seen > 0)).astype(np.int64)
    in_class = np.zeros(SYMBOLS)
    in_class[WORDS:END] = -np.log10(seen[WORDS:END] + distinct + 1)
    normalisers = texts.sparkSession.sparkContext.broadcast(model.log_normalisers())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in _grouped(batches):
            symbols, counts, _ = vocabulary.symbols(group)
            starts = np.cumsum(counts) - counts
            per_text = lambda values: np.add.reduceat(values, starts)
            found = (model.log_probabilities(symbols, counts, normalisers.value).astype(np.float64)
                     / np.log(10) + in_class[symbols])
            doc_ids, held, keys = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(held, pa.bool_()), pa.array(keys, pa.int64()),
                 pa.array(counts), pa.array(per_text(is_class[symbols].astype(np.int64))),
                 pa.array(per_text(known[symbols])), pa.array(per_text(base[symbols])),
                 pa.array(per_text(found))],
                names=["doc_id", "held_out", "text_hash", "n_tokens", "n_rare", "n_frequent", "base", "found"])

    scored = (texts.select(F.col("doc_id").cast("long"), "held_out", "text_hash", "text").mapInArrow(
        score, "doc_id long, held_out boolean, text_hash long, n_tokens long, n_rare long, "
               "n_frequent long, base double, found double"))
    sums = rare.filter("class IS NULL").drop("class")
    # Copies of a text were counted together; each has its share.
    share = lambda name: F.coalesce(F.col(name) * F.col("n_rare") / F.col("tokens"), F.lit(0.0))
    return scored.join(sums, "text_hash", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.round(share("known"))).cast("long").alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + share("logs")
         - F.col("n_tokens") * F.log10(F.lit(float(tokens + types + 1)))).alias("base_score"),
        (F.col("found") + share("logs")).alias("score"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents; a seventh of them, by id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(read_table(spark, tables_dir, "documents"), held_out)
