"""Document operators against plain statements of what they compute."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from epiframe.llm import (jaccard_join, language_model, mixing, packing, quality_rules,
                          token_files)
from epiframe.llm.common import SHUFFLE_CLEANUP_CONF, shuffles_removed
from pyspark.sql import functions as F
from tests.llm.corpora import SCHEMA, edited, odd_documents, text, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows():
    return odd_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def encoded(value, end):
    found = Tokenizer.from_file(TOKENIZER).encode(value or "", add_special_tokens=False)
    return found.ids + [end]


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_come_back_from_any_range(width):
    ids = np.random.default_rng(width).integers(0, 2 ** width, 1001).astype("<u4")
    payload = token_files.pack(ids, width)
    assert len(payload) == -(-1001 * width // 8)
    for start, stop in ((0, 1001), (3, 4), (500, 777), (1001, 1001)):
        assert (token_files.unpack(payload, width, start, stop) == ids[start:stop]).all()


def test_token_blocks_round_trip(spark, documents, rows, nothing, scratch):
    token_files.write_token_blocks(documents, f"{scratch}/ids", TOKENIZER, end_id=1)
    found = token_files.document_digests(token_files.read_token_blocks(spark, f"{scratch}/ids")).collect()
    expected = Counter((row[0], zlib.crc32(np.array(encoded(row[1], 1), "<u4").tobytes())) for row in rows)
    assert Counter((row["doc_id"], row["ids_crc32"]) for row in found) == expected
    at = 0
    for row in sorted(found, key=lambda row: row["start"]):
        assert row["start"] == at
        at += row["n_tokens"]
    in_order = [row["doc_id"] or -1 for row in sorted(found, key=lambda row: row["start"])]
    assert in_order == sorted(in_order)
    token_files.write_token_blocks(nothing, f"{scratch}/none", TOKENIZER, end_id=1)
    assert token_files.read_token_blocks(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("sweep_rows", [1 << 17, 12])
def test_packing_is_gapless_and_tight(documents, rows, nothing, sweep_rows):
    pieces = packing.cut_pieces(documents, TOKENIZER, 0, 256)
    found = packing.pack(pieces, 256, sweep_rows).collect()
    expected = Counter()
    for row in rows:
        ids = encoded(row[1], 0)
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[at:at + 256], "<u4")
            expected[row[0], piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(row)[:5] for row in found) == expected
    sequences = defaultdict(list)
    for row in found:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= -(-sum(row["length"] for row in found) // 256) + 2
    assert packing.pack_documents(nothing, TOKENIZER).count() == 0


def shingle_set(value):
    found = WORD.findall((value or "").encode().lower().decode())
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)}


def linked(sets, percent=75):
    """Component number of each set, by comparing all pairs."""
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = component[i], component[j]
                component = [new if x == old else x for x in component]
    return component


def test_jaccard_components_match_all_pairs(documents, rows, nothing):
    sets = [shingle_set(row[1]) for row in rows]
    component = linked(sets)
    least = defaultdict(lambda: 1 << 60)
    for row, c in zip(rows, component):
        least[c] = min(least[c], row[0] if row[0] is not None else 1 << 60)
    expected = Counter((row[0], len(s), least[c]) for row, s, c in zip(rows, sets, component))
    found = jaccard_join.link_documents(documents).collect()
    assert Counter(tuple(row) for row in found) == expected
    assert jaccard_join.link_documents(nothing).count() == 0


def test_split_neighbourhoods_lose_no_link(spark):
    """Versions of one text drift apart, so that many link only in a chain."""
    texts = [edited(5, 120, list(range(0, 4 * k, 4))) for k in range(24)] + [text(6, 80)] * 2
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn(
        "text_hash", F.xxhash64("text"))
    component = linked([shingle_set(value) for value in texts])
    for block in (4, 4096):
        _, found = jaccard_join.similar_texts(frame, block=block)
        by_id = dict(frame.join(found, "text_hash", "left").select("id", "component").collect())
        groups = {frozenset(i for i in range(24) if component[i] == c) for c in component[:24]}
        seen = {frozenset(i for i in range(24) if by_id[i] == c) if c is not None else frozenset([k])
                for k, c in ((k, by_id[k]) for k in range(24))}
        assert seen == groups


def test_removing_shuffle_files_is_set_only_while_a_step_is_written(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with pytest.raises(ValueError), shuffles_removed(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
        raise ValueError
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == before


def test_quality_rules_count_exactly(documents, rows, nothing):
    def counts(value):
        found = WORD.findall(value or "")
        grams = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
        covered = {k for i in range(len(found) - 4) if grams[tuple(found[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = Counter(line for line in (value or "").split("\n") if WORD.search(line))
        return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in value or ""),
                sum(n - 1 for n in lines.values()), len(covered))

    found = quality_rules.judge_documents(documents).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((row["document"]["doc_id"], *[row[name] for name in names]) for row in found) == Counter(
        (row[0], *counts(row[1])) for row in rows)
    kept = {row["document"]["doc_id"] for row in found if row["kept"]}
    assert kept == {None, *range(6, 30)}
    assert quality_rules.judge_documents(nothing).count() == 0


def test_boilerplate_lines_go_and_depleted_documents_with_them(spark):
    shared = text(1000, 12)
    rows = [(k, f"{shared}\n{text(k, 24)}", "a") for k in range(30)] + [(99, f"{shared}\nfew words", "a"),
                                                                       (100, f"{shared}\nfew words", "b")]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    verdicts = {row["document"]["doc_id"]: row["kept"] for row in judged.collect()}
    assert verdicts == {**{k: True for k in range(30)}, 99: False, 100: True}
    cleaned = {row["doc_id"]: row["text"] for row in quality_rules.remove_boilerplate(judged).collect()}
    assert cleaned == {**{k: text(k, 24) for k in range(30)}, 100: rows[-1][1]}


def test_mix_meets_targets(spark, nothing):
    rows = [(k, text(k, 20 + k % 50), [None, "b", "a", "c"][k % 4]) for k in range(2000)]
    rows.append((5000, None, "empty"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.plan_mix(documents).collect()
    targets, sizes, taken = {}, Counter(), Counter()
    for row in found:
        source = row["document"]["source"]
        targets[source] = row["target"]
        sizes[source] += row["size"]
        taken[source] += row["size"] * row["copies"]
        assert row["copies"] <= 2
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert targets["a"] == 2 * sizes["a"] and targets["empty"] == 0
    # Weights by name: a 5, b 2, c 1, empty 5, NULL 2; a is capped.
    assert targets["b"] == pytest.approx(2 * targets["c"]) == pytest.approx(targets[None])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 70
    assert mixing.mix_sources(documents).count() == sum(row["copies"] for row in found)
    assert mixing.mix_sources(documents).columns == documents.columns
    assert mixing.plan_mix(nothing).count() == 0


def test_language_scores_are_probabilities(documents, rows, nothing):
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    found = language_model.score_documents(documents, held_out).collect()
    tokens = [(row[0], (row[1] or "").encode().lower().split() + [None]) for row in rows]
    counts = Counter(word for doc_id, listed in tokens if doc_id is None or doc_id % 5 for word in listed)
    total, types = sum(counts.values()), len(counts)
    expected = sorted(((doc_id or -1, len(listed), sum(counts[w] > 0 for w in listed),
                        sum(np.log10((counts[w] + 1) / (total + types + 1)) for w in listed))
                       for doc_id, listed in tokens))
    for row, (doc_id, n, known, base) in zip(sorted(found, key=lambda r: (r["doc_id"] or -1, r["n_tokens"])), expected):
        assert (row["doc_id"] or -1, row["n_tokens"], row["n_known"], row["train_tokens"]) == (doc_id, n, known, total)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0
    assert language_model.score_documents(nothing, held_out).count() == 0


def test_symbol_probabilities_add_up_to_one(spark):
    sample = [text(k, 200).encode() for k in range(20)]
    vocabulary, seen = language_model.learn_vocabulary(
        spark.createDataFrame([(value.decode(),) for value in sample], "text string"))
    assert (seen == np.bincount(vocabulary.symbols(sample)[0], minlength=language_model.SYMBOLS)).all()
    model = language_model.fit_sample(sample, vocabulary, seen, passes=1)
    normalisers = model.log_normalisers()
    every = np.arange(language_model.SYMBOLS)
    first, second, target = model.params
    scores = (first[3] + second[5]) @ target.T - normalisers[3, 5]
    assert np.exp(scores[every]).sum() == pytest.approx(1, abs=1e-4)
