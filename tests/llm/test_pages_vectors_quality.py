"""Main text, embedding links and the quality network."""

import random

import numpy as np
import pytest

from epiframe.llm import embedding_links, quality_net
from tests.llm.corpora import text, words


@pytest.mark.parametrize("block", [2048, 40])
def test_embedding_links_match_all_pairs(spark, block):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 32))
    vectors = [centres[k % 60] * (1 + k % 3) + rng.normal(size=32) * 0.12 for k in range(400)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(400, rows[0][1]), (401, rows[0][1]), (402, None), (403, [0.0] * 32), (404, [None] * 32),
             (405, [float("nan")] * 32), (406, []), (407, [1.0, 0.0]), (408, [2.0, 0.0]), (409, [float("inf")] * 32)]
    found = {row["vec_id"]: row for row in embedding_links.link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=block).collect()}
    usable = rows[:402]
    units = np.array([v for _, v in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= 0.95
    assert [found[k]["n_links"] for k in range(402)] == (close.sum(axis=1) - 1).tolist()
    component = np.arange(402)
    for _ in range(50):
        component = np.array([component[row].min() for row in close])
    assert [found[k]["component_id"] for k in range(402)] == component.tolist()
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in (402, 403, 404, 405, 406, 409))
    assert found[408]["component_id"] == 407
    nothing = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert embedding_links.link_embeddings(nothing).count() == 0


def test_quality_network_tells_held_out_junk(spark):
    rng = random.Random(4)
    junk = lambda k: " ".join(w + rng.choice(["%%%", "$$$", "###"]) for w in words(k, 60))
    stutter = lambda k: " ".join(w for word in words(k, 6) for w in [word] * 10)
    texts = [text(k, 60) if k % 2 else (junk if k % 4 else stutter)(k) for k in range(800)]
    labels = np.array([k % 2 for k in range(800)], np.float32)
    net = quality_net.fit(texts[:600], labels[:600], np.ones(600, np.float32), epochs=8)
    scores = net.probability(quality_net.pool(net, texts[600:]))
    assert ((scores >= 0.5) == labels[600:]).mean() > 0.95
    # Junk far behind the first bytes of a long text still counts.
    long = text(1, 60_000) + "\n" + junk(2)
    assert quality_net.pool(net, [long]).max() >= quality_net.pool(net, [junk(2)]).max() * 0.5
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y")], "doc_id long, text string, score string")
    found = quality_net.score_quality(rows, net).collect()
    assert found[0]["score"] == found[1]["score"] and 0 <= found[0]["score"] <= 1
    assert found[0]["document"]["score"] == "x"


def test_pooling_is_a_plain_convolution_of_each_text():
    rng = np.random.default_rng(3)
    q = quality_net
    inputs = q.CHUNK * q.DIMS + len(q.LAGS)
    net = q.QualityNet(*(rng.normal(size=shape).astype(np.float32) for shape in (
        (256, q.DIMS), (inputs, q.FILTERS), q.FILTERS, q.FILTERS)), 0.1)

    def plain(value):
        data = value.encode() + bytes(24)
        best = np.zeros(q.FILTERS)
        for at in range(0, len(value.encode()) // 8 * 8 + 9, 8):
            chunk = range(at, at + 16)
            repeats = [sum(i >= lag and data[i] == data[i - lag] != 0 for i in chunk) / 16 for lag in q.LAGS]
            seen = np.concatenate([net.embedding[data[i]] for i in chunk] + [repeats])
            best = np.maximum(best, seen @ net.filters + net.bias)
        return best

    texts = ["", "a", "same same same same same", text(1, 50), "é語" * 9, "x" * 8, "y" * 15, "y" * 16, "tail xx"]
    expected = np.array([plain(value) for value in texts])
    assert np.allclose(quality_net.pool(net, texts), expected, atol=1e-4)
    assert np.allclose(quality_net.pool(net, texts[::-1])[::-1], expected, atol=1e-4)
    assert np.allclose(quality_net._winning_chunks(net, texts)[0], expected, atol=1e-4)


def test_without_labels_every_text_scores_a_half(spark):
    documents = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality long")
    for table in (documents, documents.limit(0)):
        net = quality_net.train_quality_net(table, labels)
        assert all(row["score"] == 0.5 for row in quality_net.score_quality(table, net).collect())
