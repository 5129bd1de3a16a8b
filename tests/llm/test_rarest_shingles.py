"""Which shingles bring texts together in the Jaccard join."""

from epiframe.llm.jaccard_join import _rarest_shingles


def test_a_passage_that_all_texts_quote_joins_none_of_them(spark):
    quoted = list(range(10))
    sets = [(1, 40, quoted + list(range(100, 130))), (2, 40, quoted + list(range(100, 130))),
            (3, 40, quoted + list(range(200, 230))), (4, 40, quoted + list(range(200, 230))),
            (5, 40, quoted + list(range(300, 330)))]          # its own shingles are nobody else's
    able = spark.createDataFrame(sets, "text_hash long, size long, shared array<long>")
    found = {}
    for row in _rarest_shingles(able, 75).collect():
        found.setdefault(row.text_hash, set()).add(row.shingle)
    # 40 shared shingles, of which a similar text has 30: one of any 11 is among them.
    assert found == {1: set(range(100, 111)), 2: set(range(100, 111)),
                     3: set(range(200, 211)), 4: set(range(200, 211))}
