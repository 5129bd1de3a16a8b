"""Fill-in-the-middle texts against a plain statement of the rule."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from epiframe.llm import infilling
from tests.llm.corpora import SCHEMA, odd_documents, text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, value, rate=50, suffix_first_rate=80):
    value = value or ""
    found = TOKEN.findall(value)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(draw % (len(found) + 1) for draw in draws[:2])
    if not value or re.search("<[PSM]>", value) or draws[2] % 100 >= rate:
        return len(found), "plain", None, None, value
    prefix, middle, suffix = ("".join(part) for part in (found[:a], found[a:b], found[b:]))
    if draws[3] % 100 < suffix_first_rate:
        return len(found), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(found), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_rows():
    rng = random.Random(3)
    letters = "ab \t\n\x0b\x0c\r\x08\x0e\x1f!\x7f\x85\xa0é語😀<PSM>"
    rows = odd_documents()
    rows += [(k, "".join(rng.choices(letters, k=rng.randint(0, 40))), "s", "x", 7, "no") for k in range(100, 400)]
    rows += [(k, value, "s", "x", 7, "no") for k, value in enumerate(
        [" lead", "trail ", "a<P>b", "<S>", "a<M>", "a<P", "P> x", "\n", "語" * 9, "x", "<<S", text(5, 40_000)], 400)]
    return rows


@pytest.mark.parametrize("rate, suffix_first_rate", [(50, 80), (100, 50), (0, 0)])
def test_rearranged_texts(spark, rate, suffix_first_rate):
    rows = odd_rows()
    documents = spark.createDataFrame(rows, SCHEMA)
    made = infilling.add_infilling(documents, 42, rate, suffix_first_rate)
    found = made.withColumn("restored", infilling.restored_text()).collect()
    assert sorted(map(str, (tuple(row)[1:6] for row in found))) == sorted(
        str(expected(row[0], row[1], rate, suffix_first_rate)) for row in rows)
    assert all(row["restored"] == (row["document"]["text"] or "") for row in found)


def test_slices_of_a_batch_do_not_show(monkeypatch):
    texts = pa.array([row[1] or "" for row in odd_rows()])[3:]
    draws = np.random.default_rng(1).integers(0, 1 << 32, (len(texts), 4))
    whole = infilling.rearrange(texts, draws, 100, 50)
    monkeypatch.setattr(infilling, "SLICE", 50)
    assert infilling.rearrange(texts, draws, 100, 50).equals(whole)


def test_no_rows_give_no_rows(spark):
    assert infilling.add_infilling(spark.createDataFrame([], SCHEMA)).collect() == []


def test_marks_are_counted_and_found():
    rng = np.random.default_rng(2)
    data = rng.choice(np.frombuffer(b" \n\x08\x0e\xffab\x80", np.uint8), 1000)
    ends = np.array([0, 7, 7, 64, 999, 1000])
    tokens, characters = infilling.mark_texts(data, ends)
    space = np.isin(data, list(b"\x20\x09\x0a\x0b\x0c\x0d"))
    is_end = np.append(~space[:-1] & space[1:], True)
    is_end[[6, 63, 998]] = True
    places = np.arange(1001)
    assert (tokens.rank(places) == np.append(0, np.cumsum(is_end))).all()
    assert (tokens.select(np.arange(1, is_end.sum() + 1)) == np.flatnonzero(is_end) + 1).all()
    assert (characters.rank(places) == np.append(0, np.cumsum((data & 0xC0) != 0x80))).all()
