"""Benchmark passages against a plain search over word lists."""

import hashlib
import random
import re

import pytest

from fieldtally.llm import decontamination as dc


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        own = _words(item)
        n = min(10, len(own))
        for i in range(len(own) - n + 1) if own else []:
            for at in range(len(words) - n + 1):
                if words[at : at + n] == own[i : i + n]:
                    hit.update(range(at, at + n))
                    names.add(name)
    return len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


@pytest.fixture
def tables(spark, documents):
    """Invented documents over few words, so that passages overlap and repeat."""
    rng = random.Random(4)
    items = [(f"q{k}", " ".join(rng.choices("abcdefgh", k=rng.choice([3, 9, 10, 11, 25])))) for k in range(12)]
    items += [("q2", "another, text with the same id"), ("blank", " - "), ("none", None), ("É1", "é È. x")]
    rows = []
    for i in range(150):
        words = rng.choices("abcdefgh", k=rng.choice([0, 5, 40]))
        for _ in range(rng.choice([0, 1, 2])):
            own = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(len(own) + 1)
            words[rng.randrange(len(words) + 1) : 0] = own[cut // 2 :]
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(words).upper()))
    rows += [(900, None), (901, ""), (902, "x " * 60000 + items[4][1]), (903, "é È x")]
    return rows, items, documents(rows), spark.createDataFrame(items, "item_id string, text string")


@pytest.mark.parametrize("block_items", [10000, 4])
def test_matches_plain_search(tables, monkeypatch, block_items):
    rows, items, docs, benchmark = tables
    monkeypatch.setattr(dc.search_index, "__defaults__", (10, None, block_items))
    got = {r.doc_id: tuple(r)[1:] for r in dc.contamination(docs.repartition(3), benchmark).collect()}
    assert got == {i: _expected(t, items) for i, t in rows}


def test_near_matches_allow_other_order_and_words_between(spark, documents):
    docs = documents([(1, "x red small fox y"), (2, "fox a b small red"), (3, "fox a b c small red"), (4, "red small"), (5, "fox")])
    benchmark = spark.createDataFrame([("i", "small red fox")], "item_id string, text string")
    got = dc.search_index(dc.token_index(docs), benchmark, slack=2).collect()
    spans = {r.doc_id: [(m.start, m.end) for m in r.matches] for r in got}
    assert spans == {1: [(1, 4)], 2: [(0, 5)], 3: [], 4: [], 5: []}


def test_empty_tables_and_rows_without_id(spark, documents):
    benchmark = spark.createDataFrame([("i", "one two")], "item_id string, text string")
    assert dc.contamination(documents([]), benchmark).collect() == []
    docs = documents([(None, "one two"), (None, "one two"), (7, "one"), (7, "one two")])
    assert sorted(r.n_hit for r in dc.contamination(docs, benchmark).collect()) == [0, 2, 2, 2]
    assert [r.contaminated for r in dc.contamination(docs, benchmark.limit(0)).collect()] == [False] * 4
