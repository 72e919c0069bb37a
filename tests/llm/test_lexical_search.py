"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from fieldtally.llm import lexical_search as ls


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _brute_force(docs, items, top):
    held = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in held)
    n_terms = sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        ranked = []
        for doc, c in held:
            m = 25 + 75 * c.total() * n_docs // n_terms if n_terms else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in _terms(text)
                if c[t]
            )
            if score > 0 and doc is not None:
                ranked.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:top], start=1)}
    return out


def _made_up_texts():
    """Invented words of very different frequency, with queries cut from texts."""
    rng = random.Random(8)
    vocabulary = [f"wörd{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.choice([3, 30, 300]))) for _ in range(600)]
    texts += [texts[5]] * 15 + [None, "", " .,", "A-b_c", "a B,c", "e " * 9000, "wörd1" * 4000]
    items = [" ".join(t.split()[3:25]) for t in texts[:40]] + ["a b c a", "", None, "unseen", "Wörd0 wörd0 wörd1"]
    return list(enumerate(texts, start=2)), list(enumerate(items))


@pytest.mark.parametrize(("bucket", "block", "top"), [(1024, 200_000, 10), (16, 100, 10), (7, 300, 3)])
def test_matches_scores_of_all_documents(documents, monkeypatch, bucket, block, top):
    monkeypatch.setattr(ls, "BUCKET", bucket)
    monkeypatch.setattr(ls, "BLOCK_TERMS", block)
    docs, items = _made_up_texts()
    docs += [(None, "wörd7 wörd8")]
    table = documents(docs).repartition(3)
    queries = table.sparkSession.createDataFrame([*items, items[0]], "item_id long, text string")
    got = ls.best_documents(table, queries, top).collect()
    assert {tuple(r) for r in got} == _brute_force(docs, items, top)
    assert len(got) == len({(r.item_id, r["rank"]) for r in got})


def test_empty_tables(documents):
    docs = documents([(1, "a b")])
    items = docs.select(docs.doc_id.alias("item_id"), "text")
    assert ls.best_documents(documents([]), items).collect() == []
    assert ls.best_documents(docs, items.limit(0)).collect() == []
