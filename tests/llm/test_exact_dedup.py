"""Exact duplicates against groups built in plain Python; coded hashes as an exact round trip."""

import hashlib
import random
import re

import numpy as np

from fieldtally.llm import exact_dedup as ed
from fieldtally.llm.exchange import golomb_decode, golomb_encode


def test_golomb_codes_are_an_exact_round_trip():
    rng = np.random.default_rng(1)
    for n, top in ((0, 10), (1, 1), (1, 1 << 48), (5, 6), (1000, 1001), (3000, 1 << 48)):
        values = np.unique(rng.integers(0, top, n))
        code = golomb_encode(values)
        assert golomb_decode(code).tolist() == values.tolist()
    assert len(code) < 3000 * 5.2


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _check(rows, got):
    groups = {}
    for i, t in rows:
        groups.setdefault(_lower(t), []).append(i)
    assert len(got) == len(rows)
    by_text = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_text[r.text_sha256]
        keep = max((i for i in ids if i is not None), default=None)
        assert r.doc_id in ids and (r.keep_id, r.group_size, r.kept) == (keep, len(ids), r.doc_id == keep)


def test_matches_groups_of_equal_texts(documents):
    rng = random.Random(2)
    texts = [None, "", "Abc", "aBC", "É", "é", "x" * 50000, "X" * 50000, " a", "a "]
    texts += [f"text {rng.randrange(300)}" for _ in range(500)] + ["hot"] * 400
    rows = list(enumerate(rng.sample(texts, len(texts)))) + [(None, "HOT"), (None, "only here"), (4, "one more")]
    _check(rows, ed.exact_duplicates(documents(rows).repartition(7)).collect())


def test_shared_hashes_join_nothing(documents, monkeypatch):
    monkeypatch.setattr(ed, "HASH_BITS", 5)
    rows = [(i, f"text {i % 150}") for i in range(200)]
    _check(rows, ed.exact_duplicates(documents(rows).repartition(4)).collect())


def test_empty_table(documents):
    assert ed.exact_duplicates(documents([])).collect() == []
