"""The language model against counts and probabilities in plain Python."""

import random
import re
import time
from collections import Counter, defaultdict
from math import log10
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F

from fieldtally.llm import katz


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "</s>"]


def _seen(counts):
    return np.array([0] + [sum(c == r for c in counts.values()) for r in range(1, 7)] + [0])


class _Plain:
    """The same model over dictionaries."""

    def __init__(self, texts):
        self.grams = [Counter() for _ in range(3)]
        for tokens in map(_tokens, texts):
            self.grams[0].update((t,) for t in tokens)
            for n in (1, 2):
                self.grams[n].update(zip(*(["<s>", *tokens][k:] for k in range(n + 1))))
        self.n = sum(self.grams[0].values())
        self.discounts = [katz.discounts(_seen(g)) for g in self.grams]
        self.followers = defaultdict(dict)
        for gram, c in [*self.grams[1].items(), *self.grams[2].items()]:
            self.followers[gram[:-1]][gram[-1]] = c
        self.known = {w: self.discounts[0][min(c, 6)] * c / (self.n + 1) for (w,), c in self.grams[0].items()}

    def after(self, history, word):
        """Probability of a word after up to two words."""
        if not history:
            return self.known.get(word) or 1 - sum(self.known.values())
        seen = self.followers[history]
        if not seen:
            return self.after(history[1:], word)
        chance = {w: self.discounts[len(history)][min(c, 6)] * c / (sum(seen.values()) + 1) for w, c in seen.items()}
        if word in chance:
            return chance[word]
        left = 1 - sum(self.after(history[1:], w) for w in chance)
        return (1 - sum(chance.values())) / left * self.after(history[1:], word)

    def score(self, tokens):
        line = ["<s>", *tokens]
        return sum(log10(self.after(tuple(line[max(0, i - 2) : i]), line[i])) for i in range(1, len(line)))


@pytest.fixture
def rows():
    """Invented texts over a skewed vocabulary."""
    rng = random.Random(8)
    texts = [" ".join(f"W{int(rng.paretovariate(0.9))}" for _ in range(rng.choice([1, 8, 30]))) for _ in range(120)]
    return list(enumerate([*texts, None, "", " ", "new words only", "w1 w1 new w1"]))


def test_matches_plain_counts_and_adds_up_to_one(documents, rows, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_BYTES", 500)
    got = katz.katz_scores(documents(rows).repartition(3), F.col("doc_id") % 5 == 3).collect()
    assert len(got) == len(rows)
    plain = _Plain([t for i, t in rows if i % 5 != 3])
    types = len(plain.known)
    for r in got:
        tokens = _tokens(rows[r.doc_id][1])
        known = [plain.grams[0][t,] for t in tokens]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 5 == 3, len(tokens), sum(c > 0 for c in known), plain.n)
        assert r.base_score == pytest.approx(sum(log10((c + 0.5) / (plain.n + 0.5 * (types + 1))) for c in known))
        assert r.score == pytest.approx(plain.score(tokens), rel=1e-9)
    for history in (("<s>",), ("w1",), ("w7",), ("new",), ("<s>", "w1"), ("w1", "w1"), ("w1", "w2"), ("w2", "new")):
        assert sum(plain.after(history, w) for w in [*plain.known, "unknown"]) == pytest.approx(1)


def test_repeated_rows_missing_ids_and_nothing_to_learn(documents):
    docs = documents([(1, "a b"), (1, "a b"), (None, "a b"), (2, "x " * 60000)])
    got = katz.katz_scores(docs, F.col("doc_id") == 2).collect()
    assert sorted((r.doc_id or 0, r.train_tokens) for r in got) == [(0, 9), (1, 9), (1, 9), (2, 9)]
    none = katz.katz_scores(docs, F.lit(True)).collect()
    assert {(r.n_known, r.train_tokens) for r in none} == {(0, 0)}
    assert katz.katz_scores(documents([]), F.lit(False)).collect() == []


def test_finished_exchanges_leave_no_shuffle_files(documents, rows):
    local = Path(SparkFiles.getRootDirectory()).parent.parent

    def shuffles():
        return {f.name.split("_")[1] for f in local.glob("blockmgr-*/*/shuffle_*.data") if f.stat().st_mtime >= began}

    began = time.time()
    scores = katz.katz_scores(documents(rows), F.col("doc_id") % 5 == 3)
    until = time.time() + 10
    # Spark deletes them in the background; the sum of the text sizes may leave one small shuffle.
    while len(shuffles()) > 1 and time.time() < until:
        time.sleep(0.2)
    assert len(shuffles()) <= 1
    assert scores.count() == len(rows)
