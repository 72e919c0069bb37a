"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldtally.llm import collocations as co


def _brute_force(rows, top, min_count, percent=80):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        f = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                f.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = {}
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= min_count}
        dropped = {
            p[i:j]
            for p in candidates
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * f[p] >= percent * f[p[i:j]]
        }
        scored = []
        for p in candidates - dropped:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], start=1):
            out[lang, rank] = (phrase.decode(), -a, left, right, sizes[lang], -score)
    return out


def _made_up_texts():
    """Invented texts: words of very different frequency, set phrases, some
    always after the same word, and punctuation between words."""
    rng = random.Random(4)
    texts = []
    for lang in ("en", "de", None):
        vocabulary = [f"{lang}{i}é" for i in range(60)]
        weights = [1 / (i + 1) for i in range(60)]
        phrases = [[rng.choice(vocabulary) for _ in range(rng.choice([2, 3, 4, 5]))] for _ in range(25)]
        for _ in range(120):
            words = []
            while len(words) < 120:
                words += rng.choice(phrases) if rng.random() < 0.3 else rng.choices(vocabulary, weights)
            texts.append((lang, "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "\x0b"]) for w in words)))
    return texts + [("en", None), ("en", ""), ("xx", " ,. "), ("fr", "Ab aB " * 40), ("en", "a a a " * 50), ("", "b c " * 30)]


@pytest.mark.parametrize(("top", "widen"), [(2000, 8), (20, 1), (5, 3), (60, 2)])
def test_matches_counts_of_every_phrase(documents, monkeypatch, top, widen):
    monkeypatch.setattr(co, "WIDEN", widen)
    rows = _made_up_texts()
    docs = documents([(i, t) for i, (_, t) in enumerate(rows)]).drop("lang")
    langs = docs.sparkSession.createDataFrame([(i, x) for i, (x, _) in enumerate(rows)], "doc_id long, lang string")
    got = co.collocations(docs.join(langs, "doc_id"), top=top, min_count=10).collect()
    found = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got}
    assert found == _brute_force(rows, top, 10)


def test_words_written_like_languages(documents):
    # Invented texts: "de" in fr and "fr" in de, and each language's name in its own texts.
    rows = [("fr", "vin de table " * 12), ("de", "wein fr alle " * 15), ("de", "de facto " * 11), ("fr", "fr info " * 13)]
    docs = documents(list(enumerate(t for _, t in rows))).drop("lang")
    langs = docs.sparkSession.createDataFrame([(i, x) for i, (x, _) in enumerate(rows)], "doc_id long, lang string")
    got = co.collocations(docs.join(langs, "doc_id"), min_count=10).collect()
    found = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got}
    assert len(got) == len(found) and found == _brute_force(rows, 2000, 10)


def test_scores_beyond_64_bits(spark):
    row = spark.range(1).select(
        co.collocation_score(F.lit(1 << 62), F.lit((1 << 62) + 7), F.lit((1 << 63) - 1)).alias("score")
    )
    assert row.first().score == 2000000 * (1 << 62) // ((1 << 62) + 7 + (1 << 63) - 1)


def test_empty_table(documents):
    assert co.collocations(documents([])).collect() == []
