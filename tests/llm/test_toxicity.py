"""Toxic spans: exact marginals on short chains, held-out accuracy and odd rows."""

import random
from itertools import product

import numpy as np
import pytest

from fieldtally.llm.toxicity import marginals, toxicity


def test_marginals_match_a_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    scores, moves, bounds = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([0, 4, 5, 9])
    got, expected_moves = marginals(scores, bounds, moves)
    counted = np.zeros((2, 2))
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        total, chance, moved = 0.0, np.zeros(high - low), np.zeros((2, 2))
        for labels in product((0, 1), repeat=high - low):
            pairs = list(zip(labels[:-1], labels[1:], strict=True))
            weight = np.exp(np.dot(labels, scores[low:high]) + sum(moves[p] for p in pairs))
            total, chance = total + weight, chance + weight * np.array(labels)
            for p in pairs:
                moved[p] += weight
        assert got[low:high] == pytest.approx(chance / total)
        counted += moved / total
    assert expected_moves == pytest.approx(counted)


@pytest.fixture
def rows():
    """Invented texts; the made-up insults are all that tells toxic ones apart."""
    rng = random.Random(6)
    out = []
    for i in range(600):
        words = [f"word{int(rng.paretovariate(0.6)) % 3000}" for _ in range(rng.choice([4, 40, 200]))]
        toxic = int(i % 6 == 0)
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(["blorkus", "Zonkface", "gruntlump"]) + rng.choice(["", ",", "ed", "ö"])
        out.append((i, ". ".join(" ".join(words[k : k + 12]) for k in range(0, len(words), 12)), toxic))
    return out


def test_held_out_documents_and_offsets(spark, rows):
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows[:450]], "doc_id long, toxic int")
    got = toxicity(spark.createDataFrame(rows, "doc_id long, text string, score int"), labels).collect()
    assert len(got) == 600
    for r in got[450:]:
        text, toxic = rows[r.doc_id][1:]
        assert (r.score >= 0.3) == bool(toxic)
        found = [text[s.start : s.end].lower() for s in r.spans]
        assert bool(found) == bool(toxic) and all(any(w in f for w in ("blork", "zonk", "grunt")) for f in found)


def test_odd_rows_and_missing_labels(spark, documents, rows):
    labels = [(i, toxic) for i, _, toxic in rows[:300]] + [(None, 1), (900, None), (901, 1), (0, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    odd = [(1001, None), (1002, ""), (1003, " . \n"), (None, "word1"), (1004, "blorkus " * 60000), (1004, "é")]
    docs = documents([(i, text) for i, text, _ in rows[:300]] + odd)
    got = [r for r in toxicity(docs, labels).collect() if r.doc_id is None or r.doc_id > 1000]
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.spans} == {1004} and sum(r.score >= 0.3 for r in got) == 1
    none = toxicity(docs, labels.limit(0)).collect()
    assert len(none) == 306 and not any(r.spans for r in none)
    assert toxicity(documents([]), labels).collect() == []
