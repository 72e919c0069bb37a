"""Source mixing: targets against repeated resharing, words near each target."""

import pytest
from pyspark.sql import functions as F

from fieldtally.llm.mixing import mix_sources, take_mix


def _targets(sizes, weights=(3, 1, 2), share=1.5):
    """Reshare the excess by weight until no target is above twice its source."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), share * sum(sizes.values())
    while left > 1e-9 and (free := [s for s in order if target[s] < 2 * sizes[s]]):
        part = left / sum(weight[s] for s in free)
        left = 0.0
        for s in free:
            target[s] += part * weight[s]
            left += max(0.0, target[s] - 2 * sizes[s])
            target[s] = min(target[s], 2.0 * sizes[s])
    return target


def test_words_taken_come_near_each_target(spark):
    counts = {"b": 40, "a": 900, "Z": 300, "é": 200, None: 150, "tiny": 1, "blank": 5}
    rows = []
    for source, n in counts.items():
        start = len(rows)
        rows += [(start + k, " w" * (0 if source == "blank" else 1 + k % 9), source) for k in range(n)]
    rows.append((len(rows), None, "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    words = [len((t or "").split()) for _, t, _ in rows]
    sizes = {}
    for (_, _, source), n in zip(rows, words, strict=True):
        sizes[source] = sizes.get(source, 0) + n
    targets, taken = _targets(sizes), dict.fromkeys(sizes, 0)
    for r in got:
        source = rows[r.doc_id][2]
        assert r["size"] == words[r.doc_id] and r.taken <= 2 * r["size"] and r.taken == r.copies * r["size"]
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        taken[source] += r.taken
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= 9
    again = mix_sources(docs.repartition(3)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in got}


def test_larger_budget_keeps_what_a_smaller_one_takes(documents):
    docs = documents([(i, "w " * (i % 5)) for i in range(300)] + [(7, "repeated id"), (None, "no id")])
    small = {r.doc_id for r in mix_sources(docs, share=0.3).collect() if r.copies}
    assert 0 < len(small) < 200
    assert small <= {r.doc_id for r in mix_sources(docs, share=0.5).collect() if r.copies}


def test_empty_table(documents):
    assert mix_sources(documents([])).collect() == []


def test_taken_documents_keep_their_columns(documents):
    docs = documents([(i, "w " * (i % 5)) for i in range(200)] + [(None, "no id")])
    expected = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    taken = take_mix(docs)
    assert taken.columns == docs.columns
    rows = [r.doc_id for r in taken.collect()]
    assert {i: rows.count(i) for i in expected} == expected


def test_documents_without_words_are_taken_as_often_as_others(documents):
    """One source at its cap of twice its size, half of whose texts are empty."""
    rows = [(i, "a b c" if i % 2 else " ") for i in range(60)]
    docs = documents(rows).withColumn("source", F.when(F.col("doc_id") < 20, "small").otherwise("other"))
    copies = {r.copies for r in mix_sources(docs, weights=(1, 9), share=1.5).where("source_size = 30").collect()}
    assert copies == {2}
