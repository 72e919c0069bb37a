"""Near-duplicate components against a brute-force comparison of all pairs."""

import random
import re

from fieldtally.llm.near_dedup import near_duplicates


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def _brute_force(rows, percent):
    sets = {i: _set(t) for i, t in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]))[::-1]
                component = {k: new if v == old else v for k, v in component.items()}
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def _made_up_texts():
    """Invented word lists with copies edited more and more, so that many pairs
    lie near the threshold."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([30, 120, 300]))
        for edits in range(12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.3 else base
    odd = [None, "", " \t\n", "one two", "One  TWO", "one two three", "É a b c d e", "é a b c d e", "x " * 5000, "x " * 7000]
    return list(enumerate(rng.sample(texts + odd, len(texts + odd)), start=3))


def test_matches_comparison_of_all_pairs(documents):
    rows = _made_up_texts()
    got = near_duplicates(documents(rows), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == _brute_force(rows, 85)
    assert len(got) == len(rows)


def test_large_groups_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr("fieldtally.llm.near_dedup.BLOCK_SHINGLES", 1000)
    rows = _made_up_texts()
    got = near_duplicates(documents(rows), percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == _brute_force(rows, 80)


def test_repeated_rows_missing_ids_and_empty_table(documents):
    text = "a b c d e f g"
    got = near_duplicates(documents([(2, text), (2, text), (None, text), (5, text.upper())])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (2, 2, True), (2, 2, True), (5, 2, False),
    ]
    assert near_duplicates(documents([])).collect() == []
