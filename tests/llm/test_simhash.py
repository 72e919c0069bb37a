"""SimHash components against a comparison of all pairs of fingerprints."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from fieldtally.llm import simhash as sh


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _brute_force(rows):
    prints = {i: _fingerprint(t) for i, t in rows}
    component = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and component[a] != component[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                new, old = sorted((component[a], component[b]))
                component = {k: new if v == old else v for k, v in component.items()}
    return {i: (f"{prints[i]:016x}", component[i]) for i in prints}


def _made_up_texts():
    """Invented word lists, each with copies that drift further and further."""
    rng = random.Random(7)
    vocabulary = [f"W{i}ü" for i in range(300)]
    texts = []
    for _ in range(15):
        words = rng.choices(vocabulary, k=rng.choice([60, 300, 900]))
        for _ in range(14):
            texts.append(rng.choice([" ", "\n", " \t "]).join(words))
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    odd = [None, "", " \n ", "one", "One ", "one two three", "a b c d", "A  b\vc d", "x " * 3000, "x " * 90, "longword" * 9000]
    return list(enumerate(rng.sample(texts + odd, len(texts + odd)), start=5))


def test_matches_comparison_of_all_pairs(documents):
    rows = _made_up_texts()
    got = sh.simhash_components(documents(rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == _brute_force(rows)
    assert len(got) == len(rows)


def test_shards_of_several_trees(documents, monkeypatch):
    monkeypatch.setattr(sh, "TREE_SIZE", 3)
    monkeypatch.setattr(sh, "TASK_ROWS", 50)
    rows = _made_up_texts()
    got = sh.simhash_components(documents(rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == _brute_force(rows)


def test_trees_find_every_neighbour(monkeypatch):
    monkeypatch.setattr(sh, "_STEPS", 1000)
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(0, 1 << 12, 700).astype(np.uint64))
    groups = rng.integers(0, 4, len(values))
    queries, asked = values[::3], np.append(groups[::3][:-1], 9)
    found = {(a, b) for one, other in sh.BkTrees(values, groups).search(queries, asked, 2) for a, b in zip(one, other)}
    assert found == {
        (a, b)
        for a in range(len(queries))
        for b in range(len(values))
        if asked[a] == groups[b] and int(queries[a] ^ values[b]).bit_count() <= 2
    }


def test_repeated_rows_missing_ids_and_empty_table(documents):
    text = "a b c d e f g"
    got = sh.simhash_components(documents([(8, text), (8, text), (None, text), (9, text.upper())])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (8, 8), (8, 8), (9, 8)]
    assert sh.simhash_components(documents([])).collect() == []
