"""Repeated passages against a plain search for every window."""

import random
import re
from hashlib import sha256

import pytest

from fieldtally.llm import substring_dedup as sd


def _expected(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone.update(range(at, at + 20) if window in seen else ())
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), sha256(kept.encode()).hexdigest(), kept)
    return out


@pytest.mark.parametrize("group", [1 << 21, 10])
def test_matches_search_for_every_window(documents, monkeypatch, group):
    monkeypatch.setattr(sd, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(sd, "BLOCK_BYTES", 3000)
    rng = random.Random(9)
    shared = [" ".join(rng.choices("aAbcé", k=n)) for n in (19, 20, 21, 60)]
    texts = [None, "", "a", "x " * 20, "x " * 21, "x " * 3000]
    for _ in range(150):
        own = [" ".join(f"u{rng.randrange(400)}" for _ in range(rng.choice([0, 3, 40]))) for _ in range(3)]
        texts.append(rng.choice([" ", "\n\n", "\t"]).join(own[:1] + rng.sample(shared, rng.choice([0, 1, 2])) + own[1:]))
    texts += texts[10:20]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    got = sd.without_repeats(documents(rows).repartition(4)).collect()
    assert len(got) == len(rows) and {r.doc_id: tuple(r)[1:] for r in got} == _expected(rows)


def test_repeated_rows_missing_ids_and_empty_table(documents):
    text = " ".join(map(str, range(25)))
    got = sd.without_repeats(documents([(3, text), (3, text), (None, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (3, 25), (3, 25)]
    assert sd.without_repeats(documents([])).collect() == []
