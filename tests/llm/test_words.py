"""Word bounds and hashes against regular expressions."""

import re

import numpy as np
import pyarrow as pa

from fieldtally.llm import words as w

# Invented texts with separators of every kind, none at text borders, and long words.
TEXTS = ["a b", "c", None, "", " ", "A\tb\x0bC\n", "É é x  y", "q" * 100 + " " + "q" * 101, "end", "x\x00 x", "12345678 123456789 12345678x"]


def _expected(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_match_regular_expressions():
    for separators, pattern in (
        (w.SPACES, r"[^\x20\x09-\x0D]+"),
        (w.NOT_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        got = w.words_of(pa.array(TEXTS).slice(0), separators)
        expected = [_expected(t, pattern) for t in TEXTS]
        assert got.counts().tolist() == [len(x) for x in expected]
        flat = sum(expected, [])
        assert [bytes(got.data[a:b]).decode() for a, b in zip(got.starts, got.ends, strict=True)] == flat
        assert len(set(got.hashes.tolist())) == len(set(flat))
        part = w.words_of(pa.array(TEXTS).slice(3, 5), separators)
        assert part.hashes.tolist() == got.hashes[got.first[3] : got.first[8]].tolist()


def test_runs_stay_inside_their_text():
    got = w.words_of(pa.array(["a b c", "a b", "b c"]))
    runs, whole = w.runs_of(got.hashes, 2), w.whole_runs(got, 2)
    assert whole.tolist() == [True, True, False, True, False, True]
    assert runs[0] == runs[3] and runs[1] == runs[5] and runs[0] != runs[1]


def test_blocks_keep_every_row():
    batch = pa.record_batch({"text": ["x" * n for n in (1, 500, 2000, 0, 3, 900, 200)] + [None]})
    parts = list(w.blocks(iter([batch, batch.slice(0, 0)]), "text", 1000))
    assert pa.Table.from_batches(parts).equals(pa.table(batch)) and len(parts) == 4
    assert np.all([p.num_rows for p in parts])
