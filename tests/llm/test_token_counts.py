"""Token counts against the tokenizer libraries on whole texts."""

import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fieldtally.llm import token_counts as tc

# Invented texts: blanks in runs and at both ends, the tokenizer's own mark for
# a blank, special strings, other scripts and texts longer than one piece.
TEXTS = [
    None, "", " ", "   ", "a", " a ", "▁ ▁a b▁ c", "<s> a </s> <unk>", "naïve café 東京 🙂\x00 x",
    "one  two   three\n\n four \t five " * 40, "ab " * 9000, "x" * 40000, " " * 3000, "▁ " * 500, "é " * 300 + " ",
]


@pytest.fixture
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("piece", [1, 7, 50, 1 << 14])
def test_pieces_have_the_tokens_of_the_whole(folder, piece):
    encoder = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    for text in filter(None, TEXTS):
        assert sum((encoder.encode(p) for p in tc.pieces_of(text, piece)), []) == encoder.encode(text)


def test_counts_of_both_kinds_of_tokenizer(documents, folder):
    rows = list(enumerate(TEXTS))
    encoder = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    got = {r.doc_id: r for r in tc.token_counts(documents(rows), f"{folder}/piece_bpe_32k.model").collect()}
    for i, text in rows:
        n = len(encoder.encode(text or ""))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 4096)
    other = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    got = {r.doc_id: r.n_tokens for r in tc.token_counts(documents(rows), f"{folder}/byte_bpe_50k.json").collect()}
    assert got == {i: len(other.encode(t or "", add_special_tokens=False).ids) for i, t in rows}


def test_empty_table(documents, folder):
    assert tc.token_counts(documents([]), f"{folder}/piece_bpe_32k.model").collect() == []
