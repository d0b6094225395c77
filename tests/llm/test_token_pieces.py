"""Texts encoded part by part get the ids that the libraries give them as a whole."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fxledger.llm import token_files, tokenization
from fxledger.llm.jobs import tokenizer_file

# Invented text: what may be cut in the wrong place, next to ordinary letters.
PARTS = [*"aBéя1½²-_.語ª×😀 \n\t\xa0\x1c\u0301", "  ", "'s", "'ll", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(PARTS)).map("".join)

TOKENIZER_JSON = Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
WHOLE = Tokenizer.from_str(TOKENIZER_JSON)
WHOLE.encode_special_tokens = True


@settings(deadline=None, max_examples=60)
@given(st.lists(TEXTS))
def test_pieces_of_token_files(texts):
    fresh = token_files.PieceMemo(token_files.joined_encoder(WHOLE))
    for memo in (fresh, token_files._memo(TOKENIZER_JSON)):
        ids = [np.frombuffer(i, "<u4").tolist() for i in memo.encode_texts(texts)]
        assert ids == [WHOLE.encode(t, add_special_tokens=False).ids for t in texts]


@given(st.lists(st.none() | TEXTS))
def test_groups_hold_every_text_once(texts):
    groups = list(token_files.in_groups(texts))
    assert [t for g in groups for t in texts[g]] == texts


def rank_encoding():
    return tokenization.encoding(tokenization.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


@pytest.mark.parametrize("unit", [" ", "\n", " \n\t\u3000", "x", "語", "&", "7"])
def test_two_million_equal_characters(unit):
    bpe, run = rank_encoding(), unit * (2_000_000 // len(unit))
    for text in (run, f"word{run}word", f"{run} \n&{run}"):
        ids = np.frombuffer(tokenization.encode_text(bpe, text), "<u4").tolist()
        assert bpe.decode(ids) == text


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_runs_of_blanks(text):
    bpe, short = rank_encoding(), tokenization.BLANK_RUN
    tokenization.BLANK_RUN = re.compile(short.pattern.replace(str(tokenization.LONG_BLANKS), "2"))
    try:
        ids = np.frombuffer(tokenization.encode_text(bpe, text), "<u4").tolist()
    finally:
        tokenization.BLANK_RUN = short
    assert ids == bpe.encode_ordinary(text)


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_parts_of_long_texts(text):
    bpe = rank_encoding()
    short_parts = re.compile(tokenization.SAFE_PART.pattern.replace(str(tokenization.LONG_TEXT), "3"))
    parts = short_parts.findall(text)
    assert "".join(parts) == text
    assert [i for part in parts for i in bpe.encode_ordinary(part)] == bpe.encode_ordinary(text)
