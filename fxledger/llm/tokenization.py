"""Byte-level BPE: encoding whole texts with a local rank file, and decoding ids to raw bytes."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Every character with the Unicode property White_Space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No match of the split pattern runs from a visible character into white space,
# so a long text may be cut there: white space stays with what follows.
LONG_TEXT = 100_000
SAFE_PART = re.compile(rf"[\s\S]{{{LONG_TEXT}}}[{WHITE}]*[^{WHITE}]*|[\s\S]+")
# The library's pattern search runs out of stack in a very long run of white space.
# Such a run is one match: all of it at the end of a text, all but its last character before others.
LONG_BLANKS = 10_000
BLANK_RUN = re.compile(rf"[{WHITE}]{{{LONG_BLANKS},}}")


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank on each line."""
    return Path(path).read_bytes()


@lru_cache(maxsize=2)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, kept for the life of the process."""
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines()) if t}
    return tiktoken.Encoding(
        "local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pieces(text: str) -> Iterator[tuple[str, bool]]:
    """``text`` in parts that get the same ids alone, each with whether it is one match of the pattern."""
    at = 0
    for run in BLANK_RUN.finditer(text):
        yield from ((part, False) for part in SAFE_PART.findall(text[at:run.start()]))
        at = run.end() if run.end() == len(text) else run.end() - 1
        yield text[run.start():at], True
    yield from ((part, False) for part in SAFE_PART.findall(text[at:]))


def encode_text(bpe: tiktoken.Encoding, text: str | None) -> bytes:
    """All ids of ``text`` in order, long texts part by part; none for null."""
    ids = (bpe._encode_single_piece(part) if single else bpe.encode_ordinary(part)
           for part, single in pieces(text or ""))
    return b"".join(np.array(i, "<u4").tobytes() for i in ids)


def encode(text: Column, rank_path: str) -> Column:
    """Token ids of each whole text, as little-endian unsigned 32-bit integers in a binary value.

    Strings that look like special tokens are ordinary text. A null or empty
    text has no ids. The rank file is read where the job starts and travels
    with the task, so executors need no copy of it.
    """
    rank_file = read_ranks(rank_path)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        bpe = encoding(rank_file)
        return pa.array([encode_text(bpe, t) for t in texts.to_pylist()], pa.binary())

    return ids(text)


def decode(ids: Column, rank_path: str) -> Column:
    """The raw bytes that ids from :func:`encode` stand for; they need not be valid text.

    Null ids decode to null.
    """
    rank_file = read_ranks(rank_path)

    @F.arrow_udf("binary")
    def raw(values: pa.Array) -> pa.Array:
        bpe = encoding(rank_file)
        return pa.array(
            [None if v is None else bpe.decode_bytes(np.frombuffer(v, "<u4").tolist())
             for v in values.to_pylist()],
            pa.binary(),
        )

    return raw(ids)
