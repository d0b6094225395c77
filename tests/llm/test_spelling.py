"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fxledger.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_counts(docs: list[tuple], typos: bool) -> Counter:
    total = Counter()
    for doc_id, text in docs:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for run in re.findall("[A-Za-zÀ-ÿ]+", lower):
            prefix = "" if doc_id is None else f"{doc_id}:"
            h = zlib.crc32(f"{prefix}{run}".encode())
            if typos and h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            total[run] += 1
    return Counter({w: n for w, n in total.items() if len(w) >= 7 and n >= 2})


def plain_groups(total: Counter) -> list[tuple]:
    near = {w: [x for x in total if one_edit(w, x)] for w in total}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-total[x], x), default=None)
        form[w] = best if best is not None and total[best] >= 10 * total[w] else None
    rows = []
    for w in total:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, form[w], root, total[w], len(near[w]), total[form[w]] if form[w] else None))
    return rows


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Made-up texts whose words are mostly an edit or two from another one, and some odd rows."""
    rng = random.Random(11)
    bases = ["".join(rng.choices("abcéÿ", k=rng.randint(6, 12))) for _ in range(12)]
    words = []
    for base in bases:
        words += [base] * 250
        for _ in range(15):
            at = rng.randrange(len(base))
            once = base[:at] + rng.choice(["", "a", "B", "é", "xx"]) + base[at + rng.randint(0, 1):]
            words += [once] * rng.choice([1, 2, 20])
            words += [once + rng.choice("ab")] * rng.choice([1, 2])
    rng.shuffle(words)
    rows = [(i, " ".join(words[i::40])) for i in range(40)]
    long = "nm" * 30_000
    return rows + rows[:3] + [(90, None), (91, ""), (None, "ABCABCABC abcabcabc"), (92, f"{long} {long} {long}m {long}m"),
                              (93, "seven77seven ÀÉÎÕÜ×÷ÿ àéîõü×÷ÿ naïveté naivete naïveté naivete")]


@pytest.mark.parametrize("typos", [False, True])
def test_groups_equal_all_pairs(spark, docs, typos):
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, word string").repartition(5)
    words = spelling.word_counts(table, typos)
    total = plain_counts(docs, typos)
    assert dict(map(tuple, words.collect())) == total
    expected = plain_groups(total)
    assert any(r[1] != r[2] for r in expected if r[1])
    assert Counter(map(tuple, spelling.group_variants(words).collect())) == Counter(expected)


@given(st.text("abcdefé", min_size=1, max_size=9), st.text("abcdefé", min_size=1, max_size=9), st.integers(2, 9))
def test_keys_of_near_words_meet(a, b, symbols):
    power = spelling.powers(16)
    around = np.concatenate([k for _, k in spelling.neighbour_keys(spelling.reduce_words([a], symbols), symbols, power)])
    assert len(set(around.tolist())) == len(around)
    if a == b or one_edit(a, b):
        assert spelling.reduced_keys(spelling.reduce_words([b], symbols), power)[0] in around
