"""Groups of very similar fingerprints, and the document that stays of each group."""

from __future__ import annotations

import random

from fxledger.llm import simhash
from tests.llm import plain


def test_crowded_cells_lose_no_link(spark):
    """Made-up fingerprints around two centres: many share a cell, and some hang on by a chain of others."""
    rng = random.Random(8)
    prints = []
    for centre in (rng.getrandbits(64), rng.getrandbits(64)):
        for _ in range(400):
            prints.append(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    ids = list(range(len(prints)))
    rows = spark.createDataFrame(list(zip(ids, signed, strict=True)), "doc_id long, print long")
    found = rows.join(simhash.near_duplicates(rows), "print").collect()
    expected = plain.groups(prints, ids)
    assert 2 < len(set(expected)) < len(set(prints))
    assert {r.doc_id: r.component_id for r in found} == dict(zip(ids, expected, strict=True))


def test_one_document_of_each_group_stays(spark):
    """Made-up rows: copies, repeated ids, missing ids and texts, and columns named like the operator's own."""
    text = "the quick brown fox jumps over the lazy dog " * 9
    other = "a text that has nothing in common with any of the others in this small table of made-up rows"
    rows = [(5, text, 1, "a"), (3, text, 2, "a"), (3, text, 2, "a"), (None, text, 0, "b"),
            (8, None, 1, "c"), (7, "", 1, "c"), (None, other, 4, "d"), (None, other, 4, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, print string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[5], rows[6]], key=str)
    again = simhash.keep_one_of_each(docs.repartition(5))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, kept.collect()), key=str)
