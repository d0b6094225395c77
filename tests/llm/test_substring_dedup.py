"""Repeated passages around a phrase that very many documents hold."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fxledger.llm import substring_dedup
from tests.llm import plain


def test_common_phrase_in_changing_text_is_split(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "HOT_ROWS", 20)
    rng = random.Random(5)
    name = lambda: f"name{rng.randrange(10**6)}"
    rows = []
    for i in range(150):
        around = [name() for _ in range(16)]
        if i % 5 == 0:
            around[3:] = ["the", "same", "owner", "of", "all", "rights", "in", "this", "work", "and", "its", "parts", "x"]
        rows.append((i, " ".join([*around[:8], "licensed", "under", "these", "terms", *around[8:]])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    shards = substring_dedup.pieces(docs).groupBy("shard").agg(F.count_distinct("piece").alias("n"))
    assert 0 < shards.agg(F.max("n")).first()[0] <= 20

    found = substring_dedup.deduplicate(docs).select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256))
    expected = plain.without_repeats(rows)
    assert sum(r[2] for r in expected) > 0
    assert sorted(map(tuple, found.collect())) == sorted((i, n, g, k) for i, n, g, k in expected)


def test_text_around_a_removed_passage_keeps_its_layout(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage, 0), (2, f"\tif a:\n\t\tb  c\n{passage}\n\n  d\te\n", 0), (3, f" {passage}\n", 0), (4, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    rest = "\tif a:\n\t\tb  c\n\n\n  d\te\n"
    assert sorted(map(tuple, substring_dedup.remove_repeats(docs).collect())) == [
        (1, passage, 0), (2, rest, len(rest)), (4, None, 7)]


def test_overlapping_spans_are_cut_once():
    text = b" a b\nc d\te  f g "
    spans = [{"start": s, "stop": e} for s, e in ((3, 5), (0, 1), (1, 2), (2, 4), (6, 7), (3, 4))]
    count, removed, rest = substring_dedup.cut_spans(text, spans)
    assert (count, removed, rest.split()) == (7, 6, [b"f"])
    assert rest == b"   f  "
