"""Which documents the quality rules reject as outliers, from made-up counts."""

from __future__ import annotations

import random

from fxledger.llm import quality_rules

COLUMNS = ("doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
           "n_dup_lines long, n_repeat_words long")


def clean(rng: random.Random, rows: int, lang: str, source: str) -> list[tuple]:
    return [(lang, source, 300, rng.randint(1450, 1550), 0, 0, rng.choice([0, 0, 0, 6])) for _ in range(rows)]


def judged(spark, rows: list[tuple]) -> list:
    counts = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], COLUMNS)
    found = quality_rules.judge(counts, quality_rules.fit(counts)).orderBy("doc_id").collect()
    assert len(found) == len(rows)
    return found


def test_small_sources_and_rare_languages_are_judged(spark):
    rng = random.Random(1)
    good = clean(rng, 400, "en", "large") + clean(rng, 20, "de", "rare") + clean(rng, 1, None, None)
    junk = [("en", "small", 300, 1500, 600, 0, 0)] * 60 + [("de", "rare", 300, 1500, 600, 0, 0)]
    failed = [("fr", "short", 3, 15, 0, 0, 0)]
    found = judged(spark, good + junk + failed)
    assert all(r.distance is not None for r in found)
    assert [r.kept for r in found] == [True] * len(good) + [False] * (len(junk) + 1)


def test_each_statistic_alone_rejects_an_extreme_document(spark):
    good = clean(random.Random(2), 400, "en", "web")
    extreme = [
        ("en", "web", 300, 3000, 0, 0, 0),
        ("en", "web", 300, 1500, 100, 0, 0),
        ("en", "web", 300, 1500, 0, 15, 0),
        ("en", "web", 300, 1500, 0, 0, 147),
        ("en", "web", 300, 1500, 0, 10, 135),
    ]
    found = judged(spark, good + extreme)
    assert not any(r.base_failed for r in found)
    assert [r.kept for r in found] == [True] * len(good) + [False] * len(extreme)
