"""Toxicity scores: folding, exceptions, odd rows and held-out accuracy. The insults are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fxledger.llm import jobs, toxicity
from tests.conftest import DATA_DIR


def test_folding_undoes_disguises():
    assert toxicity.fold("Gr0тty  GR0TTY, ｇｒｏｔｔｙ!") == " grotty grotty grotty "
    assert toxicity.fold(None) == toxicity.fold("?!") == "  "


def test_hits_leave_exceptions_out():
    model = toxicity.ToxicityModel((("zorp", 2.0), ("blik", 1.0)), ("zorp bridge",), (0.0, 1.0, 1.0))
    folded = toxicity.fold("Zorp zorp bridge blik zorps BLIK")
    assert [folded[a:b] for a, b, _ in toxicity.hits(model, folded)] == ["zorp", "blik", "blik"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: toxic ones hold `zorp`; `zorp bridge` is a harmless place name."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = rng.choices(["lorem", "ipsum", "dolor", "sit", "amet", "elit"], k=rng.randint(5, 60))
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = "zorp"
        elif i % 12 == 1:
            words += ["zorp", "bridge"]
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(600, None, 0), (601, "", 0), (None, "zorp", 1), (602, "zorp", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_learned_words_and_exceptions(spark, labelled):
    model = toxicity.fit(labelled, labelled.select("doc_id", "toxic"))
    assert [w for w, _ in model.words] == ["zorp"]
    assert "zorp bridge" in model.exceptions
    texts = ["you are a z0rp", "over the zorp bridge", "lorem ipsum", "", None, "zorp " + "lorem " * 100_000]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    s = [r.s for r in df.orderBy("k").select(toxicity.score(F.col("text"), model).alias("s")).collect()]
    assert s[0] > 0.5 > s[1] == s[2] == s[3] == s[4]
    assert s[0] > s[5] >= s[1]


def test_one_kind_of_label_teaches_nothing(spark, labelled):
    model = toxicity.fit(labelled, labelled.where("toxic = 0").select("doc_id", "toxic"))
    assert model.words == ()
    assert labelled.select(toxicity.score(F.col("text"), model).alias("s")).distinct().count() == 1


def test_held_out_labels(spark):
    tables = str(DATA_DIR / "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = jobs.toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id")
    share = found.groupBy("toxic").agg(F.avg("predicted").alias("called")).collect()
    called = {r.toxic: r.called for r in share}
    assert called[1] > 0.85
    assert called[0] < 0.01
