"""Tables of whole texts between two steps."""

from fxledger.llm.common import written


def test_written_texts_are_compressed_well(spark):
    texts = spark.range(100).selectExpr("id AS doc_id", "repeat('made up for the test ', 50) AS text")
    table = written(texts)
    assert all(".zstd." in name for name in table.inputFiles())
    assert sorted(table.collect()) == sorted(texts.collect())
