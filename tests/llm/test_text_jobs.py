"""The text jobs over small tables made for the test, against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fxledger.llm import jobs, url_filter
from tests.llm import plain

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, key string, kept boolean"


def sentences(rng: random.Random, words: int) -> str:
    syllables = ["ba", "de", "ki", "lo", "mu", "ra", "so", "ti"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, junk, nulls, blanks and a very long one."""
    rng = random.Random(3)
    base, passage = sentences(rng, 120), sentences(rng, 60)
    texts = [base, base, base.upper(), base + " extra", base.replace("ba", "BA", 3), passage,
             f"{sentences(rng, 40)}\n{passage}\t{sentences(rng, 40)}", None, None, "", " \n\t ", "one", "one two",
             "tik " * 400, "a b c d " * 60, "&&& ### | $$$ " * 40, "\x1c\x85 été 漢字  x",
             "line one here\nline one here\n\nline one here", "x" * 20_000, sentences(rng, 30_000), "12 34!? ²"]
    texts += [sentences(rng, rng.randint(1, 200)) for _ in range(60)]
    rows = [(i * 7 % 101, t, ["en", "de", None][i % 3], f"s{i % 2}", None, "k", None) for i, t in enumerate(texts)]
    return rows + rows[:2]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    docs = odd_rows()
    spark.createDataFrame(docs, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [(1, docs[0][1]), (10, docs[5][1]), (2, "one two"), (2, None), (None, "tik tik"), (3, " ")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(r[0], int(i % 4 > 0), 0) for i, r in enumerate(docs)] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    urls = [None, "", "no scheme", "HTTP://A.ORG/x?y#z", "http://b.example.org/es/1", "https://example.org/en/12",
            "http://m.example.com/de/1?a=1&b=2", "http://m.example.com/fr/1", "http://x.net", "http://c.net/p#a?b"]
    pages = [(i, u, None) for i, u in enumerate(urls)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_tables(spark, tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark", "labels", "pages"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def texts() -> list[tuple]:
    return [r[:2] for r in odd_rows()]


def same(df, expected: list[tuple]) -> None:
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def test_near_duplicate_groups(spark, tables):
    ids, prints = [i for i, _ in texts()], [plain.fingerprint(t) for _, t in texts()]
    groups = plain.groups(prints, ids)
    assert len(set(groups)) < len(set(prints))
    same(jobs.near_duplicate_groups(spark, tables),
         [(i, f"{p:016x}", g) for i, p, g in zip(ids, prints, groups, strict=True)])


def test_repeated_passages(spark, tables):
    same(jobs.repeated_passages(spark, tables), plain.without_repeats(texts()))


def test_benchmark_overlap(spark, tables):
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    same(jobs.benchmark_overlap(spark, tables), plain.contamination(texts(), items))


def test_quality_counts_and_fixed_limits(spark, tables):
    rows = jobs.quality_verdicts(spark, tables).collect()
    counts = [(i, *plain.quality_counts(t)) for i, t in texts()]
    assert Counter(tuple(r)[:6] for r in rows) == Counter(counts)
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_token_digests(spark, tables):
    import tiktoken

    from fxledger.llm.tokenization import SPLIT_PATTERN, encoding, read_ranks

    ranks = encoding(read_ranks(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")))._mergeable_ranks
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for doc_id, text in texts():
        ids = whole.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), plain.sha(plain.id_digest(ids)), plain.sha((text or "").encode())))
    same(jobs.token_digests(spark, tables), expected)


def test_token_files(spark, tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    expected, start = [], 0
    for doc_id, text in sorted(texts(), key=lambda r: (r[0], r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), plain.crc(plain.id_digest(ids))))
        start += len(ids)
    same(jobs.token_file_index(spark, tables), expected)


def test_balanced_shards(spark, tables):
    rows = jobs.balanced_shards(spark, tables).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts())
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert 0 <= shard < jobs.SHARDS and slots == list(range(len(slots)))
    assert len({(r.text_crc32, r["size"]) for r in rows}) == len({(r.text_crc32, r["size"], r.shard) for r in rows})


def test_url_verdicts(spark, tables):
    rows = {r.page_id: r for r in jobs.url_verdicts(spark, tables).collect()}
    assert [(rows[i].host, rows[i].path) for i in (0, 2, 3, 8, 9)] == [
        ("", ""), ("", ""), ("a.org", "/x"), ("x.net", ""), ("c.net", "/p")]
    assert [(rows[i].rule, rows[i].verdict) for i in range(3, 8)] == [
        ("org/", url_filter.ALLOW), ("example.org/es/", url_filter.BLOCK), ("example.org/en/1", url_filter.BLOCK),
        ("com/de/", url_filter.BLOCK), ("com/fr/", url_filter.ALLOW)]
    assert all(r.verdict in ("allow", "block") for r in rows.values())


def test_languages_and_scores_cover_every_row(spark, tables):
    found = jobs.document_languages(spark, tables).collect()
    lettered = Counter(any(map(str.isalpha, t or "")) for _, t in texts())
    assert Counter(r.lang_pred != "und" for r in found) == lettered
    scores, toxic = (job(spark, tables).collect() for job in (jobs.quality_scores, jobs.toxicity_scores))
    assert len(found) == len(scores) == len(toxic) == len(texts())
    assert all(0 <= r.score <= 1 for r in [*found, *scores, *toxic])


@pytest.mark.parametrize("job", [
    jobs.near_duplicate_groups, jobs.repeated_passages, jobs.benchmark_overlap, jobs.quality_verdicts,
    jobs.token_digests, jobs.token_file_index, jobs.balanced_shards, jobs.url_verdicts,
    jobs.document_languages, jobs.quality_scores,
    jobs.toxicity_scores, jobs.spelling_variants, jobs.manifest_proofs])
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def test_pipeline_stages_keep_columns(spark, tables):
    import corpus_pipeline

    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
