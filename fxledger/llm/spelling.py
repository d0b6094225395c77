"""Groups of spelling variants: words one edit apart, led by their most frequent form.

Comparing all pairs of words is out of the question, and so is listing every word
one edit away over the whole alphabet. So letters are first reduced to a few
symbols. Words one edit apart are then equal or one edit apart in symbols too. The
neighbourhood of each reduced word is small enough to list in full; it is joined to
the reduced vocabulary, and what meets is compared letter by letter.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.common import map_arrow, stored

SHORTEST = 7
LEAST_COUNT = 2
# A word is a variant of one that is at least so many times as frequent.
LEAD = 10
# One token in so many gets a letter deleted where misspellings are made.
TYPO_EVERY = 31
# Words that one batch counts before it passes them on.
BATCH_WORDS = 200_000

# A-Z, a-z and U+00C0 to U+00FF, as UTF-8 after lower-casing A-Z.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
# Reduced words are compared by the value of a polynomial in this odd number, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Places in words whose neighbours are listed at a time.
PLACES = 50_000
# The bitmap that tells which keys exist: its bits, and the bytes of each page that Spark fills.
BITMAP_BITS = 1 << 27
PAGE_BYTES = 4096


def misspelt(word: bytes, check: int) -> bytes:
    """``word`` without the letter that its checksum points at."""
    text = word.decode()
    at = check % len(text)
    return (text[:at] + text[at + 1:]).encode()


def word_counts(docs: DataFrame, typos: bool = False) -> DataFrame:
    """``word`` and ``n`` for all words of ``SHORTEST`` letters and ``LEAST_COUNT`` occurrences or more.

    A word is a longest run of A-Z, a-z and U+00C0 to U+00FF; only A-Z are
    lower-cased. Null and empty texts have none. With ``typos``, one token in
    ``TYPO_EVERY``, by a checksum of document and word, loses a letter, which gives
    known misspellings to find.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def result() -> pa.RecordBatch:
            words = pa.array(total.keys(), pa.binary()).cast(pa.string())
            found = pa.RecordBatch.from_arrays([words, pa.array(total.values(), pa.int64())], ["word", "n"])
            total.clear()
            return found.filter(pc.greater_equal(pc.utf8_length(words), SHORTEST))

        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for doc_id, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                words = Counter(RUN.findall(text.lower()) if text else ())
                start = zlib.crc32(b"" if doc_id is None else b"%d:" % doc_id)
                for word, n in words.items() if typos else ():
                    check = zlib.crc32(word, start)
                    if check % TYPO_EVERY:
                        total[word] += n
                    else:
                        total[misspelt(word, check)] += n
                if not typos:
                    total.update(words)
                if len(total) > BATCH_WORDS:
                    yield result()
        yield result()

    found = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def symbols_for(words: int) -> int:
    """How many symbols to reduce letters to, so that few unlike words are alike when reduced."""
    return max(4, math.ceil(max(1, words) ** (1 / SHORTEST)) + 1)


def reduce_words(words: list[str], symbols: int) -> np.ndarray:
    """The symbols (from 1) of the letters of words that are equally long, a row for each word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return letters.astype(np.uint64) % np.uint64(symbols) + np.uint64(1)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of ``BASE``."""
    out = np.full(n, BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def reduced_keys(letters: np.ndarray, power: np.ndarray) -> np.ndarray:
    return (letters * power[:letters.shape[1]]).sum(axis=1, dtype=np.uint64)


def neighbour_keys(
    letters: np.ndarray, symbols: int, power: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of reduced words and of all words one deleted, inserted or replaced symbol away, with their rows.

    Each word gives each key once: deleting a symbol next to an equal one, or
    inserting it there, gives the same word again, so only the first such place is
    used. ``power`` holds at least one power more than there are letters.
    """
    m, n = letters.shape
    none = np.zeros((m, 1), np.uint64)
    upto = np.c_[none, np.cumsum(letters * power[:n], axis=1, dtype=np.uint64)]
    whole = upto[:, -1:]
    later = whole - upto
    before = np.c_[none, letters]
    kinds = np.arange(1, symbols + 1, dtype=np.uint64)
    yield np.arange(m), whole[:, 0]
    for a in range(0, n + 1, PLACES):
        b, c = min(a + PLACES, n), min(a + PLACES, n + 1)
        here = letters[:, a:b]
        new = here != before[:, a:b]
        yield np.nonzero(new)[0], (upto[:, a:b] + later[:, a + 1:b + 1] * np.uint64(INVERSE))[new]
        new = kinds != here[:, :, None]
        yield np.nonzero(new)[0], (whole[:, :, None] + (kinds - here[:, :, None]) * power[a:b, None])[new]
        new = kinds != before[:, a:c, None]
        moved = upto[:, a:c] + later[:, a:c] * np.uint64(BASE)
        yield np.nonzero(new)[0], (moved[:, :, None] + kinds * power[a:c, None])[new]


def equally_long(words: list[str]) -> Iterator[np.ndarray]:
    """Places in ``words`` of words with the same length, few enough to work on at once."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        step = max(1, PLACES // (int(lengths[part[0]]) + 1)) if len(part) else 1
        yield from (part[i:i + step] for i in range(0, len(part), step))


def reduced_vocabulary(words: DataFrame, symbols: int) -> DataFrame:
    """The ``id`` of each word with the ``key`` of its reduced form."""

    def keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = batch.column(1).to_pylist()
        found = np.zeros(len(words), np.uint64)
        for part in equally_long(words):
            letters = reduce_words([words[i] for i in part], symbols)
            found[part] = reduced_keys(letters, powers(letters.shape[1]))
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), batch.column(0)], ["key", "id"])

    return map_arrow(words.select("id", "word"), keys, "key long, id long")


def key_bitmap(vocabulary: DataFrame) -> np.ndarray:
    """``BITMAP_BITS`` bits, of which those that the keys of ``vocabulary`` fall on are set."""
    bit = F.col("key").bitwiseAND(BITMAP_BITS - 1)
    page = 8 * PAGE_BYTES
    pages = vocabulary.groupBy(F.floor(bit / page).alias("page")).agg(F.bitmap_construct_agg(bit % page).alias("bits"))
    out = np.zeros((BITMAP_BITS // page, PAGE_BYTES), np.uint8)
    for row in pages.collect():
        out[row.page] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def neighbourhoods(words: DataFrame, symbols: int, known: Broadcast) -> DataFrame:
    """The ``id`` of each word with the ``key`` of every reduced word around it that the bitmap ``known`` holds."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        for batch in batches:
            ids, words = np.asarray(batch.column(0)), batch.column(1).to_pylist()
            for part in equally_long(words) if words else ():
                letters = reduce_words([words[i] for i in part], symbols)
                for row, key in neighbour_keys(letters, symbols, powers(letters.shape[1] + 1)):
                    bit = key & np.uint64(BITMAP_BITS - 1)
                    kept = bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[kept].view(np.int64)), pa.array(ids[part[row[kept]]])], ["key", "id"])

    return words.select("id", "word").mapInArrow(keys, "key long, id long")


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """Every two of ``words`` (``id``, ``word``, ``n``) one edit apart, both ways: ``id``, ``other`` and ``other_n``.

    Only ids travel with the keys; the words themselves join the pairs that meet. A
    bitmap of fixed size drops most keys that no word has before they travel.
    """
    vocabulary = reduced_vocabulary(words, symbols)
    known = words.sparkSession.sparkContext.broadcast(key_bitmap(vocabulary))
    around = neighbourhoods(words, symbols, known)
    # Two keys may be equal by chance, which would bring a pair twice.
    pairs = around.join(vocabulary.toDF("key", "other_id"), "key").where("id != other_id")
    others = words.toDF("other_id", "other", "other_n")
    return (
        pairs.select("id", "other_id").distinct()
        .join(others, "other_id").join(words.select("id", "word"), "id")
        .where(F.levenshtein("word", "other", 1) == 1)
        .select("id", "other", "other_n")
    )


def group_variants(words: DataFrame) -> DataFrame:
    """Each of ``words`` (``word``, ``n``) with its form, root and number of near words.

    Two words are near if one inserted, deleted or replaced letter makes them
    equal. ``form`` is the most frequent near word (the first in code-point order,
    if several are), with its count ``form_n``, if it occurs ``LEAD`` times as often;
    else both are null. ``root`` is where forms lead in the end, or the word itself.
    """
    words = stored(words.select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    most = words.agg(F.count("*"), F.max("n")).first()
    near = near_words(words, symbols_for(most[0])).groupBy("id").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"))).alias("best"))
    leads = -F.col("best.rank") >= LEAD * F.col("n")
    found = stored(words.join(near, "id", "left").select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, -F.col("best.rank")).alias("form_n")))
    # Counts grow by LEAD along each link, which bounds the length of a chain.
    longest = int(math.log(max(1, most[1] or 1), LEAD)) + 1
    up = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(max(1, longest).bit_length()):
        up = stored(up)
        following = up.toDF("root", "next")
        up = up.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(up, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
