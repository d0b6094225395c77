"""Removal of passages that an earlier document holds as well.

A suffix automaton of earlier text gives matching statistics: for each word of
a document, how long a run of words ending there has been seen. Runs of at
least ``WINDOW`` words are removed.

The corpus is too large for one automaton, or for sending all of them
everywhere, so it is cut into reference shards by content. Every window of
``WINDOW`` words has an anchor: the four-word phrase in it with the smallest
hash. Equal windows have equal anchors, so a shard holds all text around one
anchor, and documents only meet the shards of their own anchors. The text around
a common phrase can differ in every document, so where more than ``HOT_ROWS``
hold an anchor, each window becomes a shard of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 13
PHRASE = 4
HOT_ROWS = 10_000
MEMO_WORDS = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of the words met so far, bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def anchors(words: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text's windows: their values, and the first and last window of each.

    Windows next to each other mostly share their anchor, so there are far fewer
    anchors than words, and only one for a phrase repeated over and over. A text
    shorter than a window has none.
    """
    if len(words) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    phrase = h[: len(h) - PHRASE + 1].copy()
    for i in range(1, PHRASE):
        phrase = (phrase ^ (phrase >> np.uint64(31))) * _MIX + h[i: len(h) - PHRASE + 1 + i]
    phrase = (phrase ^ (phrase >> np.uint64(32))) * _MIX
    wide = WINDOW - PHRASE + 1
    least = np.lib.stride_tricks.sliding_window_view(phrase, wide).min(axis=1)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return least[first].view(np.int64), first, np.r_[first[1:], len(least)] - 1


class SuffixAutomaton:
    """Suffix automaton of several word sequences, with matching statistics."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for exactly one word more than ``state``; ``target`` is cloned if it is longer."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[bytes]) -> None:
        """Add one more sequence; its substrings are then known as well."""
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """For each word, the length of the longest known run that ends with it."""
        found, state, length = [], 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            following = self.next[state].get(word)
            state, length = (0, 0) if following is None else (following, length + 1)
            found.append(length)
        return found


class ReferenceShard:
    """The text around one anchor, or one window of a common anchor, in order of documents."""

    def __init__(self):
        self.known: set[bytes] = set()
        self.waiting: list[bytes] = []
        self.automaton: SuffixAutomaton | None = None

    def seen(self, piece: bytes) -> list[tuple[int, int]]:
        """Maximal runs (start, stop) of ``piece``'s words, from ``WINDOW`` on, that were added before.

        A piece that was added as it is needs no automaton, which is built when
        the first one that differs comes.
        """
        words = piece.split()
        if piece in self.known:
            return [(0, len(words))]
        if not self.known:
            return []
        if self.automaton is None:
            self.automaton = SuffixAutomaton()
        for other in self.waiting:
            self.automaton.add(other.split())
        self.waiting.clear()
        spans: list[tuple[int, int]] = []
        for end, length in enumerate(self.automaton.matches(words), 1):
            if length >= WINDOW:
                while spans and spans[-1][1] >= end - length:
                    length = max(length, end - spans.pop()[0])
                spans.append((end - length, end))
        return spans

    def add(self, piece: bytes) -> None:
        if piece not in self.known:
            self.known.add(piece)
            self.waiting.append(piece)


LAST = (1 << 63) - 1


def keyed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with a ``key`` that only equal rows share.

    Both joins with the documents take exactly these columns, so Spark shuffles
    the texts once and uses that exchange twice.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("doc"))


def _texts(docs: pa.StructArray) -> list[bytes | None]:
    return docs.field("text").cast(pa.binary()).to_pylist()


def shared_anchors(docs: DataFrame) -> DataFrame:
    """Anchors that more than one row of ``docs`` has, by row: ``key``, ``shared`` and ``hot``.

    All other text is unique and needs no comparing. ``hot`` are those of the
    shared anchors that more than ``HOT_ROWS`` rows have.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [np.unique(anchors(t.split() if t else [], hashes)[0])
                     for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *found])),
                 pa.array(np.repeat(np.asarray(batch.column(0)), list(map(len, found))))],
                ["anchor", "key"])

    found = keyed(docs).select("key", "doc.text").mapInArrow(find, "anchor long, key long")
    same = Window.partitionBy("anchor")
    return (
        found.withColumn("shared", F.min("key").over(same) != F.max("key").over(same))
        .withColumn("hot", F.count("*").over(same) > HOT_ROWS)
        .where("shared")
        .groupBy("key")
        .agg(F.collect_set("anchor").alias("shared"), F.collect_set(F.when(F.col("hot"), F.col("anchor"))).alias("hot"))
    )


def pieces(docs: DataFrame) -> DataFrame:
    """The text of ``docs`` to compare: each ``piece`` with its ``shard``, ``order``, ``key`` and ``first`` word.

    A shard is named by its anchor, or by the hash of its window. Should two
    names be equal, the texts only meet without need.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows: list[tuple] = []
            docs = batch.column(1)
            for key, order, text, shared, hot in zip(
                    batch.column(0).to_pylist(), docs.field("doc_id").to_pylist(), _texts(docs),
                    batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                words = text.split()
                wanted, common = set(shared), set(hot)
                order = LAST if order is None else order
                for anchor, first, last in zip(*(x.tolist() for x in anchors(words, hashes)), strict=True):
                    if anchor in common:
                        for at in range(first, last + 1):
                            window = b" ".join(words[at:at + WINDOW])
                            rows.append((xxhash.xxh64_intdigest(window) - (1 << 63), order, key, at, window))
                    elif anchor in wanted:
                        rows.append((anchor, order, key, first, b" ".join(words[first:last + WINDOW])))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)],
                ["shard", "order", "key", "first", "piece"])

    return keyed(docs).join(shared_anchors(docs), "key").select("key", "doc", "shared", "hot").mapInArrow(
        cut, "shard long, order long, key long, first int, piece binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """What to remove from each row of ``docs``: ``key`` and ``spans``, an array of (start, stop) in words.

    Rows from which nothing is removed are missing. Documents count in order of
    ``doc_id``; those without one come last, and equal ids do not repeat each other.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = order = None
        shard, fresh = ReferenceShard(), set()
        for batch in batches:
            keys, starts, stops = [], [], []
            for n, o, key, first, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if n != name:
                    name, order, shard, fresh = n, o, ReferenceShard(), set()
                elif o != order:
                    for other in fresh:
                        shard.add(other)
                    order, fresh = o, set()
                for start, stop in shard.seen(piece):
                    keys.append(key)
                    starts.append(first + start)
                    stops.append(first + stop)
                fresh.add(piece)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())],
                ["key", "start", "stop"])

    return (
        pieces(docs)
        .repartition("shard")
        .sortWithinPartitions("shard", "order")
        .mapInArrow(compare, "key long, start int, stop int")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    )


def remove_spans(text: bytes | None, spans: list[dict] | None) -> tuple[int, int, bytes]:
    """Word count of ``text``, how many lie in ``spans``, and the others joined by one space."""
    words = text.split() if text else []
    keep = np.ones(len(words), bool)
    for span in spans or []:
        keep[span["start"]:span["stop"]] = False
    kept = np.flatnonzero(keep)
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept])


def cut_spans(text: bytes | None, spans: list[dict] | None) -> tuple[int, int, bytes]:
    """Like :func:`remove_spans`, but all other words keep the blanks around them."""
    if not spans:
        return remove_spans(text, spans)[:2] + (text or b"",)
    places = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)]
    left, at, done = [], 0, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if stop > done:
            if start > done or not done:
                left.append(text[at:places[start][0]])
            at, done = places[stop - 1][1], stop
    left.append(text[at:])
    rest = b"".join(left)
    return len(places), len(places) - len(rest.split()), rest


def deduplicate(docs: DataFrame, keep_blanks: bool = False) -> DataFrame:
    """Each row of ``docs`` (as struct ``doc``) with ``n_words``, ``n_removed`` and the text that is ``kept``.

    Words lie between blanks. One is removed if it lies in ``WINDOW``
    consecutive words that also stand in a document with a smaller ``doc_id``.
    ``kept`` joins the others by one space, or leaves them as they stand with
    ``keep_blanks``; it is empty for null texts.
    """
    without = cut_spans if keep_blanks else remove_spans

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = list(map(without, _texts(batch.column(1)), batch.column(2).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([n for n, _, _ in done], pa.int64()),
                 pa.array([n for _, n, _ in done], pa.int64()),
                 pa.array([k for _, _, k in done], pa.binary()).cast(pa.string())],
                ["doc", "n_words", "n_removed", "kept"])

    whole = keyed(docs)
    schema = (T.StructType([whole.schema["doc"]])
              .add("n_words", "long").add("n_removed", "long").add("kept", "string"))
    return whole.join(repeated_spans(docs), "key", "left").mapInArrow(remove, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, with the columns they came with.

    Line breaks and other blanks around the words that stay are kept, and a column
    ``n_chars`` follows the text. A document of which no word is left is dropped.
    """
    found = deduplicate(docs, keep_blanks=True)
    changed = F.col("n_removed") > 0
    columns = {c: F.col(f"doc.`{c}`").alias(c) for c in docs.columns}
    columns["text"] = F.when(changed, F.col("kept")).otherwise(F.col("doc.text")).alias("text")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("kept").cast("long")).otherwise(
            F.col("doc.n_chars")).alias("n_chars")
    return found.where("n_removed = 0 or n_removed < n_words").select(*columns.values())
