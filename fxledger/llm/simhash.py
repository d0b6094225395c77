"""Near-duplicate texts by SimHash fingerprints of at most a few differing bits.

Candidates come from the pigeonring principle. The 64 bits are five segments in
a ring. If two fingerprints differ in at most four bits, then from some segment
on, every chain of one, two, three ... consecutive segments holds no more
differences than its proportional share of the four. So that segment is equal,
and it and the next together differ in at most one bit. Fingerprints meet in
cells by these two segments; longer chains are checked before they are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.llm.common import map_arrow, stored, written
from fxledger.llm.components import connected_components

SHINGLE = 4
SEED = 42
MAX_BITS = 4

WIDTHS = (13, 13, 13, 13, 12)
STARTS = (0, 13, 26, 39, 52)
SEGMENTS = len(WIDTHS)
# Cells of up to so many fingerprints are compared pair by pair, larger ones by searching.
SMALL_CELL = 16


def fingerprint_of(text: bytes | None) -> int:
    """SimHash of a whole text's word shingles; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    stops = (ends - 1).tolist()[SHINGLE - 1:] or [len(joined)]
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=False)], "<u8")
    total = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[k:k + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text as a (signed) long.

    A-Z count as lower case, words lie between blanks, and a bit is set if it is
    set in over half of the shingles' hashes. Fewer words than a shingle count as
    one; null and empty texts have fingerprint 0.
    """

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(map(fingerprint_of, texts.cast(pa.binary()).to_pylist()), pa.int64())

    return of(text)


def segment(prints: np.ndarray, i: int) -> np.ndarray:
    i %= SEGMENTS
    return (prints >> np.uint64(STARTS[i])) & np.uint64((1 << WIDTHS[i]) - 1)


def cells(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The cells in which each fingerprint can meet others: ``cell``, ``guest`` and ``print``.

    A cell stands for a segment with its value and the value of the next one. A
    fingerprint is at home in five cells, and a guest in those where one zero bit
    of the next segment is set. So two that differ in one bit there meet once.
    """
    prints = np.asarray(batch.column(0)).view(np.uint64)
    out: list[tuple[np.ndarray, bool, np.ndarray]] = []
    for i in range(SEGMENTS):
        following = segment(prints, i + 1)
        key = np.uint64(i << 26) | (segment(prints, i) << np.uint64(13))
        out.append((key | following, False, prints))
        for bit in range(WIDTHS[(i + 1) % SEGMENTS]):
            zero = (following >> np.uint64(bit)) & np.uint64(1) == 0
            out.append(((key | following | np.uint64(1 << bit))[zero], True, prints[zero]))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([c for c, _, _ in out]).view(np.int64)),
         pa.array(np.concatenate([np.full(len(c), g) for c, g, _ in out])),
         pa.array(np.concatenate([p for _, _, p in out]).view(np.int64))],
        ["cell", "guest", "print"])


def close(a: np.ndarray, b: np.ndarray, first: np.ndarray | int) -> np.ndarray:
    """Whether fingerprints differ in at most ``MAX_BITS`` bits, by chains of segments from ``first`` on.

    Each chain must stay within its share of the bits; the whole ring is the
    Hamming check. Pairs that fail one chain are not looked at again.
    """
    apart = a ^ b
    alive = np.arange(len(apart))
    first = np.broadcast_to(first, apart.shape)
    total = np.zeros(len(apart), np.int64)
    starts, masks = np.array(STARTS, np.uint64), np.array([(1 << w) - 1 for w in WIDTHS], np.uint64)
    for length in range(1, SEGMENTS + 1):
        at = (first[alive] + length - 1) % SEGMENTS
        total[alive] += np.bitwise_count((apart[alive] >> starts[at]) & masks[at])
        alive = alive[total[alive] * SEGMENTS <= length * MAX_BITS]
    result = np.zeros(len(apart), bool)
    result[alive] = True
    return result


def _search(prints: np.ndarray, guest: np.ndarray, first: int) -> Iterator[tuple[int, int]]:
    """Links that connect what a large cell of segment ``first`` holds, as a tree for each component.

    What has been reached is not compared again, so a dense group costs about
    its size, not its square.
    """
    left = np.ones(len(prints), bool)
    for start in np.flatnonzero(~guest):
        if not left[start]:
            continue
        left[start] = False
        reached = [start]
        while reached:
            k = reached.pop()
            others = np.flatnonzero(left & ~guest if guest[k] else left)
            near = others[close(prints[others], prints[k], first)]
            left[near] = False
            reached.extend(near.tolist())
            for other in near:
                yield int(start), int(other)


def link_cells(cell: np.ndarray, guest: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """Links between the fingerprints of whole cells; the rows are sorted by cell, residents first."""
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(cell)])
    residents = np.add.reduceat(~guest, starts, dtype=np.int64) if len(cell) else sizes
    a, b = [], []
    small = (sizes > 1) & (sizes <= SMALL_CELL) & (residents > 0)
    for step in range(1, int(sizes[small].max(initial=1))):
        row = np.repeat(starts[small], np.maximum(np.minimum(residents[small], sizes[small] - step), 0))
        counts = np.maximum(np.minimum(residents[small], sizes[small] - step), 0)
        row = row + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        near = row[close(prints[row], prints[row + step], (cell[row] >> 26).astype(np.int64))]
        a.append(prints[near])
        b.append(prints[near + step])
    for k in np.flatnonzero((sizes > SMALL_CELL) & (residents > 0)):
        part = slice(starts[k], starts[k] + sizes[k])
        found = np.array(list(_search(prints[part], guest[part], int(cell[starts[k]] >> 26))), np.int64).reshape(-1, 2)
        a.append(prints[part][found[:, 0]])
        b.append(prints[part][found[:, 1]])
    none = np.zeros(0, np.uint64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([none, *x]).view(np.int64)) for x in (a, b)], ["a", "b"])


def links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``print`` within ``MAX_BITS``.

    Not every close pair is listed, but every two close fingerprints are
    connected. A cell holds distinct fingerprints alone, eight bytes each, that
    agree in 25 bits or more: copies of one text never add to it.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.uint64)]
        held = [[x] for x in rest]
        for batch in batches:
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False),
                   batch.column(2).to_numpy().view(np.uint64)]
            if not len(new[0]):
                continue
            for h, x in zip(held, new, strict=True):
                h.append(x)
            last = next((h[-1] for h in held[0][::-1] if len(h)), None)
            if new[0][0] == last and (not len(held[0][-2]) or held[0][-2][-1] == last):
                continue
            rows = [np.concatenate(h) for h in held]
            cut = int(np.searchsorted(rows[0], last))
            yield link_cells(*(r[:cut] for r in rows))
            held = [[r[cut:]] for r in rows]
        yield link_cells(*(np.concatenate(h) for h in held))

    return (
        map_arrow(prints.select("print"), cells, "cell long, guest boolean, print long")
        .repartition("cell")
        .sortWithinPartitions("cell", "guest")
        .mapInArrow(meet, "a long, b long")
    )


def near_duplicates(prints: DataFrame) -> DataFrame:
    """The group of every distinct fingerprint in ``prints`` (``doc_id``, ``print``).

    Returns ``print``, ``component_id`` (the smallest ``doc_id`` that links lead
    to; null if no document there has an id) and ``component`` (its smallest
    fingerprint).
    """
    firsts = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = connected_components(links(firsts)).withColumnRenamed("node", "print")
    rooted = stored(firsts.join(roots, "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("component")))
    ids = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    return rooted.join(ids, "component").select("print", "component_id", "component")


def components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``print``, ``component_id`` and ``component`` for every row of ``docs``."""
    prints = stored(docs.select("doc_id", fingerprint(F.col("text")).alias("print")))
    return prints.join(stored(near_duplicates(prints)), "print")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with the columns it came with.

    It is the one with the smallest ``doc_id`` (rows without an id come last); of
    several rows with that id, the one whose text has the smallest hash. Null and
    empty texts are one group. Groups are decided on numbers alone; texts move
    once, by the number of their row, so that copies do not meet in one task.
    """
    whole = written(docs.select(
        F.monotonically_increasing_id().alias("row"), fingerprint(F.col("text")).alias("print"),
        F.xxhash64("text").alias("hash"), F.struct("*").alias("doc")))
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "hash", "row")
    firsts = whole.groupBy("print").agg(F.min(order).alias("first"))
    groups = near_duplicates(whole.select("doc.doc_id", "print"))
    kept = groups.join(firsts, "print").groupBy("component").agg(F.min("first").alias("first"))
    return whole.join(stored(kept.select("first.row")), "row", "left_semi").select("doc.*")
