"""Token files: documents' token ids in independent zstandard frames, with a table to seek by.

A file holds, one after another:

* a frame for each document: its ids as little-endian unsigned 32-bit integers;
* a frame with the documents' ids (little-endian signed 64-bit) and, after
  them, a byte for each that is 1 where the document has no id;
* the seek table of the zstandard seekable format: a skippable frame with each
  frame's compressed size, plain size and checksum (the low half of its XXH64).

Any zstandard reader can decompress such a file; a reader that knows the table
decompresses only the documents it wants.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from fxledger.llm.tokenization import WHITE

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 0x80
FOOTER = np.dtype([("frames", "<u4"), ("flags", "u1"), ("magic", "<u4")])
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])

ROWS_A_BATCH = 2_000

# Texts are cut where no match of a byte-level split pattern can run across:
# from letters to punctuation or digits, and from anything visible to white space.
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0400-\u0481\u048a-\u052f"
SAFE_PIECE = re.compile(
    rf" ?[{_LETTERS}]+(?=[{WHITE}!-@\[-`{{-~]|\Z)|[{WHITE}]*[^{WHITE}]+|[{WHITE}]+"
)
MEMO_PIECES = 500_000
MEMO_PIECE_CHARS = 64
LEADING_SPACE = re.compile(rf" [^{WHITE}]")
PIECES_A_CALL = 200
GROUP_CHARS = 500_000


@dataclass(frozen=True)
class TokenFile:
    """One written file: where it is, and how many documents and ids it holds."""

    path: str
    documents: int
    ids: int


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file, named by URI or by local path."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


class FrameWriter:
    """Writes frames to an open file and ends it with the document ids and the seek table."""

    def __init__(self, out):
        self.out = out
        self.pack = zstandard.ZstdCompressor(level=3).compress
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []

    def _frame(self, data: bytes) -> None:
        packed = self.pack(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), _checksum(data)))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self.doc_ids.append(doc_id)

    def finish(self) -> None:
        numbers = np.array([i or 0 for i in self.doc_ids], "<i8").tobytes()
        self._frame(numbers + bytes(i is None for i in self.doc_ids))
        table = np.array(self.entries, ENTRY).tobytes()
        footer = np.array([(len(self.entries), WITH_CHECKSUMS, SEEKABLE_MAGIC)], FOOTER).tobytes()
        self.out.write(np.array([SKIPPABLE_MAGIC, len(table) + len(footer)], "<u4").tobytes())
        self.out.write(table + footer)


class FrameReader:
    """Reads single documents of a token file by way of its seek table."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        footer = np.frombuffer(self._read(size - FOOTER.itemsize, FOOTER.itemsize), FOOTER)[0]
        if footer["magic"] != SEEKABLE_MAGIC or footer["flags"] != WITH_CHECKSUMS:
            raise ValueError("not a token file: it does not end with a seek table")
        length = int(footer["frames"]) * ENTRY.itemsize
        self.table = np.frombuffer(self._read(size - FOOTER.itemsize - length, length), ENTRY)
        packed = self.table["packed"].astype(np.int64)
        self.starts = np.cumsum(packed) - packed
        self.unpack = zstandard.ZstdDecompressor().decompress
        index, n = self.frame(len(self.table) - 1), len(self.table) - 1
        missing = index[8 * n:]
        self.doc_ids = [
            None if gone else i
            for i, gone in zip(np.frombuffer(index[: 8 * n], "<i8").tolist(), missing, strict=True)
        ]
        self.lengths = self.table["plain"][:n].astype(np.int64) // 4

    def _read(self, at: int, length: int) -> bytes:
        self.source.seek(at)
        return self.source.read(length)

    def frame(self, k: int) -> bytes:
        """The plain content of frame ``k``; an error if it does not match its checksum."""
        plain = int(self.table["plain"][k])
        packed = self._read(int(self.starts[k]), int(self.table["packed"][k]))
        data = self.unpack(packed, max_output_size=plain) if plain else b""
        if len(data) != plain or _checksum(data) != self.table["check"][k]:
            raise ValueError(f"frame {k} is damaged")
        return data


class PieceMemo:
    """Ids (little-endian unsigned 32-bit, as bytes) of the pieces met so far.

    Words repeat, so most pieces of a text are looked up. Bounded: it starts
    afresh at ``MEMO_PIECES`` pieces, and long pieces are never kept.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """All ids of each text in order; none for null. New pieces are encoded in one call."""
        cut = [SAFE_PIECE.findall(text or "") for text in texts]
        known = self._known
        found = [list(map(known.get, pieces)) for pieces in cut]
        gaps = [(ids, at, pieces[at]) for pieces, ids in zip(cut, found, strict=True) for at in _gaps(ids)]
        new = list({piece for _, _, piece in gaps})
        encoded = dict(zip(new, self._encode(new), strict=True))
        for ids, at, piece in gaps:
            ids[at] = encoded[piece]
        known.update((piece, ids) for piece, ids in encoded.items() if len(piece) <= MEMO_PIECE_CHARS)
        if len(known) >= MEMO_PIECES:
            known.clear()
        return [b"".join(ids) for ids in found]


def _gaps(found: list[bytes | None]) -> Iterator[int]:
    """Where ``found`` holds None."""
    at = -1
    for _ in range(found.count(None)):
        at = found.index(None, at + 1)
        yield at


def joined_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Encode pieces many at a time, as one text, and cut the ids where the pieces end.

    No match of the split pattern runs from a visible character into a space,
    so pieces that start with one space can follow each other. The others are
    encoded singly. A byte-level token has a character for each of its bytes,
    which tells where a piece ends among the ids.
    """
    sizes = np.zeros(max(tokenizer.get_vocab().values(), default=-1) + 1, np.int64)
    for token, i in tokenizer.get_vocab().items():
        sizes[i] = len(token)

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]

    def encode(pieces: list[str]) -> list[bytes]:
        follows = [LEADING_SPACE.match(p) is not None for p in pieces]
        joined = [p for p, f in zip(pieces, follows, strict=True) if f]
        groups = ["".join(joined[k:k + PIECES_A_CALL]) for k in range(0, len(joined), PIECES_A_CALL)]
        ids = np.concatenate([np.empty(0, "<u4"), *ids_of(groups)])
        ends = np.cumsum([len(p.encode()) for p in joined])
        cuts = (4 * np.searchsorted(np.cumsum(sizes[ids]), ends) + 4).tolist()
        data = ids.tobytes()
        parts = iter([data[i:j] for i, j in zip([0, *cuts], cuts, strict=False)])
        single = iter(ids_of([p for p, f in zip(pieces, follows, strict=True) if not f]))
        return [next(parts) if f else next(single).tobytes() for f in follows]

    return encode


@lru_cache(maxsize=2)
def _memo(tokenizer_json: str) -> PieceMemo:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return PieceMemo(joined_encoder(tokenizer))


def in_groups(texts: list[str | None]) -> Iterator[slice]:
    """Consecutive texts of about ``GROUP_CHARS`` characters together; a longer text is a group."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= GROUP_CHARS:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0
) -> list[TokenFile]:
    """Encode every whole text and write its ids, with ``end_id`` after them, in order of ``doc_id``.

    ``folder`` is a path or URI that all executors can write to. The files
    hold consecutive ranges of ``doc_id`` and are returned in that order, one
    entry for each file. Documents without an id come first; equal ids stand
    side by side in the order of their texts. Null and empty texts hold the end
    id alone. No documents make no file. A file appears under its name only
    when it is whole, so a task that runs twice leaves no part of a file in
    the result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()
    run = uuid.uuid4().hex[:12]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        memo, task = _memo(tokenizer_json), TaskContext.get()
        name = f"{root}/tokens-{run}-{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        writer, total = None, 0
        for batch in batches:
            if writer is None and len(batch):
                store.create_dir(root, recursive=True)
                writer = FrameWriter(store.open_output_stream(f"{name}.part"))
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            for group in in_groups(texts):
                for doc_id, ids in zip(doc_ids[group], memo.encode_texts(texts[group]), strict=True):
                    writer.add(doc_id, ids + end)
                    total += len(ids) // 4 + 1
        if writer:
            writer.finish()
            writer.out.close()
            store.move(f"{name}.part", name)
            made = [[task.partitionId()], [name.rpartition("/")[2]], [len(writer.doc_ids)], [total]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(
                    made, (pa.int32(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                ["part", "name", "documents", "ids"],
            )

    files = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "part int, name string, documents long, ids long")
        .collect()
    )
    return [
        TokenFile(f"{folder.rstrip('/')}/{f['name']}", f["documents"], f["ids"])
        for f in sorted(files)
    ]


def read_token_files(spark: SparkSession, files: list[TokenFile]) -> DataFrame:
    """The documents of ``files``: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it, over all the files in
    their given order; ``ids`` holds little-endian unsigned 32-bit integers. A
    frame that does not match its checksum raises an error.
    """
    before, rows = 0, []
    for f in files:
        rows.append((f.path, before))
        before += f.ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = _open(path)
                with store.open_input_file(name) as source:
                    reader = FrameReader(source)
                    starts = first + np.cumsum(reader.lengths) - reader.lengths
                    for k in range(0, len(starts), ROWS_A_BATCH):
                        upto = min(k + ROWS_A_BATCH, len(starts))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(reader.doc_ids[k:upto], pa.int64()), pa.array(starts[k:upto]),
                             pa.array(map(reader.frame, range(k, upto)), pa.binary())],
                            ["doc_id", "start", "ids"],
                        )

    listed = spark.createDataFrame(rows, "path string, first long")
    return (
        listed.repartition(max(1, len(rows)))
        .mapInArrow(read, "doc_id long, start long, ids binary")
    )


def read_documents(path: str, doc_ids: set[int]) -> dict[int, np.ndarray]:
    """The ids of chosen documents of one file; only their frames are read and decompressed."""
    store, name = _open(path)
    with store.open_input_file(name) as source:
        reader = FrameReader(source)
        return {
            i: np.frombuffer(reader.frame(k), "<u4")
            for k, i in enumerate(reader.doc_ids) if i in doc_ids
        }
