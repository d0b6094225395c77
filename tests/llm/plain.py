"""What the text jobs return, worked out row by row in plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import xxhash


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def blank_split(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def fingerprint(text: str | None) -> int:
    words = blank_split(text.translate({c: c + 32 for c in range(65, 91)}) if text else None)
    shingles = [words[i:i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int], doc_ids: list[int], bits: int = 4) -> list[int]:
    """The smallest id reachable from each document, comparing all pairs."""
    values = np.array(prints, np.uint64)
    component = [-1] * len(prints)
    for start in np.argsort(doc_ids, kind="stable"):
        if component[start] >= 0:
            continue
        todo = [start]
        component[start] = doc_ids[start]
        while todo:
            for other in np.flatnonzero(np.bitwise_count(values ^ values[todo.pop()]) <= bits):
                if component[other] < 0:
                    component[other] = doc_ids[start]
                    todo.append(other)
    return component


def content_words(text: str | None) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def contamination(docs: list[tuple], benchmark: list[tuple]) -> list[tuple]:
    windows: dict[tuple, set] = {}
    for item_id, text in benchmark:
        words = content_words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item_id)
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        words, hit, items = content_words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        names = sorted(str(i) for i in items if i is not None)
        out.append((doc_id, len(words), len(hit), len(names), sha(",".join(names).encode()),
                    bool(hit) and 20 * len(hit) >= len(words)))
    return out


def quality_counts(text: str | None) -> tuple[int, ...]:
    words = [w.decode() for w in blank_split(text)]
    lines = [x for x in (text or "").split("\n") if blank_split(x)]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def without_repeats(docs: list[tuple]) -> list[tuple]:
    first: dict[tuple, int] = {}
    split = [(i, blank_split(t)) for i, t in docs]
    for doc_id, words in split:
        for i in range(len(words) - 12):
            window = tuple(words[i:i + 13])
            first[window] = min(first.get(window, doc_id), doc_id)
    out = []
    for doc_id, words in split:
        gone = {i + j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < doc_id for j in range(13)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), sha(kept)))
    return out


def id_digest(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def crc(data: bytes) -> int:
    return zlib.crc32(data)
