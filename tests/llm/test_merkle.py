"""The Merkle manifest against one built node by node."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from fxledger.llm import jobs, merkle
from tests.llm.plain import sha

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, leaf string"


def plain_leaf(doc: tuple) -> str:
    doc_id, text, lang, source, n_chars = doc[:5]
    fields = [None if v is None else str(v).encode() for v in (doc_id, source, lang, n_chars, text)]
    return sha(b"".join(b"-" if f is None else b"%d:%s" % (len(f), f) for f in fields))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and each one's siblings to the left and right at every height."""
    steps = [[] for _ in nodes]
    height = 1
    while len(nodes) > 1:
        for i, path in enumerate(steps):
            at = i // height
            run = nodes[at // 3 * 3:at // 3 * 3 + 3]
            path.append(("".join(run[:at % 3]), "".join(run[at % 3 + 1:])))
        nodes = [sha("".join(nodes[i:i + 3]).encode()) for i in range(0, len(nodes), 3)]
        height *= 3
    return nodes[0], steps


def plain_proofs(docs: list[tuple]) -> list[tuple]:
    sources = sorted({d[3] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        rows = sorted((d for d in docs if d[3] == source), key=lambda d: (d[0] is not None, d[0] or 0, plain_leaf(d)))
        trees.append((rows, *climb([plain_leaf(d) for d in rows])))
    root, tops = climb([t[1] for t in trees])
    out = []
    for (rows, subroot, steps), top in zip(trees, tops, strict=True):
        for doc, path in zip(rows, steps, strict=True):
            text = doc[1]
            if doc[0] is not None and zlib.crc32(str(doc[0]).encode()) % 2 == 0 and text:
                text = text.replace("\n", "")
            folded = plain_leaf((doc[0], text, *doc[2:]))
            for left, right in path + top:
                folded = sha((left + folded + right).encode())
            proof = sha("".join(a + b for a, b in path + top).encode())
            out.append((doc[0], plain_leaf(doc), subroot, root, proof, folded, folded == root))
    return out


@pytest.mark.parametrize("digits", [1, 2, merkle.DIGITS])
def test_proofs(spark, tmp_path, monkeypatch, digits):
    """Made-up rows: sources of 1 to 85 documents and one of 900, null and empty fields, repeated rows."""
    monkeypatch.setattr(merkle, "DIGITS", digits)
    monkeypatch.setattr(merkle, "BLOCK", merkle.FANOUT**digits)
    monkeypatch.setattr(merkle.unfold, "__defaults__", (digits - 1,))
    sizes = {None: 1, "": 2, "a": 3, "B": 4, "é": 9, "語": 10, "z": 28, "=": 85} | ({"hot": 900} if digits > 1 else {})
    docs = []
    for source, n in sizes.items():
        for i in range(n):
            text = [f"line {i}\nmore", None, "", f"{i} été"][i % 4]
            docs.append((len(docs) * 37 % 5003, text, "en" if i % 3 else None, source, i if i % 5 else None, 1, "x"))
    docs += [docs[5], docs[50], (docs[60][0], "same id", None, docs[60][3], 1, 1, "x"), (None, "no\nid", None, "z", 1, 1, "x")]
    spark.createDataFrame(docs, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.manifest_proofs(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, found)) == Counter(plain_proofs(docs))
    assert {r.verified for r in found} == {True, False}
