"""Plain, slow versions of the corpus operators, and small tables to compare them on."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import xxhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = r"[\x20\x09-\x0D]"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def odd_documents() -> list[tuple]:
    """Made-up documents: nulls in every column, blank, repeated and very long texts, copies and ties."""
    r = random.Random(11)
    vocabulary = ["".join(r.choice("abcdefghéß") for _ in range(r.randint(1, 8))) for _ in range(200)]
    prose = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    passage = prose(120)
    rows = [(n, f"{prose(r.choice([5, 40]))} {r.choice([passage, prose(9), ''])}\n{prose(12)}", r.choice(["en", "de", None]),
             r.choice(["a", "a", "a", "b", None])) for n in range(60)]
    rows += [(100, None, None, None), (101, "", "en", "a"), (102, " \t\n ", "de", "b"), (103, passage, "en", None),
             (104, passage.replace(" ", "  "), "en", "a"), (105, passage, "de", "b"), (106, "x" * 3000, None, "a"),
             (107, prose(20_000), "en", "a"), (108, "Ärger \x1cmit 漢字 😀", "de", "a"), (109, "12 34 !!", "en", "a")]
    return rows + [rows[0], rows[0], (None, prose(30), "en", "a")]


# Columns that other steps might have left, under names that the operators use themselves.
CLASHING = "size bigint, kept string, spans string, score double, fp bigint, words string, label string, place bigint"
SCHEMA = "doc_id bigint, text string, lang string, source string, "


def odd_frame(spark, rows=None):
    rows = odd_documents() if rows is None else rows
    return spark.createDataFrame([(*row, *[None] * 8) for row in rows], SCHEMA + CLASHING)


def repeated_strings(docs: list[tuple], length: int) -> dict:
    """Bytes, removed bytes, removed runs and digest of the rest, for each id."""
    texts = [(i, (t or "").encode()) for i, t in docs]
    count = Counter(text[k:k + length] for _, text in texts for k in range(len(text) - length + 1))
    out = {}
    for i, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if count[text[k:k + length]] > 1:
                gone[k:k + length] = True
        runs = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        out[i] = (len(text), int(gone.sum()), runs, hashlib.sha256(bytes(np.frombuffer(text, "u1")[~gone])).hexdigest())
    return out


def simhash(text: str | None) -> int:
    found = words((text or "").translate(LOWER))
    shingles = [" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[int], bits: int) -> list[int]:
    """The place of the first fingerprint that each one can reach."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root
