"""Resampling, filter audit and packing against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from itertools import permutations, product

import numpy as np
from tokenizers import Tokenizer

from beatline.llm import resampling
from beatline.llm.bpe import load_tokenizer
from beatline.llm.filter_audit import MEASURES, audit_filters
from beatline.llm.ordered import along_order
from beatline.llm.packing import hilbert_keys, pack_documents
from beatline.llm.resampling import ngram_buckets, resample_to_target
from pyspark.sql import functions as F
from tests.llm import plain


def ngrams(text: str | None, longest: int) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(plain.LOWER))
    return [" ".join(found[k:k + n]) for n in range(1, longest + 1) for k in range(len(found) - n + 1)]


def bucket(ngram: str) -> int:
    return zlib.crc32(ngram.encode()) % 10000


def test_ngram_buckets_in_small_portions(monkeypatch):
    texts = [row[1] for row in plain.odd_documents() if len(row[1] or "") < 9000]
    for portion, longest in ((1, 1), (1, 3), (40, 2), (1 << 20, 4)):
        monkeypatch.setattr(resampling, "PORTION", portion)
        for text in texts:
            got = np.concatenate([*ngram_buckets((text or "").encode(), longest), np.empty(0, "i8")])
            assert sorted(got.tolist()) == sorted(map(bucket, ngrams(text, longest)))


def test_resampling_matches_a_plain_version(spark):
    rows = plain.odd_documents()
    target = [rows[3][1], rows[5][1], None, "12 34 ärger"]
    count = lambda texts: np.bincount([bucket(n) for t in texts for n in ngrams(t, 2)], minlength=10000).tolist()
    s, t = count([row[1] for row in rows]), count(target)
    want = []
    for i, text, *_ in rows:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10000) / ((s[b] + 1) * (sum(t) + 10000))))
                 for b in map(bucket, ngrams(text, 2))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(ngrams(text, 1)), len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((row for row in want if row[1] >= 20), key=lambda row: (-row[4], row[0] is not None, row[0]))
    drawn = eligible[:25 * len(eligible) // 100]
    got = resample_to_target(plain.odd_frame(spark), spark.createDataFrame([(x,) for x in target], "text string")).collect()
    key = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted((tuple(row)[:5] for row in got), key=key) == sorted(want, key=key)
    assert [tuple(row)[:5] for row in sorted((row for row in got if row["rank"]), key=lambda row: row["rank"])] == drawn
    assert sorted(row["rank"] for row in got if row["rank"]) == list(range(1, len(drawn) + 1))


def test_resampling_of_nothing_and_towards_nothing(spark):
    nothing, some = plain.odd_frame(spark, []), plain.odd_frame(spark)
    assert resample_to_target(nothing, some).count() == 0
    assert resample_to_target(some, nothing).where("rank IS NOT NULL").count() > 0


def failing(text: str, copy: bool) -> str:
    found = plain.words(text)
    checks = [len(found) < 50, 100 * len(set(found)) < 65 * len(found), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
              bool(re.search(r"[#$%&*|]", text)), copy]
    return "".join(letter for letter, fails in zip("ABCDE", checks) if fails)


def test_filter_audit_follows_every_order(spark):
    rows = plain.odd_documents() + [(200 + n, text, "en", "a") for n, text in enumerate(["A B C " * 30, "a # b", "LOUD " + "word " * 60])]
    labels = [(i, i % 2, i % 3 % 2) for i in range(120)] + [(5, None, None)]
    marks = {i: (q, t) for i, q, t in labels[:120]}
    size = lambda i: math.inf if i is None else i
    judged = [(source or "", failing(text or "", any((text or "") == (other[1] or "") and size(other[0]) < size(i) for other in rows)),
               *marks.get(i, (0, 0))) for i, text, _, source in rows]
    want = {}
    for part, order in product({row[0] for row in judged}, map("".join, permutations("ABCDE"))):
        docs = [row for row in judged if row[0] == part]
        for step, letter in enumerate(order, 1):
            gone = [row for row in docs if set(row[1]) & set(order[:step - 1])]
            removed = [row for row in docs if letter in row[1] and row not in gone]
            want[part, order, step] = [len(docs) - len(gone) - len(removed), len(removed), sum(letter in row[1] for row in gone),
                                       sum(row[1] == letter for row in docs), sum(row[2] for row in removed), sum(row[3] for row in removed)]
    shapley = {}
    for (part, order, step), found in want.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + found[1]
    got = audit_filters(plain.odd_frame(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == len(want)
    for row in got:
        key = row.part, row.filter_order, row.step
        assert [row[m] for m in MEASURES] == want[key] + [shapley[row.part, row.filter_order[row.step - 1]]], key


def test_filter_audit_of_nothing(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(plain.odd_frame(spark, []), labels).count() == 0


def test_hilbert_curve_visits_every_cell_by_single_steps():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_packed_pieces_hold_every_id_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rows = Tokenizer.from_file(path), [row for row in plain.odd_documents() if row[0] is not None][:-2]
    pieces = pack_documents(plain.odd_frame(spark, rows).repartition(5), load_tokenizer(spark, path), length=256).collect()
    by_doc, by_sequence = {}, {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert piece.start == len(by_doc.setdefault(piece.doc_id, [])) and piece.offset == by_sequence.get(piece.sequence_id, 0)
        by_doc[piece.doc_id] += ids
        by_sequence[piece.sequence_id] = piece.offset + len(ids)
    assert by_doc == {i: library.encode(text or "", add_special_tokens=False).ids + [1] for i, text, *_ in rows}
    assert all(piece.doc_tokens == len(by_doc[piece.doc_id]) for piece in pieces)
    assert [by_sequence[n] for n in range(len(by_sequence))][:-1] == [256] * (len(by_sequence) - 1)


def test_packing_keeps_repeated_rows_and_puts_like_beside_like(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert pack_documents(plain.odd_frame(spark, []), load_tokenizer(spark, path)).count() == 0
    texts = ["the cat sat on the mat and saw the dog " * 5, "0 1 2 3 4 5 6 7 8 9 = + - * / ( ) [ ] " * 5]
    rows = [(n, texts[n % 2], "en", "a") for n in range(20)] + [(3, texts[1], "en", "a"), (None, texts[0], None, None)]
    pieces = pack_documents(plain.odd_frame(spark, rows), load_tokenizer(spark, path), length=64)
    kinds = [-1 if p.doc_id is None else p.doc_id for p in pieces.where("start = 0").orderBy("sequence_id", "offset").collect()]
    assert len(kinds) == 22 and sum((a == -1 or a % 2 == 0) != (b == -1 or b % 2 == 0) for a, b in zip(kinds, kinds[1:])) == 1


def test_totals_along_an_order(spark):
    rows = spark.range(1000).select((F.col("id") * 37 % 1000).alias("at"), (F.col("id") % 7).alias("n")).repartition(6)
    got = along_order(rows, [F.desc("at")], F.col("n"), "totals").orderBy(F.desc("at")).collect()
    total = 0
    for row in got:
        assert row.before == total
        total += row.n
