"""Exact, near and substring duplicates against plain versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from beatline.llm import jobs, substring_dedup
from beatline.llm.components import connected_components
from beatline.llm.exact_dedup import exact_duplicate_groups
from beatline.llm.simhash_dedup import close_pairs, fingerprint, fingerprint_links, gray_rank, near_duplicates
from beatline.llm.suffix_sort import repeated_starts, sorted_suffixes
from tests.conftest import data_dir
from tests.llm import plain


def test_exact_groups_match_sql(spark):
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = con.execute(jobs.EXACT_DEDUP_SQL).fetchall()
    assert sorted(want) == sorted(map(tuple, jobs.exact_dedup_job(spark, folder).collect()))


def test_exact_groups_of_odd_rows(spark):
    groups = defaultdict(list)
    for i, text, *_ in plain.odd_documents():
        groups[re.sub(plain.SPACE, "", text or "")].append((-len(text or ""), i is not None, i))
    got = {row.doc_id: row for row in exact_duplicate_groups(plain.odd_frame(spark)).collect()}
    for members in groups.values():
        for _, _, i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(members)[2], len(members), i == min(members)[2])


def test_two_stage_sort_orders_suffixes():
    r = random.Random(3)
    for _ in range(400):
        letters = "abcdefghij"[:r.choice([1, 2, 10])]
        pieces = ["".join(r.choice(letters) for _ in range(r.randint(1, 30))).encode() for _ in range(r.randint(1, 6))]
        buffer, sizes, depth = b"".join(pieces), np.array(list(map(len, pieces))), r.choice([1, 3, 8])
        ends = np.cumsum(sizes)
        wanted = np.arange(len(buffer)) - np.repeat(ends - sizes, sizes) <= np.repeat(sizes - depth, sizes)
        order = sorted_suffixes(buffer, ends, wanted, depth)
        strings = [buffer[p:p + depth] for p in order]
        assert strings == sorted(strings) and sorted(order) == np.flatnonzero(wanted).tolist()
        found = repeated_starts(buffer, ends, wanted, np.ones(len(buffer), "i8"), depth)
        assert [bool(found[p]) for p in order] == [strings.count(s) > 1 for s in strings]


@pytest.mark.parametrize("crowded", [5000, 2])
def test_repeated_strings_are_removed(spark, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    r = random.Random(9)
    words = ["".join(r.choice("abcdeé") for _ in range(5)) for _ in range(300)]
    prose = lambda n: " ".join(r.choice(words) for _ in range(n))
    shared = [prose(n) for n in (40, 100, 200)] + ["x" * 900, "ab" * 500]
    docs = [(n, prose(r.choice([0, 20, 80])) + r.choice(shared)[r.choice([0, 7]):] + prose(r.choice([0, 30]))) for n in range(120)]
    docs += [(500, None), (501, "short")]
    result = substring_dedup.remove_repeated_strings(spark.createDataFrame(docs, "doc_id bigint, text string"), 200)
    removed = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    got = {row[0]: tuple(row[1:]) for row in result.select("doc_id", "n_bytes", removed, F.size("spans"), F.sha2("kept", 256)).collect()}
    assert got == plain.repeated_strings(docs, 200)


@pytest.mark.parametrize("crowded", [5000, 1])
def test_repeated_rows_bring_no_more_spans(spark, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    r = random.Random(12)
    prose = lambda n: " ".join("".join(r.choices("abcde", k=5)) for _ in range(n))
    shared = prose(150)
    first, second = f"{prose(50)} {shared} {prose(50)}", f"{prose(50)} {shared} {prose(50)}"

    def spans(copies: int) -> dict[int, set]:
        texts = spark.createDataFrame([(1, 1, first.encode())] * copies + [(2, 2, second.encode())] * 2, "doc_id long, mark long, text binary")
        rows = substring_dedup.repeated_spans(texts, 200).collect()
        assert all(len(row.spans) == len(set(row.spans)) for row in rows)
        return {row.doc_id: set(row.spans) for row in rows}

    assert spans(2) == spans(40)


def test_near_duplicates_match_all_pairs(spark):
    docs = plain.odd_documents()[:-1]
    copies = [(200 + n, " ".join(w for k, w in enumerate(plain.words(docs[67][1])) if k != 50 * n)) for n in range(12)]
    docs = [(i, t) for i, t, *_ in docs] + copies
    prints = [plain.simhash(t) for _, t in docs]
    first = defaultdict(list)
    for (i, _), root in zip(docs, plain.components(prints, 2)):
        first[root].append(i)
    want = {i: min(ids) for ids in first.values() for i in ids}
    rows = near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {row.doc_id: row.fp % (1 << 64) for row in rows} == dict(zip((i for i, _ in docs), prints))
    assert {row.doc_id: row.component_id for row in rows} == want and len(rows) == len(docs)
    assert len(set(want.values())) < len(want)
    assert fingerprint(" ") == fingerprint(None) == 0


def test_links_between_crowded_fingerprints(spark):
    r = random.Random(4)
    centre = r.getrandbits(64)
    prints = list({centre ^ sum(1 << b for b in r.sample(range(64), r.choice([1, 2, 3, 5]))) for _ in range(400)} | {r.getrandbits(64) for _ in range(200)})
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    want = {frozenset((signed(a), signed(b))) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= 2}
    rows = fingerprint_links(spark.createDataFrame([(signed(p),) for p in prints], "fp bigint"), 2).collect()
    assert {frozenset(row) for row in rows} == want and len(rows) == len(want)


def test_gray_order_keeps_shared_leading_bits_together():
    codes = np.random.default_rng(1).integers(0, 1 << 63, 500, dtype="u8")
    codes = codes[np.argsort(gray_rank(codes))]
    top = (codes >> np.uint64(58)).tolist()
    assert len(set(top)) == 1 + sum(a != b for a, b in zip(top, top[1:]))
    assert list(close_pairs(codes[:1], 32, 2))[0][0].size == 0


def test_components_of_a_long_chain(spark):
    links = [(n, n + 1) for n in range(300)] + [(900, 901), (900, 900), (950, 950), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {n: 0 for n in range(301)} | {900: 900, 901: 900, 950: 950}
