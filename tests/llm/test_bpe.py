"""BPE against the public tokenizer library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from beatline.llm.bpe import Encoder, MergeTable, decode_slices, encode_and_decode, encode_slices, load_tokenizer, sliced, sufficient_lookahead
from beatline.llm.token_ids import BulkEncoder
from tests.llm import plain

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def table():
    with open(PATH, encoding="utf-8") as file:
        return MergeTable(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_slices_of_any_size_give_the_library_ids(table, library):
    r, encoder = random.Random(1), Encoder(table)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "'", "'s", "'ll", "<|endoftext|>", "<|endo", "-", "=", "1", "000", "　", "漢", "😀", "ing", "\x85", "\x1c"]
    for _ in range(500):
        text = "".join(r.choice(parts) * r.choice([1, 1, 2, 40]) for _ in range(r.choice([3, 30])))
        packed = list(encode_slices(sliced(text, r.choice([1, 2, 7, 1000])), encoder))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(b"".join(packed), "<u4").tolist() == ids
        assert "".join(decode_slices(packed, table)) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ["a" * 9000, "-" * 5000 + "b", " " * 9000 + "x", " " * 9000, "thequickbrown" * 700, " " + "é" * 4000, "\n" * 5000 + " y"])
def test_words_longer_than_the_lookahead(table, library, text):
    encoder = Encoder(table)
    held = []
    packed = []
    for part in sliced(text, 500):
        packed.append(encoder.feed(part))
        held.append(len(encoder.text) + len(encoder.tail))
    packed.append(encoder.finish())
    assert np.frombuffer(b"".join(packed), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert max(held) < 4 * table.lookahead + 1000


def test_merge_lists_must_be_in_training_order():
    assert sufficient_lookahead([(b"a", b"b"), (b"ab", b"c")]) >= 3
    with pytest.raises(ValueError):
        sufficient_lookahead([(b"ab", b"c"), (b"a", b"b")])


def test_odd_documents_round_trip(spark, library):
    docs = plain.odd_documents()
    rows = encode_and_decode(plain.odd_frame(spark), load_tokenizer(spark, PATH)).collect()
    want = sorted((str(i), library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, *_ in docs)
    assert sorted((str(row.doc_id), np.frombuffer(row.ids, "<u4").tolist(), row.decoded) for row in rows) == want


def test_bulk_encoder_gives_the_library_ids(library):
    with open(PATH, encoding="utf-8") as file:
        encoder = BulkEncoder(file.read())
    r = random.Random(2)
    parts = ["a", "The", " ", "\n", "\t", "é", "'ll", "<|endoftext|>", "<|endo", "-", "007", "　", "漢", "😀", "ing", "\x85", "\x1c"]
    texts = ["", *("".join(r.choice(parts) * r.choice([1, 1, 40]) for _ in range(30)) for _ in range(300)), "b" + " " * 1_000_000 + "x"]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
