"""Byte-level BPE as a streaming transducer with bounded lookahead, and its decoder.

Text is read in slices.  A word leaves the encoder as soon as the text behind it can no
longer change it; inside a very long word, a token leaves once it lies further from the
end of the known bytes than the merge list can reach (``MergeTable.lookahead``).  The
encoder therefore holds a bounded amount of text, however long a document or a word is.

Why the reach is bounded: run the merges in rank order over a known prefix, once with and
once without more text behind it.  The two runs agree left of a frontier that starts at
the end of the prefix.  A merge (a, b) moves the frontier left, by the bytes of ``a``, only
if ``b`` starts at the frontier.  The next such merge has a higher rank, and its right part
starts with ``a``.  The longest chain of merges of this kind, measured in bytes, is the
lookahead.  Cutting a token sequence at a token's border leaves the rest unchanged, so
encoding can go on from there.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

SLICE_CHARS = 1 << 15
CACHED_WORDS = 200_000
NO_RANK = 1 << 40

SPACE, LETTER, DIGIT = r"\p{White_Space}", r"\p{L}", r"\p{N}"
OTHER = rf"[^{SPACE}{LETTER}{DIGIT}]"
# How byte-level BPE splits text into words before merging: letters, English contractions,
# numbers, other signs, and white space, of which the last character goes to the next word.
WORDS = regex.compile(rf" ?{LETTER}+|'(?:s|t|re|ve|m|ll|d)| ?{DIGIT}+| ?{OTHER}+|{SPACE}+(?!\P{{White_Space}})|{SPACE}+")
# What continues a word that has already been cut, by the kind of its last character; of
# white space the last character stays back, since it may belong to the next word.
CONTINUED = [regex.compile(p) for p in (rf"{LETTER}*", rf"{DIGIT}*", rf"{OTHER}*", rf"(?:{SPACE}*(?={SPACE}))?")]


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order for the
    code points from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """Vocabulary, merge ranks and sufficient lookahead of a byte-level BPE file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, vocab = spec["model"], spec["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: as_bytes(token) for token, i in (vocab | self.special).items()}
        self.byte_id = [vocab[c] for c in byte_characters()]
        self.rank = {(vocab[a] << 32) | vocab[b]: r for r, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.lookahead = sufficient_lookahead([(as_bytes(a), as_bytes(b)) for a, b in pairs])

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the pair of lowest rank merges first, on a tie the leftmost."""
        ids = [self.byte_id[b] for b in piece]
        rank = self.rank.get
        ranks = [rank(a << 32 | b, NO_RANK) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < NO_RANK:
            at = ranks.index(best)
            ids[at:at + 2] = [self.merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(ids[at - 1] << 32 | ids[at], NO_RANK)
            if at < len(ranks):
                ranks[at] = rank(ids[at] << 32 | ids[at + 1], NO_RANK)
        return ids

    def settled(self, piece: bytes) -> tuple[list[int], bytes]:
        """The tokens of an unfinished word that no further text can change, and the bytes left."""
        out: list[int] = []
        window = 3 * self.lookahead
        while len(piece) >= window:
            done, ids = 0, self.merge(piece[:window])
            for i in ids:
                if done + len(self.bytes_of[i]) > window - self.lookahead:
                    break
                done += len(self.bytes_of[i])
                out.append(i)
            piece = piece[done:]
        return out, piece

    def word(self, piece: bytes) -> list[int]:
        """Token ids of one whole word."""
        out, rest = self.settled(piece)
        return out + self.merge(rest)


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes back from the end of known text a merge list can still change tokens.

    Requires what training yields: each part of a merge is a byte or made by an earlier merge.
    """
    made = {bytes([b]) for b in range(256)}
    for a, b in merges:
        if a not in made or b not in made or a + b in made:
            raise ValueError("the merge list uses a token before it is made, or makes it twice")
        made.add(a + b)
    reach: dict[bytes, int] = {}  # the longest later chain whose first right part starts with these bytes
    longest = 1
    for a, b in reversed(merges):
        far = len(a) + reach.get(a, 0)
        longest = max(longest, far)
        for n in range(1, len(b) + 1):
            if reach.get(b[:n], 0) < far:
                reach[b[:n]] = far
    return longest + max(map(len, made))


class WordCache(dict):
    """Packed ids of recent words; it starts afresh when full."""

    def __init__(self, table: MergeTable):
        super().__init__()
        self.table = table

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        packed = np.array(self.table.word(word.encode()), "<u4").tobytes()
        if len(word) < 64:
            self[word] = packed
        return packed


class Encoder:
    """Turns a text that arrives in slices into packed ids (little-endian, 32 bits each)."""

    def __init__(self, table: MergeTable, cache: WordCache | None = None):
        self.table, self.cache = table, cache if cache is not None else WordCache(table)
        self.special = regex.compile("|".join(map(regex.escape, sorted(table.special, key=len, reverse=True))) or r"(?!)")
        self.held_back = max(map(len, table.special), default=1) - 1
        self.text, self.cut, self.tail = "", None, b""

    def feed(self, text: str) -> bytes:
        """The ids that are certain once ``text`` has been read."""
        self.text += text
        out = [self._specials()]
        free = len(self.text) - self.held_back
        if free > 0:
            ids, left = self._words(self.text[:free], ended=False)
            out.append(ids)
            self.text = left + self.text[free:]
        return b"".join(out)

    def finish(self) -> bytes:
        """The remaining ids; the encoder is then ready for another text."""
        out = self._specials() + self._words(self.text, ended=True)[0]
        self.text = ""
        return out

    def _specials(self) -> bytes:
        out, at = [], 0
        for m in self.special.finditer(self.text):
            out += [self._words(self.text[at:m.start()], ended=True)[0], self.table.special[m[0]].to_bytes(4, "little")]
            at = m.end()
        self.text = self.text[at:]
        return b"".join(out)

    def _words(self, text: str, ended: bool) -> tuple[bytes, str]:
        """Ids of the words in ``text``, and what must wait for more text."""
        out = []
        if self.cut:
            ids, text = self._continue(text, ended)
            out.append(ids)
            if self.cut:
                return out[0], text
        if ended:
            return b"".join(chain(out, map(self.cache.__getitem__, WORDS.findall(text)))), ""
        words, done = WORDS.findall(text), len(text)
        while words and done > len(text) - 2:  # the next character, and the one behind it, decide where a word ends
            done -= len(words.pop())
        out += map(self.cache.__getitem__, words)
        text = text[done:]
        if len(text) > 3 * self.table.lookahead:  # one word fills all of it
            self.cut = CONTINUED[next(i for i, kind in enumerate((LETTER, DIGIT, OTHER, SPACE)) if regex.match(kind, text[1]))]
            first, rest = text[:1], text[1:]
            self.tail = first.encode()
            ids, text = self._continue(rest, ended)
            out.append(ids)
        return b"".join(out), text

    def _continue(self, text: str, ended: bool) -> tuple[bytes, str]:
        """Go on with a word whose beginning has already been emitted."""
        end = self.cut.match(text).end()
        if ended and self.cut is CONTINUED[-1] and end == len(text) - 1:
            end = len(text)  # white space up to the end of the text is one word
        self.tail += text[:end].encode()
        ids, self.tail = self.table.settled(self.tail)
        over = ended or end < len(text) - (self.cut is CONTINUED[-1])
        if over:
            ids += self.table.merge(self.tail)
            self.cut, self.tail = None, b""
        return np.array(ids, "<u4").tobytes(), text[end:]


def encode_slices(slices: Iterable[str], encoder: Encoder) -> Iterator[bytes]:
    """Packed ids of one text, as they become certain."""
    for part in slices:
        yield encoder.feed(part)
    yield encoder.finish()


def decode_slices(slices: Iterable[bytes], table: MergeTable) -> Iterator[str]:
    """Text of packed ids; bytes of an unfinished character wait for the next slice.

    Bytes that are no UTF-8 become U+FFFD.  A slice may end anywhere between two ids.
    """
    characters = codecs.getincrementaldecoder("utf-8")("replace")
    for part in slices:
        yield characters.decode(b"".join(map(table.bytes_of.__getitem__, np.frombuffer(part, "<u4").tolist())))
    yield characters.decode(b"", final=True)


def sliced(whole, size: int = SLICE_CHARS) -> Iterator:
    return (whole[i:i + size] for i in range(0, len(whole), size))


@lru_cache(maxsize=1)
def _encoder(source: str) -> Encoder:
    """One table and word cache for each Python worker."""
    return Encoder(MergeTable(source))


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file as a broadcast, so workers needn't have it.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_column(tokenizer: Broadcast):
    """A column function: text to packed ids (null: no ids)."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = _encoder(tokenizer.value)
        return pd.Series([b"".join(encode_slices(sliced(t or ""), encoder)) for t in texts])

    return encode


def decode_column(tokenizer: Broadcast):
    """A column function: packed ids to text (null: empty)."""

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        table = _encoder(tokenizer.value).table
        return pd.Series(["".join(decode_slices(sliced(p or b"", 4 * SLICE_CHARS), table)) for p in packed])

    return decode


def encode_and_decode(docs: DataFrame, tokenizer: Broadcast, text_col: str = "text", id_col: str = "doc_id",
                      keep_text: bool = False) -> DataFrame:
    """``doc_id``, the packed ``ids`` of each whole text and the text ``decoded`` from them.

    ``keep_text`` adds the original ``text``.
    Both steps share one pass and one worker.  Strings of special tokens in a text become
    those tokens.  Null texts count as empty and have no ids; repeated rows are encoded
    one by one; other columns are ignored; an empty table gives an empty result.
    """

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        encoder = _encoder(tokenizer.value)
        ids = [b"".join(encode_slices(sliced(t or ""), encoder)) for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": ["".join(decode_slices(sliced(p, 4 * SLICE_CHARS), encoder.table)) for p in ids]})

    text = [F.col(text_col).alias("text")] if keep_text else []
    return docs.select(F.col(id_col).alias("doc_id"), *text, both(F.col(text_col)).alias("out")).select("doc_id", *["text"] * keep_text, "out.*")
