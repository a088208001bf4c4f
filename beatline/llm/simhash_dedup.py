"""Near duplicates by SimHash, linked through a Gray-ordered hierarchical index.

Two fingerprints with at most ``max_bits`` differing bits agree in all but ``max_bits`` of
any blocks they are cut into.  Each distinct fingerprint is therefore filed once for every
choice of ``BLOCKS - max_bits`` blocks, under the bits of those blocks; every linked pair
meets in some file.  Within a file, fingerprints are sorted by Gray rank, so those with the
same leading bits are neighbours and form the nodes of a tree.  The tree is searched against
itself from the top: the differing bits of two nodes add up along the way, and a pair of
nodes is dropped with everything below it once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from beatline.llm.components import connected_components
from beatline.llm.texts import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS, BLOCK_BITS = 4, 16
SEED = 42
SLICE = 1 << 12
STEP = 8          # bits that each level of the tree adds
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text: a bit is 1 if it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, "i8")
    for start in range(0, n, SLICE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                           for i in range(start, min(n, start + SLICE))], ">u8")
        ones += np.unpackbits(hashes.view("u1")).reshape(-1, 64).sum(axis=0, dtype="i8")
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit integer; null, empty and blank texts have 0."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def files(max_bits: int) -> list[tuple[int, ...]]:
    """The choices of blocks that a pair may have in common."""
    return list(combinations(range(BLOCKS), BLOCKS - max_bits))


def block(fingerprints, number: int):
    """16 bits of each fingerprint, block 0 being the lowest."""
    return (fingerprints >> np.uint64(BLOCK_BITS * number)) & np.uint64((1 << BLOCK_BITS) - 1)


def reordered(fingerprints: np.ndarray, first: tuple[int, ...]) -> np.ndarray:
    """The fingerprints with the blocks ``first`` on top, the others below."""
    out = np.zeros_like(fingerprints)
    for number in (*first, *(n for n in range(BLOCKS) if n not in first)):
        out = (out << np.uint64(BLOCK_BITS)) | block(fingerprints, number)
    return out


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def close_pairs(codes: np.ndarray, shared_bits: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of distinct codes that agree in the top ``shared_bits`` and differ in 1 to ``max_bits`` others.

    ``codes`` must be in Gray order.  The work in memory at once is bounded.
    """
    depths = [*range(shared_bits, 64, STEP), 64]
    starts = [np.flatnonzero(np.r_[True, (codes[1:] >> np.uint64(64 - d)) != (codes[:-1] >> np.uint64(64 - d))]) for d in depths]
    roots = np.arange(len(starts[0]))
    todo = [(0, roots, roots, np.zeros(len(roots), "u1"))]
    while todo:
        level, a, b, differ = todo.pop()
        if level == len(depths) - 1:
            apart = a != b
            yield starts[-1][a[apart]], starts[-1][b[apart]]
            continue
        below = np.searchsorted(starts[level + 1], np.r_[starts[level], len(codes)])
        children = np.diff(below)
        size = children[a] * children[b]
        ends = np.cumsum(size)
        if len(a) > 1 and ends[-1] > PAIRS_AT_ONCE:
            half = min(max(1, int(np.searchsorted(ends, PAIRS_AT_ONCE))), len(a) - 1)
            todo += [(level, a[half:], b[half:], differ[half:]), (level, a[:half], b[:half], differ[:half])]
            continue
        pair = np.repeat(np.arange(len(a)), size)
        at = np.arange(len(pair)) - np.repeat(ends - size, size)
        left, right = below[a[pair]] + at // children[b[pair]], below[b[pair]] + at % children[b[pair]]
        bits = (codes[starts[level + 1][left]] ^ codes[starts[level + 1][right]]) >> np.uint64(64 - depths[level + 1])
        total = np.bitwise_count(bits)
        near = (left <= right) & (total <= max_bits)
        todo.append((level + 1, left[near], right[near], total[near]))


def linked(fingerprints: np.ndarray, number: int, max_bits: int) -> Iterator[pd.DataFrame]:
    """Linked pairs of one or more whole groups of file ``number``, each pair in its first file only."""
    choices = files(max_bits)
    codes = reordered(fingerprints, choices[number])
    order = np.argsort(gray_rank(codes))
    codes, fingerprints = codes[order], fingerprints[order]
    for i, j in close_pairs(codes, BLOCK_BITS * (BLOCKS - max_bits), max_bits):
        differ = fingerprints[i] ^ fingerprints[j]
        new = np.ones(len(i), bool)
        for earlier in choices[:number]:
            new &= np.any([block(differ, n) != 0 for n in earlier], axis=0)
        yield pd.DataFrame({"a": fingerprints[i[new]].view("i8"), "b": fingerprints[j[new]].view("i8")})


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (a, b) of the distinct fingerprints in column ``fp`` with 1 to ``max_bits`` differing bits."""
    choices = files(max_bits)
    bits = lambda n: F.shiftrightunsigned("fp", BLOCK_BITS * n).bitwiseAND((1 << BLOCK_BITS) - 1)
    filed = distinct.select("fp", F.explode(F.array(*[
        F.struct(F.lit(number).alias("file"), F.xxhash64(*[bits(n) for n in choice]).alias("key"))
        for number, choice in enumerate(choices)])).alias("at")).select("fp", "at.*")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Groups arrive whole and in order; the last one of a batch may go on in the next."""
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (held["file"] == held["file"].iloc[-1]) & (held["key"] == held["key"].iloc[-1])
            yield from groups(held[~last])
            held = held[last]
        if held is not None:
            yield from groups(held)

    def groups(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for number, part in rows.groupby("file"):
            yield from linked(part["fp"].to_numpy("i8").view("u8"), int(number), max_bits)

    return filed.repartition("file", "key").sortWithinPartitions("file", "key").mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest id among all documents it is linked to.

    Links are followed from document to document.  Equal fingerprints become one before the
    search, so a group of copies costs no more than one document.  Null, empty and blank
    texts have the fingerprint 0 and are linked like others; repeated rows give repeated
    rows; a null id never names a component unless all its ids are null; an empty table
    gives an empty result.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), shingle_words).alias("fp")))
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
