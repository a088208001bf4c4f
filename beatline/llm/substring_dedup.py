"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes can only equal another one if both pick the same anchor: the
gram of ``GRAM`` bytes with the smallest hash inside them.  Neighbouring strings mostly share
an anchor, so a text falls into pieces, each the strings of one anchor.  Pieces whose anchor
occurs once in the corpus hold nothing repeated and are dropped at once.  Equal pieces are
counted as one.  If all pieces of an anchor are equal, all their strings repeat.  The rest,
different pieces around a common anchor, meet in one task, where a two-stage suffix sort
brings equal strings together.

Only numbers are shuffled for most of the corpus.  Texts move twice: to cut out the pieces
that must be compared, and to remove what was found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from beatline.llm.suffix_sort import repeated_starts
from beatline.llm.texts import stored, whole_text

LENGTH = 400
GRAM = 128        # a power of two
SLICE = 1 << 18   # strings that start in one slice of a text are handled together
PLACE_BITS = 20
BUFFER = 1 << 20  # bytes of pieces that one suffix sort takes, unless one anchor has more
# Anchors with more different pieces than this are spread by the hash of every single
# string instead, so that no task gets them all.
CROWDED = 5000

BYTE_HASHES = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype="u8") | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(text: np.ndarray, size: int, mixed: bool = True) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on, built from hashes of halves; ``size`` is a sum of powers of two."""
    halves, width, out, done = BYTE_HASHES[text], 1, None, 0
    while True:
        if size & width:
            out = halves if out is None else out[:len(out) - width] * BYTE_HASHES[width.bit_length()] + halves[done:]
            done += width
        width *= 2
        if width > size:
            break
        halves = halves[:-width // 2] * (MIX + np.uint64(2 * width)) + halves[width // 2:]
        halves = halves ^ (halves >> np.uint64(29))
    return (out ^ (out >> np.uint64(32))) * MIX if mixed else out


def text_pieces(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its first and last string start and its anchor's hash."""
    firsts, lasts, anchors = [], [], []
    for start in range(0, len(text) - length + 1, SLICE):
        part = np.frombuffer(text[start:start + SLICE + length - 1], "u1")
        hashes = gram_hashes(part, GRAM)
        places = np.arange(len(hashes), dtype="u8")
        least = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | places  # on a tie the first place
        width, span = 1, length - GRAM + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
        place = (least & np.uint64((1 << PLACE_BITS) - 1)).astype("i8")
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        firsts.append(first + start)
        lasts.append(np.r_[first[1:], len(place)] - 1 + start)
        anchors.append(hashes[place[first]])
    if not firsts:
        return (np.empty(0, "i8"),) * 2 + (np.empty(0, "u8"),)
    return np.concatenate(firsts), np.concatenate(lasts), np.concatenate(anchors)


def corpus_pieces(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``mark``, ``first``, ``last``, ``anchor`` and ``piece`` (a hash of its bytes) for all texts."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found = [], []
            for text in batch["text"]:
                text = bytes(text)
                first, last, anchor = text_pieces(text, length)
                piece = [xxhash.xxh64_intdigest(text[a:b + length]) for a, b in zip(first.tolist(), last.tolist())]
                ids.append(len(first))
                found.append((first, last, anchor.view("i8"), np.array(piece, "u8").view("i8")))
            if sum(ids):
                columns = dict(zip(("first", "last", "anchor", "piece"), map(np.concatenate, zip(*found))))
                yield batch[["doc_id", "mark"]].loc[batch.index.repeat(ids)].reset_index(drop=True).assign(**columns)

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, mark long, first int, last int, anchor long, piece long"
    return texts.where(F.octet_length("text") >= length).select("doc_id", "mark", "text").mapInPandas(cut, schema)


def compared_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Runs of repeated strings (``low`` to ``high``, counted from the piece's start) in different pieces of common anchors.

    ``pieces`` has ``anchor``, ``piece``, ``copies`` and ``content``.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Anchors arrive whole and in order; the last one of a batch may go on in the next."""
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            for _, group in batch.groupby("anchor", sort=False):
                if size > BUFFER and held[-1]["anchor"].iloc[0] != group["anchor"].iloc[0]:
                    yield compare(pd.concat(held, ignore_index=True))
                    held, size = [], 0
                held.append(group)
                size += int(group["content"].map(len).sum())
        if held:
            yield compare(pd.concat(held, ignore_index=True))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["anchor", "piece"])  # a repeated row brings its pieces again
        buffer, sizes = b"".join(map(bytes, rows["content"])), rows["content"].map(len).to_numpy("i8")
        ends = np.cumsum(sizes)
        within = np.arange(len(buffer)) - np.repeat(ends - sizes, sizes)
        wanted = within <= np.repeat(sizes - length, sizes)
        found = repeated_starts(buffer, ends, wanted, np.repeat(rows["copies"].to_numpy("i8"), sizes), length)
        edges = np.diff(np.r_[False, found, False].astype("i1"))  # a piece ends with bytes that start no string
        low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
        piece = np.searchsorted(ends, low, "right")
        return rows[["anchor", "piece"]].iloc[piece].reset_index(drop=True).assign(low=within[low], high=within[high])

    return (pieces.repartition("anchor").sortWithinPartitions("anchor", "piece").select("anchor", "piece", "copies", "content")
            .mapInPandas(search, "anchor long, piece long, low int, high int"))


def counted_strings(pieces: DataFrame, length: int) -> DataFrame:
    """The same result as ``compared_pieces`` by counting the hash of every single string over all tasks."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch[start:start + 256]
                contents = [bytes(c) for c in part["content"]]
                starts = [range(len(c) - length + 1) for c in contents]
                yield part[["anchor", "piece", "copies"]].loc[part.index.repeat([len(r) for r in starts])].reset_index(drop=True).assign(
                    low=np.concatenate(starts), string=[xxhash.xxh3_128_digest(c[i:i + length]) for c, r in zip(contents, starts) for i in r])

    single = pieces.select("anchor", "piece", "copies", "content").mapInPandas(
        strings, "anchor long, piece long, copies long, low int, string binary")
    often = single.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    return single.join(often, "string", "left_semi").select("anchor", "piece", "low", F.col("low").alias("high")).distinct()


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``mark`` and ``spans``: bytes (``start``, ``end``) covered by repeated strings, not yet merged."""
    pieces = corpus_pieces(texts, length)
    shared = stored(pieces.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("piece") == F.max("piece")).alias("alike")).where("n > 1").select("anchor", "alike"))
    found = stored(pieces.join(shared, "anchor"))
    variants = found.where("NOT alike").groupBy("anchor", "piece").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "mark", "first", "last")).alias("at"))
    cut = F.substring(F.col("text"), F.col("at.first") + 1, F.col("at.last") - F.col("at.first") + length)
    differing = stored(
        variants.join(texts.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), "text"),
                      F.col("at.doc_id").eqNullSafe(F.col("_id")) & (F.col("at.mark") == F.col("_mark")))
        .select("anchor", "piece", "copies", cut.alias("content")))
    crowded = differing.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor")
    runs = compared_pieces(differing.join(crowded, "anchor", "left_anti"), length).unionByName(
        counted_strings(differing.join(crowded, "anchor", "left_semi"), length))
    span = lambda first, last: F.struct(first.cast("int").alias("start"), (last + length).cast("int").alias("end")).alias("span")
    alike = found.where("alike").select("doc_id", "mark", span(F.col("first"), F.col("last")))
    parts = found.where("NOT alike").join(runs, ["anchor", "piece"]).select(
        "doc_id", "mark", span(F.col("first") + F.col("low"), F.col("first") + F.col("high")))
    return alike.unionByName(parts).groupBy("doc_id", "mark").agg(F.collect_set("span").alias("spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """A struct of the merged ``spans`` and the remaining bytes (``kept``)."""

    @F.pandas_udf("spans array<struct<start:int,end:int>>, kept binary")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, found):
            text, merged, kept, at = bytes(text), [], [], 0
            for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            for span in merged:
                kept.append(text[at:span["start"]])
                at = span["end"]
            rows.append((merged, b"".join(kept) + text[at:]))
        return pd.DataFrame(rows, columns=["spans", "kept"])

    return remove(text, spans)


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (removed byte ranges) and ``kept`` (the bytes that remain).

    Every byte covered by a string of ``length`` bytes that also starts anywhere else goes,
    the first occurrence included; strings are those of the original texts, as UTF-8, and
    don't cross documents.  ``length`` is at least ``GRAM``.  Null texts count as empty.
    Repeated rows repeat each other's strings.  An empty table gives an empty result; other
    columns are ignored.
    """
    text = whole_text(text_col)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("mark"), text.cast("binary").alias("text"))
    spans = repeated_spans(texts, length).select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), "spans")
    joined = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left")
    return joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), without_spans(F.col("text"), F.col("spans")).alias("out")).select(
        "doc_id", "n_bytes", "out.*")
