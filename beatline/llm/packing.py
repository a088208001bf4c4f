"""Packing tokenized documents into sequences of one length, similar documents together.

Documents lie along a space-filling curve: the hashed counts of a document's tokens are
projected to three dimensions, and the Hilbert curve through that space puts neighbours in
a row.  The ids of all documents, end to end in this order, are cut into sequences, so only
the last one needs padding.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from beatline.llm.ordered import along_order, written
from beatline.llm.token_ids import bulk_encoder

LENGTH = 2048
HASHED = 256         # hashed token counts of a document
DIMENSIONS = 3
BITS = 16            # of each dimension in the curve's key
PART = 256           # documents that are cut at once
SPREAD = 4           # the curve covers this many standard deviations to either side

MIX = np.uint64(0x9E3779B97F4A7C15)
PROJECTION = np.random.default_rng(13).standard_normal((HASHED, DIMENSIONS))


def document_point(ids: np.ndarray) -> np.ndarray:
    """A document's place: the square roots of its hashed token shares, projected.

    Roots keep the few most frequent tokens from deciding everything.
    """
    counts = np.bincount((ids.astype("u8") * MIX >> np.uint64(56)).astype("i8"), minlength=HASHED)
    return np.sqrt(counts / max(len(ids), 1)) @ PROJECTION


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of ``cells``, rows of whole coordinates below ``2 ** bits``.

    From the coarsest bit to the finest, the cube is turned so that the curve enters and
    leaves each part at a common corner; the turned coordinates, bit by bit, count the parts
    in Gray order.
    """
    axes = list(cells.T.astype("i8"))
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for n, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            exchange = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[n] = axis ^ exchange
            axes[0] = axes[0] ^ np.where(upper, below, exchange)
    for n in range(1, len(axes)):
        axes[n] = axes[n] ^ axes[n - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ flips) >> bit & 1
    return keys


def encode_and_place(texts: Column, tokenizer: Broadcast, end_id: int, packed_as: str) -> Column:
    """A struct of the ``ids`` of a text and ``end_id`` (packed), their number and the text's ``point``."""

    @F.pandas_udf("ids binary, doc_tokens long, point array<double>")
    def encode(texts: pd.Series) -> pd.DataFrame:
        encoder, rows = bulk_encoder(tokenizer.value), []
        for text in texts:
            ids = np.append(encoder.encode(text or ""), end_id)
            rows.append((ids.astype(packed_as).tobytes(), len(ids), document_point(ids)))
        return pd.DataFrame(rows, columns=["ids", "doc_tokens", "point"])

    return encode(texts)


@F.pandas_udf(LongType())
def curve_key(points: pd.Series) -> pd.Series:
    """The Hilbert key of standardised points; what lies too far out goes to the edge."""
    scaled = (np.stack(points.to_numpy()) + SPREAD) / (2 * SPREAD) * (1 << BITS)
    return pd.Series(hilbert_keys(np.clip(np.floor(scaled), 0, (1 << BITS) - 1).astype("i8"), BITS))


def standardised(encoded: DataFrame) -> Column:
    """The column ``point`` in standard deviations from the mean of all documents."""
    axes = range(DIMENSIONS)
    found = encoded.agg(*[f(F.col("point")[n]) for n in axes for f in (F.avg, F.stddev_pop)]).first()
    # Rounded, since sums of fractions depend a little on the order of their parts.
    mean, width = ([round(v or 0.0, 6) for v in found[n::2]] for n in (0, 1))
    return F.array(*[(F.col("point")[n] - mean[n]) / (width[n] or 1.0) for n in axes])


def cut_pieces(batch: pa.RecordBatch, length: int, packed_as: str) -> pa.RecordBatch:
    """The pieces of all documents, cut where a sequence is full; ``before`` counts the ids of earlier documents."""
    before, sizes = (batch[name].to_numpy() for name in ("before", "doc_tokens"))
    starts = [np.r_[0, np.arange(length - first % length, size, length)] for first, size in zip(before, sizes)]
    parts = [part.astype("<u4").tobytes() for ids, cuts in zip(batch["ids"], starts)
             for part in np.split(np.frombuffer(ids.as_buffer(), packed_as), cuts[1:])]
    document, start = np.repeat(np.arange(len(starts)), list(map(len, starts))), np.concatenate(starts)
    place = before[document] + start
    return pa.RecordBatch.from_pydict({
        "doc_id": batch["doc_id"].take(pa.array(document)), "start": start, "ids": pa.array(parts, pa.binary()),
        "doc_tokens": sizes[document], "sequence_id": place // length, "offset": place % length})


def pack_documents(docs: DataFrame, tokenizer: Broadcast, length: int = LENGTH, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents in sequences of ``length`` ids.

    A document is its whole text's ids and then ``end_id``.  Returns ``doc_id``, ``start``
    (the document's ids before the piece), ``ids`` (packed, little-endian, 32 bits each),
    ``doc_tokens`` (the document's ids in all), ``sequence_id`` (from 0, in curve order) and
    ``offset`` (the piece's place in the sequence).  Every sequence but the last is full.

    Null texts count as empty, which leaves ``end_id`` alone; documents at one place follow
    each other by id, null first; repeated rows are packed one by one; other columns are
    ignored; an empty table gives an empty result.
    """
    # Ids are moved and stored in 16 bits each where the vocabulary allows it.
    width = 2 if max(bulk_encoder(tokenizer.value).id_of.max(), end_id) < 1 << 16 else 4
    encoded = written(docs.select(F.col(id_col).alias("doc_id"), encode_and_place(F.col(text_col), tokenizer, end_id, f"<u{width}").alias("out"))
                      .select("doc_id", "out.*"), "packing")
    keyed = encoded.select("doc_id", "ids", "doc_tokens", curve_key(standardised(encoded)).alias("key"))
    placed = along_order(keyed, [F.asc("key"), F.asc("doc_id")], F.col("doc_tokens"), "packing")

    id_type = docs.schema[id_col].dataType.simpleString()
    return placed.select("doc_id", "ids", "doc_tokens", "before").mapInArrow(
        lambda batches: (cut_pieces(batch.slice(at, PART), length, f"<u{width}") for batch in batches for at in range(0, len(batch), PART)),
        f"doc_id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
