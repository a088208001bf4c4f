"""Drawing the documents that resemble a target collection, by importance resampling.

Both collections are counted as bags of hashed n-grams.  A bucket that the target uses more
than the corpus has a positive gain; a document weighs the mean gain of its n-grams.  Noise
from the Gumbel distribution turns the heaviest documents into a sample without
replacement, drawn in proportion to the weights.

Words are found on UTF-8 bytes: one table lower-cases letters and blanks out separators.
The checksum of an n-gram goes on from that of its first words, so no n-gram is ever built.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from beatline.llm.ordered import along_order
from beatline.llm.texts import stored, whole_text

BUCKETS = 10_000
LONGEST = 2          # words of the longest n-gram
PORTION = 1 << 20    # bytes of a text that are split into words at once

# Letters in lower case, digits and bytes beyond ASCII stay; all others separate words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def word_portions(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time, so that a very long text needs little memory."""
    text, at = text.translate(WORD_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + PORTION)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def ngram_buckets(text: bytes, longest: int = LONGEST, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, repeats included, in several arrays."""
    before: list[bytes] = []
    for words in word_portions(text):
        words = before + words
        sums = list(map(crc32, words))
        for length in range(1, longest + 1):
            yield np.array(sums[max(0, len(before) - length + 1):], "u4") % buckets  # the rest ended in the last portion
            sums = list(map(crc32, words[length:], map(crc32, repeat(b" "), sums)))
        before = words[max(0, len(words) - longest + 1):]


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of the column ``text`` (binary) fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for part in ngram_buckets(bytes(text), longest, buckets):
                    found.update(part.tolist())
        yield pd.DataFrame({"bucket": list(found.keys()), "n": list(found.values())}, dtype="int64")

    counts = np.zeros(buckets)
    for bucket, n in texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n  # one row for each bucket at most
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of the target's and the corpus's smoothed shares, rounded down."""
    ratio = (target + 1) * (corpus.sum() + len(corpus)) / ((corpus + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype("i8")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times Gumbel noise, rounded down; it depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.ln(-F.ln(share)))


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
                       longest: int = LONGEST, buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draws ``percent`` of the documents with ``min_words`` or more, those like ``target`` first.

    Returns every document: ``doc_id``, ``n_words``, ``n_features`` (n-grams), ``weight``,
    ``score`` and ``rank`` (1, 2, 3 ... by falling score, then smaller id; null: not drawn).
    ``target`` needs the column ``text_col`` alone.  Null texts count as empty and weigh 0; an
    empty target still gives weights, from the smoothing.  Null ids share one noise and come
    before others on a tie; repeated rows rank one behind the other.  An empty table gives
    an empty result.
    """
    as_bytes = lambda rows: rows.select(whole_text(text_col).cast("binary").alias("text"))
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        bucket_counts(as_bytes(docs), longest, buckets), bucket_counts(as_bytes(target), longest, buckets)))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            sizes, total = [0] * longest, 0
            for n, part in enumerate(ngram_buckets(bytes(text), longest, buckets)):
                sizes[n % longest] += len(part)
                total += int(gains.value[part].sum())
            features = sum(sizes)
            rows.append((sizes[0], features, total // features if features else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    weighed = stored(
        docs.select(F.col(id_col).alias("doc_id"), weigh(whole_text(text_col).cast("binary")).alias("found"))
        .select("doc_id", "found.*").withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    eligible = F.col("n_words") >= min_words
    drawn = percent * weighed.where(eligible).count() // 100
    # Eligible documents fill the first places, so the place of a drawn one is its rank.
    placed = along_order(weighed, [eligible.desc(), F.desc("score"), F.asc("doc_id")], F.lit(1).cast("long"), "resampling")
    return placed.withColumn("rank", F.when(F.col("before") < drawn, F.col("before") + 1)).drop("before")
