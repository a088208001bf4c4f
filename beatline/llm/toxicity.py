"""Toxicity scores by logistic regression, trained online with FTRL-proximal.

Features are the words of a text with their stems, its word pairs and its pairs with one
word skipped, all hashed into ``2**BITS`` places; a feature counts once per text.  Every place has its own
learning rate, and the L1 penalty leaves most weights at zero, so the model that is
broadcast for scoring holds only the few places that matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from beatline.llm.language_id import labelled_sample
from beatline.llm.texts import whole_text

BITS = 22
WORD = re.compile(r"[^\W_]+")
SLICE_WORDS = 20_000
REMEMBERED_WORDS = 100_000
# An inflected word also counts as its first letters.
STEMS = (6, 8)
# Odd multipliers that keep pairs, skipped pairs and their order apart.
FIRST, SECOND, FIRST_SKIPPED, SECOND_SKIPPED = (
    np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
BIAS = np.zeros(1, "i8")

# At most about this many labelled texts of each class train the model, chosen by a hash of
# their id.
TEXTS_PER_CLASS = 6000
PASSES = 8
ALPHA, BETA, L1, L2 = 1.0, 1.0, 20.0, 1.0
# Toxic texts are rare; each counts as much as this many others.
TOXIC_WEIGHT = 10.0


class WordHashes(dict):
    """64-bit hashes of remembered words, each followed by those of its stems."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = tuple(xxhash.xxh64_intdigest(s) for s in (word, *(word[:n] + "-" for n in STEMS if len(word) >= n)))
        return value


def feature_slices(text: str | None, hashes: WordHashes) -> Iterator[np.ndarray]:
    """Places of the text's features, with repeats; slices overlap, so no pair is lost."""
    yield BIAS
    words = WORD.findall((text or "").lower())
    for start in range(0, len(words), SLICE_WORDS):
        found = list(map(hashes.__getitem__, words[start:start + SLICE_WORDS + 2]))
        h = np.fromiter((f[0] for f in found), "u8", len(found))
        stems = np.array([stem for f in found if len(f) > 1 for stem in f[1:]], "u8")
        for part in (h, stems, h[:-1] * FIRST + h[1:] * SECOND, h[:-2] * FIRST_SKIPPED + h[2:] * SECOND_SKIPPED):
            yield (part >> np.uint64(64 - BITS)).astype("i8")


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    return np.unique(np.concatenate(list(feature_slices(text, hashes))))


class FtrlProximal:
    """Follow-the-regularised-leader with a learning rate for each coordinate."""

    def __init__(self):
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = (logistic(w.sum()) - label) * (TOXIC_WEIGHT if label else 1.0)
        rate_change = (np.sqrt(self.n[at] + gradient ** 2) - np.sqrt(self.n[at])) / ALPHA
        self.z[at] += gradient - rate_change * w
        self.n[at] += gradient ** 2


def logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(rows: Iterable[tuple[str | None, int]]) -> pd.DataFrame:
    """``place`` and ``weight`` of every feature with a weight."""
    hashes, model = WordHashes(), FtrlProximal()
    examples = [(features(text, hashes).astype("u4"), label) for text, label in rows]
    for _ in range(PASSES):
        for at, label in examples:
            model.learn(at, label)
    weights = model.weights()
    places = np.flatnonzero(weights)
    return pd.DataFrame({"place": places, "weight": weights[places]})


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_class: int = TEXTS_PER_CLASS) -> pd.DataFrame:
    """Sparse weights from the documents that ``labels`` marks 0 or 1; other rows teach nothing.

    Only the chosen ids and labels are broadcast, about ``per_class`` of each class.
    """
    chosen = labelled_sample(labels.where(F.col(label_col).isin(0, 1)).select(id_col, label_col), id_col, label_col, per_class)
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield train((text, int(label)) for batch in batches for text, label in zip(batch["text"], batch["label"]))

    return (sample.select(F.xxhash64(id_col).alias("place"), whole_text(text_col).alias("text"), F.col(label_col).alias("label"))
            .repartition(1).sortWithinPartitions("place", "text", "label")
            .mapInPandas(fit, "place long, weight double").toPandas())


def toxicity_column(docs: DataFrame, weights: pd.DataFrame, text_col: str = "text") -> Column:
    """The probability that the whole text is toxic.

    Null, empty and wordless texts get the model's bias, its score for a text without any
    feature; without weights every score is 0.5.
    """
    dense = {"place": weights["place"].to_numpy("i8"), "weight": weights["weight"].to_numpy("f8")}
    shared = docs.sparkSession.sparkContext.broadcast(dense)
    kept: dict = {}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not kept:
            kept.update(table=np.zeros(1 << BITS), hashes=WordHashes())
            kept["table"][shared.value["place"]] = shared.value["weight"]
        table, out = kept["table"], []
        for text in texts:
            found = [part[table[part] != 0] for part in feature_slices(text, kept["hashes"])]
            out.append(logistic(table[np.unique(np.concatenate(found))].sum()))
        return pd.Series(out, dtype="float64")

    return score(F.col(text_col))
