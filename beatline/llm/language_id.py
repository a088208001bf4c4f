"""Language identification: known words first, then ever shorter character n-grams.

A word that training has seen is scored by its log frequency in each language.  A word it
hasn't seen is scored by its character n-grams, of the greatest length at which any of
them is known.  The language with the highest sum over a text wins.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from beatline.llm.texts import stored, whole_text

WORD = r"\p{L}[\p{L}\p{M}]*"
UNKNOWN = "und"
LONGEST_GRAM = 5
WHOLE = "="         # marks a whole word among n-grams, which hold letters and spaces only
SMOOTHING = 0.1     # added to every count
SPARK_SEED = 42     # of Spark's xxhash64
# The model is fitted on about this many texts of each language, chosen by a hash.  This
# bounds its size; every word and n-gram of the chosen texts is kept.
TEXTS_PER_LANGUAGE = 4000
SLICE_WORDS = 20_000
REMEMBERED_WORDS = 200_000


def labelled_sample(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, the same ones on every run; null labels go.

    Rows are chosen by a hash of their id and other columns, so rows without an id are chosen
    one by one too.  Rows that are equal throughout stay or go together.  The labels are
    counted on the driver: a model has a column for each of them anyway.
    """
    counts = rows.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()
    others = [c for c in rows.columns if c not in (id_col, label_col)]
    place = F.pmod(F.xxhash64(id_col, *others), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for label, n in counts:
        chosen |= (F.col(label_col) == F.lit(label)) & (place < per_label / n)
    return rows.where(chosen)


def language_counts(sample: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each word (``size`` 0) and n-gram (``size`` n) occurs in each language, by its ``key``."""
    words = sample.select(F.col(lang_col).alias("lang"), F.explode(F.regexp_extract_all(
        F.lower(whole_text(text_col)), F.lit(f"({WORD})"), F.lit(1))).alias("word"))
    words = stored(words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    spaced = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = [
        words.where(F.char_length("word") >= size - 2).select(
            "lang", F.lit(size).alias("size"), "n",
            F.explode(F.transform(F.sequence(F.lit(1), F.char_length(spaced) - size + 1),
                                  lambda i, size=size: F.substring(spaced, i, F.lit(size)))).alias("gram"))
        for size in range(1, LONGEST_GRAM + 1)
    ]
    found = words.select("lang", F.lit(0).alias("size"), "n", F.concat(F.lit(WHOLE), "word").alias("gram"))
    for part in grams:
        found = found.unionByName(part)
    counts = found.groupBy("lang", "size", "gram").agg(F.sum("n").alias("n"))
    return counts.select("lang", F.col("size").cast("byte"), F.xxhash64("gram").alias("key"), F.col("n").cast("float"))


def keys_of(grams: list[str]) -> np.ndarray:
    """The keys by which ``language_counts`` files words and n-grams."""
    return np.array([xxhash.xxh64_intdigest(gram.encode(), SPARK_SEED) for gram in grams], "u8").view("i8")


class LanguageModel:
    """Log frequencies of words and n-grams in each language.

    An entry takes up room only for the languages that have it: its 64-bit key, and for each
    of them by how much the score exceeds that of an entry the language lacks.
    """

    def __init__(self, counts: pa.Table):
        labels = counts["lang"].combine_chunks().dictionary_encode()
        names = labels.dictionary.to_pylist()
        self.langs = sorted(names)
        places = np.array([self.langs.index(name) for name in names], "u2")
        lang = places[labels.indices.to_numpy()]
        key, size, n = (counts[c].to_numpy() for c in ("key", "size", "n"))
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, "i8")
        self.keys, self.starts = key[first], np.r_[first, len(key)]
        self.owners, self.gains = lang[order], np.log1p(n[order] / SMOOTHING).astype("f4")
        entries = np.bincount(size[order][first], minlength=LONGEST_GRAM + 1)
        total = np.bincount(size * len(self.langs) + lang.astype("i8"), n, (LONGEST_GRAM + 1) * len(self.langs))
        total = total.reshape(LONGEST_GRAM + 1, -1) + SMOOTHING * entries[:, None]  # of all entries of that size
        self.lacking = np.log(SMOOTHING / np.maximum(total, SMOOTHING)).astype("f4")

    def scores_of(self, words: list[str]) -> np.ndarray:
        """Each word's score in each language: its own, or the mean of its longest known n-grams."""
        langs, left = len(self.langs), range(len(words))
        scores = np.zeros((len(words), langs), "f4")
        for size in (0, *range(LONGEST_GRAM, 0, -1)):
            if size:
                spaced = [(i, f" {words[i]} ") for i in left]
                grams = [(i, word[k:k + size]) for i, word in spaced for k in range(len(word) - size + 1)]
            else:
                grams = [(i, WHOLE + word) for i, word in enumerate(words)]
            if not grams:
                continue
            keys = keys_of([gram for _, gram in grams])
            places = np.searchsorted(self.keys, keys)
            known = self.keys[np.minimum(places, len(self.keys) - 1)] == keys
            places, word = places[known], np.array([i for i, _ in grams])[known]
            held = self.starts[places + 1] - self.starts[places]
            ends = np.cumsum(held)
            at = np.arange(held.sum()) + np.repeat(self.starts[places] - (ends - held), held)
            gain = np.bincount(np.repeat(word, held) * langs + self.owners[at], self.gains[at], len(words) * langs)
            times = np.bincount(word, minlength=len(words))
            found = np.flatnonzero(times)
            scores[found] = self.lacking[size] + gain.reshape(-1, langs)[found] / times[found, None]
            left = [i for i in left if not times[i]]
            if not left:
                break
        return scores


class WordScores(dict):
    """Places of remembered words in a matrix of their scores."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.matrix = model, np.empty((1 << 16, len(model.langs)), "f4")

    def learn(self, words: list[str]) -> None:
        start, end = len(self), len(self) + len(words)
        while end > len(self.matrix):
            self.matrix = np.concatenate([self.matrix, np.empty_like(self.matrix)])
        self.matrix[start:end] = self.model.scores_of(words)
        self.update(zip(words, range(start, end)))

    def total(self, words: list[str]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = [word for word in dict.fromkeys(words) if word not in self]
        if new:
            self.learn(new)
        places = np.fromiter(map(self.__getitem__, words), "i8", len(words))
        return self.matrix[places].sum(axis=0, dtype=float)


def identify(texts: Iterable[str | None], scores: WordScores) -> pd.DataFrame:
    """The best language of each text, and its share among all by Bayes' rule."""
    find, langs = regex.compile(WORD).findall, scores.model.langs
    out = []
    for text in texts:
        words = find((text or "").lower())
        if not words or not langs:
            out.append((UNKNOWN, 0.0))
            continue
        total = sum(scores.total(words[i:i + SLICE_WORDS]) for i in range(0, len(words), SLICE_WORDS))
        best = int(total.argmax())
        out.append((langs[best], float(1 / np.exp(total - total[best]).sum())))
    return pd.DataFrame(out, columns=["lang_pred", "score"])


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model from the labelled rows of ``docs``; rows without a language teach nothing."""
    rows = docs.select(F.col(id_col), F.col(text_col), F.col(lang_col))
    return LanguageModel(language_counts(labelled_sample(rows, id_col, lang_col, per_language), text_col, lang_col).toArrow())


def language_column(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct column of ``lang_pred`` and ``score`` (0 to 1) for the whole text.

    ``und`` with score 0 where the text is null, empty or has no letter, or where the model
    has learned no language.  Equal sums go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept: list[WordScores] = []

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not kept:
            kept.append(WordScores(shared.value))
        return identify(texts, kept[0])

    return predict(F.col(text_col))


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))
