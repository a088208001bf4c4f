"""Document quality by labelling lines as content or boilerplate.

A linear-chain conditional random field scores each line by what it looks like and by the
label of the line before it; Viterbi decoding finds the best labels for the whole text.  A
document stays if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from beatline.llm.language_id import labelled_sample
from beatline.llm.texts import WHITE_SPACE, whole_text

SYMBOLS = "#*$%&|<>"
WINDOW = 5
FEWEST_WORDS, MOST_REPEATED_PERCENT = 10, 20
CONTENT_SHARE = 0.5
CONTENT, BOILERPLATE = 1, 0

# Upper bounds of the classes into which each property of a line falls; see line_properties.
CLASSES = [(1, 4, 10), (0.001, 0.1, 0.5), (0.2, 0.5), (0.2, 0.5), (0.001, 0.2), (0.001, 0.3), (1,), (1,)]
OFFSETS = np.cumsum([0, *(len(c) + 1 for c in CLASSES)])

# About this many labelled texts of each quality train the model, cut into runs of lines.
TEXTS_PER_CLASS = 2000
RUN_LINES = 64
STEPS, RATE, PENALTY = 150, 0.1, 1e-3


def line_properties(line: str, words: list[bytes], again: bool) -> tuple[float, ...]:
    """Words; per word: symbols, words in capitals, distinct words, exclamation marks, numbers; sentence end; repeated."""
    n = max(1, len(words))
    return (len(words), sum(map(line.count, SYMBOLS)) / n, sum(map(bytes.isupper, words)) / n, len(set(words)) / n,
            line.count("!") / n, sum(map(bytes.isdigit, words)) / n, line.rstrip(WHITE_SPACE)[-1:] in ".!?:;\"'", again)


def line_features(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each line with a word: the place of each property's class, and the number of words."""
    seen, properties = set(), []
    for line in lines:
        words = ascii_words(line)
        if words:
            properties.append(line_properties(line, words, line in seen))
            seen.add(line)
    table = np.array(properties, "f8").reshape(-1, len(CLASSES))
    places = [np.searchsorted(bounds, table[:, i], "right") + OFFSETS[i] for i, bounds in enumerate(CLASSES)]
    return np.stack(places, axis=1), table[:, 0]


def ascii_words(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, which is all that bytes are split at."""
    return text.encode("utf-8", "replace").split()


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words stand in a window of ``window`` words that occurs twice or more."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    single = np.fromiter((number.setdefault(w, len(number)) for w in words), "i8", len(words))
    runs = single
    for at in range(1, window):  # exact numbers for runs of 2, 3, ... words
        _, runs = np.unique(runs[:-1] * len(number) + single[at:], return_inverse=True)
    often = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, "i8")
    edges[:len(often)] += often
    edges[window:] -= often
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in them, symbols, repeated lines and repeated words."""
    words, seen, repeats = ascii_words(text), set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeats += 1
        elif line.strip(WHITE_SPACE):
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), repeats, repeated_words(words))


def viterbi(scores: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The best label of each line; on a tie boilerplate, the lower one."""
    (c00, c01), (c10, c11) = change.tolist()
    back, s0, s1 = [], 0.0, 0.0
    for n, (e0, e1) in enumerate(scores.tolist()):
        if n:
            f0, f1 = s1 + c10 > s0 + c00, s1 + c11 > s0 + c01
            back.append((f0, f1))
            s0, s1 = (s1 + c10 if f0 else s0 + c00), (s1 + c11 if f1 else s0 + c01)
        s0, s1 = s0 + e0, s1 + e1
    label = int(s1 > s0)
    labels = [label]
    for step in reversed(back):
        label = int(step[label])
        labels.append(label)
    return np.array(labels[::-1])


def train_field(runs: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights (class places, then the label before; by label) of greatest penalised likelihood."""
    count, length = len(runs), RUN_LINES
    features = np.zeros((count, length, len(CLASSES)), "i8")
    sizes, labels = np.array([len(places) for places, _ in runs]), np.array([label for _, label in runs])
    for n, (places, _) in enumerate(runs):
        features[n, :len(places)] = places
    real = np.arange(length) < sizes[:, None]
    weights = np.zeros((OFFSETS[-1] + 2, 2))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    truth = np.eye(2)[labels]
    for step in range(1, STEPS + 1):
        emit, change = np.exp(weights[features].sum(axis=2)), np.exp(weights[-2:])
        ahead, behind, scale = np.ones((length, count, 2)), np.ones((length, count, 2)), np.ones((length, count, 1))
        for t in range(length):
            ahead[t] = emit[:, t] * (ahead[t - 1] @ change if t else 1)
            scale[t] = ahead[t].sum(axis=1, keepdims=True)
            ahead[t] /= scale[t]
        for t in range(length - 2, -1, -1):
            onward = (emit[:, t + 1] * behind[t + 1]) @ change.T / scale[t + 1]
            behind[t] = np.where(real[:, t + 1, None], onward, 1)
        likely = (ahead * behind).transpose(1, 0, 2) * real[..., None]
        gradient = -PENALTY * weights * count
        missing = truth[:, None] * real[..., None] - likely
        for i in range(len(CLASSES)):
            for label in (0, 1):
                gradient[:-2, label] += np.bincount(features[..., i].ravel(), missing[..., label].ravel(), OFFSETS[-1])
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] * change * (emit[:, t] * behind[t] / scale[t])[:, None] * real[:, t, None, None]
            gradient[-2:] += (truth[:, :, None] * truth[:, None] * real[:, t, None, None] - pair).sum(axis=0)
        gradient /= max(1, real.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weights += RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def fit_line_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality", per_class: int = TEXTS_PER_CLASS) -> np.ndarray:
    """Weights from documents that ``labels`` marks good (1) or poor (0), whose lines count as content or boilerplate.

    Without any labelled text all weights are zero, and nothing is boilerplate.
    """
    chosen = labelled_sample(labels.where(F.col(label_col).isin(0, 1)).select(id_col, label_col), id_col, label_col, per_class)
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)  # ids and labels of a bounded sample

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = []
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                places, _ = line_features(text.split("\n"))
                runs += [(places[i:i + RUN_LINES], int(label)) for i in range(0, len(places), RUN_LINES)]
        if runs:
            yield pd.DataFrame(train_field(runs), columns=["poor", "good"]).assign(place=range(OFFSETS[-1] + 2))

    found = (sample.select(F.xxhash64(id_col).alias("order"), whole_text(text_col).alias("text"), F.col(label_col).alias("label"))
             .repartition(1).sortWithinPartitions("order", "text", "label")
             .mapInPandas(fit, "poor double, good double, place long").toPandas().sort_values("place"))
    return found[["poor", "good"]].to_numpy() if len(found) else np.tile([0.0, 1e-9], (OFFSETS[-1] + 2, 1))


def content_share(text: str, weights: np.ndarray) -> float:
    """The share of words in content lines; 0 for a text without words."""
    places, words = line_features(text.split("\n"))
    if not len(places):
        return 0.0
    labels = viterbi(weights[places].sum(axis=1), weights[-2:])
    return float(words[labels == CONTENT].sum() / words.sum())


def quality_column(text: Column, weights: np.ndarray) -> Column:
    """A struct of the text's statistics, ``base_failed``, ``content`` (share of words) and ``kept``.

    Null, empty and blank texts have no words and fail.  All of a text counts, whatever its
    length.
    """

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, content double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = text_statistics(text or "")
            failed = found[0] < FEWEST_WORDS or 100 * found[4] > MOST_REPEATED_PERCENT * found[0]
            share = content_share(text or "", weights)
            rows.append((*found, failed, share, not failed and share >= CONTENT_SHARE))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content", "kept"])

    return judge(text)
