"""Language identification by a small convolutional network over bytes.

The network slides filters of several widths over the bytes of a window, keeps
each filter's highest response, and turns those into language probabilities with
a softmax layer.  It is trained in NumPy on a bounded sample of labelled texts.
A text is cut into windows of fixed length, all of which are classified; the
text's probabilities are the mean of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
WINDOW = 192
WIDTHS = (2, 3, 4)
BATCH_WINDOWS = 512
# ASCII characters that aren't letters become spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


@dataclass
class ByteNetwork:
    """``filters``: for each width, an array (width, 256, filters); ``dense``: (features + 1, languages)."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray


def letters_of(text: str) -> bytes:
    """Lower-case UTF-8 bytes with one space between runs of letters."""
    return b" ".join(text.lower().encode().translate(LETTERS).split())


def windows_of(content: bytes) -> np.ndarray:
    """Windows that cover ``content``; the last ends where it ends, a short text is padded with spaces."""
    content = content.ljust(WINDOW)
    starts = [*range(0, len(content) - WINDOW, WINDOW), len(content) - WINDOW]
    return np.frombuffer(content, np.uint8)[np.array(starts)[:, None] + np.arange(WINDOW)]


def responses(filters: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Response of each filter at each place: (windows, places, filters)."""
    places = windows.shape[1] - len(filters) + 1
    out = filters[0][windows[:, :places]]
    for offset in range(1, len(filters)):
        out += filters[offset][windows[:, offset:offset + places]]
    return out


def probabilities(features: np.ndarray, dense: np.ndarray) -> np.ndarray:
    logits = features @ dense[:-1] + dense[-1]
    exp = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp / exp.sum(axis=1, keepdims=True)


def classify(network: ByteNetwork, windows: np.ndarray) -> np.ndarray:
    """Probability of each language for each window."""
    out = [probabilities(np.hstack([responses(f, windows[i:i + BATCH_WINDOWS]).max(axis=1) for f in network.filters]),
                         network.dense) for i in range(0, len(windows), BATCH_WINDOWS)]
    return np.vstack(out)


def train(texts: list[str], languages: list[str], filters: int = 12, epochs: int = 6, batch: int = 64,
          rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam; rare languages weigh as much as common ones.

    Every epoch sees a new random stretch of each text, a quarter of them short,
    so that short texts are recognised too.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages])
    weight = (len(target) / len(names) / np.bincount(target))[target]
    contents = [letters_of(t) for t in texts]
    parameters = [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
    parameters.append(rng.normal(0, 0.1, (filters * len(WIDTHS) + 1, len(names))).astype(np.float32))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(target))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            windows = []
            for i in chosen:
                length = WINDOW if rng.random() > 0.25 else int(rng.integers(8, WINDOW))
                start = int(rng.integers(0, max(1, len(contents[i]) - length + 1)))
                windows.append(np.frombuffer(contents[i][start:start + length].ljust(WINDOW), np.uint8))
            windows = np.array(windows)
            rows = np.arange(len(chosen))
            found = [responses(p, windows) for p in parameters[:-1]]
            best = [r.argmax(axis=1) for r in found]
            features = np.hstack([r.max(axis=1) for r in found])
            error = probabilities(features, parameters[-1])
            error[rows, target[chosen]] -= 1
            error *= weight[chosen][:, None] / len(chosen)
            back = error @ parameters[-1][:-1].T
            gradients = [np.zeros_like(p) for p in parameters]
            gradients[-1][:-1], gradients[-1][-1] = features.T @ error, error.sum(axis=0)
            for n, places in enumerate(best):  # only the place of the highest response learns
                part = back[:, n * filters:(n + 1) * filters]
                for offset in range(WIDTHS[n]):
                    np.add.at(gradients[n][offset], (windows[rows[:, None], places + offset], np.arange(filters)), part)
            step += 1
            for p, g, (mean, square) in zip(parameters, gradients, moments):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(names, parameters[:-1], parameters[-1])


def fit_languages(labelled: DataFrame, per_language: int = 1500, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> ByteNetwork | None:
    """Train on at most about ``per_language`` texts of every value of ``lang_col``.

    Texts are chosen by a hash of their id, or of the text without one, and a stretch of up to 600 characters
    at a place set by that hash is used of each.  Rows without text or language
    are not used; null if none is left.  The set of languages must be small.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = dict(rows.groupBy(lang_col).count().collect())
    if not counts:
        return None
    chance = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_language / n))))
    hashed = F.when(F.col(id_col).isNull(), F.xxhash64(F.lit("sample"), F.col(text_col))).otherwise(
        F.xxhash64(F.lit("sample"), F.col(id_col)))
    draw = F.pmod(hashed, F.lit(1 << 30))
    place = F.pmod(F.xxhash64(F.lit("place"), F.col(id_col)), F.greatest(F.length(text_col) - 600, F.lit(0)) + 1) + 1
    sample = (rows.where(draw < chance[F.col(lang_col)] * F.lit(1 << 30))
              .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                      F.substring(F.col(text_col), place, F.lit(600)).alias("text"))
              .toPandas().sort_values(["id", "text"]))
    return train(list(sample["text"]), list(sample["lang"])) if len(sample) else None


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, its probability, for the whole text.

    A text that is null or has no letter, and any text when there is no
    ``network``, is ``und`` with score 0.  Existing columns of these names are
    replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(
        (network.languages, network.filters, network.dense) if network else None)

    @F.pandas_udf("lang_pred string, lang_score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        network = ByteNetwork(*held.value) if held.value else None
        for batch in batches:
            names, scores = [], []
            for text in batch:
                known = network and text and any(map(str.isalpha, text))
                if not known:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                mean = classify(network, windows_of(letters_of(text))).mean(axis=0, dtype=np.float64)
                best = int(mean.argmax())
                names.append(network.languages[best])
                scores.append(min(1.0, float(mean[best])))
            yield pd.DataFrame({"lang_pred": names, "lang_score": scores})

    return (docs.withColumn("_language", identify(F.col(text_col)))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "lang_score": F.col("_language.lang_score")})
            .drop("_language"))
