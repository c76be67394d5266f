"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and scaled to length
one.  A few centroids per language, found by clustering, allow for registers that differ
(headlines, tables, prose).  The nearest centroid by cosine decides; a text much further from
it than nearly all training texts of its length is rejected.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandis.llm.arrow import append_columns

UNKNOWN = "und"
_SIZE = 1 << 12


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str | None) -> np.ndarray:
    """How often each hashed trigram of letters and word ends occurs; all 0 without letters."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(0))
    middle = codes[1:-1] != 0
    grams = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    return np.bincount((grams[middle] * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=_SIZE)


class Model(NamedTuple):
    languages: np.ndarray
    """The language of each centroid."""
    centroids: np.ndarray
    weights: np.ndarray
    """Inverse document frequencies."""
    least: np.ndarray
    """The cosines below which texts of at least 1, 2, 4, 8... trigrams are rejected."""


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _clusters(x: np.ndarray, k: int) -> np.ndarray:
    """Centroids of length one; starts from texts that are far from each other."""
    centres = [x[0]]
    while len(centres) < min(k, len(x)):
        centres.append(x[np.argmin(np.max(x @ np.array(centres).T, axis=1))])
    centres = np.array(centres)
    for _ in range(10):
        own = np.argmax(x @ centres.T, axis=1)
        centres = _scaled(np.array([x[own == j].mean(axis=0) if (own == j).any() else c for j, c in enumerate(centres)]))
    return centres


def _least_cosines(counted: np.ndarray, weights: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Half the cosine that 99 % of training texts reach, for texts of at least 1, 2, 4, 8... trigrams.

    Short texts are less like a centroid.  So for each length, all texts as long or longer are
    thinned to it at random.  The lengths end where less than a tenth of the texts is as long.
    """
    random, sizes, least, n = np.random.default_rng(0), counted.sum(axis=1), [], 1
    row, gram = np.nonzero(counted)
    times = counted[row, gram].astype(np.int64)
    while (long := sizes >= n).mean() >= 0.1:
        thinned = np.zeros_like(counted)
        thinned[row, gram] = random.binomial(times, np.minimum(1, n / sizes[row]))
        thinned = thinned[long & thinned.any(axis=1)]
        cosines = np.max(_scaled(np.sqrt(thinned) * weights) @ centroids.T, axis=1)
        least.append(0.5 * float(np.quantile(cosines, 0.01)) if len(cosines) else 0.0)
        n *= 2
    return np.array(least)


def fit_languages(labelled: DataFrame, sample: int = 2000, clusters: int = 4, text: str = "text", lang: str = "lang") -> Model:
    """Learn from about ``sample`` different labelled texts, as many from each language.

    The sample is chosen by a hash of the text, so it is the same on every run, and copies of
    a text count once.  Rows without a language, or whose text has no letter, teach nothing.
    """
    known = labelled.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r["lang"]: max(1, r["n"]) for r in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, min(1.0, sample / len(counts) / n)).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003).distinct()
    vectors = sorted(append_columns(
        chosen, "grams binary", "text", lambda texts: [[np.minimum(trigrams(t), 65535).astype(np.uint16).tobytes() for t in texts]]
    ).select("lang", "grams").collect())
    if not vectors:
        return Model(np.empty(0, object), np.empty((0, _SIZE)), np.ones(_SIZE), np.zeros(1))
    names = np.array([r["lang"] for r in vectors], object)
    counted = np.array([np.frombuffer(r["grams"], np.uint16) for r in vectors], np.float32)
    names, counted = names[counted.any(axis=1)], counted[counted.any(axis=1)]
    weights = (np.log((1 + len(counted)) / (1 + (counted > 0).sum(axis=0))) + 1).astype(np.float32)
    x = _scaled(np.sqrt(counted) * weights)
    languages, centroids = [], []
    for name in sorted(set(names)):
        centres = _clusters(x[names == name], clusters)
        languages += [name] * len(centres)
        centroids.append(centres)
    centroids = np.concatenate(centroids)
    return Model(np.array(languages, object), centroids, weights, _least_cosines(counted, weights, centroids))


def identify_languages(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    A null text, or one without a letter, is ``und`` with score 0 and rejected; so is every
    text if the model has learned no language.  Other texts always get the nearest language,
    also when they are rejected as too far from it.
    """

    def nearest(texts: list) -> list:
        counted = np.array([trigrams(t) for t in texts], np.float32)
        known = counted.any(axis=1) & (len(model.languages) > 0)
        if not known.any():
            return [[UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)]
        cosines = _scaled(np.sqrt(counted) * model.weights) @ model.centroids.T
        score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
        length = np.log2(np.maximum(counted.sum(axis=1), 1)).astype(int)
        least = model.least[np.minimum(length, len(model.least) - 1)]
        return [np.where(known, model.languages[cosines.argmax(axis=1)], UNKNOWN), score, ~known | (score < least)]

    return append_columns(documents, "lang_pred string, score double, rejected boolean", text, nearest)
