"""Toxic passages, found as maximum-scoring segments of word scores.

Each word has a log-odds score: how much likelier it is in toxic than in clean documents,
smoothed by a Dirichlet prior in which both kinds hold it in proportion to their number.
Most words score a little below zero, so a segment scores high only where toxic words stand
close together.  One linear scan finds all maximal segments.  How often clean text yields a
segment of some score follows an extreme-value law; fitted to the clean training documents,
it turns each segment into a probability, and these into the document's score.

Words too rare for a score of their own share that of their stem, counted over rare words
only, so that inflected forms are recognised while a frequent word tells nothing of others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kandis.llm.arrow import append_columns, as_batch, slices
from kandis.storage import materialize

THRESHOLD = 0.7
#: A passage counts if clean text of the document's length has one as strong this rarely.
SIGNIFICANCE = 0.005
_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (6, 5, 4)

Passage = tuple[int, int, float]


class Model(NamedTuple):
    words: dict[str, float]
    """Scores of frequent words; those not listed have no evidence of toxicity."""
    stems: dict[str, float]
    """Scores of stems, for words that are not frequent."""
    frequent: frozenset[str]
    """Frequent words that share a stem with a scored one but are harmless themselves."""
    drift: float
    """What a word without evidence costs a segment."""
    base: float = 0.1
    """Share of toxic documents."""
    decay: float = 1.0
    rate: float = 1e-6
    """Clean text has ``rate * exp(-decay * s)`` segments scoring over ``s`` per word."""

    def score(self, word: str) -> float:
        """The word's log-odds, or 0."""
        if (own := self.words.get(word)) is not None:
            return own
        for n in _STEMS:
            if (own := self.stems.get(word[:n])) is not None and len(word) >= n:
                return 0.0 if word in self.frequent else own
        return 0.0


def maximal_segments(scores: Iterator[tuple[int, float]], drift: float) -> list[Passage]:
    """All maximal-scoring segments of a sequence whose other places cost ``drift`` each.

    ``scores`` gives position and score of the places above zero, in order.  Returns (first,
    last + 1, score), in linear time: every candidate remembers the last one before it that
    starts at a lower total, so a search steps over all others between them at once.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, total before, total after, last lower one
    total, at = 0.0, 0
    for place, score in scores:
        total -= drift * (place - at)
        first, end, left, right = place, place + 1, total, total + score
        total, at, lower = right, place + 1, len(found) - 1
        while lower >= 0:
            if found[lower][2] >= left:
                lower = found[lower][4]
            elif found[lower][3] < right:
                first, _, left, _, next_lower = found[lower]
                del found[lower:]
                lower = next_lower
            else:
                break
        found.append((first, end, left, right, lower))
    return [(first, end, right - left) for first, end, left, right, _ in found]


def toxic_passages(text: str | None, model: Model) -> tuple[list[Passage], int]:
    """Segments of the text as (start, end, score) in characters, and its number of words."""
    lower = (text or "").lower()
    words = _WORD.findall(lower)
    known = {w: s for w in set(words) if (s := model.score(w)) > 0}
    if not known:
        return [], len(words)
    segments = maximal_segments(((i, known[w]) for i, w in enumerate(words) if w in known), model.drift)
    spans = [m.span() for m in _WORD.finditer(lower)]
    return [(spans[a][0], spans[b - 1][1], s) for a, b, s in segments], len(words)


def _log_odds(toxic: Column, clean: Column, share: float, prior: float) -> Column:
    return F.log((toxic + prior * share) / share) - F.log((clean + prior * (1 - share)) / (1 - share))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, sample: int = 200_000, prior: float = 1.0, margin: float = 2.0, drift: float = 0.1,
    text: str = "text",
) -> Model:
    """Learn from at most about ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1: toxic, 0: clean; nulls teach nothing, and a
    document labelled twice counts as toxic if one label says so).  A word counts as evidence
    if its preference for toxic documents is stronger than chance explains among as many
    words: the log-likelihood ratio must exceed the logarithm of the vocabulary's size by
    ``margin``.  That also keeps the model small.  Without toxic labels no word counts.
    """
    known = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    sizes = known.agg(F.count("*"), F.sum("label")).first()
    share_read = min(1.0, sample / max(1, sizes[0]))
    base = ((sizes[1] or 0) + 0.5) / (sizes[0] + 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share_read * 1_000_003)
    # Its size is bounded by the sample, so the texts need not be shuffled.
    labelled = documents.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    schema = pa.schema([("word", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 5000):
            kinds: tuple[Counter, Counter] = Counter(), Counter()
            for words, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                kinds[label > 0].update(set(_WORD.findall((words or "").lower())))
            words = list(kinds[0].keys() | kinds[1].keys())
            yield as_batch(schema, word=words, toxic=[kinds[1][w] for w in words], clean=[kinds[0][w] for w in words])

    often = F.col("toxic") + F.col("clean") >= 10
    totals = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    counts = labelled.mapInArrow(count, "word string, toxic long, clean long").groupBy("word").agg(*totals)
    stems = F.array(*[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in _STEMS])
    parts = materialize(documents.sparkSession, counts.select(
        F.explode(F.when(often, F.array("word")).otherwise(F.array_compact(stems))).alias("word"), often.alias("whole"), "toxic", "clean"
    ).groupBy("word", "whole").agg(*totals).where("toxic > 0 or whole"))
    toxic, clean, n = F.col("toxic"), F.col("clean"), F.col("toxic") + F.col("clean")
    ratio = toxic * F.log(toxic / n / base) + F.coalesce(clean * F.log(F.nullif(clean, F.lit(0)) / n / (1 - base)), F.lit(0))
    marked = parts.withColumn("evidence", (toxic > base * n) & (ratio > math.log(parts.where("toxic > 0").count() + 1) + margin))
    scored = marked.where("evidence").withColumn("score", _log_odds(toxic, clean, base, prior)).collect()
    whole = {r["word"]: r["score"] for r in scored if r["whole"]}
    stem_scores = {r["word"]: r["score"] for r in scored if not r["whole"]}
    same_stem = F.lit(False)
    for k in _STEMS:
        same_stem = same_stem | F.substring("word", 1, k).isin(*[x for x in stem_scores if len(x) == k])
    harmless = frozenset(r["word"] for r in marked.where("whole and not evidence").where(same_stem).select("word").collect())
    model = Model(whole, stem_scores, harmless, drift, base)
    return _calibrate(labelled.where("label = 0"), model)


def _calibrate(clean: DataFrame, model: Model) -> Model:
    """Fit the rate and decay of segment scores in clean text, with a few assumed segments."""
    found = append_columns(
        clean.select("text"), "n long, segments long, total double", "text",
        lambda texts: list(zip(*[(n, len(p), sum(s for *_, s in p)) for p, n in (toxic_passages(t, model) for t in texts)], strict=True)),
    ).agg(F.sum("n"), F.sum("segments"), F.sum("total")).first()
    n, segments, total = (x or 0 for x in found)
    return model._replace(decay=(10 + segments) / (10 + total), rate=(0.1 + segments) / (1000 + n))


def document_score(passages: list[Passage], n_words: int, model: Model) -> float:
    """The chance that the document is toxic, given how unlikely its passages are in clean text."""
    evidence = math.log(model.base / (1 - model.base))
    for *_, score in passages:
        by_chance = -math.expm1(-max(1e-12, model.rate * n_words * math.exp(-model.decay * score)))
        if by_chance < SIGNIFICANCE:
            evidence -= math.log(by_chance)
    return 1 / (1 + math.exp(-evidence))


def score_toxicity(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``documents`` with ``passages`` (start, end, score), ``score`` (0 to 1) and ``predicted``.

    Positions count characters of the lower-cased text.  A text without toxic words, an
    empty or a null one has no passage and the base rate as its score.
    """

    def score(texts: list) -> list:
        found = [toxic_passages(t, model) for t in texts]
        scores = [document_score(p, n, model) for p, n in found]
        spans = [[{"start": a, "end": b, "score": s} for a, b, s in p] for p, _ in found]
        return [spans, scores, [int(s >= THRESHOLD) for s in scores]]

    return append_columns(documents, "passages array<struct<start: int, end: int, score: double>>, score double, predicted int", text, score)
