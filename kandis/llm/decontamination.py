"""Benchmark passages in training documents, found with suffix arrays.

Training documents are read in shards.  Each shard's word suffixes are sorted, and every
suffix of the benchmark items is looked up by binary search: the suffixes that start with its
first ten words lie together, and name all places where the passage occurs.  Only suffixes
that start like some benchmark suffix are sorted, since no others can match.

The benchmark travels to the tasks in blocks of bounded size; a larger one means more passes
over the documents, not larger tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandis.llm.arrow import append_columns
from kandis.llm.hashing import ALPHANUMERIC, sequence_hashes, word_hashes

#: Stands between texts; no word has this hash.
_END = np.uint64(0)


class Benchmark(NamedTuple):
    """The words of some items, and the suffixes to search for."""

    items: list[str]
    words: np.ndarray
    """Hashes of all words, with an end mark after each item."""
    item_of: np.ndarray
    """The item each word belongs to."""
    starts: np.ndarray
    """Where each suffix begins that has a whole window of words."""
    lengths: np.ndarray
    """How many words of it must match."""


def _with_ends(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with an end mark after each text, and the text of every place."""
    texts = np.repeat(np.arange(len(counts)), counts + 1)
    marked = np.full(len(texts), _END)
    marked[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words
    return marked, texts


def index_benchmark(items: list[tuple], window: int = 10) -> Benchmark:
    """Index (id, text) pairs; an item with fewer words than ``window`` is one window."""
    words, counts = word_hashes([text for _, text in items], ALPHANUMERIC)
    marked, item_of = _with_ends(words, counts)
    first = np.cumsum(counts + 1) - counts - 1
    lengths = np.minimum(counts, window)
    windows = np.where(counts > 0, counts - lengths + 1, 0)
    starts = np.repeat(first, windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    return Benchmark(["" if i is None else str(i) for i, _ in items], marked, item_of, starts, np.repeat(lengths, windows))


def _search(suffixes: np.ndarray, wanted: np.ndarray, lengths: np.ndarray, after: bool) -> np.ndarray:
    """Binary search for many sequences at once, comparing their first ``lengths`` words."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(suffixes), np.int64)
    counted = np.arange(wanted.shape[1]) < lengths[:, None]
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = suffixes[np.minimum(middle, len(suffixes) - 1)]
        differs = (found != wanted) & counted
        at = differs.argmax(axis=1)[:, None]
        less = np.take_along_axis(found, at, 1)[:, 0] < np.take_along_axis(wanted, at, 1)[:, 0]
        right = np.where(differs.any(axis=1), less, after)
        low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def find_passages(texts: list[str | None], benchmark: Benchmark) -> list[tuple]:
    """Search one shard: number of words, hit spans, items and longest match of every text."""
    words, counts = word_hashes(texts, ALPHANUMERIC)
    marked, text_of = _with_ends(words, counts)
    first = np.cumsum(counts + 1) - counts - 1
    spans, items, longest = [[] for _ in texts], [[] for _ in texts], [None] * len(texts)
    result = lambda: list(zip(counts.tolist(), spans, items, longest, strict=True))
    if not len(words) or not len(benchmark.starts):
        return result()
    depth = int(benchmark.lengths.max())
    shared = min(3, int(benchmark.lengths.min()))
    padded = np.concatenate([marked, np.full(depth, _END)])
    heads = np.unique(sequence_hashes(benchmark.words, shared)[benchmark.starts])
    own = sequence_hashes(padded, shared)[: len(marked)]
    places = np.flatnonzero(heads[np.minimum(np.searchsorted(heads, own), len(heads) - 1)] == own)
    if not len(places):
        return result()
    suffixes = padded[places[:, None] + np.arange(depth)]
    order = np.lexsort(suffixes.T[::-1])
    places, suffixes = places[order], suffixes[order]
    wanted = np.concatenate([benchmark.words, np.full(depth, _END)])[benchmark.starts[:, None] + np.arange(depth)]
    low = _search(suffixes, wanted, benchmark.lengths, after=False)
    found = _search(suffixes, wanted, benchmark.lengths, after=True) - low
    if not found.any():
        return result()
    which = np.repeat(np.arange(len(found)), found)
    at = places[np.repeat(low, found) + np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)]
    edges = np.zeros(len(marked) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + benchmark.lengths[which], -1)
    inside = np.flatnonzero(np.diff(np.cumsum(edges[:-1]) > 0, prepend=False, append=False))
    for a, b in zip(inside[::2].tolist(), inside[1::2].tolist(), strict=True):
        text = text_of[a]
        spans[text].append({"start": a - int(first[text]), "end": b - int(first[text])})
    pairs = np.unique(np.stack([text_of[at], benchmark.item_of[benchmark.starts[which]]]), axis=1)
    for text, item in pairs.T.tolist():
        items[text].append(benchmark.items[item])
    # A match that continues an earlier one is part of it; the others are followed to their end.
    source = benchmark.starts[which]
    begins = (at == 0) | (source == 0) | (marked[at - 1] != benchmark.words[source - 1]) | (marked[at - 1] == _END)
    at, source, length = at[begins], source[begins], benchmark.lengths[which][begins].copy()
    going = np.arange(len(at))
    while len(going):
        a, b = at[going] + length[going], source[going] + length[going]
        going = going[(marked[a] == benchmark.words[b]) & (marked[a] != _END)]
        length[going] += 1
    for i in np.lexsort((-at, length)).tolist():
        text = text_of[at[i]]
        longest[text] = {
            "item": benchmark.items[benchmark.item_of[source[i]]], "words": int(length[i]), "at": int(at[i] - first[text]),
        }
    return result()


def _blocks(benchmark: DataFrame, item: str, text: str, chars: int) -> Iterator[Benchmark]:
    held, size = [], 0
    for row in benchmark.select(item, text).toLocalIterator():
        held.append(tuple(row))
        size += len(row[1] or "")
        if size >= chars:
            yield index_benchmark(held)
            held, size = [], 0
    yield index_benchmark(held)


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text", block_chars: int = 8_000_000
) -> DataFrame:
    """``documents`` with what they share with the items of ``benchmark``.

    Adds ``n_words``; ``n_hit``, the words that lie in a passage of ten item words or in a
    whole shorter item; ``items``, the sorted ids (as strings) of the items found; and
    ``longest_match`` with its item, length and place in words.  Words are runs of digits,
    a-z (A-Z lower-cased) and characters outside ASCII.  Null and empty texts, and items,
    match nothing; items given twice are listed once.  Repeated rows stay, and columns of
    ``documents`` with a result's name are replaced.
    """
    result = (
        "n_words: long, spans: array<struct<start: int, end: int>>, items: array<string>, "
        "longest: struct<words: int, at: int, item: string>"
    )
    found, blocks = documents, []
    for index in _blocks(benchmark, item, text, block_chars):

        def search(texts: list, index: Benchmark = index) -> list:
            return [[dict(zip(("n_words", "spans", "items", "longest"), x, strict=True)) for x in find_passages(texts, index)]]

        blocks.append(f"_found_{len(blocks)}")
        found = append_columns(found, f"{blocks[-1]} struct<{result}>", text, search, size=2000)
    spans = F.sort_array(F.flatten(F.array(*[F.col(b)["spans"] for b in blocks])))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n"),
        ),
    )
    return found.withColumns({
        "n_words": F.col(blocks[0])["n_words"],
        "n_hit": covered["n"].cast("long"),
        "items": F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(b)["items"] for b in blocks])))),
        "longest_match": F.array_max(F.array(*[F.col(b)["longest"] for b in blocks])),
    }).drop(*blocks)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    names = [F.col("_document")[c].alias(c) for c in documents.columns]
    kept = documents.select("text", F.struct(*documents.columns).alias("_document"))
    return find_benchmark_text(kept, benchmark).where("n_hit = 0").select(*names)
