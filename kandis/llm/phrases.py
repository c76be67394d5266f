"""Phrases whose words keep company: collocations of two to four words, with exact counts.

Each task turns its texts into shards of word ids and indexes each of them by its
Burrows-Wheeler transform.  All phrases that start with the same words lie in one interval of
the suffix order; a step through the transform extends every interval to the left at once,
and splitting it at its next word extends it to the right.  So a shard lists its phrases of
every length with their counts, which are then summed over the shards.

A phrase can't be frequent unless each of its words and pairs is.  Words are therefore counted
first, then pairs, then longer phrases between frequent pairs, and every shard learns which of
its own may be frequent.  For that it sends short hashes with counts: phrases that share a
hash are counted together, so none is missed.  Only what passes is sent as text and counted
exactly, by ranges of hashes, so that rows are made for frequent phrases only and not for each
shard they occur in.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kandis.llm.arrow import as_batch, slices
from kandis.llm.hashing import mix
from kandis.storage import intermediate_tables, materialize

#: Words of one shard, and of the phrases whose hashes one task sums.
_SHARD, _SUMMED = 2_000_000, 2_000_000
#: Different hashes there are for each word of the corpus.
_SPARE = 64
_BREAK = b"\xff"  # in no UTF-8 text
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers, their low bytes first: the high ones are mostly zero."""
    return zstandard.ZstdCompressor(level=1).compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def _unpack(packed: bytes, kind: type = np.int32) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def phrase_intervals(words: np.ndarray, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``, a place of every different phrase, and its count.

    ``words`` are numbers from 0 on; phrases don't run over a 0, which must end the sequence.
    """
    rank, sorted_by = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while sorted_by < longest:
        key = rank * (rank.max() + 1) + np.roll(rank, -sorted_by)
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.cumsum(np.diff(key, prepend=key[:1]) != 0)
        sorted_by *= 2
    before = words[order - 1]
    came_from = np.argsort(before, kind="stable")
    first = before[came_from]
    interval, found = np.zeros(len(words), np.int64), []
    for _ in range(longest):
        shorter = interval[came_from] if found else interval
        alive = (first > 0) & (shorter >= 0)
        starts = alive & ((np.diff(first, prepend=-1) != 0) | (np.diff(shorter, prepend=-2) != 0))
        interval = np.where(alive, np.cumsum(starts) - 1, -1)
        found.append((order[starts], np.bincount(interval[alive], minlength=int(starts.sum()))))
    return found


def _shards(documents: DataFrame) -> DataFrame:
    """The texts of each language as shards of word numbers, with their words and counts."""
    schema = pa.schema([
        ("shard", pa.int64()), ("lang", pa.string()), ("numbers", pa.binary()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)
        known: dict[str, defaultdict] = {}
        shard = TaskContext.get().partitionId() << 32

        def finish(lang: str) -> pa.RecordBatch:
            nonlocal shard
            shard += 1
            numbers, words = np.concatenate(held.pop(lang)), known.pop(lang)
            del sizes[lang]
            return as_batch(
                schema, shard=[shard], lang=[lang], numbers=[_pack(numbers)], words=[["", *list(words)[1:]]],
                counts=[np.bincount(numbers, minlength=len(words))],
            )

        for batch in slices(batches, 500):
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                words = (text or "").encode().translate(_BYTES).replace(_BREAK, b" " + _BREAK + b" ").split()
                if lang not in known:
                    known[lang] = defaultdict(None, {_BREAK: 0})
                    known[lang].default_factory = known[lang].__len__
                words.append(_BREAK)
                held[lang].append(np.fromiter(map(known[lang].__getitem__, words), np.int32, len(words)))
                sizes[lang] += len(words)
                if sum(sizes.values()) >= _SHARD:
                    yield finish(max(sizes, key=sizes.get))
        for lang in list(held):
            yield finish(lang)

    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    return texts.mapInArrow(run, "shard long, lang string, numbers binary, words array<string>, counts array<long>")


def _keep_frequent(key: tuple, shard: pa.Table, frequent: pa.Table) -> pa.Table:
    """A shard in which only frequent words are left, numbered anew; others part phrases."""
    schema = pa.schema([
        ("shard", pa.int64()), ("lang", pa.string()), ("numbers", pa.binary()), ("words", pa.list_(pa.string())),
        ("ids", pa.list_(pa.int32())),
    ])
    if not shard.num_rows or not frequent.num_rows:
        return schema.empty_table()
    places = frequent["at"].to_numpy()
    numbers = _unpack(shard["numbers"][0].as_py())
    new = np.zeros(numbers.max() + 1, np.int32)
    new[places] = np.arange(1, len(places) + 1)
    numbers = new[numbers]
    numbers = numbers[(numbers > 0) | (np.roll(numbers, 1) > 0)]
    return pa.Table.from_batches([as_batch(
        schema, shard=shard["shard"], lang=shard["lang"], numbers=[_pack(numbers)], words=[frequent["word"].to_pylist()],
        ids=[frequent["id"].to_numpy()],
    )])


class _Hashes:
    """Short hashes of phrases, which tasks sum by ranges called places."""

    _SCHEMA = pa.schema([("place", pa.int64()), ("shard", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    SENT, FOUND = "place long, shard long, keys binary, counts binary", "shard long, keys binary"

    def __init__(self, total: int) -> None:
        """For a corpus of ``total`` words."""
        self.bits = min(62, (total * _SPARE).bit_length())
        self.width = (1 << self.bits) // max(1, total // _SUMMED) + 1

    def of(self, words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the phrases of ``length`` words that start at the places ``at``."""
        key = np.full(len(at), length, np.uint64)
        for k in range(length):
            key = mix((key << np.uint64(32)) + mix(key) + words[at + k].astype(np.uint64))
        return (key >> np.uint64(64 - self.bits)).astype(np.int64)

    def send(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """A shard's hashes and counts, compressed for each place."""
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.int32)
        place = keys // self.width
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        parts = [slice(a, b) for a, b in pairwise([*starts, len(keys)])]
        return as_batch(
            self._SCHEMA, place=place[starts], shard=np.full(len(starts), shard), keys=[_pack(np.diff(keys[p], prepend=0)) for p in parts],
            counts=[_pack(counts[p]) for p in parts],
        )

    def frequent(self, sent: DataFrame, least: int) -> DataFrame:
        """Return to each shard those of its hashes that all shards count ``least`` times."""
        schema = pa.schema([("shard", pa.int64()), ("keys", pa.binary())])

        def run(table: pa.Table) -> pa.Table:
            keys = [np.cumsum(_unpack(x, np.int64)) for x in table["keys"].to_pylist()]
            counts = np.concatenate([_unpack(x) for x in table["counts"].to_pylist()])
            _, which = np.unique(np.concatenate(keys), return_inverse=True)
            often = np.split(np.bincount(which, counts)[which] >= least, np.cumsum([len(x) for x in keys])[:-1])
            found = [(shard, _pack(np.diff(x[o], prepend=0))) for shard, x, o in zip(table["shard"].to_pylist(), keys, often, strict=True) if o.any()]
            return pa.Table.from_batches([as_batch(schema, shard=[f[0] for f in found], keys=[f[1] for f in found])])

        return sent.groupBy("place").applyInArrow(run, self.FOUND)

    @staticmethod
    def read(found: pa.Table) -> np.ndarray:
        return np.concatenate([np.cumsum(_unpack(x, np.int64)) for x in found["keys"].to_pylist()])


def _words_of(shard: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A shard's word numbers, and for each number the word's id in the corpus (0: a break)."""
    return _unpack(shard["numbers"][0].as_py()), np.array([0, *shard["ids"][0].as_py()], np.int64)


def _send_pairs(hashes: _Hashes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in slices(batches, 1):
            numbers, ids = _words_of(shard)
            at, counts = phrase_intervals(numbers, 2)[1]
            yield hashes.send(shard["shard"][0].as_py(), hashes.of(ids[numbers], at, 2), counts)

    return run


def _between_frequent_pairs(numbers: np.ndarray, ids: np.ndarray, hashes: _Hashes, known: np.ndarray) -> np.ndarray:
    """The words that lie in frequent pairs, parted where a pair is rare."""
    goes_on = np.zeros(len(numbers), bool)
    at = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
    goes_on[at] = np.isin(hashes.of(ids[numbers], at, 2), known)
    used = goes_on | np.roll(goes_on, 1)
    return np.stack([numbers, np.zeros_like(numbers)], 1)[np.stack([used, used & ~goes_on], 1)]


def _send_longer(hashes: _Hashes, longest: int):
    """Hashes of a shard's phrases of three words or more that consist of frequent pairs."""

    def run(key: tuple, shard: pa.Table, found: pa.Table) -> pa.Table:
        if not shard.num_rows or not found.num_rows:
            return hashes._SCHEMA.empty_table()
        numbers, ids = _words_of(shard)
        numbers = _between_frequent_pairs(numbers, ids, hashes, _Hashes.read(found))
        if not len(numbers):
            return hashes._SCHEMA.empty_table()
        longer = [(hashes.of(ids[numbers], at, n), counts) for n, (at, counts) in enumerate(phrase_intervals(numbers, longest), 1) if n > 2]
        keys, counts = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*longer, strict=True) if longer else ((), ())))
        return pa.Table.from_batches([hashes.send(key[0].as_py(), keys, counts)])

    return run


def _send_phrases(hashes: _Hashes, longest: int):
    """The phrases of a shard whose hashes are frequent, with their counts, compressed for each place."""
    schema = pa.schema([("lang", pa.string()), ("place", pa.int64()), ("phrases", pa.binary()), ("counts", pa.binary())])

    def run(key: tuple, shard: pa.Table, found: pa.Table) -> pa.Table:
        if not shard.num_rows or not found.num_rows:
            return schema.empty_table()
        (numbers, ids), known = _words_of(shard), _Hashes.read(found)
        numbers = _between_frequent_pairs(numbers, ids, hashes, known)
        if not len(numbers):
            return schema.empty_table()
        words, sent = pa.array([None, *shard["words"][0].as_py()], pa.string()), []
        for n, (at, counts) in enumerate(phrase_intervals(numbers, longest)[1:], 2):
            keys = hashes.of(ids[numbers], at, n)
            often = np.isin(keys, known)
            at = at[often]
            phrases = pc.binary_join_element_wise(*[words.take(pa.array(numbers[at + i])) for i in range(n)], " ")
            place = keys[often] // hashes.width
            order = np.argsort(place, kind="stable")
            place, counts = place[order], counts[often][order].astype(np.int32)
            ends = [*np.flatnonzero(np.diff(place, prepend=-1)), len(place)]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), phrases.take(pa.array(order))), "\n")
            sent.append(as_batch(
                schema, lang=pa.repeat(shard["lang"][0], len(texts)), place=place[ends[:-1]],
                phrases=[zstandard.ZstdCompressor(level=1).compress(x.as_buffer()) for x in texts], counts=[_pack(counts[a:b]) for a, b in pairwise(ends)],
            ))
        return pa.Table.from_batches(sent, schema)

    return run


def _sum_phrases(least: int):
    """The phrases of a place that all shards together count ``least`` times."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("a", pa.int64())])

    def run(key: tuple, sent: pa.Table) -> pa.Table:
        texts = pa.chunked_array([pc.split_pattern(pa.array([zstandard.decompress(x)], pa.string()), "\n").flatten() for x in sent["phrases"].to_pylist()])
        counts = np.concatenate([_unpack(x) for x in sent["counts"].to_pylist()])
        summed = pa.table({"phrase": texts, "a": counts.astype(np.int64)}).group_by("phrase", use_threads=False).aggregate([("a", "sum")])
        often = summed.filter(pc.greater_equal(summed["a_sum"], least))
        words = pc.add(pc.count_substring(often["phrase"], " "), 1).cast(pa.int32())
        return pa.table([pa.repeat(key[0], len(often)), often["phrase"], words, often["a_sum"]], schema=schema)

    return run


def _frequent_words(documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Shards with frequent words only, these words with their counts, and each language's words."""
    spark = documents.sparkSession
    shards = materialize(spark, _shards(documents))
    words = shards.select(F.col("shard").alias("of"), "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "x")).where("at > 0").select(
        "of", "lang", "at", F.col("x.words").alias("word"), "x.counts"
    )
    totals = words.groupBy("lang", "word").agg(F.sum("counts").alias("total")).where(F.col("total") >= least)
    numbered = materialize(spark, totals.withColumn("_at", F.monotonically_increasing_id()))
    parts = (numbered.agg(F.max(F.shiftright("_at", 33))).first()[0] or 0) + 1
    number = F.expr(f"cast((_at & {(1 << 33) - 1}) * {parts} + shiftright(_at, 33) as int)")
    vocabulary = materialize(spark, numbered.withColumn("id", number).drop("_at"), outlive=True)
    sizes = shards.groupBy("lang").agg(F.sum(F.expr("aggregate(slice(counts, 2, size(counts)), 0L, (x, y) -> x + y)")).alias("n"))
    own = words.join(vocabulary, ["lang", "word"]).select("of", "at", "word", "id")
    frequent = shards.select("shard", "lang", "numbers").groupBy("shard").cogroup(own.groupBy("of")).applyInArrow(
        _keep_frequent, "shard long, lang string, numbers binary, words array<string>, ids array<int>"
    )
    return materialize(spark, frequent, outlive=True), vocabulary, materialize(spark, sizes, outlive=True)


def count_phrases(documents: DataFrame, least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language.

    Returns ``lang``, ``phrase``, ``words`` (their number) and the count ``a``; and ``lang``
    with its number of words ``n``.  Counts are exact.  Words are parted by blanks and tabs,
    A-Z lower-cased; phrases end at ``.,;:!?`` and line ends.  A null language is ``und``, a
    null text empty.
    """
    spark = documents.sparkSession
    with intermediate_tables(spark):
        frequent, vocabulary, sizes = _frequent_words(documents, least)
    hashes = _Hashes(vocabulary.agg(F.sum("total")).first()[0] or 1)
    with intermediate_tables(spark):
        words = frequent.select("shard", "numbers", "ids")
        pairs = materialize(spark, hashes.frequent(words.mapInArrow(_send_pairs(hashes), _Hashes.SENT), least))
        sent = words.groupBy("shard").cogroup(pairs.groupBy("shard")).applyInArrow(_send_longer(hashes, longest), _Hashes.SENT)
        found = pairs.unionByName(hashes.frequent(sent, least))
        longer = frequent.groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(
            _send_phrases(hashes, longest), "lang string, place long, phrases binary, counts binary"
        ).groupBy("lang", "place").applyInArrow(_sum_phrases(least), "lang string, phrase string, words int, a long")
        single = vocabulary.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), F.col("total").alias("a"))
        return materialize(spark, single.unionByName(longer), outlive=True), sizes


def find_collocations(documents: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase is cut in two at its weakest place.  ``a`` is its count, ``l`` and ``r`` those of
    its parts, and ``score`` a million times the share ``2a / (l + r)``, rounded down; equal
    scores are cut at the first place.  Phrases are left out if a longer one has at least
    ``covered`` percent of their occurrences.  ``n`` counts the language's words.  Equal scores
    rank by count, then by the phrase's bytes.
    """
    phrases, sizes = count_phrases(documents, least, longest)
    candidates = phrases.where("words > 1")
    shorter = lambda start: F.array_join(F.slice(F.split("phrase", " "), start, F.col("words") - 1), " ")
    # A longer phrase never occurs more often than those within it, so one more word tells all.
    within = candidates.where("words > 2").select("lang", F.explode(F.array(shorter(1), shorter(2))).alias("phrase"), F.col("a").alias("longer"))
    within = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = candidates.join(within, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a").drop("longer")
    parts = F.split("phrase", " ")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(parts, 1, F.col("k")), " ").alias("head"),
        F.array_join(F.slice(parts, F.col("k") + 1, F.col("words")), " ").alias("tail"),
    )
    count = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
    scored = cuts.join(count("head", "l"), ["lang", "head"]).join(count("tail", "r"), ["lang", "tail"]).withColumn(
        "score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)")
    )
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
