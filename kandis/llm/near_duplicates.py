"""Near duplicates: groups of documents linked by the Jaccard similarity of their shingles.

The join is exact, and looks at few pairs:

* Shingles found in one document only can't be part of an overlap.  Which ones are shared is
  found by sending each batch of documents' distinct shingles to the task of their range of
  hashes.  A document with too few shared shingles for any link is finished.
* Of the others, two can only be linked if they share one of their rarest shared shingles.
* Documents around one rare shingle are first compared with the most typical of them alone.
  This partitions similar documents into groups.  Only documents outside a shingle's largest
  group are then compared further, and only with members of other groups that a bound on
  their overlap leaves open: both overlap inside the typical document by what each has in
  common with it, and outside it by what each shares with anything else.

A group of many thousand copies so costs one comparison per copy, not per pair.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kandis.llm.arrow import slices
from kandis.llm.components import connected_components
from kandis.llm.hashing import SPACED, sequence_hashes, word_hashes
from kandis.storage import materialize

_SHINGLE = 5
#: Shingles that one task of a hash range should hold.
_RANGE_SIZE = 2_000_000

_POSTINGS = pa.schema([
    ("place", pa.int32()), ("batch", pa.string()), ("first", pa.int64()), ("shingles", pa.binary()), ("counts", pa.binary()),
    ("owners", pa.binary()),
    ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), ("mark", pa.int64()), ("n", pa.int32()), ("key", pa.binary()), ("owner", pa.int32())]))),
])
_POSTINGS_DDL = (
    "place int, batch string, first long, shingles binary, counts binary, owners binary, "
    "documents array<struct<doc_id: long, mark: long, n: int, key: binary, owner: int>>"
)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's five-word shingles.

    Words are parted by white space, A-Z lower-cased.  A text of fewer words has one shingle,
    all of it; one without words has none.
    """
    words, counts = word_hashes(texts, SPACED)
    runs, ends = sequence_hashes(words, _SHINGLE), np.cumsum(counts)
    sets = []
    for n, end in zip(counts.tolist(), ends.tolist(), strict=True):
        own = runs[end - n:end - _SHINGLE + 1] if n >= _SHINGLE else sequence_hashes(words[end - n:end], n) if n else words[:0]
        sets.append(np.unique(own))
    return sets


def _pack(ascending: np.ndarray) -> bytes:
    """Differences of ascending numbers, byte by byte: the high bytes are mostly zero."""
    steps = np.diff(ascending, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy()
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def _postings(ranges: int):
    """Send a batch's distinct shingles to their ranges, and what owns them to its own place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for i, batch in enumerate(slices(batches, 3000)):
            name, known, distinct, documents = f"{part}.{i}", {}, [], []
            ids, marks = batch["doc_id"].to_pylist(), batch["mark"].to_pylist()
            for doc_id, mark, own in zip(ids, marks, shingle_sets(batch["text"].to_pylist()), strict=True):
                key = hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None
                if key is not None and key not in known:
                    known[key] = len(distinct)
                    distinct.append(own)
                documents.append({"doc_id": doc_id, "mark": mark, "n": len(own), "key": key, "owner": known.get(key, -1)})
            shingles = np.concatenate([np.empty(0, np.uint64), *distinct])
            owners = np.repeat(np.arange(len(distinct), dtype=np.uint16), [len(x) for x in distinct])
            order = np.argsort(shingles, kind="stable")
            unique, counts = np.unique(shingles, return_counts=True)
            counts = counts.astype(np.uint16)
            home = -1 - zlib.crc32(name.encode()) % ranges
            rows = [dict(
                place=home, batch=name, first=-1, shingles=_pack(unique[counts > 1]), counts=counts.tobytes(),
                owners=owners[order].tobytes(), documents=documents,
            )]
            place = ((unique >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            edges = np.searchsorted(place, np.arange(ranges + 1, dtype=np.uint64))
            for k in np.flatnonzero(np.diff(edges)).tolist():
                a, b = edges[k], edges[k + 1]
                rows.append(dict(
                    place=k, batch=name, first=int(a), shingles=_pack(unique[a:b]), counts=counts[a:b].tobytes(),
                    owners=None, documents=None,
                ))
            yield pa.RecordBatch.from_pylist(rows, schema=_POSTINGS)

    return run


def _find_shared(table: pa.Table) -> pa.Table:
    """Of one range's shingles, return to each batch those that other batches hold too.

    The result's ``counts`` are the numbers of sets that hold them, ``owners`` their places
    in the batch.  Rows about owners pass unchanged.
    """
    if table["first"][0].as_py() < 0:
        return table
    rows = table.to_pylist()
    lists = [_unpack(r["shingles"]) for r in rows]
    shingles = np.concatenate(lists)
    _, which, batches = np.unique(shingles, return_inverse=True, return_counts=True)
    total = np.bincount(which, np.concatenate([np.frombuffer(r["counts"], np.uint16) for r in rows])).astype(np.uint32)
    out, at = [], 0
    for row, own in zip(rows, lists, strict=True):
        mine = which[at:at + len(own)]
        shared = np.flatnonzero(batches[mine] > 1)
        at += len(own)
        if len(shared):
            out.append(row | {
                "shingles": _pack(own[shared]), "counts": total[mine[shared]].tobytes(),
                "owners": (shared + row["first"]).astype(np.uint32).tobytes(),
            })
    return pa.Table.from_pylist(out, schema=_POSTINGS)


def _assemble(least: int):
    """Per document of a batch: its size, the key of its set and its shared shingles, rarest
    first, with the mean number of sets that hold one (``common``)."""
    schema = pa.schema([
        ("doc_id", pa.int64()), ("mark", pa.int64()), ("n", pa.int32()), ("key", pa.binary()), ("common", pa.float64()), ("shared", pa.list_(pa.int64())),
    ])

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        home = next(r for r in rows if r["first"] < 0)
        counts = np.frombuffer(home["counts"], np.uint16)
        held_by, shingles = counts.astype(np.uint32), np.zeros(len(counts), np.uint64)
        shingles[counts > 1] = _unpack(home["shingles"])
        for r in rows:
            if r["first"] >= 0:
                places = np.frombuffer(r["owners"], np.uint32)
                shingles[places], held_by[places] = _unpack(r["shingles"]), np.frombuffer(r["counts"], np.uint32)
        owners = np.frombuffer(home["owners"], np.uint16)
        held_by, shingles = np.repeat(held_by, counts), np.repeat(shingles, counts)
        keep = held_by > 1
        owners, held_by, shingles = owners[keep], held_by[keep], shingles[keep]
        order = np.lexsort((shingles, held_by, owners))
        owners, shingles, held_by = owners[order], shingles[order].view(np.int64), held_by[order]
        sets = len({d["owner"] for d in home["documents"]} | {-1})
        edges, given, out = np.searchsorted(owners, np.arange(sets + 1)), set(), []
        for d in home["documents"]:
            owner, shared, common = d.pop("owner"), None, None
            if owner >= 0 and owner not in given:
                given.add(owner)
                own = slice(edges[owner], edges[owner + 1])
                if 100 * (own.stop - own.start) >= least * d["n"]:
                    shared, common = shingles[own], float(held_by[own].sum() / d["n"])
            out.append(d | {"shared": shared, "common": common})
        return pa.Table.from_pylist(out, schema=schema)

    return run


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of keys (``a``, ``b``) with their ``overlap``, and whether they are ``linked``."""
    one = lambda name: sets.select(F.col("key").alias(name), F.struct("n", "shared").alias(f"set_{name}"))
    return (
        pairs.join(one("a"), "a").join(one("b"), "b")
        .withColumn("overlap", F.size(F.array_intersect("set_a.shared", "set_b.shared")))
        .select("a", "b", "overlap", _may_link(F.col("overlap"), F.col("set_a.n"), F.col("set_b.n"), percent).alias("linked"))
    )


def _may_link(overlap: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether sets of these sizes are similar enough with this overlap."""
    return overlap * (100 + percent) >= percent * (n_a + n_b)


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shared shingles of each set, one of which every linked set shares.

    The larger of two linked sets shares ``percent`` of itself, the smaller even more, and so
    has fewer shingles to look at: those marked ``few``.
    """
    s, n = F.size("shared"), F.col("n")
    many = s - F.ceil(n * percent / 100).cast("int") + 1
    few = s - F.ceil(n * 2 * percent / (100 + percent)).cast("int") + 1
    return sets.select("key", "n", s.alias("s"), "common", F.posexplode(F.slice("shared", 1, many)).alias("at", "shingle"), few.alias("f")).select(
        "shingle", (F.col("at") < F.col("f")).alias("few"), "common", F.struct("n", "key", "s").alias("set")
    )


def _link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of every set that is linked with another."""
    spark = sets.sparkSession
    rare = _rare_shingles(sets, percent)
    typical = rare.groupBy("shingle").agg(F.max(F.struct("common", "set.key")).alias("typical"), F.count_if("few").alias("few_held"), F.count("*").alias("held"))
    around = materialize(spark, rare.join(typical.where("held > 1 and few_held > 0").select("shingle", "typical"), "shingle"))
    stars = around.where("set.key <> typical.key").groupBy(F.col("set.key").alias("a")).agg(F.max("typical")["key"].alias("b"))
    compared = materialize(spark, _compared(stars, sets, percent))
    links = compared.where("linked").select("a", "b")
    groups = connected_components(links)

    known = compared.select(F.col("a").alias("key"), F.struct(F.col("b").alias("centre"), "overlap").alias("star"))
    members = materialize(
        spark, around.select("shingle", "few", "set", "set.key").join(known, "key", "left")
        .join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("group", F.coalesce("component", "key"))
        .select("shingle", "group", F.struct("set.*", "few", "star").alias("set")),
    )
    largest = (
        members.groupBy("shingle", "group").count().groupBy("shingle")
        .agg(F.max(F.struct("count", "group"))["group"].alias("largest"), F.count("*").alias("groups")).where("groups > 1").drop("groups")
    )
    open_ = members.join(largest, "shingle")
    outside = open_.where("group <> largest").select("shingle", F.col("group").alias("own"), F.col("set").alias("x"))
    inside = lambda x: F.col(f"{x}.star.overlap")
    beyond = lambda x: F.col(f"{x}.s") - inside(x)
    overlap = F.when(
        F.col("x.star.centre") == F.col("set.star.centre"),
        F.least(inside("x"), inside("set")) + F.least(beyond("x"), beyond("set")),
    ).otherwise(F.least("x.s", "set.s"))
    smaller_few = F.when(F.struct("x.n", "x.key") < F.struct("set.n", "set.key"), F.col("x.few")).otherwise(F.col("set.few"))
    pairs = outside.join(open_, "shingle").where(
        (F.col("group") != F.col("own")) & ((F.col("group") == F.col("largest")) | (F.col("x.key") < F.col("set.key")))
        & smaller_few & _may_link(overlap, F.col("x.n"), F.col("set.n"), percent)
    ).select(F.col("x.key").alias("a"), F.col("set.key").alias("b"))
    return connected_components(links.union(_compared(pairs.distinct(), sets, percent).where("linked").select("a", "b")))


def _in_groups(documents: DataFrame, percent: int, text: str) -> DataFrame:
    """Per row of ``documents`` its ``doc_id``, ``mark`` (a hash of its text) and number of
    shingles ``n``, with those of the ``first`` row of its group, if it is in one."""
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col(text).alias("text"), F.xxhash64(text).alias("mark"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = max(1, round(chars / 6 / _RANGE_SIZE))
    found = materialize(spark, (
        texts.mapInArrow(_postings(ranges), _POSTINGS_DDL)
        .groupBy("place").applyInArrow(_find_shared, _POSTINGS_DDL)
        .groupBy("batch").applyInArrow(_assemble(percent), "doc_id long, mark long, n int, key binary, common double, shared array<long>")
    ))
    sets = materialize(spark, found.where("shared is not null").groupBy("key").agg(F.first("n").alias("n"), F.max("common").alias("common"), F.first("shared").alias("shared")))
    components = _link_sets(sets, percent)
    labelled = found.select("doc_id", "mark", "n", "key").join(components.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )
    first = labelled.where("component is not null and doc_id is not null").groupBy("component").agg(F.min(F.struct("doc_id", "mark")).alias("first"))
    return labelled.join(first, "component", "left").select("doc_id", "mark", "n", "first")


def group_near_duplicates(documents: DataFrame, percent: int = 75, text: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if their shared shingles are at least ``percent`` of the union
    of both; ``component_id`` is the smallest ``doc_id`` that links lead to, the document's
    own included.  A null text, or one without words, has no shingle and is linked with
    nothing.  Repeated rows come back as often as they occur.
    """
    return _in_groups(documents, percent, text).select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 75, text: str = "text") -> DataFrame:
    """One document of each group: one with the smallest ``doc_id``, with its own columns.

    Documents without words are in no group and stay, as do those without a ``doc_id``.  If an
    id occurs with several texts, each is judged by itself; of rows that repeat both, one stays.
    """
    dropped = _in_groups(documents, percent, text).where("struct(doc_id, mark) <> first and doc_id is not null").select("doc_id", "mark").distinct()
    marked = documents.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64(text).alias("mark"), F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("own")
    )
    return marked.join(dropped, ["doc_id", "mark"], "left_anti").dropDuplicates(["doc_id", "mark", "own"]).select("row.*")
