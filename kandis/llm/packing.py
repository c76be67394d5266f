"""Packing tokenized documents into fixed-length training sequences with a steady mixture.

Each source is a queue of tokens.  The corpus is cut into equal blocks, and every block
takes the same share of every source: block ``b`` of ``n`` takes a source's tokens from
``total * b / n`` to ``total * (b + 1) / n``, so what rounding leaves over passes on to the
next block.  Inside a block a deficit round-robin serves the queues: each window adds a
source's share to its deficit, and the source emits pieces while the deficit covers them.
Blocks hold a fixed number of tokens, so a source with a third of the corpus, or one very
long document, makes no task larger.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kandis.llm.arrow import as_batch
from kandis.storage import materialize

#: How the byte-level vocabulary splits text before it merges bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space of this length goes to the slower encoder.
_LONG_BLANK = 50_000
_BLANKS = re.compile(rf"(?<!\s)\s{{{_LONG_BLANK}}}")

#: Rows of a table that every task may hold.
_SMALL = 100_000


class Vocabulary:
    """A byte-level vocabulary file of the tokenizers library, with a faster way to its ids.

    Tokens of such a file are numbered in the order of their merges, which is all that the
    faster encoder needs.  It can't take very long runs of white space, so the library itself
    encodes texts that have one.
    """

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token.content: i for i, token in self._library.get_added_tokens_decoder().items()}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in self._library.get_vocab(with_added_tokens=False).items() if t not in special}
        self._fast = tiktoken.Encoding(os.path.basename(path), pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.largest = self._fast.max_token_value

    def encode(self, text: str) -> list[int]:
        """The ids of a text; special tokens in it get theirs."""
        if len(text) >= _LONG_BLANK and _BLANKS.search(text):
            return self._library.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all")


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def tokenize(documents: DataFrame, vocabulary: str, end: int = 0, text: str = "text", source: str = "source") -> DataFrame:
    """Per document its token ids, followed by ``end``, as unsigned little-endian numbers.

    ``queue`` is the source (null: empty), ``part`` the task that read the document and
    ``before`` the tokens of the same queue that this task read earlier.  Ids are stored in
    two bytes each if the vocabulary allows it, else in four.  A null text counts as empty.
    """
    queued = documents.select("doc_id", F.col(text).alias("text"), F.coalesce(F.col(source), F.lit("")).alias("queue"))
    schema = pa.schema([
        ("doc_id", pa.int64()), ("queue", pa.string()), ("part", pa.int32()), ("before", pa.int64()),
        ("doc_tokens", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, read = load_vocabulary(vocabulary), TaskContext.get().partitionId(), defaultdict(int)
        width = 2 if max(encoding.largest, end) < 1 << 16 else 4
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                ids = [
                    np.array([*encoding.encode(t or ""), end], f"<u{width}") for t in batch["text"].to_pylist()
                ]
                queues, before = batch["queue"].to_pylist(), []
                for queue, x in zip(queues, ids, strict=True):
                    before.append(read[queue])
                    read[queue] += len(x)
                yield as_batch(
                    schema, doc_id=batch["doc_id"], queue=queues, part=[part] * len(ids), before=before,
                    doc_tokens=[len(x) for x in ids], width=[width] * len(ids), ids=[x.tobytes() for x in ids],
                )

    return queued.mapInArrow(run, "doc_id long, queue string, part int, before long, doc_tokens long, width int, ids binary")


def _into_blocks(tokens: DataFrame, block_tokens: int) -> DataFrame:
    """The part of each document that lies in each block, with its place in its queue."""
    by_part = tokens.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("n"))
    so_far = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = by_part.select(
        "queue", "part", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy("queue")).alias("total"),
    )
    parts = materialize(tokens.sparkSession, parts)
    if parts.count() <= _SMALL:  # beyond that, the tokens are shuffled once more
        parts = F.broadcast(parts)
    n = max(1, -(-(by_part.agg(F.sum("n")).first()[0] or 0) // block_tokens))
    exact = lambda x: f"cast({x} as decimal(18,0))"
    return (
        tokens.join(parts, ["queue", "part"])
        .withColumn("first", F.col("offset") + F.col("before"))
        .withColumn("block", F.explode(F.expr(
            f"sequence(({exact('first + 1')} * {exact(n)} - 1) div total, ({exact('first + doc_tokens')} * {exact(n)} - 1) div total)"
        )))
        .withColumn("start", F.expr(f"greatest(0, {exact('total')} * {exact('block')} div {n} - first)"))
        .withColumn("length", F.expr(f"least(doc_tokens, {exact('total')} * {exact('block + 1')} div {n} - first) - start"))
        .select(
            "block", "queue", F.col("first").alias("at"), "doc_id", "doc_tokens", "start", "length", "width",
            F.expr("substring(ids, cast(start * width + 1 as int), cast(length * width as int))").alias("ids"),
        )
    )


def serve(queues: dict[str, deque], window: int, longest: int) -> Iterator[tuple[int, int]]:
    """Deficit round-robin over queues of (item, tokens): yields items with piece lengths.

    Every window gives each queue its share of ``window`` tokens; a queue emits its next
    piece, of at most ``longest`` tokens, once its deficit covers it.
    """
    sizes = {name: sum(n for _, n in queue) for name, queue in queues.items()}
    total, deficit = sum(sizes.values()), dict.fromkeys(queues, 0.0)
    while any(queues.values()):
        for name, queue in queues.items():
            deficit[name] += window * sizes[name] / total
            while queue:
                item, left = queue[0]
                piece = min(left, longest)
                if piece > deficit[name] + 1e-6:
                    break
                deficit[name] -= piece
                yield item, piece
                if left > piece:
                    queue[0] = (item, left - piece)
                else:
                    queue.popleft()


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    length: int = 1024,
    window: int = 16,
    block: int = 512,
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Every token of ``documents`` in exactly one piece of a sequence of ``length`` tokens.

    A row is a piece: ``doc_id``, its ``start`` in the document's tokens and its ``length``,
    ``doc_tokens`` in all, ``sequence_id``, ``offset`` there, and ``ids`` as unsigned
    little-endian 32-bit numbers.  Each ``window`` sequences hold the sources in the corpus's
    own proportions, as closely as whole pieces allow.  Only the last sequence of a block of
    ``block`` sequences may be short, and so needs padding.  Null texts have just the end
    token; repeated rows are packed each on its own; an empty table gives no rows.
    """
    tokens = materialize(documents.sparkSession, tokenize(documents, vocabulary, text=text, source=source))
    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
    ])

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("queue", "ascending"), ("at", "ascending")])
        x = {c: table[c].to_pylist() for c in table.column_names}
        queues: dict[str, deque] = defaultdict(deque)
        for i, (queue, n) in enumerate(zip(x["queue"], x["length"], strict=True)):
            queues[queue].append((i, n))
        out, taken, filled = {f.name: [] for f in schema}, [0] * table.num_rows, 0
        for i, piece in serve(queues, window * length, length):
            while piece:
                n = min(piece, length - filled % length)
                ids = np.frombuffer(x["ids"][i], f"<u{x['width'][i]}", n, taken[i] * x["width"][i])
                for name, value in zip(schema.names, (
                    x["doc_id"][i], x["start"][i] + taken[i], n, x["doc_tokens"][i],
                    (x["block"][i] << 32) + filled // length, filled % length, ids.astype("<u4").tobytes(),
                ), strict=True):
                    out[name].append(value)
                taken[i], filled, piece = taken[i] + n, filled + n, piece - n
        return pa.table(out, schema)

    return _into_blocks(tokens, block * length).groupBy("block").applyInArrow(
        fill, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
